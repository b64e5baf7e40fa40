"""Ingestion counts, the approximate figures and the failure-risk model's held-out quality."""

from pyspark.sql import functions as F

from aulametrics.jobs import dashboard, models
from aulametrics.plans import risk_model


def test_ingest_counts_add_up(spark, sf001, duck):
    counts = {r.table_name: r for r in models.ingest_operational(spark, sf001).collect()}
    assert len(counts) == 11
    for r in counts.values():
        assert r.clean + r.quarantined == r.rows_in
    current = duck.sql("SELECT count(*) FROM (SELECT DISTINCT student_id, subject_id, "
                       "enrolled_on FROM enrollments)").fetchall()[0][0]
    assert counts["enrollments"].rows_in == current
    assert counts["students"].quarantined > 0


def test_approximate_students_are_close(spark, sf001):
    exact = dashboard.kpis_all_slices(spark, sf001)
    approx = dashboard.kpis_approx(spark, sf001)
    j = exact.join(approx.withColumnRenamed("students", "est")
                   .withColumnRenamed("facts", "f2").withColumnRenamed("mean_final", "m2")
                   .withColumnRenamed("pass_rate", "r2"), ["enrolled_year", "school_id"])
    rows = j.collect()
    assert len(rows) == exact.count() == approx.count()
    errors = [abs(r.est - r.students) / r.students for r in rows]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert all(r.facts == r.f2 and r.mean_final == r.m2 and r.pass_rate == r.r2 for r in rows)


def test_risk_model_scores_open_enrolments_and_generalises(spark, sf001):
    facts = models.model_facts(spark, sf001)
    scored = models.failure_risk_model(spark, sf001)
    open_n = facts.filter(F.col("completed_on").isNull()).count()
    assert scored.count() == open_n
    assert scored.filter((F.col("p_fail") < 0) | (F.col("p_fail") > 1)).count() == 0
    assert risk_model.holdout_auc(facts) >= 0.80


def test_failure_rates_come_to_the_facts(spark):
    rows = spark.createDataFrame([(1, 2, "a", "b", 1), (1, 3, None, "b", 0)],
                                 "subject_id long, school_id long, region_name string, age_band string, passed int")
    encoded = risk_model._encode(rows, rows)
    plan = encoded._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftOuter") == plan.count("strategy=broadcast") == len(risk_model.ENCODED)
    assert encoded.count() == 2
