"""A failure-risk model: learn from finished enrolments, score the open ones.

Features are what is known before the third partial: the first two partials,
the semester level, the failure rates of the subject, school and region and
of the student's age band among finished enrolments (target encoding, with
smoothing towards the overall rate), and the student's own earlier record.
A logistic regression from Spark ML is fitted in a distributed way; the
encodings have one row per subject, school, region or age band, so every task
holds them and the facts stay where they are.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ENCODED = ["subject_id", "school_id", "region_name", "age_band"]
SMOOTHING = 20.0
#: Columns of the facts that the model reads.
INPUTS = ["student_id", "enrolled_on", "completed_on", "partial_1", "partial_2", "final_grade", "passed", "semester_level", *ENCODED]


def features(facts: DataFrame) -> DataFrame:
    """Per-fact inputs that never use the scored row's third partial, final or result.

    The student's earlier record comes from one row per (student, enrolment
    date): a combinable aggregate over the facts, then a running window over
    that student's dates (bounded by the calendar, not by the number of
    facts), joined back by student and date.
    """
    p1, p2 = F.col("partial_1").cast("double"), F.col("partial_2").cast("double")
    done = F.col("completed_on").isNotNull()
    per_day = facts.groupBy("student_id", "enrolled_on").agg(
        F.sum(F.when(done, 1.0).otherwise(0.0)).alias("_n"),
        F.sum(F.when(done, (1 - F.col("passed")).cast("double")).otherwise(0.0)).alias("_fails"),
        F.sum(F.when(done, F.col("final_grade").cast("double")).otherwise(0.0)).alias("_grades"))
    before = (Window.partitionBy("student_id").orderBy("enrolled_on")
              .rowsBetween(Window.unboundedPreceding, -1))
    n = F.coalesce(F.sum("_n").over(before), F.lit(0.0))
    history = per_day.select(
        "student_id", "enrolled_on", n.alias("f_prior_n"),
        F.coalesce(F.sum("_fails").over(before), F.lit(0.0)).alias("f_prior_fail"),
        F.when(n > 0, F.sum("_grades").over(before) / n).otherwise(F.lit(-1.0))
        .alias("f_prior_mean"))
    return facts.join(history, ["student_id", "enrolled_on"], "left").select(
        "*", p1.alias("f_p1"), p2.alias("f_p2"), (p1 + p2).alias("f_sum"),
        F.least(p1, p2).alias("f_min"), (p2 - p1).alias("f_trend"),
        F.when((p1 < 6) & (p2 < 6), 1.0).otherwise(0.0).alias("f_both_low"),
        F.when(p1 == 0, 1.0).otherwise(0.0).alias("f_p1_zero"),
        F.when(p2 == 0, 1.0).otherwise(0.0).alias("f_p2_zero"),
        F.col("semester_level").cast("double").alias("f_level"))


def _encode(train: DataFrame, rows: DataFrame) -> DataFrame:
    prior = train.agg(F.avg((1 - F.col("passed")).cast("double"))).first()[0] or 0.0
    for col in ENCODED:
        rates = train.groupBy(col).agg(F.sum((1 - F.col("passed")).cast("double")).alias("_f"),
                                       F.count(F.lit(1)).alias("_n"))
        enc = rates.select(col, ((F.col("_f") + F.lit(prior * SMOOTHING))
                                 / (F.col("_n") + F.lit(SMOOTHING))).alias(f"f_{col}_rate"))
        rows = rows.join(F.broadcast(enc), col, "left").fillna(prior, [f"f_{col}_rate"])
    return rows


FEATURES = ["f_p1", "f_p2", "f_sum", "f_min", "f_trend", "f_both_low", "f_p1_zero",
            "f_p2_zero", "f_level", "f_prior_n", "f_prior_fail", "f_prior_mean"] + [
    f"f_{c}_rate" for c in ENCODED]


def fit_and_score(facts: DataFrame, train_filter=None) -> tuple[DataFrame, object]:
    """Fit on finished facts (optionally filtered) and score every fact; returns (scored, model)."""
    f = features(facts).checkpoint()
    train = f.filter(F.col("completed_on").isNotNull())
    if train_filter is not None:
        train = train.filter(train_filter)
    enc_all = _encode(train, f)
    enc_train = _encode(train, train)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                           regParam=0.001)])
    model = pipe.fit(enc_train.withColumn("label", (1 - F.col("passed")).cast("double")))
    scored = model.transform(enc_all).withColumn(
        "p_fail", vector_to_array("probability")[1])
    return scored, model


def score_open(facts: DataFrame) -> DataFrame:
    """Probability of failing for every open (not completed) fact."""
    scored, _ = fit_and_score(facts.select(*INPUTS))
    return (scored.filter(F.col("completed_on").isNull())
            .select("student_id", "subject_id", "enrolled_on", "p_fail"))


def holdout_auc(facts: DataFrame, divisor: int = 5) -> float:
    """Area under the ROC curve on finished facts of students held out from training."""
    held = F.pmod(F.col("student_id"), F.lit(divisor)) == 0
    scored, _ = fit_and_score(facts.select(*INPUTS), ~held)
    test = (scored.filter(held & F.col("completed_on").isNotNull())
            .withColumn("label", (1 - F.col("passed")).cast("double")))
    ev = BinaryClassificationEvaluator(rawPredictionCol="p_fail", labelCol="label",
                                       metricName="areaUnderROC")
    return ev.evaluate(test)
