"""Histories of enrolments and facts, and the comparison of a star with its source."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from aulametrics.jobs import history, warehouse
from aulametrics.jobs.common import current_cte, extract_cte, facts_cte
from aulametrics.operators.enrollments import current_enrollments
from aulametrics.operators.history import enrollment_history
from aulametrics.operators.reconcile import reconcile
from aulametrics.plans.replay import star_at
from aulametrics.schemas import ENROLLMENT_KEY, GRADES, OPERATIONAL
from tests.compare import assert_same_rows, spark_rows


def test_history_matches_reference_sql(spark, duck, sf001):
    found = history.enrollment_history(spark, sf001)
    assert_same_rows(found, duck, history.ENROLLMENT_HISTORY_SQL)
    same = [*ENROLLMENT_KEY, "change_seq", "completed_on", *GRADES]
    assert spark_rows(found.where("valid_to IS NULL"), same) == spark_rows(warehouse.current_enrollments(spark, sf001), same)


def test_history_of_backward_times_copies_and_nulls(spark):
    day, six = dt.date(2024, 1, 10), Decimal("6.00")
    times = [dt.datetime(2024, 2, 5), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)]
    rows = [(1, 1, 1, day, None, None, six, six, None, times[0], 10), (1, 1, 1, day, None, six, six, six, None, times[1], 11),
            (1, 1, 1, day, None, six, six, six, None, times[2], 12)]
    table = spark.createDataFrame(random.Random(1).sample(rows * 3, 9), OPERATIONAL["enrollments"])
    found = enrollment_history(table).orderBy("version").collect()
    assert [(r.version, r.change_seq, r.valid_from, r.valid_to, r.final_grade, r.changed) for r in found] == [
        (1, 10, times[0], times[1], None, []), (2, 11, times[1], times[2], six, ["partial_1"]), (3, 12, times[2], None, six, [])]
    assert current_enrollments(table).first().change_seq == 12


def test_the_star_of_any_run_can_be_rebuilt(spark, duck, sf001):
    stored = history.warehouse_history(spark, sf001)
    for run in (dt.date(2019, 3, 8), dt.date(2022, 8, 29), dt.date(2027, 1, 1)):
        sql = (f"WITH seen AS (SELECT * FROM enrollments WHERE updated_at < TIMESTAMPTZ '{run} 00:00:00+00'),"
               + current_cte(source="seen") + "," + extract_cte() + "," + facts_cte() + " SELECT * FROM facts")
        assert_same_rows(star_at(stored, run), duck, sql)


COLUMNS = ["completed_on", *GRADES, "passed"]


@pytest.mark.parametrize("buckets", [1, 1 << 16])
def test_planted_differences_are_found(spark, buckets):
    day, later, grade = dt.date(2024, 1, 10), dt.date(2024, 6, 1), Decimal("7.00")
    rows = {(i, 1, day): [later, grade, grade, None, grade, 1] for i in range(50)}
    theirs = {k: list(v) for k, v in rows.items()}
    other = [None, Decimal("7.01"), None, grade, Decimal("0.00"), 0]
    for i, value in enumerate(other):
        theirs[i, 1, day][i] = value
    theirs[10, 1, day][0], theirs[10, 1, day][5] = day, 0
    del theirs[20, 1, day], rows[21, 1, day]
    schema = ("student_id long, subject_id long, enrolled_on date, completed_on date, partial_1 decimal(4,2), partial_2 decimal(4,2), "
              "partial_3 decimal(4,2), final_grade decimal(4,2), passed int")
    ours, source = (spark.createDataFrame([(*k, *v) for k, v in t.items()], schema) for t in (rows, theirs))
    found = {r.student_id: (r.status, r.differs) for r in reconcile(ours, source, ENROLLMENT_KEY, COLUMNS, buckets).collect()}
    assert found == {i: ("stale", [c]) for i, c in enumerate(COLUMNS)} | {
        10: ("stale", ["completed_on", "passed"]), 20: ("extra", []), 21: ("missing", [])}
    assert reconcile(ours, ours, ENROLLMENT_KEY, COLUMNS, buckets).count() == 0
    assert reconcile(ours, ours.limit(0), ENROLLMENT_KEY, COLUMNS, buckets).count() == len(rows)


def test_an_incremental_star_has_rows_without_source_only_through_deletions(spark, sf001):
    found = warehouse.reconcile_warehouse(spark, sf001)
    status = {r.status: r["count"] for r in found.groupBy("status").count().collect()}
    assert status.keys() == {"extra", "missing", "stale"}
    deleted = spark.read.parquet(f"{sf001}/record_changes.parquet").where("kind LIKE 'delete%'").select("target_id")
    assert found.where("status = 'extra'").join(deleted, found.student_id == deleted.target_id, "left_anti").count() == 0
