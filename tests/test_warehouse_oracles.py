"""Warehouse jobs against independent DuckDB statements of the same rules."""

import pytest

from aulametrics.jobs import warehouse as W
from tests.compare import assert_same_rows

CASES = [
    ("current_enrollments", W.CURRENT_ENROLLMENTS_SQL, None),
    ("enrollment_extract", W.ENROLLMENT_EXTRACT_SQL, None),
    ("school_locations", W.SCHOOL_LOCATIONS_SQL, None),
    ("stale_final_grades", W.STALE_FINAL_GRADES_SQL, None),
    ("changed_enrollments", W.CHANGED_ENROLLMENTS_SQL, None),
    ("changed_members", W.CHANGED_MEMBERS_SQL, None),
    ("load_dim_student", W.LOAD_DIM_STUDENT_SQL, None),
    ("load_dim_location", W.LOAD_DIM_LOCATION_SQL, None),
    ("load_dim_subject", W.LOAD_DIM_SUBJECT_SQL, None),
    ("load_dim_date", W.LOAD_DIM_DATE_SQL, None),
    ("unresolved_facts", W.UNRESOLVED_FACTS_SQL, None),
    ("sliced_facts", W.SLICED_FACTS_SQL, "no_id"),
    ("table_counts", W.TABLE_COUNTS_SQL, ["table_name", "row_count"]),
]


@pytest.mark.parametrize("name,sql,cols", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck, sf001, name, sql, cols):
    df = getattr(W, name)(spark, sf001)
    if cols == "no_id":
        cols = [c for c in df.columns if c != "fact_id"]
    assert_same_rows(df, duck, sql, cols)


def test_full_refresh_facts(spark, duck, sf001):
    df = W.full_refresh(spark, sf001)
    cols = [c for c in df.columns if c != "fact_id"]
    assert_same_rows(df, duck, W.FULL_REFRESH_FACTS_SQL, cols)
    assert df.select("fact_id").distinct().count() == df.count()


def test_initial_load_equals_full_refresh(spark, duck, sf001):
    df = W.initial_load(spark, sf001)
    cols = [c for c in df.columns if c != "fact_id"]
    assert_same_rows(df, duck, W.INITIAL_LOAD_SQL, cols)


def test_incremental_refresh_facts(spark, duck, sf001):
    df = W.incremental_refresh(spark, sf001)
    cols = [c for c in df.columns if c != "fact_id"]
    assert_same_rows(df, duck, W.INCREMENTAL_REFRESH_SQL, cols)
