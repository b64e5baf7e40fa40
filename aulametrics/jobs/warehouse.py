"""Warehouse jobs: extracts, dimension and fact loads, refreshes and load checks."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aulametrics.functions.calendar import ts_lit
from aulametrics.jobs.common import (CURRENT_ENROLLMENTS_CTE, EXTRACT_CTE, FACTS_CTE, current_cte,
                                     extract_cte, facts_cte, ops_of, warehouse_path,
                                     warehouse_tables)
from aulametrics.operators import dimensions
from aulametrics.operators import enrollments as enr
from aulametrics.operators.changes import cascade_delete
from aulametrics.operators.extract import enrollment_extract as _extract
from aulametrics.operators.extract import school_locations as _locations
from aulametrics.operators.reconcile import reconcile
from aulametrics.plans import warehouse as plans
from aulametrics.plans.store import Warehouse, read_star, write_star_table
from aulametrics.schemas import ENROLLMENT_KEY, GRADES, LOAD_PROCESS, STAR_TABLES
from aulametrics.session import new_run_dir, stored

DEFAULT_WATERMARK = enr.DEFAULT_WATERMARK


def current_enrollments(spark: SparkSession, root: str) -> DataFrame:
    """The enrolment extract collapsed to the current version of each enrolment."""
    return enr.current_enrollments(ops_of(spark, root)["enrollments"])


def stale_final_grades(spark: SparkSession, root: str) -> DataFrame:
    """Extract versions whose supplied final grade disagrees with their partials."""
    return enr.stale_final_grades(ops_of(spark, root)["enrollments"])


def changed_enrollments(spark: SparkSession, root: str,
                        watermark: dt.datetime = DEFAULT_WATERMARK) -> DataFrame:
    """Current enrolments an incremental load would pick up after ``watermark``."""
    return enr.changed_enrollments(current_enrollments(spark, root), watermark)


def changed_members(spark: SparkSession, root: str,
                    watermark: dt.datetime = DEFAULT_WATERMARK) -> DataFrame:
    """Dimension members an incremental load after ``watermark`` refreshes."""
    ops = ops_of(spark, root)
    changed = enr.changed_enrollments(enr.current_enrollments(ops["enrollments"]), watermark)
    return plans.changed_members(ops, changed, watermark)


def school_locations(spark: SparkSession, root: str) -> DataFrame:
    """Every school with its region's name."""
    ops = ops_of(spark, root)
    return _locations(ops["schools"], ops["regions"])


def enrollment_extract(spark: SparkSession, root: str) -> DataFrame:
    """Current enrolments with the student's current school and region."""
    ops = ops_of(spark, root)
    return _extract(enr.current_enrollments(ops["enrollments"]), ops["students"],
                    ops["persons"], ops["schools"])


def _load_dimension(spark: SparkSession, table: str, build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Write one dimension of a new warehouse, and no other table."""
    return write_star_table(build(read_star(spark, None)[table]), new_run_dir(spark, "dimension"), table)


def load_dim_student(spark: SparkSession, root: str) -> DataFrame:
    """Every student, enrolled or not, with number, age and age band."""
    return _load_dimension(spark, "dim_student", lambda old: dimensions.load_dim_student(old, ops_of(spark, root)["students"]))


def load_dim_location(spark: SparkSession, root: str) -> DataFrame:
    """Every school with its region's name."""
    ops = ops_of(spark, root)
    return _load_dimension(spark, "dim_location", lambda old: dimensions.load_dim_location(old, ops["schools"], ops["regions"]))


def load_dim_subject(spark: SparkSession, root: str) -> DataFrame:
    """Every subject of the catalogue."""
    return _load_dimension(spark, "dim_subject", lambda old: dimensions.load_dim_subject(old, ops_of(spark, root)["subjects"]))


def load_dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Every date on which an enrolment began or ended, with its calendar attributes."""
    return _load_dimension(spark, "dim_date", lambda old: dimensions.load_dim_date(old, current_enrollments(spark, root)))


def load_fact(spark: SparkSession, root: str) -> DataFrame:
    """The performance fact in surrogate-key form."""
    return warehouse_tables(spark, root)["fact_performance"]


def full_refresh(spark: SparkSession, root: str, as_of: dt.datetime | None = None
                 ) -> DataFrame:
    """Run a full refresh into a new warehouse and return its facts with names."""
    wh = Warehouse(spark, new_run_dir(spark, "full-refresh"))
    path = plans.full_refresh(spark, ops_of(spark, root), wh, as_of)
    return plans.star_facts(read_star(spark, path))


def initial_load(spark: SparkSession, root: str) -> DataFrame:
    """Build a new warehouse set-based and return its facts with names."""
    wh = Warehouse(spark, new_run_dir(spark, "initial-load"))
    path = plans.initial_load(spark, ops_of(spark, root), wh)
    return plans.star_facts(read_star(spark, path))


def incremental_refresh(spark: SparkSession, root: str,
                        watermark: dt.datetime = DEFAULT_WATERMARK,
                        as_of: dt.datetime | None = None) -> DataFrame:
    """Load the rows committed up to ``watermark``, then refresh incrementally from it.

    The starting star holds the enrolment versions with ``updated_at`` at or
    before the watermark, with ``load_state`` at the watermark; the
    incremental run then merges the enrolments dated after it.
    """
    ops = ops_of(spark, root)
    wh = Warehouse(spark, new_run_dir(spark, "incremental"))
    early = ops.replace(enrollments=ops["enrollments"].filter(
        F.col("updated_at") <= ts_lit(watermark)))
    plans.full_refresh(spark, early, wh, as_of=watermark)
    path = plans.incremental_refresh(spark, ops, wh, watermark, as_of)
    return plans.star_facts(read_star(spark, path))


def reconcile_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Compare an incrementally refreshed star with its source after the requested deletions."""
    ops = ops_of(spark, root)
    left = ops.replace(**cascade_delete(ops, ops["record_changes"]).tables)
    source = plans.full_refresh(spark, left, Warehouse(spark, new_run_dir(spark, "reconcile")))
    compared = ["completed_on", *GRADES, "passed"]
    # both are read twice: for their checksums, and for the rows where these differ
    target, backing = (stored(facts.select(*ENROLLMENT_KEY, *compared), "reconciled")
                       for facts in (incremental_refresh(spark, root), plans.star_facts(read_star(spark, source))))
    return reconcile(target, backing, ENROLLMENT_KEY, compared)


def unresolved_facts(spark: SparkSession, root: str) -> DataFrame:
    """Extract rows the fact load skipped, with the missing dimensions."""
    return spark.read.parquet(warehouse_path(spark, root) + "/unresolved_facts")


def sliced_facts(spark: SparkSession, root: str, year: int | None = None,
                 region: str | None = None, school: str | None = None) -> DataFrame:
    """Facts with names, filtered as the dashboard filters them."""
    from aulametrics.operators.analytics import slice_facts
    from aulametrics.schemas import STAR_VIEW_COLUMNS
    view = plans.star_view(warehouse_tables(spark, root))
    return slice_facts(view, year, region, school).select(*STAR_VIEW_COLUMNS)


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the five star tables with the load state's time."""
    tables = warehouse_tables(spark, root)
    counts = None
    for name in STAR_TABLES:
        c = tables[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    stamp = (tables["load_state"].filter(F.col("process_name") == LOAD_PROCESS)
             .agg(F.max("last_processed")).first()[0])
    return counts.select("table_name", "row_count",
                         F.lit(stamp).cast("timestamp_ntz").alias("last_processed"))


def table_samples(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """A few rows of each star table, as JSON: lowest keys, latest dates, highest fact ids."""
    tables = warehouse_tables(spark, root)
    picks = [("dim_student", F.col("student_sk").asc()),
             ("dim_location", F.col("location_sk").asc()),
             ("dim_subject", F.col("subject_sk").asc()),
             ("dim_date", F.col("date").desc()),
             ("fact_performance", F.col("fact_id").desc())]
    out = None
    for name, order in picks:
        df = tables[name]
        rows = df.orderBy(order).limit(k).select(
            F.lit(name).alias("table_name"),
            F.row_number().over(Window.orderBy(order)).alias("position"),
            F.to_json(F.struct(*df.columns)).alias("row"))
        out = rows if out is None else out.unionByName(rows)
    return out.withColumn("position", F.col("position").cast("int"))


# Reference SQL of the jobs above (see ``common``).

CURRENT_ENROLLMENTS_SQL = "WITH " + CURRENT_ENROLLMENTS_CTE + """
SELECT student_id, subject_id, enrolled_on, semester_level, completed_on, partial_1, partial_2,
       partial_3, final_grade, updated_at, change_seq FROM current_enrollments"""

ENROLLMENT_EXTRACT_SQL = "WITH " + EXTRACT_CTE + " SELECT * FROM enrollment_extract"

SCHOOL_LOCATIONS_SQL = """
SELECT sc.school_id, sc.school_name, r.region_name
FROM schools sc JOIN regions r ON r.region_id = sc.region_id"""

FULL_REFRESH_FACTS_SQL = "WITH " + FACTS_CTE + " SELECT * FROM facts"

STALE_FINAL_GRADES_SQL = """
WITH v AS (
  SELECT DISTINCT change_seq, student_id, subject_id, enrolled_on, final_grade AS supplied_final,
    CASE WHEN partial_1 IS NULL OR partial_2 IS NULL OR partial_3 IS NULL THEN NULL
         ELSE CAST(CAST(sign(t) * ((2 * abs(t) + 3) // 6) AS DECIMAL(18,0)) * 0.01
                   AS DECIMAL(4,2)) END AS computed_final
  FROM (SELECT *, CAST(partial_1 * 100 AS BIGINT) + CAST(partial_2 * 100 AS BIGINT)
                  + CAST(partial_3 * 100 AS BIGINT) AS t FROM enrollments)
)
SELECT * FROM v WHERE supplied_final IS DISTINCT FROM computed_final"""

CHANGED_ENROLLMENTS_SQL = "WITH " + CURRENT_ENROLLMENTS_CTE + """
SELECT * FROM current_enrollments
WHERE enrolled_on > DATE '2025-01-01'
   OR (completed_on IS NOT NULL AND completed_on > DATE '2025-01-01')"""

CHANGED_MEMBERS_SQL = "WITH " + CURRENT_ENROLLMENTS_CTE + """,
changed AS (
  SELECT * FROM current_enrollments
  WHERE enrolled_on > DATE '2025-01-01'
     OR (completed_on IS NOT NULL AND completed_on > DATE '2025-01-01')
),
stu AS (SELECT DISTINCT c.student_id AS id FROM changed c
        JOIN students s ON s.person_id = c.student_id)
SELECT 'student' AS kind, id, CAST(NULL AS DATE) AS day FROM stu
UNION
SELECT 'school', p.school_id, NULL FROM stu JOIN persons p ON p.person_id = stu.id
  WHERE p.school_id IN (SELECT school_id FROM schools)
UNION
SELECT 'subject', subject_id, NULL FROM changed
  WHERE subject_id IN (SELECT subject_id FROM subjects)
UNION
SELECT 'date', NULL, d FROM (SELECT enrolled_on AS d FROM changed
                             UNION SELECT completed_on FROM changed) WHERE d > DATE '2025-01-01'
"""

LOAD_DIM_STUDENT_SQL = """
SELECT row_number() OVER (ORDER BY person_id) AS student_sk, person_id AS student_id,
       student_no, age, CASE WHEN age IS NULL THEN
       'Desconocido' WHEN age < 16 THEN 'Menor de 16' WHEN age <= 18 THEN '16-18'
       WHEN age <= 21 THEN '19-21' ELSE 'Mayor de 21' END AS age_band
FROM students"""

LOAD_DIM_LOCATION_SQL = """
SELECT row_number() OVER (ORDER BY sc.school_id) AS location_sk, sc.school_id, sc.school_name,
       r.region_name
FROM schools sc JOIN regions r ON r.region_id = sc.region_id"""

LOAD_DIM_SUBJECT_SQL = """
SELECT row_number() OVER (ORDER BY subject_id) AS subject_sk, subject_id, subject_name
FROM subjects"""

LOAD_DIM_DATE_SQL = "WITH " + CURRENT_ENROLLMENTS_CTE + """,
d AS (SELECT enrolled_on AS date FROM current_enrollments
      UNION SELECT completed_on FROM current_enrollments WHERE completed_on IS NOT NULL)
SELECT row_number() OVER (ORDER BY date) AS date_sk, date,
       CAST(day(date) AS INTEGER) AS day, CAST(month(date) AS INTEGER) AS month,
       monthname(date) AS month_name, CAST(quarter(date) AS INTEGER) AS quarter,
       CASE WHEN month(date) <= 6 THEN 1 ELSE 2 END AS semester,
       CAST(year(date) AS INTEGER) AS year
FROM d"""

UNRESOLVED_FACTS_SQL = "WITH " + EXTRACT_CTE + """
SELECT e.student_id, e.subject_id, e.enrolled_on, e.school_id,
       list_filter([
         CASE WHEN e.region_id NOT IN (SELECT region_id FROM regions) THEN 'location' END,
         CASE WHEN e.subject_id NOT IN (SELECT subject_id FROM subjects) THEN 'subject' END
       ], lambda x: x IS NOT NULL) AS missing
FROM enrollment_extract e
WHERE e.region_id NOT IN (SELECT region_id FROM regions)
   OR e.subject_id NOT IN (SELECT subject_id FROM subjects)"""

SLICED_FACTS_SQL = FULL_REFRESH_FACTS_SQL
INITIAL_LOAD_SQL = FULL_REFRESH_FACTS_SQL

TABLE_COUNTS_SQL = "WITH " + FACTS_CTE + """
SELECT 'dim_student' AS table_name, (SELECT count(*) FROM students) AS row_count
UNION ALL SELECT 'dim_location', (SELECT count(*) FROM schools
                                  WHERE region_id IN (SELECT region_id FROM regions))
UNION ALL SELECT 'dim_subject', (SELECT count(*) FROM subjects)
UNION ALL SELECT 'dim_date', (SELECT count(*) FROM (
    SELECT enrolled_on FROM current_enrollments
    UNION SELECT completed_on FROM current_enrollments WHERE completed_on IS NOT NULL))
UNION ALL SELECT 'fact_performance', (SELECT count(*) FROM facts)"""


_W = "TIMESTAMPTZ '2025-01-01 00:00:00+00:00'"
_WD = "DATE '2025-01-01'"

INCREMENTAL_REFRESH_SQL = ("WITH early_rows AS (SELECT * FROM enrollments WHERE updated_at <= "
                           + _W + ")," + current_cte("early_current", "early_rows") + ","
                           + extract_cte("early_extract", "early_current") + ","
                           + facts_cte("start_facts", "early_extract") + ","
                           + current_cte() + f""",
candidates AS (SELECT * FROM current_enrollments
               WHERE enrolled_on > {_WD} OR (completed_on IS NOT NULL AND completed_on > {_WD})),
""" + extract_cte("candidate_extract", "candidates") + ","
                           + facts_cte("candidate_facts", "candidate_extract") + f""",
dates AS (SELECT enrolled_on AS d FROM early_current
          UNION SELECT completed_on FROM early_current WHERE completed_on IS NOT NULL
          UNION SELECT enrolled_on FROM candidates WHERE enrolled_on > {_WD}
          UNION SELECT completed_on FROM candidates WHERE completed_on > {_WD})
SELECT s.student_id, s.subject_id, s.enrolled_on, s.school_id, s.school_name, s.region_name,
       s.subject_name, s.student_no, s.age_band, s.completed_on, s.enrolled_year,
       coalesce(c.partial_1, s.partial_1) AS partial_1,
       coalesce(c.partial_2, s.partial_2) AS partial_2,
       coalesce(c.partial_3, s.partial_3) AS partial_3,
       coalesce(c.final_grade, s.final_grade) AS final_grade,
       coalesce(c.passed, s.passed) AS passed
FROM start_facts s LEFT JOIN candidate_facts c USING (student_id, subject_id, enrolled_on)
UNION ALL
SELECT student_id, subject_id, enrolled_on, school_id, school_name, region_name, subject_name,
       student_no, age_band,
       CASE WHEN completed_on IN (SELECT d FROM dates) THEN completed_on END AS completed_on,
       enrolled_year, partial_1, partial_2, partial_3, final_grade, passed
FROM candidate_facts c
WHERE NOT EXISTS (SELECT 1 FROM start_facts s WHERE s.student_id = c.student_id
                  AND s.subject_id = c.subject_id AND s.enrolled_on = c.enrolled_on)
  AND c.enrolled_on IN (SELECT d FROM dates)""")
