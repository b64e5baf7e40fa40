"""Shared plumbing of the jobs: reading the tables and the once-built warehouse."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulametrics.plans import warehouse as wh_plans
from aulametrics.plans.store import Warehouse, read_star
from aulametrics.schemas import OPERATIONAL_TABLES
from aulametrics.session import new_run_dir
from aulametrics.sources.tables import Ops, read_ops

_LOCK = threading.Lock()
_BUILT: dict[tuple[str, str], tuple[tuple, str]] = {}


def ops_of(spark: SparkSession, root: str) -> Ops:
    """The operational tables under ``root``.

    Timestamps in the records are UTC and run dates are midnights UTC, so the
    session's time zone is pinned to UTC before any date is derived.
    """
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return read_ops(spark, root)


def source_state(spark: SparkSession, root: str) -> tuple:
    """Number and fingerprint of the table files under ``root``: names, sizes and times, not contents."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .load([f"{root}/{t}.parquet" for t in OPERATIONAL_TABLES]))
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return tuple(files.agg(F.count(F.lit(1)), F.sum(mark)).first())


def warehouse_path(spark: SparkSession, root: str) -> str:
    """Snapshot folder of a full refresh of ``root`` on an empty warehouse.

    Built once per session, and again when the files of the tables have changed.
    """
    key = (spark.sparkContext.applicationId, root.rstrip("/"))
    with _LOCK:
        state = source_state(spark, root)
        built, path = _BUILT.get(key, (None, None))
        if built != state:
            wh = Warehouse(spark, new_run_dir(spark, "warehouse"))
            path = wh_plans.full_refresh(spark, ops_of(spark, root), wh)
            _BUILT[key] = state, path
    return path


def warehouse_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The star tables of ``warehouse_path``."""
    return read_star(spark, warehouse_path(spark, root))


def star(spark: SparkSession, root: str, with_student: bool = False) -> DataFrame:
    """Facts of the once-built warehouse joined to location and subject (and students)."""
    return wh_plans.star_view(warehouse_tables(spark, root), with_student=with_student,
                              with_dates=False)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the operational tables registered as
# views under their own names.  It restates the rules with integer arithmetic
# so that tests can compare the Spark jobs with an independent computation.
# ---------------------------------------------------------------------------

def half_up_div_sql(num: str, den: str) -> str:
    """Integer quotient of num/den rounded half away from zero (den > 0)."""
    return f"(sign({num}) * ((2 * abs({num}) + ({den})) // (2 * ({den}))))"


def mean_sql(grade: str, n: str = "count(*)") -> str:
    """Exact mean of a decimal(4,2) column rounded half up to 2 decimals."""
    s = f"sum(CAST({grade} * 100 AS BIGINT))"
    return (f"CASE WHEN {n} > 0 THEN CAST(CAST({half_up_div_sql(s, n)} AS DECIMAL(18,0)) "
            f"* 0.01 AS DECIMAL(4,2)) END")


def rate_sql(hits: str, n: str = "count(*)") -> str:
    """100 * hits / n rounded half up to one decimal."""
    return (f"CASE WHEN {n} > 0 THEN CAST(CAST((2000 * ({hits}) + {n}) // (2 * {n}) "
            f"AS DECIMAL(18,0)) * 0.1 AS DECIMAL(4,1)) END")


def fold_sql(col: str) -> str:
    return f"lower(strip_accents({col}))"


def current_cte(name: str = "current_enrollments", source: str = "enrollments") -> str:
    """CTE ``name``: the current version of each enrolment key of ``source``."""
    total = ("(CAST(partial_1 * 100 AS BIGINT) + CAST(partial_2 * 100 AS BIGINT)"
             " + CAST(partial_3 * 100 AS BIGINT))")
    return f"""
{name}_raw AS (
  SELECT student_id, subject_id, enrolled_on, semester_level, completed_on,
         partial_1, partial_2, partial_3, updated_at, change_seq
  FROM {source}
  QUALIFY row_number() OVER (PARTITION BY student_id, subject_id, enrolled_on
                             ORDER BY change_seq DESC) = 1
),
{name} AS (
  SELECT student_id, subject_id, enrolled_on, semester_level, completed_on,
         partial_1, partial_2, partial_3,
         CASE WHEN partial_1 IS NULL OR partial_2 IS NULL OR partial_3 IS NULL THEN NULL
              ELSE CAST(CAST({half_up_div_sql(total, "3")} AS DECIMAL(18,0)) * 0.01
                        AS DECIMAL(4,2)) END AS final_grade,
         updated_at, change_seq
  FROM {name}_raw
)"""


def extract_cte(name: str = "enrollment_extract", current: str = "current_enrollments") -> str:
    """CTE ``name``: current rows with the student's current school and region."""
    return f"""
{name} AS (
  SELECT c.student_id, c.subject_id, c.enrolled_on, c.semester_level, c.completed_on,
         c.partial_1, c.partial_2, c.partial_3, c.final_grade, p.school_id, sc.region_id
  FROM {current} c
  JOIN students s ON s.person_id = c.student_id
  JOIN persons p ON p.person_id = c.student_id
  JOIN schools sc ON sc.school_id = p.school_id
)"""


AGE_BAND_SQL = """CASE WHEN s.age IS NULL THEN 'Desconocido' WHEN s.age < 16 THEN 'Menor de 16'
       WHEN s.age <= 18 THEN '16-18' WHEN s.age <= 21 THEN '19-21' ELSE 'Mayor de 21' END"""


def facts_cte(name: str = "facts", extract: str = "enrollment_extract") -> str:
    """CTE ``name``: the facts a full refresh on an empty warehouse builds from ``extract``."""
    return f"""
{name} AS (
  SELECT e.student_id, e.subject_id, e.enrolled_on, e.school_id, sc.school_name,
         r.region_name, sub.subject_name, s.student_no, {AGE_BAND_SQL} AS age_band,
         e.completed_on, CAST(year(e.enrolled_on) AS INTEGER) AS enrolled_year,
         coalesce(e.partial_1, 0.00) AS partial_1, coalesce(e.partial_2, 0.00) AS partial_2,
         coalesce(e.partial_3, 0.00) AS partial_3, coalesce(e.final_grade, 0.00) AS final_grade,
         CASE WHEN coalesce(e.final_grade, 0) >= 6.00 THEN 1 ELSE 0 END AS passed
  FROM {extract} e
  JOIN schools sc ON sc.school_id = e.school_id
  JOIN regions r ON r.region_id = sc.region_id
  JOIN subjects sub ON sub.subject_id = e.subject_id
  JOIN students s ON s.person_id = e.student_id
)"""


CURRENT_ENROLLMENTS_CTE = current_cte()
EXTRACT_CTE = CURRENT_ENROLLMENTS_CTE + "," + extract_cte()
FACTS_CTE = EXTRACT_CTE + "," + facts_cte()

RISKY_SQL = "(partial_1 < 6.00 AND partial_2 < 6.00)"
