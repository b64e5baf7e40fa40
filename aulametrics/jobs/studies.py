"""Studies of student careers over the whole warehouse: intakes, chains of failures and fair comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aulametrics.jobs.common import FACTS_CTE, RISKY_SQL, rate_sql, warehouse_tables
from aulametrics.operators import cohorts, fair_rankings as rankings, precursors
from aulametrics.plans.warehouse import star_view


def _careers(spark: SparkSession, root: str) -> DataFrame:
    """Facts with dates; the warehouse key stands for the student, which saves a join."""
    return star_view(warehouse_tables(spark, root), with_student=False).withColumnRenamed("student_sk", "student_id")


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Each school's intakes term by term: who still enrols, who left, and whether they had been at risk."""
    return cohorts.cohort_retention(_careers(spark, root))


def failure_precursors(spark: SparkSession, root: str) -> DataFrame:
    """How failing one subject goes with failing each later one."""
    return precursors.failure_precursors(_careers(spark, root))


def fair_rankings(spark: SparkSession, root: str) -> DataFrame:
    """Subjects and schools with raw means, and with means adjusted for who takes what."""
    return rankings.fair_rankings(_careers(spark, root))


COHORT_RETENTION_SQL = "WITH " + FACTS_CTE + f""",
t AS (SELECT school_id, student_id, 2 * year(enrolled_on) + CAST(month(enrolled_on) > 6 AS INT) AS term, {RISKY_SQL} AS risky FROM facts),
s AS (SELECT *, min(term) OVER w AS intake, max(term) OVER w AS last FROM t WINDOW w AS (PARTITION BY school_id, student_id)),
grid AS (SELECT school_id, intake, unnest(range(intake, (SELECT max(term) + 1 FROM t))) AS term FROM (SELECT DISTINCT school_id, intake FROM s)),
counted AS (
  SELECT school_id, intake, g.term, count(DISTINCT student_id) AS intake_size,
         count(DISTINCT student_id) FILTER (WHERE s.term = g.term) AS active,
         count(DISTINCT student_id) FILTER (WHERE s.term >= g.term) AS remaining,
         count(DISTINCT student_id) FILTER (WHERE s.term = g.term AND risky) AS at_risk,
         count(DISTINCT student_id) FILTER (WHERE s.term = g.term AND risky AND last = g.term) AS at_risk_left
  FROM grid g JOIN s USING (school_id, intake) GROUP BY school_id, intake, g.term)
SELECT school_id, intake // 2 AS intake_year, intake % 2 + 1 AS intake_semester, term - intake AS terms_later, intake_size, active,
       remaining, {rate_sql('remaining', 'intake_size')} AS retention, at_risk,
       CASE WHEN term < (SELECT max(term) FROM t) THEN at_risk_left END AS at_risk_left
FROM counted"""

FAILURE_PRECURSORS_SQL = "WITH " + FACTS_CTE + f""",
firsts AS (SELECT * FROM facts WHERE completed_on IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY student_id, subject_id ORDER BY enrolled_on) = 1),
n AS (SELECT a.subject_id, b.subject_id AS later_subject_id, count(*) AS students, count(*) FILTER (WHERE a.passed = 0) AS failed_first,
             count(*) FILTER (WHERE a.passed = 0 AND b.passed = 0) AS failed_both,
             count(*) FILTER (WHERE a.passed = 1 AND b.passed = 0) AS only_later
      FROM firsts a JOIN firsts b ON a.student_id = b.student_id AND a.subject_id <> b.subject_id AND a.completed_on <= b.enrolled_on
      GROUP BY a.subject_id, b.subject_id)
SELECT subject_id, later_subject_id, students, failed_first, failed_both, {rate_sql('failed_both', 'failed_first')} AS fail_after_fail,
       {rate_sql('only_later', '(students - failed_first)')} AS fail_after_pass
FROM n"""
