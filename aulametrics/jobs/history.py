"""Jobs that replay the scheduled refreshes over the whole history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aulametrics.jobs.common import half_up_div_sql, mean_sql, ops_of, rate_sql
from aulametrics.operators import history
from aulametrics.plans import replay
from aulametrics.session import new_run_dir
from aulametrics.sources.tables import write_table


def warehouse_history(spark: SparkSession, root: str) -> DataFrame:
    """Write every fact with the scheduled runs between which the star held it, and the load state after each run."""
    folder = new_run_dir(spark, "warehouse-history")
    write_table(replay.fact_history(ops_of(spark, root)), f"{folder}/facts")
    write_table(replay.load_states(spark), f"{folder}/load_state")
    return spark.read.parquet(f"{folder}/facts")


def weekly_replay(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures the dashboard would have shown after each scheduled run, from the stored stars of all runs."""
    return replay.weekly_replay(spark, warehouse_history(spark, root))


def enrollment_history(spark: SparkSession, root: str) -> DataFrame:
    """What each enrolment held at any time and what each change altered."""
    return history.enrollment_history(ops_of(spark, root)["enrollments"])


def date_keys_replay(spark: SparkSession, root: str) -> DataFrame:
    """Date keys as assigned run by run, with the run that added each date."""
    return replay.date_keys_replay(spark, ops_of(spark, root)["enrollments"])


# Brute-force reference SQL: every run date against every version committed before it.
_RUNS = """
runs AS (SELECT CAST(d AS DATE) AS run_date
         FROM range(TIMESTAMP '2018-01-01', TIMESTAMP '2027-01-02', INTERVAL 1 DAY) t(d)
         WHERE day(d) IN (1, 8, 15, 22, 29)),
v AS (SELECT DISTINCT ON (change_seq) * FROM enrollments),
seen AS (
  SELECT r.run_date, v.*,
         row_number() OVER (PARTITION BY r.run_date, v.student_id, v.subject_id, v.enrolled_on
                            ORDER BY v.change_seq DESC) AS rn
  FROM runs r JOIN v ON v.updated_at < (CAST(r.run_date AS TIMESTAMP) AT TIME ZONE 'UTC'))"""

WEEKLY_REPLAY_SQL = "WITH " + _RUNS + """,
ok AS (SELECT s.person_id FROM students s JOIN persons p ON p.person_id = s.person_id
       JOIN schools sc ON sc.school_id = p.school_id JOIN regions rg ON rg.region_id = sc.region_id),
cur AS (
  SELECT run_date, student_id,
         coalesce(CASE WHEN partial_1 IS NULL OR partial_2 IS NULL OR partial_3 IS NULL
                  THEN NULL ELSE CAST(CAST(sign(t) * ((2 * abs(t) + 3) // 6) AS DECIMAL(18,0))
                                      * 0.01 AS DECIMAL(4,2)) END, 0.00) AS final_grade
  FROM (SELECT *, CAST(partial_1 * 100 AS BIGINT) + CAST(partial_2 * 100 AS BIGINT)
                  + CAST(partial_3 * 100 AS BIGINT) AS t FROM seen WHERE rn = 1)
  WHERE student_id IN (SELECT person_id FROM ok)
    AND subject_id IN (SELECT subject_id FROM subjects)),
agg AS (SELECT run_date, count(*) AS facts, count(DISTINCT student_id) AS students,
               """ + mean_sql("final_grade") + """ AS mean_final,
               """ + rate_sql("count(*) FILTER (WHERE final_grade >= 6.00)") + """ AS pass_rate
        FROM cur GROUP BY run_date)
SELECT r.run_date, coalesce(a.facts, 0) AS facts, coalesce(a.students, 0) AS students,
       a.mean_final, a.pass_rate
FROM runs r LEFT JOIN agg a ON a.run_date = r.run_date"""

DATE_KEYS_REPLAY_SQL = "WITH " + _RUNS + """,
obs AS (SELECT run_date, enrolled_on AS date FROM seen WHERE rn = 1
        UNION ALL SELECT run_date, completed_on FROM seen
        WHERE rn = 1 AND completed_on IS NOT NULL),
firsts AS (SELECT date, min(run_date) AS first_run FROM obs GROUP BY date)
SELECT date, row_number() OVER (ORDER BY first_run, date) AS date_sk, first_run FROM firsts"""


_TOTAL = "(CAST(partial_1 * 100 AS BIGINT) + CAST(partial_2 * 100 AS BIGINT) + CAST(partial_3 * 100 AS BIGINT))"

ENROLLMENT_HISTORY_SQL = f"""
WITH v AS (SELECT DISTINCT ON (change_seq) * FROM enrollments),
p AS (
  SELECT *, row_number() OVER w AS version, lead(updated_at) OVER w AS valid_to, lag(semester_level) OVER w AS level_0,
         lag(completed_on) OVER w AS completed_0, lag(partial_1) OVER w AS p1, lag(partial_2) OVER w AS p2, lag(partial_3) OVER w AS p3
  FROM v WINDOW w AS (PARTITION BY student_id, subject_id, enrolled_on ORDER BY change_seq)
)
SELECT change_seq, student_id, subject_id, enrolled_on, version, updated_at AS valid_from, valid_to, semester_level, completed_on,
       partial_1, partial_2, partial_3,
       CASE WHEN {_TOTAL} IS NOT NULL
            THEN CAST(CAST({half_up_div_sql(_TOTAL, "3")} AS DECIMAL(18,0)) * 0.01 AS DECIMAL(4,2)) END AS final_grade,
       CASE WHEN version = 1 THEN [] ELSE list_filter([
         CASE WHEN semester_level IS DISTINCT FROM level_0 THEN 'semester_level' END,
         CASE WHEN completed_on IS DISTINCT FROM completed_0 THEN 'completed_on' END,
         CASE WHEN partial_1 IS DISTINCT FROM p1 THEN 'partial_1' END,
         CASE WHEN partial_2 IS DISTINCT FROM p2 THEN 'partial_2' END,
         CASE WHEN partial_3 IS DISTINCT FROM p3 THEN 'partial_3' END], lambda x: x IS NOT NULL) END AS changed
FROM p"""
