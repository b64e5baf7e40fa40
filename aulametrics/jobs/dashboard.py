"""Dashboard jobs over the warehouse: headline figures, rankings and the full document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulametrics.jobs.common import (CURRENT_ENROLLMENTS_CTE, FACTS_CTE, RISKY_SQL, fold_sql,
                                     mean_sql, ops_of, rate_sql, star, warehouse_tables)
from aulametrics.operators import analytics as A
from aulametrics.operators.cube import performance_cube as build_cube
from aulametrics.operators.keys import spread
from aulametrics.plans import dashboard as doc
from aulametrics.plans.warehouse import star_view
from aulametrics.session import new_run_dir
from aulametrics.sources.tables import write_table


def _sliced(spark, root, year, region, school) -> DataFrame:
    return A.slice_facts(star(spark, root), year, region, school)


def kpis(spark: SparkSession, root: str, year: int | None = None, region: str | None = None,
         school: str | None = None) -> DataFrame:
    return A.kpis(_sliced(spark, root, year, region, school))


def kpis_yoy(spark: SparkSession, root: str, year: int | None = None,
             region: str | None = None, school: str | None = None) -> DataFrame:
    return A.kpis_yoy(star(spark, root), year, region, school)


def at_risk(spark: SparkSession, root: str, year: int | None = None, region: str | None = None,
            school: str | None = None) -> DataFrame:
    return A.at_risk(_sliced(spark, root, year, region, school))


def grade_funnel(spark: SparkSession, root: str, year: int | None = None,
                 region: str | None = None, school: str | None = None) -> DataFrame:
    return A.grade_funnel(_sliced(spark, root, year, region, school))


def pass_rate_by_region(spark: SparkSession, root: str, year: int | None = None,
                        region: str | None = None, school: str | None = None) -> DataFrame:
    return A.pass_rate_by_region(_sliced(spark, root, year, region, school))


def top_schools(spark: SparkSession, root: str, year: int | None = None,
                region: str | None = None, school: str | None = None, k: int = 7) -> DataFrame:
    return A.top_schools(_sliced(spark, root, year, region, school), k)


def geo_drilldown(spark: SparkSession, root: str, year: int | None = None,
                  region: str | None = None, school: str | None = None) -> DataFrame:
    return A.geo_drilldown(star(spark, root), year, region, school)


def pass_rate_by_age(spark: SparkSession, root: str, year: int | None = None,
                     region: str | None = None, school: str | None = None) -> DataFrame:
    return A.pass_rate_by_age(_sliced(spark, root, year, region, school),
                              warehouse_tables(spark, root)["dim_student"])


def filter_options(spark: SparkSession, root: str) -> DataFrame:
    t = warehouse_tables(spark, root)
    return A.filter_options(t["dim_date"], t["dim_location"])


def critical_subjects(spark: SparkSession, root: str, year: int | None = None,
                      region: str | None = None, school: str | None = None,
                      k: int = 5) -> DataFrame:
    return A.critical_subjects(_sliced(spark, root, year, region, school), k)


def kpi_cards(spark: SparkSession, root: str, year: int | None = None,
              region: str | None = None, school: str | None = None) -> DataFrame:
    return A.kpi_cards(A.kpis_yoy(star(spark, root), year, region, school), year)


def dashboard(spark: SparkSession, root: str, year: int | None = None,
              region: str | None = None, school: str | None = None) -> DataFrame:
    return doc.dashboard(warehouse_tables(spark, root), year, region, school)


def kpis_all_slices(spark: SparkSession, root: str) -> DataFrame:
    return A.kpis_all_slices(star(spark, root), warehouse_tables(spark, root)["dim_location"])


def kpis_approx(spark: SparkSession, root: str) -> DataFrame:
    return A.kpis_approx(star(spark, root))


def subject_grade_trend(spark: SparkSession, root: str) -> DataFrame:
    return A.subject_grade_trend(star(spark, root))


def kpis_by_year_region(spark: SparkSession, root: str) -> DataFrame:
    return A.kpis_by_year_region(star(spark, root),
                                 warehouse_tables(spark, root)["dim_location"])


def critical_subjects_per_school(spark: SparkSession, root: str) -> DataFrame:
    return A.critical_subjects_per_school(star(spark, root))


def top_schools_per_region(spark: SparkSession, root: str) -> DataFrame:
    return A.top_schools_per_region(star(spark, root))


def at_risk_roster(spark: SparkSession, root: str) -> DataFrame:
    return A.at_risk_roster(star(spark, root), warehouse_tables(spark, root)["dim_student"])


def performance_cube(spark: SparkSession, root: str) -> DataFrame:
    """Write the cube of headline figures for all combinations of levels, and read it back."""
    tables = warehouse_tables(spark, root)
    size = tables["fact_performance"].count()
    facts = star_view(tables | {"fact_performance": spread(tables["fact_performance"], "student_sk", size)})
    regions = ops_of(spark, root)["schools"].select("school_id", "region_id")
    semester = F.when(F.month("enrolled_on") <= 6, 1).otherwise(2)
    path = write_table(build_cube(facts.join(regions, "school_id").withColumn("semester", semester),
                                  size),
                       new_run_dir(spark, "performance-cube"))
    return spark.read.parquet(path)


# Reference SQL of the jobs above, with no filters and default k (see ``common``).
_F = "WITH " + FACTS_CTE

KPIS_SQL = _F + f"""
SELECT count(DISTINCT student_id) AS students, {mean_sql('final_grade')} AS mean_final,
       {rate_sql('sum(passed)')} AS pass_rate
FROM facts"""

KPIS_YOY_SQL = _F + f"""
SELECT count(DISTINCT student_id) AS students, {mean_sql('final_grade')} AS mean_final,
       {rate_sql('sum(passed)')} AS pass_rate, 0 AS students_diff, 0.00 AS mean_diff,
       0.0 AS rate_diff
FROM facts"""

AT_RISK_SQL = _F + f"""
SELECT count(DISTINCT CASE WHEN {RISKY_SQL} THEN student_id END) AS at_risk,
       CASE WHEN count(DISTINCT CASE WHEN {RISKY_SQL} THEN student_id END) > 0
            THEN 'alert' ELSE 'stable' END AS status
FROM facts"""

GRADE_FUNNEL_SQL = _F + f"""
SELECT {mean_sql('partial_1')} AS mean_p1, {mean_sql('partial_2')} AS mean_p2,
       {mean_sql('partial_3')} AS mean_p3, {mean_sql('final_grade')} AS mean_final
FROM facts"""


def _ranked_names_sql(name: str, rate_expr: str, rate_name: str, k: int | None = None) -> str:
    limit = f"WHERE position <= {k}" if k else ""
    return _F + f""",
g AS (SELECT min({name}) AS {name}, count(*) AS n, sum(passed) AS p
      FROM facts GROUP BY {fold_sql(name)}),
r AS (SELECT {name}, {rate_expr} AS {rate_name} FROM g)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY {rate_name} DESC, {name}) AS INTEGER) AS position,
         {name}, {rate_name} FROM r) {limit}"""


PASS_RATE_BY_REGION_SQL = _ranked_names_sql("region_name", rate_sql("p", "n"), "pass_rate")
TOP_SCHOOLS_SQL = _ranked_names_sql("school_name", rate_sql("p", "n"), "pass_rate", 7)
CRITICAL_SUBJECTS_SQL = _ranked_names_sql("subject_name", rate_sql("n - p", "n"), "fail_rate", 5)
SUBJECT_GRADE_TREND_SQL = _F + f""",
named AS (SELECT *, min(subject_name) OVER (PARTITION BY {fold_sql('subject_name')}) AS name FROM facts)
SELECT name AS subject_name, enrolled_year, {mean_sql('partial_1')} AS mean_p1, {mean_sql('partial_2')} AS mean_p2,
       {mean_sql('partial_3')} AS mean_p3, {mean_sql('final_grade')} AS mean_final
FROM named GROUP BY name, enrolled_year"""
GEO_DRILLDOWN_SQL = ("SELECT 'region' AS level, position, region_name AS name, pass_rate FROM ("
                     + PASS_RATE_BY_REGION_SQL + ")")

PASS_RATE_BY_AGE_SQL = _F + f""",
g AS (SELECT age_band, {rate_sql('sum(passed)')} AS pass_rate FROM facts GROUP BY age_band)
SELECT CAST(row_number() OVER (ORDER BY pass_rate DESC, age_band) AS INTEGER) AS position,
       age_band, pass_rate FROM g"""

FILTER_OPTIONS_SQL = "WITH " + CURRENT_ENROLLMENTS_CTE + f""",
d AS (SELECT enrolled_on AS date FROM current_enrollments
      UNION SELECT completed_on FROM current_enrollments WHERE completed_on IS NOT NULL),
y AS (SELECT DISTINCT year(date) AS year FROM d),
loc AS (SELECT sc.school_name, r.region_name FROM schools sc
        JOIN regions r ON r.region_id = sc.region_id),
rn AS (SELECT min(region_name) AS value FROM loc GROUP BY {fold_sql('region_name')}),
sn AS (SELECT min(school_name) AS value FROM loc GROUP BY {fold_sql('school_name')})
SELECT 'year' AS kind, CAST(row_number() OVER (ORDER BY year DESC) AS INTEGER) AS position,
       CAST(year AS VARCHAR) AS value FROM y
UNION ALL SELECT 'region', CAST(row_number() OVER (ORDER BY value) AS INTEGER), value FROM rn
UNION ALL SELECT 'school', CAST(row_number() OVER (ORDER BY value) AS INTEGER), value FROM sn"""

KPI_CARDS_SQL = _F + f""",
k AS (SELECT count(DISTINCT student_id) AS students, {mean_sql('final_grade')} AS mean_final,
             {rate_sql('sum(passed)')} AS pass_rate FROM facts)
SELECT format('{{:,}}', students) AS students_text,
       coalesce(printf('%.2f', mean_final), '0.00') AS mean_text,
       coalesce(printf('%.1f', pass_rate), '0.0') || '%' AS rate_text,
       'cumulative' AS students_trend, 'cumulative' AS mean_trend, 'cumulative' AS rate_trend
FROM k"""

KPIS_ALL_SLICES_SQL = _F + f"""
SELECT enrolled_year, school_id, min(school_name) AS school_name, min(region_name) AS region_name,
       count(*) AS facts, count(DISTINCT student_id) AS students,
       {mean_sql('final_grade')} AS mean_final, {rate_sql('sum(passed)')} AS pass_rate,
       count(DISTINCT CASE WHEN {RISKY_SQL} THEN student_id END) AS at_risk
FROM facts GROUP BY enrolled_year, school_id"""

KPIS_BY_YEAR_REGION_SQL = _F + f""",
rg AS (SELECT {fold_sql('region_name')} AS f, min(region_name) AS region_name FROM facts
       GROUP BY 1),
yrs AS (SELECT unnest(range(min(enrolled_year), max(enrolled_year) + 1)) AS year FROM facts),
agg AS (SELECT {fold_sql('region_name')} AS f, enrolled_year AS year,
               count(DISTINCT student_id) AS students, {mean_sql('final_grade')} AS mean_final,
               {rate_sql('sum(passed)')} AS pass_rate
        FROM facts GROUP BY 1, 2),
full_ AS (SELECT rg.f, rg.region_name, CAST(yrs.year AS INTEGER) AS year,
                 coalesce(a.students, 0) AS students, a.mean_final, a.pass_rate
          FROM rg, yrs LEFT JOIN agg a ON a.f = rg.f AND a.year = yrs.year)
SELECT region_name, year, students, mean_final, pass_rate,
       students - coalesce(lag(students) OVER w, 0) AS students_diff,
       coalesce(mean_final, 0) - coalesce(lag(mean_final) OVER w, 0) AS mean_diff,
       coalesce(pass_rate, 0) - coalesce(lag(pass_rate) OVER w, 0) AS rate_diff
FROM full_ WINDOW w AS (PARTITION BY f ORDER BY year)"""

CRITICAL_SUBJECTS_PER_SCHOOL_SQL = _F + f""",
g AS (SELECT school_id, min(subject_name) AS subject_name, count(*) AS n, sum(passed) AS p
      FROM facts GROUP BY school_id, {fold_sql('subject_name')}),
r AS (SELECT school_id, subject_name, {rate_sql('n - p', 'n')} AS fail_rate, n AS facts FROM g)
SELECT * FROM (
  SELECT school_id, CAST(row_number() OVER (PARTITION BY school_id
                         ORDER BY fail_rate DESC, subject_name) AS INTEGER) AS position,
         subject_name, fail_rate, facts FROM r) WHERE position <= 5"""

TOP_SCHOOLS_PER_REGION_SQL = _F + f""",
g AS (SELECT {fold_sql('region_name')} AS rf, min(school_name) AS school_name, count(*) AS n,
             sum(passed) AS p
      FROM facts GROUP BY rf, {fold_sql('school_name')}),
rn AS (SELECT {fold_sql('region_name')} AS rf, min(region_name) AS region_name FROM facts
       GROUP BY 1),
r AS (SELECT rn.region_name, g.rf, g.school_name, {rate_sql('p', 'n')} AS pass_rate
      FROM g JOIN rn ON rn.rf = g.rf)
SELECT region_name, position, school_name, pass_rate FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY rf ORDER BY pass_rate DESC, school_name)
                 AS INTEGER) AS position FROM r) WHERE position <= 7"""

AT_RISK_ROSTER_SQL = _F + f"""
SELECT enrolled_year, student_id, min(school_id) AS school_id, min(student_no) AS student_no,
       count(*) AS risky, count(*) FILTER (WHERE completed_on IS NULL) AS open_risky
FROM facts WHERE {RISKY_SQL} GROUP BY enrolled_year, student_id"""


def teacher_pass_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per teacher: subjects, enrolments, mean final, pass rate and at-risk students."""
    from aulametrics.jobs.common import ops_of
    return A.teacher_pass_rates(star(spark, root), ops_of(spark, root)["teaching"])


TEACHER_PASS_RATES_SQL = _F + f""",
pairs AS (SELECT DISTINCT teacher_id, subject_id FROM teaching),
j AS (SELECT p.teacher_id, f.* FROM pairs p JOIN facts f ON f.subject_id = p.subject_id)
SELECT teacher_id, count(DISTINCT subject_id) AS subjects, count(*) AS facts,
       {mean_sql('final_grade')} AS mean_final, {rate_sql('sum(passed)')} AS pass_rate,
       count(DISTINCT CASE WHEN {RISKY_SQL} THEN student_id END) AS at_risk
FROM j GROUP BY teacher_id"""


PERFORMANCE_CUBE_SQL = _F + f""",
leveled AS (SELECT f.*, CASE WHEN month(enrolled_on) <= 6 THEN 1 ELSE 2 END AS semester, s.region_id
            FROM facts f JOIN schools s USING (school_id))
SELECT enrolled_year, semester, region_id, school_id, subject_id, age_band, count(*) AS facts,
       count(DISTINCT student_id) AS students, {mean_sql('final_grade')} AS mean_final, {rate_sql('sum(passed)')} AS pass_rate,
       count(DISTINCT student_id) FILTER (WHERE {RISKY_SQL}) AS at_risk
FROM leveled
GROUP BY ROLLUP (enrolled_year, semester), ROLLUP (region_id, school_id), CUBE (subject_id), CUBE (age_band)
HAVING count(*) > 0"""
