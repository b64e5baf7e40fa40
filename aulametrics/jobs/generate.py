"""Benchmark-data jobs derived from the given students and teachers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aulametrics.jobs.common import ops_of
from aulametrics.operators import generate as G


def generate_enrollments(spark: SparkSession, root: str) -> DataFrame:
    return G.generate_enrollments(ops_of(spark, root)["students"])


def generate_teaching(spark: SparkSession, root: str) -> DataFrame:
    o = ops_of(spark, root)
    return G.generate_teaching(o["teachers"], o["subjects"])


GENERATE_ENROLLMENTS_SQL = """
WITH s AS (SELECT DISTINCT person_id AS i FROM students WHERE person_id BETWEEN 1 AND 5000),
r AS (SELECT i, m, (i - 1) // 500 AS k FROM s,
      LATERAL (SELECT unnest(range(0, 4 + CASE WHEN i > 2000 THEN 1 ELSE 0 END
                                        + CASE WHEN i > 4000 THEN 1 ELSE 0 END)) AS m)),
g AS (SELECT i AS student_id, (i + m) % 50 + 1 AS subject_id, CAST(k + 1 AS INTEGER)
             AS semester_level,
             CAST(DATE '2024-08-01' + to_months(CAST(k AS INTEGER)) AS DATE) AS enrolled_on,
             CASE WHEN k + 1 < 10 THEN CAST(DATE '2024-08-01' + to_months(CAST(k + 5 AS INTEGER))
                  AS DATE) END AS completed_on,
             600 + ((i + m) % 40) * 10 AS c1, 600 + ((i + m + 7) % 40) * 10 AS c2,
             600 + ((i + m + 14) % 40) * 10 AS c3
      FROM r)
SELECT student_id, subject_id, semester_level, enrolled_on, completed_on,
       CAST(CAST(c1 AS DECIMAL(18,0)) * 0.01 AS DECIMAL(4,2)) AS partial_1,
       CAST(CAST(c2 AS DECIMAL(18,0)) * 0.01 AS DECIMAL(4,2)) AS partial_2,
       CAST(CAST(c3 AS DECIMAL(18,0)) * 0.01 AS DECIMAL(4,2)) AS partial_3,
       CAST(CAST((c1 + c2 + c3 + 1) // 3 AS DECIMAL(18,0)) * 0.01 AS DECIMAL(4,2)) AS final_grade
FROM g"""
