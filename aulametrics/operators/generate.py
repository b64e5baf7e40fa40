"""Benchmark tables generated from existing ones with the seed script's formulas.

Teaching assignments follow the number of teachers and draw from all subjects.
Enrolments are defined for the first 5,000 student ids only, whatever the size of
the student table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aulametrics.functions.grades import final_grade

# Seed-script constants: students per cohort, subjects cycled through, first cohort date,
# months until completion, last level that completes, grade base and spread.
COHORT_SIZE = 500
SUBJECT_CYCLE = 50
FIRST_COHORT = "2024-08-01"
MONTHS_TO_COMPLETE = 5
COMPLETING_LEVELS = 9
MAX_STUDENT = 5000


def generate_enrollments(students: DataFrame) -> DataFrame:
    """Enrolments for students 1..5000: 4 each, 5 above id 2000, 6 above id 4000.

    For attempt m and cohort k = (id - 1) div 500: subject (id + m) mod 50 + 1,
    level k + 1, enrolled 2024-08-01 plus k months, completed five months later
    for levels below 10, partials 6 + ((id + m + d) mod 40) / 10 for d = 0, 7, 14.
    """
    i = F.col("person_id")
    n = F.lit(4) + F.when(i > 2000, 1).otherwise(0) + F.when(i > 4000, 1).otherwise(0)
    s = (students.filter((i >= 1) & (i <= MAX_STUDENT)).select("person_id").distinct()
         .select(F.col("person_id").alias("i"), F.explode(F.sequence(F.lit(0), n - 1)).alias("m")))
    k = F.call_function("div", F.col("i") - 1, F.lit(COHORT_SIZE))
    enrolled = F.add_months(F.lit(FIRST_COHORT).cast("date"), k.cast("int"))

    def partial(d: int) -> Column:
        return (F.lit(6) + F.pmod(F.col("i") + F.col("m") + d, F.lit(40)).cast("decimal(4,0)")
                / F.lit(10)).cast("decimal(4,2)")

    out = s.select(
        F.col("i").alias("student_id"),
        (F.pmod(F.col("i") + F.col("m"), F.lit(SUBJECT_CYCLE)) + 1).cast("long").alias("subject_id"),
        (k + 1).cast("int").alias("semester_level"),
        enrolled.alias("enrolled_on"),
        F.when(k + 1 < 10, F.add_months(enrolled, MONTHS_TO_COMPLETE)).alias("completed_on"),
        partial(0).alias("partial_1"), partial(7).alias("partial_2"),
        partial(14).alias("partial_3"))
    return out.withColumn("final_grade", final_grade())


def generate_teaching(teachers: DataFrame, subjects: DataFrame) -> DataFrame:
    """Each teacher gets 2 to 6 hashed draws from all of ``subjects``; repeated draws collapse."""
    catalogue = subjects.select("subject_id").distinct()
    numbered = catalogue.withColumn("_nth", F.row_number().over(Window.orderBy("subject_id")) - 1)
    teacher = teachers.select(F.col("person_id").alias("teacher_id")).distinct()
    draws = teacher.select("teacher_id", F.explode(F.sequence(
        F.lit(1), F.lit(2) + F.pmod(F.xxhash64("teacher_id"), F.lit(5)).cast("int"))).alias("j"))
    picked = draws.select("teacher_id", F.pmod(F.xxhash64("teacher_id", "j"), F.lit(max(1, catalogue.count())))
                          .alias("_nth"))
    return picked.join(numbered, "_nth").select("teacher_id", "subject_id").distinct()
