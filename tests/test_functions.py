"""Exact rounding of rates, means and finals, and text folding."""

import decimal

from pyspark.sql import functions as F

from aulametrics.operators.generate import generate_teaching
from aulametrics.functions.grades import exact_mean, exact_rate, final_grade
from aulametrics.functions.text import fold, fold_like

Dec = decimal.Decimal


def test_rate_rounds_half_up_exactly(spark):
    df = spark.range(1).select(exact_rate(F.lit(23), F.lit(80)).alias("r"),
                               exact_rate(F.lit(0), F.lit(0)).alias("empty"))
    row = df.first()
    assert row.r == Dec("28.8") and row.empty is None


def test_mean_is_not_rounded_twice(spark):
    # 10,000 finals of 6.01 and 10,001 of 6.00: 120101.00 / 20001 = 6.004999...
    s = 10_000 * 601 + 10_001 * 600
    row = spark.range(1).select(exact_mean(F.lit(s), F.lit(20_001)).alias("m")).first()
    assert row.m == Dec("6.00")


def test_final_grade_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(Dec("6.00"), Dec("6.00"), Dec("5.99")),
                                (Dec("9.00"), None, Dec("9.00")),
                                (Dec("0.01"), Dec("0.01"), Dec("0.00"))],
                               "a decimal(4,2), b decimal(4,2), c decimal(4,2)")
    got = [r.f for r in df.select(final_grade("a", "b", "c").alias("f")).collect()]
    assert got == [Dec("6.00"), None, Dec("0.01")]


def test_fold_and_like_ignore_case_and_accents(spark):
    df = spark.createDataFrame([("José Muñoz",), ("ANA PÉREZ ",)], "n string")
    rows = df.select(fold("n").alias("f"),
                     fold_like(F.col("n"), F.lit("%munoz%")).alias("a"),
                     fold_like(F.col("n"), F.lit("%jo_e%")).alias("b"),
                     fold_like(F.col("n"), F.lit("%%")).alias("c")).collect()
    assert rows[0].f == "jose munoz" and rows[1].f == "ana perez "
    assert [r.a for r in rows] == [True, False]
    assert [r.b for r in rows] == [True, False]
    assert [r.c for r in rows] == [True, True]


def test_fold_ignores_combining_marks_and_rare_accents(spark):
    rows = spark.createDataFrame([("José Ñúñez",), ("JOSÉ ÑÚÑEZ",), ("jose nunez",), ("jose nụnez",)], "name string")
    assert {r[0] for r in rows.select(fold("name")).collect()} == {"jose nunez"}


def test_teaching_draws_reach_all_subjects_for_large_ids(spark):
    teachers = spark.range(10 ** 12, 10 ** 12 + 400).withColumnRenamed("id", "person_id")
    subjects = spark.range(1, 301).withColumnRenamed("id", "subject_id")
    drawn = generate_teaching(teachers, subjects)
    assert drawn.select("subject_id").distinct().count() > 250
    assert 2 * 400 * 0.9 < drawn.count() <= 6 * 400
