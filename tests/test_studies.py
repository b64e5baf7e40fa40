"""Studies of student careers against reference SQL, hand-made careers and a direct solution."""

import datetime as dt
from decimal import Decimal
from random import Random

import numpy as np
import pytest

from aulametrics.jobs import studies
from aulametrics.operators.cohorts import cohort_retention
from aulametrics.operators.fair_rankings import fair_rankings
from aulametrics.operators.precursors import failure_precursors
from tests.compare import assert_same_rows

D = dt.date
CAREER = ("school_id long, student_id long, subject_id long, enrolled_on date, completed_on date, "
          "partial_1 decimal(4,2), partial_2 decimal(4,2), final_grade decimal(4,2), passed int")


def career(school, student, subject, start, end=None, final="7.00", partials=("7.00", "7.00")):
    return (school, student, subject, start, end, *map(Decimal, partials), Decimal(final), int(Decimal(final) >= 6))


@pytest.mark.parametrize("name", ["cohort_retention", "failure_precursors"])
def test_matches_reference_sql(spark, duck, sf001, name):
    assert_same_rows(getattr(studies, name)(spark, sf001), duck, getattr(studies, f"{name.upper()}_SQL"))


def test_an_intake_shrinks_when_its_students_no_longer_enrol(spark):
    low = ("5.00", "5.99")
    rows = [career(1, 1, 1, D(2024, 6, 30)), career(1, 1, 2, D(2025, 7, 1)),
            career(1, 2, 1, D(2024, 1, 1), partials=low), career(1, 3, 1, D(2024, 7, 1), partials=low), career(1, 3, 2, D(2024, 7, 2))]
    found = cohort_retention(spark.createDataFrame(rows, CAREER)).orderBy("intake_semester", "terms_later").collect()
    assert [tuple(r) for r in found] == [
        (1, 2024, 1, 0, 2, 2, 2, Decimal("100.0"), 1, 1), (1, 2024, 1, 1, 2, 0, 1, Decimal("50.0"), 0, 0),
        (1, 2024, 1, 2, 2, 0, 1, Decimal("50.0"), 0, 0), (1, 2024, 1, 3, 2, 1, 1, Decimal("50.0"), 0, None),
        (1, 2024, 2, 0, 1, 1, 1, Decimal("100.0"), 1, 1), (1, 2024, 2, 1, 1, 0, 0, Decimal("0.0"), 0, 0),
        (1, 2024, 2, 2, 1, 0, 0, Decimal("0.0"), 0, None)]


def test_only_first_attempts_and_finished_subjects_link(spark):
    rows = [career(1, 1, 1, D(2024, 1, 1), D(2024, 6, 1), "5.00"), career(1, 1, 1, D(2024, 7, 1), D(2024, 12, 1)),
            career(1, 1, 2, D(2024, 6, 1), D(2024, 12, 1), "4.00"), career(1, 1, 3, D(2024, 5, 31), D(2024, 12, 1)),
            career(1, 2, 1, D(2024, 1, 1), D(2024, 6, 1)), career(1, 2, 2, D(2024, 8, 1), D(2024, 12, 1), "5.99"),
            career(1, 2, 4, D(2025, 1, 1))]
    found = failure_precursors(spark.createDataFrame(rows, CAREER)).collect()
    assert [tuple(r) for r in found] == [(1, 2, 2, 1, 1, Decimal("100.0"), Decimal("100.0"))]


def test_levels_are_the_least_squares_solution(spark):
    rng, rows = Random(4), []
    for student in range(30):
        for day in range(1 + 40 * (student == 0) + rng.randrange(6)):
            grade = f"{rng.randrange(300, 1000) / 100:.2f}"
            rows.append(career(student % 3, student, rng.randrange(7), D(2024, 1, 1) + dt.timedelta(day), D(2024, 12, 1), grade))
    grades = np.array([float(r[7]) for r in rows])
    design = np.zeros((len(rows) + 30, 37))
    for i, r in enumerate(rows):
        design[i, [r[2], 7 + r[1]]] = 1
    design[len(rows):, 7:] = np.eye(30)
    level = np.linalg.lstsq(design, np.concatenate([grades, np.zeros(30)]))[0][:7]
    unfinished = career(9, 99, 9, D(2024, 1, 1))
    found = {(r.kind, r.id): r for r in fair_rankings(spark.createDataFrame([*rows, unfinished], CAREER)).collect()}
    assert len(found) == 7 + 3
    for subject in range(7):
        assert found["subject", subject].adjusted_mean == pytest.approx(level[subject], abs=1e-9)
    for school in range(3):
        own = [i for i, r in enumerate(rows) if r[0] == school]
        above = np.mean([grades[i] - level[rows[i][2]] for i in own])
        assert found["school", school].facts == len(own)
        assert found["school", school].adjusted_mean == pytest.approx(grades.mean() + above, abs=1e-9)


def test_empty_tables_give_empty_studies(spark):
    empty = spark.createDataFrame([], CAREER)
    assert [f(empty).count() for f in (cohort_retention, failure_precursors, fair_rankings)] == [0, 0, 0]


def test_raw_means_of_all_subjects_and_schools(spark, duck, sf001):
    from aulametrics.jobs.common import FACTS_CTE, mean_sql
    raw = "WITH " + FACTS_CTE + "".join(
        f"{join} SELECT '{kind}' AS kind, {kind}_id AS id, count(*) AS facts, {mean_sql('final_grade')} AS mean_final "
        f"FROM facts WHERE completed_on IS NOT NULL GROUP BY {kind}_id" for kind, join in (("subject", ""), ("school", " UNION ALL")))
    assert_same_rows(studies.fair_rankings(spark, sf001).drop("adjusted_mean"), duck, raw)
