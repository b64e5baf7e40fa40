"""Loads move the enrolments, their largest table, through as few shuffles as they can."""

import contextlib
import io
import re

import pytest

from aulametrics.operators import dimensions
from aulametrics.operators.enrollments import current_enrollments
from aulametrics.operators.extract import enrollment_extract
from aulametrics.plans.store import read_star
from aulametrics.plans.warehouse import place_enrollments
from tests.fixtures import make_ops


@pytest.fixture
def no_broadcasts(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def shuffles_of_grades(df) -> int:
    """Shuffles in the plan of ``df`` whose rows hold grades."""
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("formatted")
    return len(re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: [^\n]*partial_1", text.getvalue()))


def test_schools_are_looked_up_without_moving_enrolments_again(spark, no_broadcasts):
    ops = make_ops(spark)
    current = current_enrollments(ops["enrollments"]).checkpoint()
    extract = enrollment_extract(current, ops["students"], ops["persons"], ops["schools"])
    assert shuffles_of_grades(extract) == 1


def test_a_load_deals_enrolments_out_once(spark, no_broadcasts):
    ops = make_ops(spark)
    students = dimensions.load_dim_student(read_star(spark, None)["dim_student"], ops["students"])
    assert shuffles_of_grades(place_enrollments(ops, students)) == 1
