"""Dimension members and their type-1 refresh with stable surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulametrics.functions.calendar import age_band, with_calendar
from aulametrics.operators.enrollments import observed_dates
from aulametrics.operators.extract import school_locations
from aulametrics.operators.merge import insert_ignore, upsert
from aulametrics.schemas import WAREHOUSE

DIM_COLUMNS = {name: [f.name for f in WAREHOUSE[name].fields]
               for name in ("dim_student", "dim_location", "dim_subject", "dim_date")}

# Schools and subjects are fixed catalogues and dates are bounded by the calendar, so
# their new members are numbered in a single ordered bucket; students grow with the
# data and are numbered in parallel range buckets.
CATALOGUE_BUCKETS = 1


def student_members(students: DataFrame) -> DataFrame:
    """Every student, enrolled or not: number and age as stored, with the age band."""
    return students.select(F.col("person_id").alias("student_id"), "student_no", "age",
                           age_band("age").alias("age_band"))


def location_members(schools: DataFrame, regions: DataFrame) -> DataFrame:
    return school_locations(schools, regions)


def subject_members(subjects: DataFrame) -> DataFrame:
    return subjects.select("subject_id", "subject_name")


def date_members(dates: DataFrame) -> DataFrame:
    """Calendar rows for a one-column DataFrame of dates named ``date``."""
    return with_calendar(dates.select("date"), "date")


def load_dim_student(existing: DataFrame, students: DataFrame) -> DataFrame:
    """Students keep their key and take new values; new ones are numbered in id order."""
    return upsert(existing, student_members(students), ["student_id"],
                  ["student_no", "age", "age_band"], key_col="student_sk")


def load_dim_location(existing: DataFrame, schools: DataFrame, regions: DataFrame) -> DataFrame:
    """Schools keep their key and take the current names; new ones are numbered in id order."""
    return upsert(existing, location_members(schools, regions), ["school_id"],
                  ["school_name", "region_name"], key_col="location_sk",
                  buckets=CATALOGUE_BUCKETS)


def load_dim_subject(existing: DataFrame, subjects: DataFrame) -> DataFrame:
    """Subjects keep their key and take the current name; new ones are numbered in id order."""
    return upsert(existing, subject_members(subjects), ["subject_id"], ["subject_name"],
                  key_col="subject_sk", buckets=CATALOGUE_BUCKETS)


def load_dim_date(existing: DataFrame, current: DataFrame) -> DataFrame:
    """Observed dates not yet present get keys above the current maximum, in date order."""
    return add_dates(existing, observed_dates(current))


def add_dates(existing: DataFrame, dates: DataFrame) -> DataFrame:
    """Insert-only: known dates keep their key, so a late date may get a high key."""
    return insert_ignore(existing, date_members(dates), ["date"], key_col="date_sk",
                         buckets=CATALOGUE_BUCKETS)
