"""The enrolment extract the fact load receives, and its key resolution."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulametrics.functions.grades import fill_grades, passed
from aulametrics.schemas import ENROLLMENT_KEY, PARTIALS

EXTRACT_COLUMNS = ENROLLMENT_KEY + ["semester_level", "completed_on", *PARTIALS, "final_grade",
                                    "school_id", "region_id"]
# Required dimensions, in the order unresolved rows name them.
REQUIRED_DIMENSIONS = ["student", "location", "subject", "enrolled_date"]


def school_locations(schools: DataFrame, regions: DataFrame) -> DataFrame:
    """Every school with its region's name; a school whose region is missing is left out.

    Names are kept as stored and never merged.  ``regions`` is a fixed
    catalogue, so the planner's size check turns this into a broadcast join.
    """
    return (schools.join(regions.select("region_id", "region_name"), "region_id")
            .select("school_id", "school_name", "region_name"))


def student_schools(students: DataFrame, persons: DataFrame, schools: DataFrame) -> DataFrame:
    """Every student's current school and its region; without a person or school, a student is left out."""
    s = students.select(F.col("person_id").alias("student_id"))
    p = persons.select(F.col("person_id").alias("student_id"), "school_id")
    return (s.join(p, "student_id").join(schools.select("school_id", "region_id"), "school_id")
            .select("student_id", "school_id", "region_id"))


def enrollment_extract(current: DataFrame, students: DataFrame, persons: DataFrame,
                       schools: DataFrame) -> DataFrame:
    """Each current enrolment with the student's current school and that school's region.

    Rows whose student, person or school is missing are dropped.  Schools are
    looked up for students first, so the enrolments are joined and shuffled once.
    """
    return current.join(student_schools(students, persons, schools), "student_id").select(*EXTRACT_COLUMNS)


def resolve_keys(extract: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Look up the surrogate keys of an extract and list the required ones that are missing.

    Adds ``student_sk``, ``location_sk``, ``subject_sk``, ``enrolled_sk``,
    ``completed_sk`` (optional: NULL when there is no completion date) and
    ``missing``, the names of required dimensions without a member.  An extract that
    has ``student_sk`` already keeps it.
    """
    d = dims["dim_date"]
    if "student_sk" not in extract.columns:
        extract = extract.join(dims["dim_student"].select("student_id", "student_sk"), "student_id", "left")
    x = (extract
         .join(dims["dim_location"].select("school_id", "location_sk"), "school_id", "left")
         .join(dims["dim_subject"].select("subject_id", "subject_sk"), "subject_id", "left")
         .join(d.select(F.col("date").alias("enrolled_on"), F.col("date_sk").alias("enrolled_sk")),
               "enrolled_on", "left")
         .join(d.select(F.col("date").alias("completed_on"),
                        F.col("date_sk").alias("completed_sk")), "completed_on", "left"))
    missing = F.array_compact(F.array(*[
        F.when(F.col(c).isNull(), F.lit(name))
        for c, name in zip(["student_sk", "location_sk", "subject_sk", "enrolled_sk"],
                           REQUIRED_DIMENSIONS)]))
    return x.withColumn("missing", missing)


def fact_rows(resolved: DataFrame) -> DataFrame:
    """Facts in surrogate-key form from resolved extract rows (``missing`` empty).

    NULL grades become 0.00, ``passed`` is 1 when the final reaches 6.00, and
    ``enrolled_year`` is the partition column.
    """
    f = fill_grades(resolved.filter(F.size("missing") == 0))
    return f.select("student_sk", "location_sk", "subject_sk", "enrolled_sk", "completed_sk",
                    *PARTIALS, "final_grade", passed("final_grade").alias("passed"),
                    F.year("enrolled_on").alias("enrolled_year"))


def unresolved_rows(resolved: DataFrame) -> DataFrame:
    """Extract rows that get no fact, with the names of the missing dimensions."""
    return (resolved.filter(F.size("missing") > 0)
            .select(*ENROLLMENT_KEY, "school_id", "missing"))
