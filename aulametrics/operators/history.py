"""What each enrolment held at any time, and what each change to it altered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aulametrics.functions.grades import final_grade
from aulametrics.schemas import ENROLLMENT_KEY, PARTIALS

TRACKED = ["semester_level", "completed_on", *PARTIALS]


def enrollment_history(enrollments: DataFrame) -> DataFrame:
    """One row per version of each enrolment, numbered by ``change_seq``, with the time it held.

    ``valid_to`` is the next version's ``updated_at``, NULL for the last; times stay as
    given even where they run backwards.  ``changed`` lists the tracked columns that
    differ from the previous version.  Copies of a version count once, and arrival
    order never matters.  Versions meet by enrolment, in one shuffle.
    """
    versions = (enrollments.select(*ENROLLMENT_KEY, "change_seq", "updated_at", *TRACKED)
                .repartition(*ENROLLMENT_KEY).dropDuplicates([*ENROLLMENT_KEY, "change_seq"]))
    by_seq = Window.partitionBy(*ENROLLMENT_KEY).orderBy("change_seq")
    number = F.row_number().over(by_seq)
    changed = F.array_compact(F.array(*(F.when((number > 1) & ~F.col(c).eqNullSafe(F.lag(c).over(by_seq)), F.lit(c)) for c in TRACKED)))
    return versions.select("change_seq", *ENROLLMENT_KEY, number.alias("version"), F.col("updated_at").alias("valid_from"),
                           F.lead("updated_at").over(by_seq).alias("valid_to"), *TRACKED, final_grade().alias("final_grade"),
                           changed.alias("changed"))
