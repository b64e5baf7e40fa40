"""The enrolment change extract and what is derived from it directly.

The extract holds one row per captured version of an enrolment, with exact
repeats and late rows.  ``current_enrollments`` collapses it to one row per key
with a hash aggregate whose buffers are all fixed-width (one ``max_by`` per
column), so it combines map-side before the shuffle and never sorts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulametrics.functions.grades import final_grade
from aulametrics.schemas import ENROLLMENT_KEY

CURRENT_COLUMNS = ENROLLMENT_KEY + ["semester_level", "completed_on", "partial_1", "partial_2",
                                    "partial_3", "final_grade", "updated_at", "change_seq"]
_VERSIONED = ["semester_level", "completed_on", "partial_1", "partial_2", "partial_3",
              "updated_at"]

DEFAULT_WATERMARK = dt.datetime(2025, 1, 1)


def current_enrollments(enrollments: DataFrame) -> DataFrame:
    """One row per enrolment key: the version with the highest ``change_seq``.

    Rows sharing a ``change_seq`` are copies, so per-column ``max_by`` picks a
    consistent version; repeats and arrival order never matter.  The supplied
    final grade is ignored and recomputed from the partials.
    """
    cur = enrollments.groupBy(*ENROLLMENT_KEY).agg(
        *[F.max_by(c, "change_seq").alias(c) for c in _VERSIONED],
        F.max("change_seq").alias("change_seq"))
    return cur.withColumn("final_grade", final_grade()).select(*CURRENT_COLUMNS)


def stale_final_grades(enrollments: DataFrame) -> DataFrame:
    """Extract versions whose supplied final grade is not the mean of their partials.

    One row per distinct ``change_seq``; NULL and a value differ, two NULLs agree.
    """
    versions = enrollments.select(
        "change_seq", *ENROLLMENT_KEY, F.col("final_grade").alias("supplied_final"),
        final_grade().alias("computed_final"))
    return (versions.filter(~F.col("supplied_final").eqNullSafe(F.col("computed_final")))
            .dropDuplicates(["change_seq"]))


def after_watermark(date_col: str, watermark: dt.datetime) -> Column:
    """A date column, taken at midnight, is strictly after the watermark.

    Written as a comparison with a date literal so that it can reach the scan.
    """
    return F.col(date_col) > F.lit(watermark.date())


def changed_enrollments(current: DataFrame, watermark: dt.datetime = DEFAULT_WATERMARK
                        ) -> DataFrame:
    """Current rows an incremental load picks up: enrolled or completed after the watermark.

    A row whose dates both precede the watermark is left out even when its
    grades changed later; the incremental load has that gap by design.
    """
    cond = after_watermark("enrolled_on", watermark) | (
        F.col("completed_on").isNotNull() & after_watermark("completed_on", watermark))
    return current.filter(cond)


def observed_dates(current: DataFrame) -> DataFrame:
    """Distinct enrolment and non-NULL completion dates, in one scan."""
    return (current.select(F.explode(F.array("enrolled_on", "completed_on")).alias("date"))
            .filter(F.col("date").isNotNull()).distinct())
