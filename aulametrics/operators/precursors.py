"""Which failed subjects foretell failing which later subjects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulametrics.functions.grades import exact_rate


def failure_precursors(facts: DataFrame) -> DataFrame:
    """One row per ordered pair of subjects that a student took one after the other.

    ``facts`` has one row per enrolment: student_id, subject_id, enrolled_on,
    completed_on and passed.  Only finished enrolments count, and of those a
    student's first in each subject.  The first subject must be completed by the day
    on which the later one begins.  Without such a pair the result is empty.

    A student's list holds each subject once, so the catalogue bounds it, however many
    retakes there are.  Pairs are unfolded from the lists row by row and counted in the
    same task; only counts per pair of subjects are shuffled.
    """
    firsts = (facts.where(F.col("completed_on").isNotNull()).groupBy("student_id", "subject_id")
              .agg(F.min("enrolled_on").alias("start"), F.min_by("completed_on", "enrolled_on").alias("end"),
                   F.min_by("passed", "enrolled_on").alias("passed")))
    lists = firsts.groupBy("student_id").agg(F.collect_list(F.struct("subject_id", "start", "end", "passed")).alias("taken"))
    later = F.filter("taken", lambda b: (b["subject_id"] != F.col("a.subject_id")) & (b["start"] >= F.col("a.end")))
    pairs = lists.select("taken", F.explode("taken").alias("a")).select("a", F.explode(later).alias("b"))
    failed, failed_later = F.col("a.passed") == 0, F.col("b.passed") == 0
    return (pairs.groupBy(F.col("a.subject_id").alias("subject_id"), F.col("b.subject_id").alias("later_subject_id"))
            .agg(F.count(F.lit(1)).alias("students"), F.count_if(failed).alias("failed_first"),
                 F.count_if(failed & failed_later).alias("failed_both"), F.count_if(~failed & failed_later).alias("only_later"))
            .select("subject_id", "later_subject_id", "students", "failed_first", "failed_both",
                    exact_rate("failed_both", "failed_first").alias("fail_after_fail"),
                    exact_rate("only_later", F.col("students") - F.col("failed_first")).alias("fail_after_pass")))
