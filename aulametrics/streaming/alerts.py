"""Early warnings as a stream: one alert per enrolment whose first two partials are posted and failing.

Spark keeps two versions of each enrolment in its state store: the first one that warns
and the newest one.  Both are found by the lowest and highest ``change_seq``, so late,
repeated and reordered versions end in the same state.  Each micro-batch appends the
alerts that it made or changed; the newest entry of an enrolment is its alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aulametrics.functions.grades import both_first_partials_failed, final_grade, passed
from aulametrics.schemas import ENROLLMENT_KEY, OPERATIONAL, PARTIALS

ALERT_COLUMNS = ["alert_seq", "alerted_at", "partial_1", "partial_2", "outcome"]


def alerts_of(enrollments: DataFrame) -> DataFrame:
    """The alert of each enrolment with a warning version; works on tables and on streams.

    A partial of 0.00 is not posted yet.  Later corrections do not withdraw an alert.
    The outcome is that of the newest version: open, passed or failed.
    """
    warns = both_first_partials_failed() & (F.col("partial_1") != 0) & (F.col("partial_2") != 0)
    warning = F.when(warns, F.col("change_seq"))
    newest = [F.max_by(c, "change_seq").alias(f"newest_{c}") for c in ["completed_on", *PARTIALS]]
    grade = final_grade(*(f"newest_{c}" for c in PARTIALS))
    outcome = F.when(F.col("newest_completed_on").isNull(), "open").when(passed(grade) == 1, "passed").otherwise("failed")
    return (enrollments.groupBy(*ENROLLMENT_KEY)
            .agg(F.min(warning).alias("alert_seq"), F.min_by("updated_at", warning).alias("alerted_at"),
                 F.min_by("partial_1", warning).alias("partial_1"), F.min_by("partial_2", warning).alias("partial_2"), *newest)
            .where(F.col("alert_seq").isNotNull())
            .withColumn("outcome", outcome).select(*ENROLLMENT_KEY, *ALERT_COLUMNS))


def start_alerts(spark: SparkSession, source: str, log: str, checkpoint: str, file_glob: str = "*.parquet",
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Read the enrolment versions that arrived in ``source`` since the last run, and append their alerts to ``log``.

    Progress and state lie in ``checkpoint``.  A micro-batch that is repeated after a
    failure appends the same entries again under its number, which changes no alert.
    """
    reader = (spark.readStream.schema(OPERATIONAL["enrollments"]).option("pathGlobFilter", file_glob)
              .option("recursiveFileLookup", True))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def append(changed: DataFrame, batch: int) -> None:
        changed.write.mode("append").parquet(f"{log}/batch={batch}")

    return (alerts_of(reader.parquet(source)).writeStream.outputMode("update").foreachBatch(append)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_alerts(spark: SparkSession, log: str) -> DataFrame:
    """The alerts as they stand after the newest micro-batch in ``log``."""
    entries = spark.read.parquet(log)
    return entries.groupBy(*ENROLLMENT_KEY).agg(*(F.max_by(c, "batch").alias(c) for c in ALERT_COLUMNS))
