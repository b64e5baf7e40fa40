"""The streaming jobs, run over the enrolment extract until it is drained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aulametrics.jobs.common import CURRENT_ENROLLMENTS_CTE, ops_of
from aulametrics.plans.store import read_star
from aulametrics.plans.warehouse import star_facts
from aulametrics.session import new_run_dir
from aulametrics.streaming.alerts import read_alerts, start_alerts
from aulametrics.streaming.refresh import latest_snapshot, start_stream_refresh


def stream_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Stream the enrolment versions into a new star and return its facts with names."""
    run = new_run_dir(spark, "stream-refresh")
    q = start_stream_refresh(spark, ops_of(spark, root), root, f"{run}/star",
                             f"{run}/checkpoint", file_glob="enrollments.parquet")
    q.awaitTermination()
    return star_facts(read_star(spark, latest_snapshot(spark, f"{run}/star")))


def risk_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Stream the enrolment versions and return one alert for each that failed both first partials."""
    run = new_run_dir(spark, "risk-alerts")
    start_alerts(spark, f"{root}/enrollments.parquet", f"{run}/log", f"{run}/checkpoint").awaitTermination()
    return read_alerts(spark, f"{run}/log")


RISK_ALERTS_SQL = "WITH " + CURRENT_ENROLLMENTS_CTE + """,
warned AS (SELECT * FROM enrollments
           WHERE partial_1 <> 0 AND partial_2 <> 0 AND partial_1 < 6.00 AND partial_2 < 6.00
           QUALIFY row_number() OVER (PARTITION BY student_id, subject_id, enrolled_on ORDER BY change_seq) = 1)
SELECT student_id, subject_id, enrolled_on, w.change_seq AS alert_seq, w.updated_at AS alerted_at, w.partial_1, w.partial_2,
       CASE WHEN c.completed_on IS NULL THEN 'open' WHEN c.final_grade >= 6.00 THEN 'passed' ELSE 'failed' END AS outcome
FROM warned w JOIN current_enrollments c USING (student_id, subject_id, enrolled_on)"""
