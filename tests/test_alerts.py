"""Streamed early warnings: reference SQL, late versions, repeated rows and restarts."""

import datetime as dt
import tempfile

from aulametrics.jobs import streaming
from aulametrics.schemas import OPERATIONAL
from aulametrics.streaming.alerts import ALERT_COLUMNS, alerts_of, read_alerts, start_alerts
from tests.compare import assert_same_rows, spark_rows
from tests.fixtures import g


def version(seq, p1, p2, p3=None, done=None, student=1):
    return (student, 1, 1, dt.date(2025, 1, 10), done, g(p1), g(p2), g(p3), None, dt.datetime(2025, 2, 1) + dt.timedelta(days=seq), seq)


def test_matches_reference_sql(spark, duck, sf001):
    assert_same_rows(streaming.risk_alerts(spark, sf001), duck, streaming.RISK_ALERTS_SQL)


def test_late_versions_correct_alerts_over_restarts(spark):
    work, done = tempfile.mkdtemp(prefix="run-", dir="/tmp"), dt.date(2025, 6, 1)
    steps = [[version(4, "5.00", "4.00")], [version(4, "5.00", "4.00"), version(2, "3.00", "5.99")],
             [version(1, "3.00", "0.00"), version(6, "9.00", "9.00", "9.00", done)], [version(5, "1.00", "1.00", "1.00", done)],
             [version(7, None, "5.00", student=2), version(8, "6.00", "5.00", student=2)]]
    seen = []
    for rows in steps:
        spark.createDataFrame(rows, OPERATIONAL["enrollments"]).coalesce(1).write.mode("append").parquet(f"{work}/in")
        start_alerts(spark, f"{work}/in", f"{work}/log", f"{work}/checkpoint").awaitTermination()
        seen.append([(r.alert_seq, float(r.partial_1), r.outcome) for r in read_alerts(spark, f"{work}/log").collect()])
    assert seen == [[(4, 5.0, "open")], [(2, 3.0, "open")], *[[(2, 3.0, "passed")]] * 3]
    everything = spark.createDataFrame([r for rows in steps for r in rows], OPERATIONAL["enrollments"])
    assert spark_rows(alerts_of(everything), ALERT_COLUMNS) == spark_rows(read_alerts(spark, f"{work}/log"), ALERT_COLUMNS)
