"""The streaming refresh over several micro-batches, late rows and a restart."""

import os
import tempfile

from pyspark.sql import functions as F

from aulametrics.plans import warehouse as W
from aulametrics.plans.store import Warehouse, read_star
from aulametrics.sources.tables import read_ops
from aulametrics.streaming.refresh import latest_snapshot, start_stream_refresh
from tests.conftest import data_dir


def test_stream_equals_full_refresh_with_late_rows_and_restart(spark):
    root = data_dir("sf0.001")
    ops = read_ops(spark, root)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(work, "incoming")
    # newest versions arrive first, so older versions arrive late
    parts = ops["enrollments"].withColumn("_part", F.pmod(-F.col("change_seq"), F.lit(4)))
    pieces = [parts.filter(F.col("_part") == i).drop("_part") for i in range(4)]
    ordered = sorted(range(4), key=lambda i: -i)
    for n, i in enumerate(ordered[:2]):
        pieces[i].coalesce(1).write.parquet(os.path.join(src, f"p{n}"))
    star_root, ck = os.path.join(work, "star"), os.path.join(work, "ck")

    def drain():
        q = start_stream_refresh(spark, ops, src, star_root, ck, file_glob="*.parquet",
                                 max_files_per_trigger=1, recursive=True)
        q.awaitTermination()

    drain()
    # a repeated batch of rows that already arrived changes nothing
    pieces[ordered[0]].coalesce(1).write.parquet(os.path.join(src, "p2"))
    for n, i in enumerate(ordered[2:], start=3):
        pieces[i].coalesce(1).write.parquet(os.path.join(src, f"p{n}"))
    drain()
    streamed = W.star_facts(read_star(spark, latest_snapshot(spark, star_root)))
    wh = Warehouse(spark, os.path.join(work, "batch"))
    full = W.star_facts(read_star(spark, W.full_refresh(spark, ops, wh)))
    a, b = streamed.drop("fact_id"), full.drop("fact_id")
    assert a.count() == b.count() > 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
