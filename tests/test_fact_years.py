"""Loads leave the facts of untouched years where an earlier load wrote them."""

import datetime as dt
import tempfile

from aulametrics.plans import warehouse as W
from aulametrics.plans.store import Warehouse, read_star
from aulametrics.streaming.refresh import merge_batch, snapshot_path
from tests.fixtures import T0, edge_rows, g, make_ops


def loads(star):
    return {r["enrolled_year"]: int(r["load"]) for r in star["fact_years"].collect()}


def files_read(star, year):
    return {f.split("load=")[1][:6] for f in star["fact_performance"].where(f"enrolled_year = {year}").inputFiles()}


def test_an_incremental_load_writes_only_the_years_it_touches(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    W.full_refresh(spark, make_ops(spark), wh, as_of=dt.datetime(2026, 1, 31))
    before = wh.read()
    rows = edge_rows()
    rows["enrollments"].append((3, 1, 2, dt.date(2026, 2, 3), None, g("6.00"), g("7.00"), g("8.00"), None, T0, 99))
    W.incremental_refresh(spark, make_ops(spark, rows), wh)
    after = wh.read()
    assert loads(before) == {2024: 1, 2025: 1} and loads(after) == {2024: 1, 2025: 1, 2026: 2}
    assert "000001" in files_read(after, 2025)
    assert after["fact_performance"].count() == before["fact_performance"].count() + 1 == 8
    assert after["fact_performance"].select("fact_id").distinct().count() == 8


def test_a_load_without_changes_writes_no_facts(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    W.full_refresh(spark, make_ops(spark), wh)
    W.incremental_refresh(spark, make_ops(spark), wh, watermark=dt.datetime(2030, 1, 1))
    assert loads(wh.read()) == {2024: 1, 2025: 1} and wh.read()["fact_performance"].count() == 7


def test_a_streamed_batch_writes_only_its_years(spark):
    root, ops = tempfile.mkdtemp(prefix="run-", dir="/tmp"), make_ops(spark)
    for batch, year in enumerate([2024, 2025, 2024]):
        merge_batch(spark, ops, ops["enrollments"].where(f"year(enrolled_on) = {year}"), root, batch)
    star = read_star(spark, snapshot_path(root, 3))
    assert loads(star)[2025] == 2 and star["fact_performance"].count() == 7
