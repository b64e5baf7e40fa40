"""Replays and generators against brute-force DuckDB statements."""

import pytest

from aulametrics.jobs import generate as G
from aulametrics.jobs import history as H
from tests.compare import assert_same_rows

CASES = [(H, "weekly_replay"), (H, "date_keys_replay"), (G, "generate_enrollments")]


@pytest.mark.parametrize("mod,name", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, duck, sf001, mod, name):
    df = getattr(mod, name)(spark, sf001)
    assert_same_rows(df, duck, getattr(mod, name.upper() + "_SQL"))


def test_generated_teaching_draws(spark, sf001):
    df = G.generate_teaching(spark, sf001)
    per = {r["teacher_id"]: r["count"] for r in df.groupBy("teacher_id").count().collect()}
    assert per and all(1 <= n <= 6 for n in per.values())
    assert df.count() == df.distinct().count()
    assert df.filter("subject_id > 55").count() > 0


def test_one_pass_replay_equals_sequential_runs(spark):
    import datetime as dt
    import tempfile

    from aulametrics.plans import replay
    from aulametrics.plans.store import Warehouse
    from aulametrics.sources.tables import read_ops
    from tests.conftest import data_dir

    ops = read_ops(spark, data_dir("sf0.001"))
    runs = [dt.date(2019, 3, 1), dt.date(2022, 9, 15), dt.date(2026, 12, 29)]
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    seq = {r.run_date: r for r in replay.replay_refreshes(spark, ops, wh, runs).collect()}
    one = {r.run_date: r for r in replay.weekly_replay(spark, replay.fact_history(ops)).collect()}
    for run in runs:
        assert tuple(seq[run]) == tuple(one[run])
    assert wh.read()["load_state"].first().last_processed == dt.datetime(2026, 12, 29)


def test_dates_are_found_in_one_pass(spark, sf001):
    plan = H.date_keys_replay(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    # one for the numbers and one for their count, which share the dates
    assert plan.count("Relation [") == 2
