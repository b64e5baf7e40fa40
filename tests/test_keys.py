"""Surrogate keys do not depend on how the rows are bucketed or partitioned."""

from pyspark.sql import functions as F

from aulametrics.operators.keys import TASK_ROWS, assign_keys
from aulametrics.operators.merge import insert_ignore, upsert


def test_ordered_keys_follow_natural_order_for_any_bucket_count(spark):
    # ids with gaps, negative values and a skewed cluster
    ids = list(range(-50, 0, 7)) + list(range(1000, 1300)) + [10**12, 5, 6]
    df = spark.createDataFrame([(i,) for i in ids], "id long").repartition(5)
    expected = {v: n + 1 for n, v in enumerate(sorted(ids))}
    for buckets in [1, 3, 8, 64]:
        got = {r.id: r.sk for r in assign_keys(df, ["id"], "sk", 0, buckets=buckets).collect()}
        assert got == expected, buckets


def test_unordered_keys_are_dense_and_distinct(spark):
    df = spark.range(0, 5000).select((F.col("id") % 7).alias("a"), F.col("id").alias("b"))
    keys = [r.k for r in assign_keys(df, ["a", "b"], "k", 100, ordered=False).collect()]
    assert sorted(keys) == list(range(101, 5101))


def test_merges_keep_known_keys_and_append_new_ones(spark):
    old = spark.createDataFrame([(1, 10, "a"), (2, 20, "b")], "sk long, id long, name string")
    new = spark.createDataFrame([(20, "B"), (5, "e"), (30, "c")], "id long, name string")
    merged = {r.id: (r.sk, r.name) for r in
              upsert(old, new, ["id"], ["name"], key_col="sk").collect()}
    assert merged == {10: (1, "a"), 20: (2, "B"), 5: (3, "e"), 30: (4, "c")}
    kept = {r.id: (r.sk, r.name) for r in
            insert_ignore(old, new, ["id"], key_col="sk").collect()}
    assert kept == {10: (1, "a"), 20: (2, "b"), 5: (3, "e"), 30: (4, "c")}


def test_large_tables_get_more_tasks(spark):
    rows = spark.range(100)
    few, many = (assign_keys(rows, ["id"], "key", ordered=False, size=n) for n in (100, 20 * TASK_ROWS))
    assert few.rdd.getNumPartitions() < 20 <= many.rdd.getNumPartitions()
    assert sorted(r.key for r in many.collect()) == list(range(1, 101))
