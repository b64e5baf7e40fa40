"""Surrogate keys assigned in parallel.

A global ``row_number`` runs in one task, and ``monotonically_increasing_id``
changes with the partitioning.  Here rows are split into buckets, numbered
within each bucket by a window partitioned on the bucket, and shifted by the
running count of the buckets before them.  Only the per-bucket counts (one
row per bucket) are combined in one place.

* Ordered keys (dimensions, numbered in natural-key order): buckets are ranges
  of the leading key column cut at approximate quantiles, so they are balanced
  and their order is the key order.
* Unordered keys (fact ids, which only need to be distinct): buckets are a hash
  of the full natural key, balanced even when one column is heavily skewed.

Both give the same numbers whenever they run on the same input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_B, _RN, _OFF = "_bucket", "_rank_in_bucket", "_bucket_offset"


# Range buckets are chosen by a CASE tree over the split points; capping their number
# keeps that expression small enough for code generation at any cluster size.
MAX_RANGE_BUCKETS = 512

#: Rows that ``spread`` gives to a task.
TASK_ROWS = 500_000


def default_buckets(df: DataFrame) -> int:
    """Number of buckets: the session's shuffle partition count."""
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))


def _sortable(df: DataFrame, c: str) -> Column:
    dtype = df.schema[c].dataType
    if isinstance(dtype, T.DateType):
        return F.unix_date(F.col(c)).cast("long")
    if isinstance(dtype, T.TimestampType | T.TimestampNTZType):
        return F.unix_micros(F.col(c).cast("timestamp"))
    return F.col(c).cast("long")


def _range_bucket(x: Column, splits: Sequence[int]) -> Column:
    """Index of the range holding x (number of splits <= x), as a balanced CASE tree."""
    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(x < F.lit(splits[mid - 1]), build(lo, mid - 1)).otherwise(build(mid, hi))
    return build(0, len(splits))


def with_buckets(df: DataFrame, order: Sequence[str], ordered: bool,
                 buckets: int | None = None) -> DataFrame:
    n = buckets or default_buckets(df)
    if not ordered:
        return df.withColumn(_B, F.pmod(F.xxhash64(*order), F.lit(n)))
    lead = _sortable(df, order[0])
    n = min(n, MAX_RANGE_BUCKETS)
    if n == 1:
        return df.withColumn(_B, F.lit(0))
    probs = [i / n for i in range(1, n)]
    row = df.agg(F.percentile_approx(lead, probs, 10000).alias("q")).first()
    splits = sorted(set(int(v) for v in (row["q"] or []) if v is not None))
    if not splits:
        return df.withColumn(_B, F.lit(0))
    return df.withColumn(_B, _range_bucket(lead, splits))


def assign_keys(rows: DataFrame, order: Sequence[str], key_col: str, start_after: int = 0,
                ordered: bool = True, buckets: int | None = None, size: int | None = None) -> DataFrame:
    """Number ``rows`` ``start_after + 1, + 2, ...`` into ``key_col``.

    With ``ordered`` the numbers follow ``order`` (the leading column must be
    numeric or a date); otherwise they are distinct but in no particular order.  With
    ``size``, about the number of rows, unordered rows get as many tasks as they need.
    """
    if size is not None and not ordered:
        buckets = max(buckets or default_buckets(rows), size // TASK_ROWS + 1)
    b = with_buckets(rows, order, ordered, buckets)
    dealt = b if size is None else spread(b, _B, size)
    numbered = dealt.withColumn(
        _RN, F.row_number().over(Window.partitionBy(_B).orderBy(*[F.col(c) for c in order])))
    counts = b.groupBy(_B).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_B, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_OFF))
    keyed = numbered.join(F.broadcast(offsets), _B)
    key = (F.lit(int(start_after)) + F.col(_OFF) + F.col(_RN)).cast("long")
    return keyed.withColumn(key_col, key).drop(_B, _RN, _OFF)


def spread(df: DataFrame, key: str, rows: int) -> DataFrame:
    """Deal ``df`` out by ``key`` to as many tasks as its number of ``rows`` asks for.

    A task then needs the same memory for a large table as for a small one, whatever
    number of shuffle partitions the session has.
    """
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, rows // TASK_ROWS + 1), key)


def max_key(df: DataFrame, key_col: str) -> int:
    """Largest key in use, 0 for an empty table."""
    v = df.agg(F.max(key_col)).first()[0]
    return int(v) if v is not None else 0
