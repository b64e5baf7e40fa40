"""Comparison of two tables that should hold the same rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Groups of keys whose checksums are compared before any row is.
BUCKETS = 1 << 16


def _checksums(df: DataFrame, bucket: Column, columns: Sequence[str], name: str) -> DataFrame:
    # Hashes skip NULLs, so the places of NULLs are hashed as well.
    row = F.xxhash64(*columns, *(F.col(c).isNull() for c in columns)).cast("decimal(38,0)")
    return df.groupBy(bucket.alias("bucket")).agg(F.struct(F.count(F.lit(1)), F.sum(row)).alias(name))


def reconcile(target: DataFrame, source: DataFrame, key: Sequence[str], compared: Sequence[str],
              buckets: int = BUCKETS) -> DataFrame:
    """Rows of ``target`` that ``source`` does not back, rows it lacks, and rows whose ``compared`` columns differ.

    Returns ``key``, ``status`` (extra, missing or stale) and ``differs``, the columns
    that differ in stale rows, in the order of ``compared``.  Two NULLs agree; NULL and
    a value differ.  Neither table may repeat a key.  Only rows in groups of keys with
    different checksums are joined, so tables that agree cost one aggregate each.
    """
    bucket = F.pmod(F.xxhash64(*key), F.lit(buckets))
    columns = [*key, *compared]
    suspects = (_checksums(target, bucket, columns, "ours").join(_checksums(source, bucket, columns, "theirs"), "bucket", "full_outer")
                .where(~F.col("ours").eqNullSafe(F.col("theirs"))).select("bucket").checkpoint())

    def side(df: DataFrame, name: str) -> DataFrame:
        rows = df.select(*key, F.struct(*compared).alias(name), bucket.alias("bucket"))
        return rows.join(suspects, "bucket", "left_semi").drop("bucket")

    ours, theirs = F.col("ours"), F.col("theirs")
    both = ours.isNotNull() & theirs.isNotNull()
    differs = F.array_compact(F.array(*(F.when(both & ~ours[c].eqNullSafe(theirs[c]), F.lit(c)) for c in compared)))
    status = F.when(theirs.isNull(), "extra").when(ours.isNull(), "missing").otherwise("stale")
    return (side(target, "ours").join(side(source, "theirs"), list(key), "full_outer")
            .select(*key, status.alias("status"), differs.alias("differs"))
            .where((F.col("status") != "stale") | (F.size("differs") > 0)))
