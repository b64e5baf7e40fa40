"""Intermediate tables in the shared folder, and compact membership filters."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulametrics.session import new_run_dir

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

#: Bits of a membership filter: 2,048 pages of 4 KB, so at most 8 MB are broadcast.
FILTER_BITS = 1 << 26


def share_library(spark: SparkSession) -> None:
    """Let Python workers started from now on import this library from where the session found it."""
    folder = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    known = spark.sparkContext.environment.get("PYTHONPATH", "")
    if folder not in known.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [folder, known]))


@contextmanager
def small_batches(spark: SparkSession, size: str = "32m") -> Iterator[None]:
    """Within this block, Arrow batches sent to Python hold about ``size`` at most."""
    before = spark.conf.get(BATCH_BYTES_CONF, None)
    spark.conf.set(BATCH_BYTES_CONF, size)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(BATCH_BYTES_CONF)
        else:
            spark.conf.set(BATCH_BYTES_CONF, before)


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    This cuts the lineage at a durable copy, so a lost executor costs no more
    than the tasks it ran.  Batches sent to Python on the way are kept small, as
    rows may hold very long texts.
    """
    share_library(df.sparkSession)
    path = f"{new_run_dir(df.sparkSession, label)}.parquet"
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def by_size(batches: Iterable[pa.RecordBatch], column: str, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of ``batches`` whose ``column`` of texts or bytes holds about ``size`` bytes, or one row.

    What a task makes of a slice can be sent off before the next one is begun.
    """
    for batch in batches:
        if batch.num_rows:
            ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            cuts = np.flatnonzero(np.diff(ends // size)) + 1
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
                yield batch.slice(start, end - start)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def membership_pages(keys: DataFrame) -> DataFrame:
    """Fold 64-bit ``key`` values into bitmap pages: ``page``, ``bits``.

    The table never exceeds ``FILTER_BITS`` bits, whatever the number of keys.
    """
    slot = F.pmod("key", F.lit(FILTER_BITS))
    return (keys.where(F.col("key").isNotNull())
            .groupBy(F.bitmap_bucket_number(slot).alias("page"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")))


def flag_members(df: DataFrame, key: Column, pages: DataFrame, flag: str) -> DataFrame:
    """Add ``flag``: false where ``key`` is surely absent from the filter.

    True may also stand for an absent key that shares its bit with a present
    one, so callers follow up with an exact comparison.
    """
    slot = F.pmod(key, F.lit(FILTER_BITS))
    position = F.bitmap_bit_position(slot)
    known = pages.select(F.col("page").alias(f"_{flag}_page"), F.col("bits").alias(f"_{flag}_bits"))
    byte = F.conv(F.hex(F.expr(f"substring(_{flag}_bits, cast(_{flag}_at div 8 as int) + 1, 1)")),
                  16, 10).cast("int")
    bit = F.expr(f"cast(_{flag}_at % 8 as int)")
    return (df.withColumn(f"_{flag}_at", position)
            .join(F.broadcast(known), F.bitmap_bucket_number(slot) == F.col(f"_{flag}_page"), "left")
            .withColumn(flag, F.coalesce(F.getbit(byte, bit) == 1, F.lit(False)))
            .drop(f"_{flag}_page", f"_{flag}_bits", f"_{flag}_at"))
