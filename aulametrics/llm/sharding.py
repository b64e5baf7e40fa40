"""Shards cut from a Hilbert curve over several metadata dimensions.

Each dimension is quantised into equally filled ranges, the cells are ordered
along a Hilbert curve, and the order is cut into runs of equal row counts.
Neighbouring rows share ranges in every dimension, so a reader that filters on
any of them can skip most files by their minimum and maximum.
"""

from __future__ import annotations

from os.path import commonprefix

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aulametrics.llm.storage import saved

SHARDS = 8
#: Bits per dimension: 16 ranges each, 4,096 cells for three dimensions.
BITS = 4
#: Parts of a cell that are ranked apart, so that a crowded cell is many tasks' work.
SLICES = 256


def ordered_number(df: DataFrame, name: str) -> Column:
    """A number that orders the values of string column ``name`` as the strings do.

    It holds the six bytes after the prefix that all values share.
    """
    ends = df.agg(F.min(name), F.max(name)).first()
    shared = len(commonprefix([(v or "").encode() for v in ends]))
    return F.conv(F.rpad(F.hex(F.substring(F.col(name).cast("binary"), shared + 1, 6)), 12, "0"), 16, 10).cast("double")


def quantised(df: DataFrame, values: dict[str, Column], bits: int = BITS) -> dict[str, Column]:
    """For each value the number of its equally filled range, 0 to 2**bits - 1; null is 0."""
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    found = df.agg(*[F.percentile_approx(v, shares, 10_000).alias(k) for k, v in values.items()]).first()
    return {k: sum((F.coalesce((v > F.lit(edge)).cast("int"), F.lit(0)) for edge in found[k] or []), F.lit(0))
            for k, v in values.items()}


def hilbert_index(axes: list[str], bits: int = BITS) -> Column:
    """Position on the Hilbert curve of a cell given by integer columns ``axes``.

    Undoes the curve's reflections and rotations from the highest bit down, then
    turns the Gray code into a plain number.
    """
    turns = F.array(*[F.struct(F.lit(1 << b).alias("bit"), F.lit(i).alias("axis"))
                      for b in range(bits - 1, 0, -1) for i in range(len(axes))])

    def turn(cell: Column, step: Column) -> Column:
        low = step["bit"] - 1
        value = F.get(cell, step["axis"])
        swap = F.get(cell, F.lit(0)).bitwiseXOR(value).bitwiseAND(low)
        return F.when(value.bitwiseAND(step["bit"]) != 0,
                      F.transform(cell, lambda v, i: F.when(i == 0, v.bitwiseXOR(low)).otherwise(v))
                      ).otherwise(
                      F.transform(cell, lambda v, i: F.when((i == 0) | (i == step["axis"]), v.bitwiseXOR(swap)).otherwise(v)))

    turned = F.aggregate(turns, F.array(*[F.col(a).cast("int") for a in axes]), turn)
    gray = F.aggregate(turned, F.array().cast("array<int>"), lambda done, v: F.concat(
        done, F.array(v.bitwiseXOR(F.coalesce(F.get(done, F.size(done) - 1), F.lit(0))))))
    flips = F.aggregate(F.array(*[F.lit(1 << b) for b in range(bits - 1, 0, -1)]), F.lit(0), lambda mask, bit: F.when(
        F.element_at(gray, -1).bitwiseAND(bit) != 0, mask.bitwiseXOR(bit - 1)).otherwise(mask))
    places = F.array(*[F.struct(F.lit(b).alias("bit"), F.lit(i).alias("axis"))
                       for b in range(bits - 1, -1, -1) for i in range(len(axes))])
    plain = F.transform(gray, lambda v: v.bitwiseXOR(flips))
    return F.aggregate(places, F.lit(0).cast("long"), lambda index, p: index * 2 + F.call_function(
        "getbit", F.get(plain, p["axis"]), p["bit"]))


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Place every row of ``docs`` (doc_id, text, lang, source) in one of ``shards`` shards.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, shard and
    slot, the row's gapless position in its shard.  Shards differ by one row at
    most.  Null texts count as empty, null languages and sources fall into the
    first range, repeated rows get slots of their own, and with fewer rows than
    shards some stay empty.
    """
    body = F.coalesce("text", F.lit("")).cast("binary")
    rows = saved(docs.select("doc_id", (F.octet_length(body) + 1).cast("long").alias("size"),
                             F.crc32(body).alias("text_crc32"), "source", "lang"), "shard-metadata")
    axes = quantised(rows, {"by_source": ordered_number(rows, "source"), "by_lang": ordered_number(rows, "lang"),
                            "by_size": F.col("size")})
    cells = rows.select("doc_id", "size", "text_crc32", *[v.alias(k) for k, v in axes.items()],
                        F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).alias("slice"))
    slices = cells.groupBy(*axes, "slice").count()
    along = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    starts = (slices.groupBy(*axes).agg(F.sum("count").alias("cell_rows"))
              .withColumn("at", hilbert_index(list(axes)))
              .withColumn("cell_start", F.coalesce(F.sum("cell_rows").over(along), F.lit(0)))
              .withColumn("total", F.sum("cell_rows").over(Window.partitionBy())))
    inside = Window.partitionBy(*axes).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (slices.withColumn("slice_start", F.coalesce(F.sum("count").over(inside), F.lit(0)))
               .join(starts, list(axes))
               .select(*axes, "slice", "total", (F.col("cell_start") + F.col("slice_start")).alias("first_rank")))
    in_slice = Window.partitionBy(*axes, "slice").orderBy("doc_id", "text_crc32", "size")
    ranked = (cells.withColumn("nth", F.row_number().over(in_slice) - 1)
              .join(offsets, [*axes, "slice"])
              .withColumn("rank", F.col("first_rank") + F.col("nth"))
              .withColumn("shard", F.expr(f"cast(rank * {shards} div total as int)")))
    return ranked.select("doc_id", "size", "text_crc32", "shard",
                         F.expr(f"rank - (shard * total + {shards - 1}) div {shards}").alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write ``docs`` to new folder ``path``, one subfolder per shard, in curve order.

    Rows that repeat a doc_id are written once per repetition, side by side.
    """
    placed = (assign_shards(docs, shards).groupBy(F.col("doc_id").alias("_doc"))
              .agg(F.min(F.struct("shard", "slot")).alias("_place")))
    (docs.join(placed, F.col("doc_id").eqNullSafe(F.col("_doc")))
     .withColumn("shard", F.col("_place.shard")).withColumn("_slot", F.col("_place.slot"))
     .repartitionByRange("shard", "_slot").sortWithinPartitions("shard", "_slot").drop("_doc", "_place", "_slot")
     .write.partitionBy("shard").parquet(path))
