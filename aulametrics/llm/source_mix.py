"""Mix sources to target weights by capped water-filling.

The whole mix has as many words as the collection.  Each source gets a share by
its weight, never more than ``max_epochs`` times its own words; what a capped
source cannot take goes to the others by weight.  The shares follow from one
pass over the sources in the order in which rising water reaches their caps.

A source then repeats each document a whole number of times, and a seeded,
reproducible part of its documents once more, chosen so that the words taken
miss the target by no more than about one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aulametrics.llm.storage import saved

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
#: Slices of a source in seeded order; only the slice where the extra pass ends is ranked row by row.
SLICES = 1024


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Words each source gives to the mix: ``sources`` (source, source_size) plus ``target``.

    Sources take the weights in turn, in code point order with null last.  One
    row per source is ranked in one task; the rows of a source never are.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
    cap = F.col("source_size") * max_epochs
    filling = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(cap).over(before), F.lit(0)))
             / F.sum("weight").over(onward))
    # The first source whose cap lies above the water sets the final level.
    levels = weighed.withColumn("level", level).withColumn("free", cap >= F.col("weight") * F.col("level"))
    final = F.min(F.when(F.col("free"), F.struct((cap / F.col("weight")).alias("reach"), "level"))).over(Window.partitionBy())
    return levels.select("source", "source_size",
                         F.least(cap.cast("double"), F.col("weight") * final["level"]).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS,
                seed: int = 42) -> DataFrame:
    """Repetitions of each row of ``docs`` (doc_id, text, source) in the mix.

    Returns doc_id, size (words), source_size, target (of the source), copies
    and taken (size times copies).  Reruns agree.  Rows with null or blank texts
    have size 0 and take no words; they stay once.  Null is a source of its own.
    Repeated rows are drawn together.  An empty table gives an empty result.
    """
    drawn = F.xxhash64(F.lit(seed), "doc_id")
    rows = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), drawn.alias("draw"),
                             F.pmod(F.shiftrightunsigned(drawn, 40), F.lit(SLICES)).alias("slice")), "sizes")
    slices = rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")),
                             weights, max_epochs)
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    plan = targets.select(F.col("source").alias("plan_source"), "source_size", "target",
                          F.floor(rate).alias("whole"),
                          (F.col("target") - F.floor(rate) * F.col("source_size")).alias("extra"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (slices.withColumn("start", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
              .join(plan, F.col("source").eqNullSafe(F.col("plan_source")))
              .select("plan_source", F.col("slice").alias("plan_slice"), "start", "source_size", "target", "whole",
                      "extra", (F.col("start") + F.col("slice_size") <= F.col("extra")).alias("all_in"),
                      (F.col("start") >= F.col("extra")).alias("all_out")))
    placed = rows.join(starts, F.col("source").eqNullSafe(F.col("plan_source")) & (F.col("slice") == F.col("plan_slice")))
    within = Window.partitionBy("source", "slice").orderBy("draw", "doc_id").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    edge = ~F.col("all_in") & ~F.col("all_out")
    ended = (placed.where(edge)
             .withColumn("middle", F.col("start") + F.sum("size").over(within) - F.col("size") / 2)
             .withColumn("again", F.col("middle") <= F.col("extra")).drop("middle"))
    settled = placed.where(~edge).withColumn("again", F.col("all_in"))
    copies = F.when(F.col("size") == 0, 1).otherwise(F.col("whole") + F.col("again").cast("long"))
    return (settled.unionByName(ended).withColumn("copies", copies.cast("long"))
            .select("doc_id", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")))
