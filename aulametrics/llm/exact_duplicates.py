"""Exact duplicate removal by progressively finer fingerprints.

Texts are compared without ASCII white space.  Rows are grouped by length, then
by a hash of the first characters, and only rows that still share a group are
hashed in full.  The groups that survive a step travel as a compact bitmap (see
``storage``), so texts never leave the scan that reads them; a false hit in the
bitmap costs one full hash and changes no result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulametrics.llm.storage import flag_members, membership_pages, saved

#: Characters that the second step looks at.
PREFIX_CHARS = 256
#: Groups with more than one in so many rows are joined by broadcast: there can't be more of them than this.
LARGE_ONE_IN = 1000


def without_space(text: Column) -> Column:
    """The text without blanks, tabs, line and page breaks; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), " \t\n\x0b\x0c\r", "")


def _repeated(rows: DataFrame) -> DataFrame:
    """Bitmap pages of the ``key`` values that more than one row has."""
    return membership_pages(rows.groupBy("key").count().where("count > 1"))


def find_copies(docs: DataFrame, digest_all: bool = False) -> DataFrame:
    """Decide for each row of ``docs`` (doc_id, text) which copy of its text stays.

    Returns one row per input row: doc_id, keep_id (of the row that stays: most
    code points in the original text, then smallest doc_id), group_size, kept
    and text_sha256 (null for texts found unique before the last step, unless
    ``digest_all`` asks for every digest).

    Null and blank texts form one group.  Repeated rows with one doc_id get the
    same decision.  Rows without a doc_id lose against rows that have one; among
    themselves all stay.  An empty table gives an empty result, and other
    columns of ``docs`` are ignored.
    """
    texts = docs.select("doc_id", F.char_length(F.coalesce("text", F.lit(""))).alias("chars"),
                        without_space(F.col("text")).alias("body"))
    size = F.char_length("body")
    head = F.xxhash64(size, F.substring("body", 1, PREFIX_CHARS))
    same_size = saved(_repeated(texts.select(F.xxhash64(size).alias("key"))), "same-size")
    sized = flag_members(texts, F.xxhash64(size), same_size, "size_repeats")
    same_head = saved(_repeated(sized.where("size_repeats").select(head.alias("key"))), "same-head")
    headed = flag_members(sized, F.when(F.col("size_repeats"), head), same_head, "head_repeats")

    digest = F.sha2(F.col("body").cast("binary"), 256)
    rows = saved(headed.select(
        "doc_id", "chars", "head_repeats",
        (digest if digest_all else F.when(F.col("head_repeats"), digest)).alias("text_sha256")),
        "text-digests")
    best = F.max(F.struct("chars", F.col("doc_id").isNotNull(), (-F.col("doc_id")).alias("least")))
    groups = saved(rows.where("head_repeats").groupBy(F.col("text_sha256").alias("group_digest"))
                   .agg(F.count("*").alias("copies"), (-best["least"]).alias("best_id")).where("copies > 1"), "copy-groups")
    large = F.col("copies") * LARGE_ONE_IN > rows.count()
    same = F.col("text_sha256") == F.col("group_digest")
    crowded, others = F.broadcast(groups.where(large)), groups.where(~large)
    joined = rows.join(crowded, same).unionByName(rows.join(crowded, same, "left_anti").join(others, same, "left"))
    keep = F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("best_id"))
    return (joined
            .select("doc_id", keep.alias("keep_id"), F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
                    F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256"))
