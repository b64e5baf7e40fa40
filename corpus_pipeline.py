"""Prepare a document collection for training: filter, deduplicate, mix and encode.

Each stage takes the documents that the one before it kept, and all but the last
return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulametrics.llm import exact_duplicates, near_duplicates, quality, source_mix, word_tokens
from aulametrics.llm.queries import held_out
from aulametrics.llm.storage import saved, unused_name


def _once(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """One row of ``docs`` for each doc_id in ``kept``; rows without a doc_id stay if one of them is kept."""
    kept_id = unused_name(docs, "kept_id")
    ids = saved(kept.groupBy(F.col("doc_id").alias(kept_id)).agg(F.count("*").alias("rows")), "kept-ids")
    found = docs.join(ids.select(kept_id), F.col("doc_id").eqNullSafe(F.col(kept_id)), "left_semi")
    repeated = ids.where((F.col("rows") > 1) & F.col(kept_id).isNotNull()).select(kept_id)
    if repeated.isEmpty():
        return found
    same = F.col("doc_id") == F.col(kept_id)
    return found.join(repeated, same, "left_anti").unionByName(found.join(repeated, same, "left_semi").dropDuplicates(["doc_id"]))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality model accepts."""
    model = quality.learn(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), ~held_out(F.col("doc_id")))
    rating = unused_name(docs, "rating")
    return quality.score(docs, model, rating).where(F.col(rating) >= quality.BORDER).drop(rating)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return _once(docs, exact_duplicates.find_copies(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return _once(docs, near_duplicates.near_duplicates(docs).where("kept"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    mixed_id, copies, copy = (unused_name(docs, n) for n in ("mixed_id", "copies", "copy"))
    taken = (source_mix.mix_sources(docs).groupBy(F.col("doc_id").alias(mixed_id))
             .agg(F.max("copies").alias(copies)).where(F.col(copies) > 0))
    return (docs.join(taken, F.col("doc_id").eqNullSafe(F.col(mixed_id)))
            .withColumn(copy, F.explode(F.sequence(F.lit(1).cast("long"), copies))).drop(mixed_id, copies, copy))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, as little-endian 32-bit integers."""
    return word_tokens.encode(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality filter", filter_quality),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
