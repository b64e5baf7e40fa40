"""Ready-to-run jobs over a folder of tables: documents, labels, pages and embeddings.

Each job applies one operator with its production settings to the whole table
and returns a compact result: ids, decisions, and digests of long values.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulametrics.llm import (exact_duplicates, licences, near_duplicates, page_text, piece_tokens, quality, secrets,
                             sharding, source_mix, token_alignment, vector_search, whitening, word_tokens)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def licence_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Licence of each document as a whole, and licences that its lines name."""
    return licences.find_licences(_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of each page and its length in code points."""
    return (page_text.extract_text(_table(spark, root, "pages"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    vectors = _table(spark, root, "embeddings")
    return vector_search.search(vectors, vectors.where("vec_id % 50 = 0"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of each document, and whether it stands for the group."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of each document; shards differ by one row at most."""
    return (sharding.assign_shards(_table(spark, root, "documents"))
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For each document the copy that stays, with the digest of its text without white space."""
    return exact_duplicates.find_copies(_table(spark, root, "documents"), digest_all=True)


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes from each document."""
    return (source_mix.mix_sources(_table(spark, root, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken"))


def secret_spans(spark: SparkSession, root: str, ledger: str | None = None) -> DataFrame:
    """Secrets in each document, counted by kind, with their places.

    With the path of a stored ``ledger``, only texts that no earlier run has seen are
    scanned, and the ledger keeps them; without one, all distinct texts are.
    """
    docs = _table(spark, root, "documents")
    found = secrets.find_secrets(docs, secrets.update_ledger(docs, ledger) if ledger else secrets.scan_unseen(docs))
    places = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(places.cast("binary"), 256).alias("base_sha256"), places.alias("spans"))


def _digests(decoded: DataFrame) -> DataFrame:
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def token_digests(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of each document, with digests of its ids and of the text they decode to."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return _digests(word_tokens.decode(word_tokens.encode(_table(spark, root, "documents"), folder), folder))


def piece_digests(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """As ``token_digests``, for a SentencePiece vocabulary and with the ids for begin and end."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return _digests(piece_tokens.decode(piece_tokens.encode(_table(spark, root, "documents"), folder), folder))


def token_links(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level and a SentencePiece vocabulary cut each document, and how usual their meetings are."""
    return token_alignment.link_tokens(_table(spark, root, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept back for measuring; true for a quarter of all ids."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of each document, learned without the held-out labels."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    model = quality.learn(docs, _table(spark, root, "labels"), ~held_out(F.col("doc_id")))
    return (quality.score(docs, model)
            .select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= quality.BORDER).cast("int").alias("predicted")))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Whitened components of each vector."""
    return whitening.whiten(_table(spark, root, "embeddings"))
