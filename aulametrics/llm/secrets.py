"""Secret scans with a ledger of content-addressed texts.

A text is known by its digest.  The ledger says which texts have been scanned
under which version of the rules, so a run reads each unseen text once, however
many paths or historical versions hold it, and joins the findings back to all of
them.  Texts that surely are new and occur once are scanned where they are read;
only the others, found through a compact bitmap, are brought together by digest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulametrics.llm.storage import flag_members, membership_pages, saved

#: Raise this with any change of the rules; texts are then scanned anew.
RULE_VERSION = 1
#: Kind, pattern, group whose length counts, least length.
RULES = (
    ("assign", re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                          re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
)
LEDGER = "blob string, rule_version int, spans array<struct<kind:string,start:long,end:long>>"

#: A text without any of these holds no finding.
_HINTS = re.compile(rb"passw|secret|token|api_?key|akia|[0-9a-f]{24}")


def find_spans(text: str) -> list[dict]:
    """Findings in a text, by start and then in the order of the rules; offsets in code points."""
    found = [(m.start(), order, {"kind": kind, "start": m.start(), "end": m.end()})
             for order, (kind, pattern, group, least) in enumerate(RULES)
             for m in pattern.finditer(text) if len(m[group]) >= least]
    return [span for *_, span in sorted(found, key=lambda x: x[:2])]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        spans = [find_spans(text.decode()) if _HINTS.search(text.lower()) else []
                 for text in (t.as_py() for t in batch["body"].cast(pa.binary()))]
        yield pa.RecordBatch.from_arrays(
            [batch["blob"], pa.array([RULE_VERSION] * len(spans), pa.int32()), pa.array(spans, spans_type)],
            ["blob", "rule_version", "spans"])


def scan_unseen(docs: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """New ledger entries for ``docs`` (text): blob, rule_version, spans.

    One entry for each distinct text that ``ledger`` lacks under the current
    rules, also if nothing is found in it.  Null counts as an empty text.
    """
    body = F.coalesce("text", F.lit(""))
    texts = docs.select(F.sha2(body.cast("binary"), 256).alias("blob"), body.alias("body"))
    known = (ledger.where(F.col("rule_version") == RULE_VERSION).select("blob") if ledger is not None
             else docs.sparkSession.createDataFrame([], "blob string"))
    repeated = texts.groupBy("blob").count().where("count > 1").select("blob")
    pages = saved(membership_pages(repeated.unionByName(known).select(F.xxhash64("blob").alias("key"))), "known-blobs")
    flagged = flag_members(texts, F.xxhash64("blob"), pages, "met_before")
    shared = flagged.where("met_before").join(known, "blob", "left_anti").groupBy("blob").agg(F.first("body").alias("body"))
    alone = flagged.where("not met_before").select("blob", "body")
    return saved(alone.mapInArrow(_scan, LEDGER).unionByName(shared.mapInArrow(_scan, LEDGER)), "ledger")


def update_ledger(docs: DataFrame, path: str) -> DataFrame:
    """Scan the texts of ``docs`` that the ledger stored at ``path`` lacks, add them to it and return all of it.

    The first run creates the ledger.  One run at a time may write to it; a run that
    fails leaves it as it was.
    """
    spark = docs.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("ignore").parquet(path)
    scan_unseen(docs, spark.read.schema(LEDGER).parquet(path)).write.mode("append").parquet(path)
    return spark.read.schema(LEDGER).parquet(path)


def find_secrets(docs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Findings of every row of ``docs`` (doc_id, text) according to ``ledger``.

    Returns doc_id, blob and spans (kind, start, end), empty where nothing was
    found.  Rows with equal texts, repeated rows and rows without a doc_id each
    get the findings of their text.  An empty table gives an empty result.
    """
    found = (ledger.where((F.col("rule_version") == RULE_VERSION) & (F.size("spans") > 0))
             .select(F.col("blob").alias("found_blob"), F.col("spans").alias("found")))
    paths = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("blob"))
    return (paths.join(found, F.col("blob") == F.col("found_blob"), "left")
            .select("doc_id", "blob", F.coalesce("found", F.array().cast(found.schema["found"].dataType)).alias("spans")))
