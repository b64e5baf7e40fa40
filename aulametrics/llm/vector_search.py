"""Exact top-k inner products by Fagin's threshold algorithm.

Vectors are dealt into tiles: a block of candidates against a batch of queries,
so every task holds a bounded part of both.  Inside a tile the candidates are
listed per dimension in the order in which they help a query.  The vectors at the
heads of the lists are scored first.  The sum of the values at some depth of all
lists is the most that a vector further down can score, so each list is read only
to the depth where that sum falls below the query's k-th best score, and each
vector met on the way is scored in full.  The best of all tiles are then ranked
per query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aulametrics.llm.storage import saved

K = 5
SCALE = 256
BLOCK_ROWS, BATCH_ROWS = 16_384, 8_192
#: Vectors at either end of each list that are scored for all queries, and queries that are scored together.
HEAD, AT_ONCE = 8, 128

TOP = "query_id long, vec_id long, score long"


def quantised(embedding: Column) -> Column:
    """Components as floor(256 * x), worked out in double precision."""
    return F.transform(embedding, lambda x: F.floor(x.cast("double") * SCALE))


def _usable(embedding: Column) -> Column:
    """Whether a vector exists and all of its components are finite numbers."""
    return F.coalesce(F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def best_scores(scores: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int]]:
    """The ``k`` highest (score, id) of vectors in the order of their ids, ties to smaller ids."""
    floor = np.partition(scores, len(scores) - k)[len(scores) - k] if len(scores) > k else -np.inf
    high = np.flatnonzero((scores >= floor) & (scores > -np.inf))
    first = high[np.argsort(-scores[high], kind="stable")[:k]]
    return list(zip(scores[first].astype(np.int64).tolist(), ids[first].tolist()))


def threshold_search(values: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int) -> Iterator[list[tuple[int, int]]]:
    """The ``k`` best (score, id) of a block for each query, whose own id does not count; ties go to smaller ids.

    The rows of ``values`` are in the order of their ``ids``, which differ.
    """
    rows = len(ids)
    lists = np.argsort(values, axis=0, kind="stable")  # by rising value; a query with a negative weight reads from the top
    depths = np.unique(np.minimum(rows, HEAD << np.arange(rows.bit_length())))
    low, high = (np.take_along_axis(values, lists[at], axis=0) for at in (depths - 1, rows - depths))
    heads = np.unique(np.concatenate([lists[:HEAD], lists[-HEAD:]]))
    where = np.searchsorted(ids, own)
    for start in range(0, len(queries), AT_ONCE):
        some, at = queries[start:start + AT_ONCE], where[start:start + AT_ONCE]
        itself = [p if p < rows and ids[p] == o else rows for p, o in zip(at, own[start:start + AT_ONCE])]

        def scored(met: np.ndarray | slice, of: np.ndarray) -> np.ndarray:
            scores = np.full((len(of), rows + 1), -np.inf)
            scores[:, :-1][:, met] = some[of] @ values[met].T
            scores[np.arange(len(of)), [itself[i] for i in of]] = -np.inf
            return scores[:, :-1]

        everyone = np.arange(len(some))
        first = scored(heads, everyone)
        least = np.partition(first, rows - k, axis=1)[:, rows - k] if rows > k else np.full(len(some), -np.inf)
        most = np.maximum(some, 0) @ high.T + np.minimum(some, 0) @ low.T
        enough = most < least[:, None]
        needed = np.where(enough.any(axis=1), depths[enough.argmax(axis=1)], rows)
        found = {}
        for depth in np.unique(needed).tolist():
            of = np.flatnonzero(needed == depth)
            # Deep lists meet nearly all vectors.
            met = slice(None) if depth * max(1, values.shape[1]) >= rows else np.unique(np.concatenate([lists[:depth], lists[rows - depth:]]))
            found.update(zip(of.tolist(), (best_scores(s, ids, k) for s in scored(met, of))))
        yield from (found[i] for i in range(len(some)))


def _vectors(table: pa.Table, name: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and vectors of a column, for each length."""
    column = table[name].combine_chunks()
    sizes, flat = column.value_lengths().to_numpy(), column.flatten().to_numpy().astype(np.float64)
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        yield rows, flat[starts[rows][:, None] + np.arange(size)]


def _tile(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def tile(block: pa.Table, batch: pa.Table) -> pa.Table:
        out = []
        if block.num_rows and batch.num_rows:
            block = block.sort_by("vec_id")
            asked = {v.shape[1]: (batch["query_id"].to_numpy()[rows], v) for rows, v in _vectors(batch, "query")}
            for rows, values in _vectors(block, "vector"):
                if values.shape[1] in asked:
                    own, queries = asked[values.shape[1]]
                    best = threshold_search(values, block["vec_id"].to_numpy()[rows], queries, own, k)
                    out += [(q, i, s) for q, found in zip(own.tolist(), best) for s, i in found]
        columns = list(zip(*out)) or [[], [], []]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), columns)})
    return tile


def search(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """The ``k`` highest integer inner products of each query with ``vectors``.

    Both tables hold vec_id and embedding.  Returns query_id, rank, vec_id and
    score; a query never finds its own vec_id, ties go to smaller ids, and with
    fewer candidates all are returned.  Missing vectors, vectors with null or
    non-finite components and rows without an id take no part.  Repeated rows
    with one vec_id count once; if their vectors differ, the greatest in array
    order stands for the id.  Vectors of other lengths are not compared.
    """
    def clean(df: DataFrame, one: str, other: str) -> DataFrame:
        return (df.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding")))
                .groupBy(F.col("vec_id").alias(one)).agg(F.max("embedding").alias("found"))
                .select(one, quantised(F.col("found")).alias(other)))

    data, asked = saved(clean(vectors, "vec_id", "vector"), "vectors"), saved(clean(queries, "query_id", "query"), "queries")
    blocks = data.count() // BLOCK_ROWS + 1
    batches = asked.count() // BATCH_ROWS + 1

    def up_to(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    left = (data.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("long"))
            .withColumn("batch", up_to(batches)))
    right = (asked.withColumn("batch", F.pmod(F.xxhash64("query_id"), F.lit(batches)).cast("long"))
             .withColumn("block", up_to(blocks)))
    best = left.groupBy("block", "batch").cogroup(right.groupBy("block", "batch")).applyInArrow(_tile(k), TOP)
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", ranked).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
