"""A quality score learned from preferences between documents.

Every document is described by a few shares of its characters, words and lines, and,
with less weight, by which words and sequences of three bytes it uses, hashed to buckets.
A Bradley-Terry model learns from all pairs of labelled documents, one good and one
bad; only which of the two is better matters.  The exponential loss of a pair is a
product of one factor for each document, so sums over documents give the loss over all
pairs, and no pair is ever formed.  The score at the quantile that matches the share of
bad labels is the border, and scores are scaled so that it lies at ``BORDER``.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

from aulametrics.llm.storage import flag_members, membership_pages, saved, share_library

BORDER = 0.7
#: Parts of the labelled documents; each sums its documents up and hands over only the sums.
PARTS = 32

#: Shares of characters, words and lines, then buckets of words and as many of byte sequences.
SHARES, BUCKETS = 11, 128
#: Influence of a bucket beside a share, so that few labels are not learned by heart.
BUCKET_WEIGHT = 0.1

_UPPER, _LOWER = (bytes(range(a, a + 26)) for a in (65, 97))
_SIGNS = b"!#$%&*+/<=>@[\\]^_`{|}~"


def _share(text: bytes, drop: bytes) -> float:
    return (len(text) - len(text.translate(None, drop))) / len(text)


def _buckets(text: bytes) -> np.ndarray:
    """Square roots of the shares that each bucket has of the distinct words, and of the sequences of three bytes."""
    text = text.lower()
    words = set(text.split())
    found = np.bincount([zlib.crc32(word) % BUCKETS for word in words], minlength=BUCKETS) / len(words)
    sequences = np.zeros(BUCKETS)
    for start in range(0, len(text), 1 << 20):
        codes = np.frombuffer(text[start:start + (1 << 20) + 2], np.uint8).astype(np.uint32)
        mixed = (codes[:-2] * 65536 + codes[1:-1] * 256 + codes[2:]) * np.uint32(2654435761)
        sequences += np.bincount((mixed >> np.uint32(20)) % BUCKETS, minlength=BUCKETS)
    return np.sqrt(np.concatenate([found, sequences / len(text)]))


def features(text: bytes | None) -> np.ndarray:
    """Description of one UTF-8 text; null and blank texts give zeros."""
    words = text.split() if text else []
    if not words:
        return np.zeros(SHARES + 2 * BUCKETS)
    upper, lower = _share(text, _UPPER), _share(text, _LOWER)
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeats = sum(map(eq, words, words[1:])) / len(words)
    barred = sum(b"|" in line for line in lines) / len(lines)
    shares = [upper / (upper + lower + 0.01), _share(text, _SIGNS), _share(text, b"!"), _share(text, b"|"),
              _share(text, b"0123456789"), _share(text, b".,"), repeats, len(set(words)) / len(words) ** 0.9,
              1 - len(set(lines)) / len(lines), barred, len(text) / len(words) / 10]
    return np.concatenate([shares, _buckets(text)])


@dataclass(frozen=True)
class Model:
    """Weights on standardised features, and the raw score at the border."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    border: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Scores between 0 and 1; higher means a good document is likelier."""
        raw = ((rows - self.mean) / self.scale) @ self.weights - self.border + math.log(BORDER / (1 - BORDER))
        return 1 / (1 + np.exp(-np.clip(raw, -40, 40)))


@dataclass(frozen=True)
class Sums:
    """Number of documents of one label, and the weighted sums over them: weights, features, and products of features."""

    count: float
    weight: float
    first: np.ndarray
    second: np.ndarray

    def __add__(self, other: Sums) -> Sums:
        return Sums(self.count + other.count, self.weight + other.weight, self.first + other.first, self.second + other.second)


NOTHING = Sums(0.0, 0.0, np.zeros(SHARES + 2 * BUCKETS), np.zeros((SHARES + 2 * BUCKETS,) * 2))


def _sums(rows: np.ndarray, losses: np.ndarray) -> Sums:
    weight = np.exp(np.minimum(losses, 300))
    return Sums(len(rows), weight.sum(), weight @ rows, (rows * weight[:, None]).T @ rows)


def _both_sums(rows: np.ndarray, good: np.ndarray, mean: np.ndarray, slope: np.ndarray) -> tuple[Sums, Sums]:
    """Sums of the good and of the bad documents, weighted by their factor in the loss of each of their pairs."""
    rows = rows - mean
    raw = rows @ slope
    return _sums(rows[good], -raw[good]), _sums(rows[~good], raw[~good])


def _fit(measure: Callable[[np.ndarray, np.ndarray], tuple[Sums, Sums]],
         quantile: Callable[[np.ndarray, np.ndarray, float], float], penalty: float = 1e-3) -> Model:
    """Fit the model by Newton's method on what ``measure`` sums up for a mean and a slope.

    With labels of one kind only there are no pairs: all documents then score alike.
    """
    zeros = np.zeros(SHARES + 2 * BUCKETS)
    good, bad = measure(zeros, zeros)
    count = good.count + bad.count
    if not count:
        return Model(zeros, zeros + 1, zeros, 0.0)
    mean = (good.first + bad.first) / count
    spread = np.diag(good.second + bad.second) / count - mean ** 2
    scale = np.sqrt(np.maximum(spread, 0)) + 1e-6
    scale[SHARES:] /= BUCKET_WEIGHT
    weights = zeros
    if good.count and bad.count:
        best, step = math.inf, zeros
        for _ in range(40):
            good, bad = measure(mean, (weights + step) / scale)
            pairs = good.weight * bad.weight / good.count / bad.count
            loss = pairs + penalty / 2 * np.sum((weights + step) ** 2)
            if loss > best:
                step = step / 4
                continue
            weights, gain, best = weights + step, best - loss, loss
            if gain < 1e-9:
                break
            ours, theirs = good.first / good.weight / scale, bad.first / bad.weight / scale
            second = (good.second / good.weight + bad.second / bad.weight) / np.outer(scale, scale)
            curve = pairs * (second - np.outer(ours, theirs) - np.outer(theirs, ours)) + penalty * np.eye(len(weights))
            step = np.linalg.solve(curve, pairs * (ours - theirs) - penalty * weights)
        # the exponential loss finds half of the log odds that one document is better than another
        weights = 2 * weights
    return Model(mean, scale, weights, quantile(mean, weights / scale, bad.count / count))


def fit_pairs(rows: np.ndarray, good: np.ndarray) -> Model:
    """Fit the model to labelled feature rows held in memory."""
    return _fit(lambda mean, slope: _both_sums(rows, good, mean, slope),
                lambda mean, slope, share: float(np.quantile((rows - mean) @ slope, share)))


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [features(t.as_py()).astype(np.float32).tobytes() for t in batch["text"].cast(pa.binary())]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, pa.binary())], ["doc_id", "features"])


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch["features"].to_pylist()), np.float32).reshape(batch.num_rows, -1).astype(float)


def _measured(mean: np.ndarray, slope: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        good, bad = NOTHING, NOTHING
        for batch in batches:
            more = _both_sums(_rows(batch), batch["quality"].to_numpy() == 1, mean, slope)
            good, bad = good + more[0], bad + more[1]
        packed = [np.concatenate([[s.count, s.weight], s.first, s.second.ravel()]).tobytes() for s in (good, bad)]
        yield pa.RecordBatch.from_arrays([pa.array([p], pa.binary()) for p in packed], ["good", "bad"])
    return measured


def _unpacked(packed: bytes) -> Sums:
    values, n = np.frombuffer(packed), SHARES + 2 * BUCKETS
    return Sums(values[0], values[1], values[2:2 + n], values[2 + n:].reshape(n, n))


def _raw(mean: np.ndarray, slope: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array((_rows(batch) - mean) @ slope)], ["raw"])
    return raw


def learn(docs: DataFrame, labels: DataFrame, usable: Column) -> Model:
    """Fit a model to all of ``docs`` (doc_id, text) that ``labels`` (doc_id, quality) marks.

    Only labels for which ``usable`` (over doc_id) holds count.  Rows without a label
    are ignored.  The driver holds sums over the documents, never the documents.
    Texts are described where they are read, and only their features are shuffled.
    """
    share_library(docs.sparkSession)
    chosen = (labels.where(usable & F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality")))
    chosen = saved(chosen, "labels")
    key = F.xxhash64(F.col("doc_id").cast("string"))
    described = (flag_members(docs.select("doc_id", "text"), key, membership_pages(chosen.select(key.alias("key"))), "labelled").where("labelled")
                 .select("doc_id", "text").mapInArrow(_described, StructType([docs.schema["doc_id"], StructField("features", BinaryType())])))
    # dealt out and sorted by document, so that sums come out the same in every run
    rows = (described.repartition(PARTS, "doc_id").join(chosen.repartition(PARTS, "doc_id"), "doc_id")
            .select(F.xxhash64("doc_id").alias("place"), "quality", "features").sortWithinPartitions("place", "features"))
    rows = saved(rows, "features").coalesce(PARTS)

    def measure(mean: np.ndarray, slope: np.ndarray) -> tuple[Sums, Sums]:
        found = sorted(rows.mapInArrow(_measured(mean, slope), "good binary, bad binary").collect())
        return sum((_unpacked(r.good) for r in found), NOTHING), sum((_unpacked(r.bad) for r in found), NOTHING)

    def quantile(mean: np.ndarray, slope: np.ndarray, share: float) -> float:
        return rows.mapInArrow(_raw(mean, slope), "raw double").agg(F.percentile("raw", F.lit(float(share)))).first()[0]

    return _fit(measure, quantile)


def _scored(model: Model, name: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                score = model.score(np.array([features(t.as_py()) for t in batch["text"].cast(pa.binary())]))
                yield batch.append_column(name, pa.array(score))
    return scored


def score(docs: DataFrame, model: Model, name: str = "score") -> DataFrame:
    """Add column ``name`` with the score to all columns of ``docs`` (text and any others).

    Null, empty and blank texts get the score of a text without any features.
    """
    share_library(docs.sparkSession)
    return docs.mapInArrow(_scored(model, name), StructType([*docs.schema.fields, StructField(name, DoubleType())]))
