"""Near-duplicate groups by b-bit MinHash, confirmed on whole shingle sets.

1. One pass over the texts keeps, per document, the size and a digest of its set
   of five-word shingles, keys of 32 bands of four minima each, and the lowest
   four bits of all 128 minima, packed as bit planes.
2. Documents with equal sets form one class; only its smallest doc_id goes on.
3. Classes that share a band key are candidates.  Counting equal bits estimates
   their similarity, corrected for chance matches; pairs far below the
   threshold are left out.
4. Each class is first compared with its most similar band leader only.  Most
   groups are joined by that, and just the bands that still span several groups
   are searched for further pairs, with eight times as many minima.  That search
   works through cells of two blocks of a band, so a crowded band is many tasks' work.
5. Every link is confirmed on the full shingle sets of both texts.

A pair at the threshold shares a band with a probability of 1 - 5e-6.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulametrics.llm.components import components
from aulametrics.llm.storage import saved, share_library

WORDS = 5
#: Link documents whose sets' intersection is at least this many hundredths of the union.
PERCENT = 75
HASHES, BAND_ROWS, BITS = 128, 4, 4
#: Minima for a second, finer estimate where many classes resemble each other.
FINE_HASHES = 1024
#: Estimates this far below the threshold, five standard deviations, rule a pair out.
SLACK, FINE_SLACK = 0.2, 0.07
#: Classes of a band that are compared as one block with another.
BLOCK = 256
#: Distinct words whose hashes a task remembers at a time.
REMEMBERED = 500_000

_MULTIPLIERS = (np.random.default_rng(11).integers(1, 1 << 32, FINE_HASHES, dtype=np.uint64) | 1).astype(np.uint32)
_OFFSETS = np.random.default_rng(12).integers(0, 1 << 32, FINE_HASHES, dtype=np.uint64).astype(np.uint32)
_PLACES = np.random.default_rng(13).integers(1, 1 << 63, WORDS, dtype=np.uint64) | np.uint64(1)


class _WordHashes(dict):
    """64-bit hashes of words, each computed once."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def _mixed(x: np.ndarray) -> np.ndarray:
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def shingles(text: bytes | None, hashes: _WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's five-word shingles.

    Words are runs without ASCII white space, with A-Z in lower case.  Fewer
    words than five form one shingle; no words, none.
    """
    words = text.lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    if len(words) < WORDS:
        return _mixed(np.array([(codes * _PLACES[:len(words)]).sum(dtype=np.uint64) + np.uint64(len(words))]))
    runs = len(words) - WORDS + 1
    total = codes[:runs] * _PLACES[0]
    for i in range(1, WORDS):
        total += codes[i:i + runs] * _PLACES[i]
    return np.unique(_mixed(total))


def minima(found: np.ndarray, hashes: int = HASHES) -> np.ndarray:
    """The smallest value of each of the hash functions over a set of shingles."""
    short = (found >> np.uint64(32)).astype(np.uint32)
    least = np.full(hashes, 0xFFFFFFFF, np.uint32)
    step = (1 << 19) // hashes
    for i in range(0, len(short), step):
        hashed = _MULTIPLIERS[:hashes, None] * short[None, i:i + step]
        hashed += _OFFSETS[:hashes, None]
        np.minimum(least, hashed.min(axis=1), out=least)
    return least


def packed(least: np.ndarray) -> np.ndarray:
    """The lowest bits of minima as planes of 64-bit integers, one plane after another."""
    return np.concatenate([np.packbits((least >> np.uint32(b)) & np.uint32(1)) for b in range(BITS)]).view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = _WordHashes()
    for batch in batches:
        sizes, keys, bands, planes = [], [], [], []
        for text in batch["text"].cast(pa.binary()):
            found = shingles(text.as_py(), hashes)
            sizes.append(len(found))
            if not len(found):
                keys.append(None), bands.append(None), planes.append(None)
                continue
            keys.append(xxhash.xxh3_128_digest(found.tobytes()))
            least = minima(found)
            rows = least.reshape(-1, BAND_ROWS)
            bands.append([xxhash.xxh3_64_intdigest(row.tobytes(), seed=i) - (1 << 63) for i, row in enumerate(rows)])
            planes.append(packed(least))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
             pa.array(bands, pa.list_(pa.int64())), pa.array(planes, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_key", "bands", "planes"])


def _fine_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = _WordHashes()
    for batch in batches:
        planes = [packed(minima(shingles(t.as_py(), hashes), FINE_HASHES)) for t in batch["text"].cast(pa.binary())]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["bands"], pa.array(planes, pa.list_(pa.int64()))],
                                         ["node", "bands", "fine"])


def similarity(one: Column, two: Column) -> Column:
    """Estimated Jaccard similarity from two packed signatures, corrected for chance matches."""
    words = HASHES // 64
    unlike = [F.get(one, F.lit(i)).bitwiseXOR(F.get(two, F.lit(i))) for i in range(BITS * words)]
    differ = sum((F.bit_count(reduce(Column.bitwiseOR, unlike[w::words])) for w in range(words)), F.lit(0))
    chance = 1 / (1 << BITS)
    return ((1 - differ / HASHES) - chance) / (1 - chance)


def _alike(cell: pa.Table) -> pa.Table:
    """Pairs from different groups in one cell of a band whose fine estimate comes near the threshold.

    Pairs that share several bands are only returned in the one with the lowest key.
    """
    def matrix(name: str) -> np.ndarray:
        return cell[name].combine_chunks().flatten().to_numpy().reshape(cell.num_rows, -1)

    ids, groups, blocks = (cell[n].to_numpy() for n in ("a", "group_a", "block"))
    bands, planes, band = matrix("bands"), matrix("fine").view(np.uint64).reshape(cell.num_rows, BITS, -1), cell["band"][0].as_py()
    chance = 1 / (1 << BITS)
    most = (1 - chance) * (1 - PERCENT / 100 + FINE_SLACK) * FINE_HASHES
    one_block = (blocks == blocks[0]).all()
    found_a, found_b = [], []
    for row in range(cell.num_rows):
        others = np.flatnonzero((groups < groups[row]) & (one_block | (blocks != blocks[row])))
        differ = np.bitwise_count(np.bitwise_or.reduce(planes[others] ^ planes[row], axis=1)).sum(axis=1, dtype=np.int64)
        others = others[differ <= most]
        shared = np.where(bands[others] == bands[row], bands[row], np.iinfo(np.int64).max)
        others = others[shared.min(axis=1) == band]
        found_a.append(np.full(len(others), ids[row]))
        found_b.append(ids[others])
    return pa.table({"a": np.concatenate(found_a), "b": np.concatenate(found_b)})


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes, last, theirs = _WordHashes(), None, None
    for batch in batches:
        linked = []
        for text_a, text_b in zip(batch["text_a"].cast(pa.binary()), batch["text_b"].cast(pa.binary())):
            text_b = text_b.as_py()
            if theirs is None or text_b != last:
                last, theirs = text_b, shingles(text_b, hashes)
            mine = shingles(text_a.as_py(), hashes)
            both = len(np.intersect1d(mine, theirs, assume_unique=True))
            linked.append(100 * both >= PERCENT * (len(mine) + len(theirs) - both))
        keep = pa.array(linked, pa.bool_())
        yield pa.RecordBatch.from_arrays([batch["a"].filter(keep), batch["b"].filter(keep)], ["a", "b"])


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) whose ``texts`` (doc_id, text) reach the threshold on their full sets.

    The text of ``b``, which many pairs may share, is joined last, so that Spark
    can split the pairs of a frequent ``b``.
    """
    first = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    both = first.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return saved(both.select("a", "b", "text_a", "text_b").mapInArrow(_compare, "a long, b long"), "confirmed")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) into near-duplicate components.

    Returns doc_id, n_shingles, component_id (smallest doc_id that links reach)
    and kept (whether the row has that doc_id).  Null, empty and blank texts have
    no shingles and are linked with nothing.  Repeated rows with one doc_id count
    as one document, linked by each of their texts.  Rows without a doc_id link
    nothing: they follow a document whose set equals theirs, else they are kept.
    An empty table gives an empty result; other columns of
    ``docs`` are ignored.
    """
    share_library(docs.sparkSession)
    signed = saved(docs.select("doc_id", "text").mapInArrow(
        _signatures, "doc_id long, n_shingles long, set_key binary, bands array<long>, planes array<long>"), "signatures")
    usable = signed.where("doc_id is not null and set_key is not null")
    classes = saved(usable.groupBy("set_key").agg(F.min(F.struct("doc_id", "bands", "planes")).alias("first"))
                    .select("set_key", "first.*"), "classes")
    banded = classes.select(F.col("doc_id").alias("a"), F.explode("bands").alias("band"))
    leaders = (banded.groupBy("band").agg(F.min("a").alias("b"), F.max("a").alias("most"))
               .where("b < most").select("band", "b"))
    members = saved(banded.join(leaders, "band"), "members")

    likely = PERCENT / 100 - SLACK
    mine, theirs = (classes.select(F.col("doc_id").alias(k), F.col("planes").alias(f"planes_{k}")) for k in "ab")
    alike = similarity(F.col("planes_a"), F.col("planes_b"))
    closest = saved(members.where("a <> b").select("a", "b").distinct().join(mine, "a").join(theirs, "b")
                    .withColumn("score", alike).where(F.col("score") >= likely)
                    .groupBy("a").agg(F.max(F.struct("score", (-F.col("b")).alias("least"))).alias("best"))
                    .select("a", (-F.col("best.least")).alias("b")), "closest")
    texts = docs.select("doc_id", "text")
    links = confirmed(closest, texts).unionByName(_shared_ids(usable, classes))
    grouped = saved(components(links), "grouped")

    placed = (members.join(grouped, F.col("a") == F.col("node"), "left")
              .select("band", "a", F.coalesce("component", "a").alias("group_a")))
    split = (placed.groupBy("band").agg(F.min("group_a").alias("low"), F.max("group_a").alias("high"), F.count("*").alias("size"))
             .where("low < high").select("band", F.expr(f"(size - 1) div {BLOCK}").alias("last_block")))
    unsettled = saved(placed.join(split, "band"), "unsettled")
    wanted = unsettled.select(F.col("a").alias("doc_id")).distinct().join(classes.select("doc_id", "bands"), "doc_id")
    fine = saved(texts.join(wanted, "doc_id").select("doc_id", "text", "bands")
                 .mapInArrow(_fine_signatures, "node long, bands array<long>, fine array<long>"), "fine-signatures")
    cells = (unsettled.withColumn("block", F.pmod(F.xxhash64("a"), F.col("last_block") + 1))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), "last_block")))
             .withColumn("cell", F.struct(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
             .join(fine, F.col("a") == F.col("node")).select("band", "cell", "block", "a", "group_a", "bands", "fine"))
    further = saved(cells.groupBy("band", "cell").applyInArrow(_alike, "a long, b long")
                    .distinct().join(closest, ["a", "b"], "left_anti"), "further")
    if not further.isEmpty():
        grouped = components(links.unionByName(confirmed(further, texts)))

    reached = (classes.join(grouped, F.col("doc_id") == F.col("node"), "left")
               .select(F.col("set_key").alias("key"), F.coalesce("component", "doc_id").alias("reached")))
    component = F.coalesce("reached", "doc_id")
    return (signed.join(reached, F.col("set_key") == F.col("key"), "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component).alias("kept")))


def _shared_ids(usable: DataFrame, classes: DataFrame) -> DataFrame:
    """Links between the classes of rows that repeat a doc_id with other texts."""
    return (usable.select("doc_id", "set_key")
            .join(classes.select("set_key", F.col("doc_id").alias("node")), "set_key")
            .groupBy("doc_id").agg(F.max("node").alias("a"), F.min("node").alias("b")).where("b < a").select("a", "b"))
