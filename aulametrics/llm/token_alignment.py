"""Alignment of two tokenizers over a corpus, by fragments that compose.

A document is cut into byte ranges.  Each tokenizer cuts near the border of a range
where its own tokens cannot reach across, so the two need not agree on the place.
The tokens of a range make a fragment: an open head up to the first offset where
tokens of both end, closed groups between such offsets, and an open tail after the
last one.  Joining two neighbours aligns the tail of one with the head of the next,
and the order in which neighbours are joined does not matter.  So a very long
document is encoded in many tasks, and its fragments are joined in a tree.
"""

from __future__ import annotations

import json
import os
import pickle
import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulametrics.llm import piece_tokens
from aulametrics.llm.storage import by_size, saved, share_library

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = piece_tokens.VOCABULARY
#: Longer documents are cut into ranges of this many characters.
RANGE = 1 << 16
#: Distinct units of either vocabulary after which a task forgets those not met since the last time; it holds both at once.
REMEMBERED = 60_000
#: Neighbouring fragments that one task joins.
JOINED = 8

#: White space, other signs, then letters and digits: the byte-level tokenizer never joins two of these units.
_UNIT = re.compile(r"[^\S\x1c-\x1f]*(?:[^\w\s]|[_\x1c-\x1f])*[^\W_]*")
_UNIT_END = re.compile(r"(?<=[^\W_])(?=[\W_])|(?<=[\S\x1c-\x1f])(?=[^\S\x1c-\x1f])")

ALIGNED = "doc_id long, n_a long, n_b long, links binary, groups_sha256 string"
FRAGMENTS = "doc long, doc_id long, part long, fragment binary"


class ByteVocabulary(piece_tokens.UnitIds):
    """A byte-level vocabulary, and the ids of the units met so far."""

    def __init__(self, path: str, remembered: int = piece_tokens.REMEMBERED):
        super().__init__(remembered)
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.library.encode_special_tokens = True
        if self.library.normalizer is not None:
            raise ValueError("the vocabulary must leave texts as they are")
        # Bytes that print stand for themselves in the vocabulary, the others for characters from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        self.meanings = [b""] * self.library.get_vocab_size()
        for token, i in vocabulary.items():
            self.meanings[i] = bytes(byte_of[c] for c in token) if set(token) <= byte_of.keys() else token.encode()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        taken = [_UNIT.findall(text) for text in texts]
        self.forget()
        fresh = set().union(*taken).difference(self)
        self.update((unit, self.earlier[unit]) for unit in fresh & self.earlier.keys())
        fresh = list(fresh - self.earlier.keys())
        for i in range(0, len(fresh), 10_000):
            found = self.library.encode_batch_fast(fresh[i:i + 10_000], add_special_tokens=False)
            self.update((unit, array("I", e.ids).tobytes()) for unit, e in zip(fresh[i:], found))
        return [b"".join(map(self.__getitem__, units)) for units in taken]


class Pair:
    """Two vocabularies, and how the groups of their ids are written."""

    def __init__(self, byte_path: str, piece_path: str):
        self.a, self.b = ByteVocabulary(byte_path, REMEMBERED), piece_tokens.PieceVocabulary(piece_path, REMEMBERED)
        self.a_sizes, self.b_sizes = (np.array([len(m) for m in v.meanings]) for v in (self.a, self.b))
        self.written = [b"%d%c" % (i, end) for v, ends in ((self.a, b",|"), (self.b, b",;"))
                        for i in range(len(v.meanings)) for end in ends]

    def link(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """One number for each pair of ids."""
        return a * len(self.b.meanings) + b

    def write(self, tokens: Tokens, a_last: np.ndarray, b_last: np.ndarray) -> bytes:
        """The groups that end with the tokens at ``a_last`` and ``b_last``, as `a1,a2|b1;a3|b2,b3;`."""
        a, b = np.arange(len(tokens.a)), np.arange(len(tokens.b))
        order = np.empty(len(a) + len(b), np.int64)
        a_ends, b_ends = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_ends[a_last] = b_ends[b_last] = 1
        order[a + np.append(0, b_last + 1)[np.cumsum(a_ends) - a_ends]] = tokens.a * 2 + a_ends
        order[b + (a_last + 1)[np.cumsum(b_ends) - b_ends]] = (tokens.b + len(self.a.meanings)) * 2 + b_ends
        return b"".join(map(self.written.__getitem__, order.tolist()))


@lru_cache(maxsize=1)
def _pair(byte_name: str, piece_name: str) -> Pair:
    return Pair(SparkFiles.get(byte_name), SparkFiles.get(piece_name))


@dataclass(slots=True)
class Tokens:
    """Ids of both tokenizers, with the offsets in the document where their bytes end."""

    a: np.ndarray
    a_ends: np.ndarray
    b: np.ndarray
    b_ends: np.ndarray

    def part(self, a: slice, b: slice) -> Tokens:
        return Tokens(self.a[a], self.a_ends[a], self.b[b], self.b_ends[b])

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(*(np.concatenate([getattr(self, n), getattr(other, n)]) for n in self.__slots__))


@dataclass(slots=True)
class Fragment:
    """Aligned tokens of a byte range.

    Without a common end all tokens are in ``head`` and there is no ``tail``; at the
    start of a document, which is a common end, ``head`` is empty instead.
    """

    head: Tokens
    tail: Tokens | None = None
    groups: tuple[bytes, ...] = ()
    links: tuple[np.ndarray, ...] = ()
    n_a: int = 0
    n_b: int = 0
    #: Whether the tokens stand for exactly the bytes of the text.
    exact: bool = True


def align(tokens: Tokens, pair: Pair, closed: bool = False) -> Fragment:
    """The fragment of ``tokens``; if ``closed``, a group starts with the first of them."""
    if not len(tokens.a) or not len(tokens.b):
        return Fragment(nothing(), tokens) if closed else Fragment(tokens)
    start = min(tokens.a_ends[0], tokens.b_ends[0])
    ends = np.zeros((2, max(tokens.a_ends[-1], tokens.b_ends[-1]) - start + 1), bool)
    ends[0, tokens.a_ends - start] = ends[1, tokens.b_ends - start] = True
    a_last, b_last = np.flatnonzero(ends[1, tokens.a_ends - start]), np.flatnonzero(ends[0, tokens.b_ends - start])
    if not len(a_last):
        return Fragment(nothing(), tokens) if closed else Fragment(tokens)
    a_from, b_from = (0, 0) if closed else (a_last[0] + 1, b_last[0] + 1)
    a_to, b_to = a_last[-1] + 1, b_last[-1] + 1
    if not closed:
        a_last, b_last = a_last[1:], b_last[1:]
    inner = tokens.part(slice(a_from, a_to), slice(b_from, b_to))
    return Fragment(tokens.part(slice(a_from), slice(b_from)), tokens.part(slice(a_to, None), slice(b_to, None)),
                    (pair.write(inner, a_last - a_from, b_last - b_from),) if len(a_last) else (),
                    (pair.link(tokens.a[a_last], tokens.b[b_last]),), len(inner.a), len(inner.b))


def join(left: Fragment, right: Fragment, pair: Pair) -> Fragment:
    """The fragment of two neighbouring ranges.  It is the same however neighbours are grouped."""
    middle = align((left.head if left.tail is None else left.tail) + right.head, pair, left.tail is not None)
    parts = [left, middle, right]
    return Fragment(middle.head if left.tail is None else left.head, middle.tail if right.tail is None else right.tail,
                    tuple(g for p in parts for g in p.groups), tuple(x for p in parts for x in p.links),
                    sum(p.n_a for p in parts), sum(p.n_b for p in parts), left.exact and right.exact)


def nothing() -> Tokens:
    """No tokens."""
    return Tokens(*(np.zeros(0, np.int64) for _ in range(4)))


def read(texts: list[tuple[str, str, int, int]], pair: Pair) -> list[Fragment]:
    """Fragments of byte ranges: text for either tokenizer, and the offset in the document where each starts."""
    found = []
    ids = zip(pair.a.encode([t[0] for t in texts]), pair.b.encode_parts([t[1] for t in texts]))
    for (_, b_text, a_start, b_start), both in zip(texts, ids):
        a, b = (np.frombuffer(x, "<u4").astype(np.int64) for x in both)
        tokens = Tokens(a, np.cumsum(pair.a_sizes[a]) + a_start, b, np.cumsum(pair.b_sizes[b]) + b_start)
        # Neither vocabulary changes characters, but one writes a blank as a longer one that texts may hold as well.
        exact = piece_tokens.BLANK not in b_text
        found.append(align(tokens, pair, a_start == b_start == 0) if exact else Fragment(nothing(), exact=False))
    pair.b.check()
    return found


def ranges(text: str, pair: Pair, size: int = RANGE) -> Iterator[tuple[str, str, int, int]]:
    """Cut a text into ranges of about ``size`` characters, each where one of the two tokenizers must end a token."""
    starts = (0, 0)
    offsets = (0, 0)
    for border in range(size, len(text) + size, size):
        a = _UNIT_END.search(text, max(border, starts[0])) if border < len(text) else None
        ends = a.start() if a else len(text), pair.b.next_cut(text, max(border, starts[1]))
        parts = text[starts[0]:ends[0]], text[starts[1]:ends[1]]
        if any(parts):
            yield *parts, *offsets
        starts, offsets = ends, tuple(o + len(p.encode()) for o, p in zip(offsets, parts))


def _result(doc_ids: list, fragments: list[Fragment]) -> pa.RecordBatch:
    """Rows of ``ALIGNED`` for whole documents."""
    rows = []
    for f in fragments:
        text = b"".join(f.groups)[:-1] if f.exact else b""
        rows.append((f.n_a, f.n_b, np.concatenate(f.links).astype("<i8").tobytes(), sha256(text).hexdigest()) if text
                    else (0, 0, b"", ""))
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_ids, pa.int64()), *(pa.array(c, t) for c, t in zip(
            zip(*rows) if rows else [[]] * 4, (pa.int64(), pa.int64(), pa.binary(), pa.string())))],
        ["doc_id", "n_a", "n_b", "links", "groups_sha256"])


def _whole(names: tuple[str, str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text", 1 << 20):
            texts = [f" {t}" if t else "" for t in batch["text"].to_pylist()]
            yield _result(batch["doc_id"].to_pylist(), read([(t, t, 0, 0) for t in texts], _pair(*names)))
    return whole


def _cut(names: tuple[str, str], size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            for doc, doc_id, text in zip(*(batch[c].to_pylist() for c in ("doc", "doc_id", "text"))):
                parts = [(doc, doc_id, i, *part) for i, part in enumerate(ranges(f" {text}", _pair(*names), size))]
                yield pa.RecordBatch.from_pylist([dict(zip(("doc", "doc_id", "part", "a_text", "b_text", "a_start", "b_start"), p))
                                                  for p in parts], pa.schema([("doc", pa.int64()), ("doc_id", pa.int64()), ("part", pa.int64()),
                                                                              ("a_text", pa.string()), ("b_text", pa.string()),
                                                                              ("a_start", pa.int64()), ("b_start", pa.int64())]))
    return cut


def _read_ranges(names: tuple[str, str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "a_text", 1 << 20):
            texts = list(zip(*(batch[c].to_pylist() for c in ("a_text", "b_text", "a_start", "b_start"))))
            fragments = pa.array(map(pickle.dumps, read(texts, _pair(*names))), pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("doc", "doc_id", "part")), fragments],
                                             ["doc", "doc_id", "part", "fragment"])
    return read_ranges


def _joined(names: tuple[str, str]) -> Callable[[pa.Table], pa.Table]:
    def joined(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        one = reduce(lambda left, right: join(left, right, _pair(*names)), map(pickle.loads, table["fragment"].to_pylist()))
        return table.slice(0, 1).select(["doc", "doc_id"]).append_column(
            "part", pa.array([table["part"][0].as_py() // JOINED], pa.int64())).append_column("fragment", pa.array([pickle.dumps(one)], pa.binary()))
    return joined


def _ended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_id, fragment in zip(batch["doc_id"].to_pylist(), batch["fragment"]):
            yield _result([doc_id], [pickle.loads(fragment.as_py())])


def align_texts(docs: DataFrame, tokenizer_dir: str, size: int = RANGE) -> DataFrame:
    """Groups and links of each text of ``docs`` (doc_id, text), one row each: the columns of ``ALIGNED``.

    ``links`` holds one 64-bit number for each link, and ``groups_sha256`` the digest
    of the groups as `a1,a2|b1;a3|b2,b3`.  A text that is null or empty, or whose
    bytes the tokens do not give back, has neither.
    """
    spark, names = docs.sparkSession, (BYTE_VOCABULARY, PIECE_VOCABULARY)
    share_library(spark)
    for name in names:
        spark.sparkContext.addFile(os.path.join(tokenizer_dir, name))
    docs = docs.select("doc_id", "text")
    is_long = F.coalesce(F.char_length("text") > size, F.lit(False))
    parts = (docs.where(is_long).select(F.monotonically_increasing_id().alias("doc"), "doc_id", "text")
             .mapInArrow(_cut(names, size), "doc long, doc_id long, part long, a_text string, b_text string, a_start long, b_start long")
             .repartition("doc", "part"))
    fragments = saved(parts.mapInArrow(_read_ranges(names), FRAGMENTS), "fragments")
    last = fragments.agg(F.max("part")).first()[0] or 0
    while last:
        fragments = fragments.groupBy("doc", F.expr(f"part div {JOINED}")).applyInArrow(_joined(names), FRAGMENTS)
        last //= JOINED
        if not last:
            fragments = saved(fragments, "whole-fragments")  # so that no task keeps two Python workers with vocabularies
    return docs.where(~is_long).mapInArrow(_whole(names), ALIGNED).unionByName(fragments.mapInArrow(_ended, ALIGNED))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_size(batches, "links"):
        links, counts = np.unique(np.frombuffer(b"".join(batch["links"].to_pylist()), "<i8"), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(links), pa.array(counts)], ["link", "n"])


def _summed(known: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, counts, best = known.value
        for batch in by_size(batches, "links"):
            sizes = np.array([len(x.as_py()) // 8 for x in batch["links"]])
            at = np.searchsorted(links, np.frombuffer(b"".join(batch["links"].to_pylist()), "<i8"))
            ends = np.cumsum(sizes)
            sums = [np.append(0, np.cumsum(values[at]))[[ends, ends - sizes]] for values in (best, counts)]
            size, (n_best, count_sum) = pa.array(sizes, pa.int64()), (pa.array(s[0] - s[1], pa.int64()) for s in sums)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_a"], batch["n_b"], size, size, n_best, count_sum, batch["groups_sha256"]],
                                             ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])
    return summed


def link_tokens(docs: DataFrame, tokenizer_dir: str, size: int = RANGE) -> DataFrame:
    """How the tokens of two tokenizers meet in each text of ``docs`` (doc_id, text).

    Returns for each row doc_id, n_a and n_b (tokens), n_groups, n_links (tokens
    of both that end together), n_best (links of an id pair that is the most
    frequent of the corpus for its second id, ties included), count_sum (how often
    the corpus has the pair, summed over links) and groups_sha256.  Texts that are
    null, empty or not given back by the tokens have zeros and an empty digest.
    Repeated rows count each, rows without a doc_id are treated like any other, an
    empty table gives an empty result, and other columns are ignored.

    Of two tokens that end together one is the end of the other, so the pairs are
    fewer than the bytes of all tokens of both vocabularies times two: at most a few
    million, whatever the size of the corpus.  That table is sent to all tasks.
    """
    aligned = saved(align_texts(docs, tokenizer_dir, size), "aligned-texts")
    pairs = aligned.mapInArrow(_counted, "link long, n long").groupBy("link").agg(F.sum("n").alias("n")).toArrow().sort_by("link")
    links, counts = (pairs[c].to_numpy() for c in ("link", "n"))
    of_b = links % _pieces(tokenizer_dir)
    highest = np.zeros(of_b.max(initial=0) + 1, np.int64)
    np.maximum.at(highest, of_b, counts)
    known = docs.sparkSession.sparkContext.broadcast((links, counts, (counts == highest[of_b]).astype(np.int64)))
    return aligned.mapInArrow(_summed(known), "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                                              "count_sum long, groups_sha256 string")


def _pieces(tokenizer_dir: str) -> int:
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=os.path.join(tokenizer_dir, PIECE_VOCABULARY)).get_piece_size()
