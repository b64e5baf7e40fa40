"""Byte-pair encoding through a table of distinct words, and decoding.

A tokenizer that never merges across white space encodes a text word by word, so
each distinct word needs to be encoded only once:

1. Texts are packed into blocks of bounded size, one row each.  Each block lists its
   distinct words, sorted, in shards by a hash of the word.
2. A shard's lists from all blocks meet; every distinct word is encoded once, and
   each block gets back the ids in the order of its own list, without the words.
3. Each block puts the ids of its words in the place of the words.

Only word lists and ids cross the network beside one exchange of the texts.
Decoding looks the ids up in the table of pieces, which is as large as the
vocabulary and therefore held by every task.
"""

from __future__ import annotations

import os
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import accumulate
from zlib import compress, crc32, decompress

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulametrics.llm.storage import by_size, share_library

#: Bytes of text in a block, which one task holds together with its distinct words.
BLOCK_BYTES = 8 << 20
VOCABULARY = "word_bpe_49k.json"


@lru_cache(maxsize=1)
def _tokenizer(name: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(SparkFiles.get(name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def words_of(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space; those all in ASCII are in lower case unless special tokens may be present.

    Other words keep their capitals: the tokenizer composes letters and marks
    before it lower-cases them, and some compose in lower case only.
    """
    if not text:
        return []
    if b"<|" in text:
        return text.split()
    return text.lower().split() if text.isascii() else [w.lower() if w.isascii() else w for w in text.split()]


def _shards_of(texts: Iterable[bytes], shards: int) -> dict[int, list[bytes]]:
    """The sorted distinct words of ``texts`` in each shard that has any."""
    words, dealt = set(), defaultdict(list)
    for text in texts:
        words.update(words_of(text))
    for word in sorted(words):
        dealt[crc32(word) % shards].append(word)
    return dealt


def _packed(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, texts, held = [], [], 0
        block = TaskContext.get().partitionId() << 32

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.array([doc_ids], pa.list_(pa.int64())), pa.array([list(map(len, texts))], pa.list_(pa.int32())),
                 pa.array([pa.compress(b"".join(texts), "zstd", asbytes=True)], pa.binary())], ["block", "doc_ids", "sizes", "texts"])

        for batch in by_size(batches, "text", size):
            doc_ids += batch["doc_id"].to_pylist()
            texts += [t.as_py() or b"" for t in batch["text"].cast(pa.binary())]
            held += sum(map(len, texts[-batch.num_rows:]))
            if held >= size:
                yield row()
                doc_ids, texts, held, block = [], [], 0, block + 1
        if texts:
            yield row()
    return packed


def _texts(sizes: list[int], packed: bytes) -> Iterator[bytes]:
    """The texts of a block."""
    joined, start = pa.decompress(packed, sum(sizes), "zstd", asbytes=True), 0
    for size in sizes:
        yield joined[start:start + size]
        start += size


def _word_lists(shards: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, sizes, texts in zip(*(batch[c] for c in ("block", "sizes", "texts"))):
                dealt = _shards_of(_texts(sizes.as_py(), texts.as_py()), shards)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(dealt, pa.int32()), pa.array([block.as_py()] * len(dealt), pa.int64()),
                     pa.array([compress(b"\n".join(words), 1) for words in dealt.values()], pa.binary())], ["shard", "of_block", "words"])
    return lists


def _ids_of(words: list[bytes], name: str) -> Iterator[tuple[bytes, bytes]]:
    """Each word with its ids as little-endian 32-bit integers."""
    for i in range(0, len(words), 10_000):
        some = words[i:i + 10_000]
        found = _tokenizer(name).encode_batch_fast([w.decode() for w in some], add_special_tokens=False)
        yield from ((w, array("I", e.ids).tobytes()) for w, e in zip(some, found))


def _encoded_lists(name: str) -> Callable[[pa.Table], pa.Table]:
    def encoded(table: pa.Table) -> pa.Table:
        distinct = set()
        for words in table["words"]:
            distinct.update(decompress(words.as_py()).split(b"\n"))
        ids = dict(_ids_of(list(distinct), name))
        checks, counts, joined = [], [], []
        for words in table["words"]:
            listed = decompress(words.as_py())
            own = [ids[w] for w in listed.split(b"\n")]
            checks.append(crc32(listed))
            counts.append(compress(array("I", map(len, own)).tobytes(), 1))
            joined.append(compress(b"".join(own), 1))
        return pa.table({"shard": table["shard"], "of_block": table["of_block"], "words_crc32": pa.array(checks, pa.int64()),
                         "counts": pa.array(counts, pa.binary()), "word_ids": pa.array(joined, pa.binary())})
    return encoded


def _placed(shards: int, name: str) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def placed(blocks: pa.Table, lists: pa.Table) -> pa.Table:
        doc_ids, sizes, packed = (blocks[c][0].as_py() for c in ("doc_ids", "sizes", "texts"))
        dealt = _shards_of(_texts(sizes, packed), shards)
        ids = {}
        for row in range(lists.num_rows):
            shard, check, counts, joined = (lists[c][row].as_py() for c in ("shard", "words_crc32", "counts", "word_ids"))
            if crc32(b"\n".join(dealt.get(shard, ()))) == check:
                joined, start = decompress(joined), 0
                for word, end in zip(dealt.pop(shard), accumulate(array("I", decompress(counts)))):
                    ids[word] = joined[start:end]
                    start = end
        # A lost task that ran again may have packed its rows in another order; words without a list are encoded here.
        ids.update(_ids_of([w for words in dealt.values() for w in words], name))
        out = [b"".join(map(ids.__getitem__, words_of(text))) for text in _texts(sizes, packed)]
        return pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "ids": pa.array(out, pa.binary())})
    return placed


def encode(docs: DataFrame, tokenizer_dir: str, vocabulary: str = VOCABULARY) -> DataFrame:
    """Token ids of every text of ``docs`` (doc_id, text).

    Returns doc_id and ids, the ids as little-endian unsigned 32-bit integers,
    exactly as the tokenizer gives for the whole text without special tokens
    added.  Null and blank texts have no ids (an empty value), repeated rows and
    rows without a doc_id are encoded like any other, an empty table gives an
    empty result, and other columns are ignored.  The vocabulary must split at
    white space, drop it and lower-case its input.
    """
    spark = docs.sparkSession
    share_library(spark)
    spark.sparkContext.addFile(os.path.join(tokenizer_dir, vocabulary))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = total // BLOCK_BYTES + 1
    shards = 2 * count
    blocks = (docs.select("doc_id", "text").mapInArrow(_packed(BLOCK_BYTES), "block long, doc_ids array<long>, sizes array<int>, texts binary")
              .repartition(count, "block"))
    lists = (blocks.mapInArrow(_word_lists(shards), "shard int, of_block long, words binary").groupBy("shard")
             .applyInArrow(_encoded_lists(vocabulary), "shard int, of_block long, words_crc32 long, counts binary, word_ids binary"))
    return (blocks.groupBy("block").cogroup(lists.groupBy("of_block"))
            .applyInArrow(_placed(shards, vocabulary), "doc_id long, ids binary"))


def _joined_pieces(name: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(name)
        pieces = np.array([tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())], object)
        for batch in by_size(batches, "ids", 1 << 20):
            texts = [" ".join(pieces[np.frombuffer(ids, "<u4")].tolist()) for ids in batch["ids"].to_pylist()]
            yield batch.append_column("decoded", pa.array(texts, pa.string()))
    return joined


def decode(encoded: DataFrame, tokenizer_dir: str, vocabulary: str = VOCABULARY) -> DataFrame:
    """Add ``decoded`` to rows of doc_id and ids: the pieces of the ids, joined by blanks.

    No ids give an empty text.
    """
    share_library(encoded.sparkSession)
    encoded.sparkSession.sparkContext.addFile(os.path.join(tokenizer_dir, vocabulary))
    return encoded.select("doc_id", "ids").mapInArrow(_joined_pieces(vocabulary), "doc_id long, ids binary, decoded string")
