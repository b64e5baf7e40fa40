"""Encoding and decoding with merge-type SentencePiece vocabularies.

A text starts as its characters.  An agenda holds every adjacent pair of symbols
that together form a piece, ordered by the score of that piece and then by
position; the best pair is merged and its new neighbours join the agenda, until
it is empty.  What is no piece then is written as bytes.

A text is merged in units that no piece crosses, such as a word with the blanks
before it.  A task merges each distinct unit once and compares the results with
the sentencepiece library, in the Arrow batch where the units first occur.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from aulametrics.llm.storage import by_size, share_library

VOCABULARY = "piece_bpe_32k.model"
#: How the vocabulary writes a blank.
BLANK = "▁"
#: Distinct units after which a task forgets those that it has not met since the last time.
REMEMBERED = 100_000
#: Longer units are merged in parts and not remembered.
LONG_UNIT = 1_000

#: Ways to take a text apart, the finest first: blanks with letters or with other signs, or with all up to the next blank.
_UNITS = (re.compile(r" *[^\W\d_²³¹]+| *(?:[^\w ]|[\d_²³¹])+| +"), re.compile(" *[^ ]+| +"))


def _one_mark_per_byte(error: UnicodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("one-mark-per-byte", _one_mark_per_byte)


class UnitIds(dict):
    """Ids of the units met so far: unit -> little-endian 32-bit ids."""

    def __init__(self, remembered: int = REMEMBERED):
        super().__init__()
        self.remembered = remembered
        #: Units met before the last ones were laid aside.
        self.earlier: dict[str, bytes] = {}

    def forget(self) -> None:
        """Drop units not met for long, if there are too many."""
        if len(self) > self.remembered:
            self.earlier = dict(self)
            self.clear()


class PieceVocabulary(UnitIds):
    """A vocabulary of the merge type, and the ids of the units met so far."""

    def __init__(self, path: str, remembered: int = REMEMBERED):
        super().__init__(remembered)
        from sentencepiece import SentencePieceProcessor

        self.library = library = SentencePieceProcessor(model_file=path)
        ids = range(library.get_piece_size())
        names = [library.id_to_piece(i) for i in ids]
        self.special = [i for i in ids if library.is_control(i)]
        self.of_byte = {int(names[i][1:-1], 16): i for i in ids if library.is_byte(i)}
        of_byte = {i: bytes([b]) for b, i in self.of_byte.items()}
        self.ids = {names[i]: i for i in ids
                    if i not in self.special and i not in of_byte and not library.is_unknown(i)}
        falling = sorted({-library.get_score(i) for i in self.ids.values()})
        order = {score: n for n, score in enumerate(falling)}
        #: Pieces that start with the blank that the library puts before a text.
        self.led = {i for piece, i in self.ids.items() if piece[0] == BLANK}
        #: Place of each piece in the agenda; pieces of one score share it.
        self.order = {piece: order[-library.get_score(i)] for piece, i in self.ids.items()}
        self.unchecked: list[str] = []
        self.joined = {pair for piece in self.ids for pair in pairwise(piece)}
        pairs = ["".join(pair).replace(BLANK, " ") for pair in self.joined]
        self.units = next((u for u in _UNITS if all(map(u.fullmatch, pairs))), None)
        if len(self.of_byte) < 256 or not self.units:
            raise ValueError("the vocabulary must have all bytes, and blanks only at the start of a piece")
        #: What each id stands for in a text.
        self.meanings = [b"" if i in self.special else of_byte[i] if i in of_byte else " ⁇ ".encode() if library.is_unknown(i)
                         else names[i].replace(BLANK, " ").encode() for i in ids]

    def merge(self, text: str) -> list[str]:
        """The symbols left of ``text``, in which blanks are written as ``BLANK``, when no pair can be merged."""
        order, last = self.order, len(self.order)
        symbols = list(text)
        agenda = [order.get(a + b, last) for a, b in pairwise(text)]
        while agenda and (best := min(agenda)) < last:
            i = agenda.index(best)
            symbols[i] += symbols.pop(i + 1)
            del agenda[i]
            if i:
                agenda[i - 1] = order.get(symbols[i - 1] + symbols[i], last)
            if i < len(agenda):
                agenda[i] = order.get(symbols[i] + symbols[i + 1], last)
        return symbols

    def merge_long(self, text: str) -> list[str]:
        """As ``merge``, with a heap for the agenda."""
        symbols, last = list(text), len(text)
        before, after = array("q", range(-1, last - 1)), array("q", range(1, last + 1))
        # An entry is one number: place of the piece, position of the left symbol, length of the piece.
        width = last + 1
        agenda = [(place * width + i) * width + 2 for i, (a, b) in enumerate(pairwise(text))
                  if (place := self.order.get(a + b)) is not None]
        heapify(agenda)
        while agenda:
            entry, length = divmod(heappop(agenda), width)
            left = entry % width
            right = after[left]
            if not symbols[left] or right == last or len(symbols[left]) + len(symbols[right]) != length:
                continue  # one of the two has been merged otherwise
            symbols[left] += symbols[right]
            symbols[right] = ""
            after[left] = following = after[right]
            if following < last:
                before[following] = left
            for a, b in ((before[left], left), (left, following)):
                if a >= 0 and b < last:
                    pair = symbols[a] + symbols[b]
                    if (place := self.order.get(pair)) is not None:
                        heappush(agenda, (place * width + a) * width + len(pair))
        return [s for s in symbols if s]

    def _spans(self, unit: str) -> Iterator[str]:
        """Parts of ``unit`` that no piece can join."""
        start = 0
        for i, pair in enumerate(pairwise(unit), 1):
            if pair not in self.joined:
                yield unit[start:i]
                start = i
        yield unit[start:]

    def _ids(self, symbols: Iterable[str]) -> list[int]:
        found = []
        for symbol in symbols:
            one = self.ids.get(symbol)
            found += [one] if one is not None else [self.of_byte[b] for b in symbol.encode()]
        return found

    def __missing__(self, unit: str) -> bytes:
        if unit in self.earlier:
            self[unit] = self.earlier[unit]
            return self[unit]
        text = unit.replace(" ", BLANK)
        if len(unit) > LONG_UNIT:
            return b"".join(array("I", self._ids(self.merge_long(span))).tobytes() for span in self._spans(text))
        self[unit] = array("I", self._ids(self.merge(text))).tobytes()
        self.unchecked.append(unit)
        return self[unit]

    def check(self) -> None:
        """Compare units met since the last check with the library."""
        # The library puts a blank before a text, but none before an empty one.
        units = [u for u in self.unchecked if u[0] == " " != u]
        for unit, ids in zip(units, self.library.encode([u[1:] for u in units], num_threads=1)):
            if array("I", ids).tobytes() != self[unit]:
                raise ValueError(f"the sentencepiece library encodes {unit[1:]!r} otherwise; is this a merge-type vocabulary?")
        self.unchecked.clear()
        self.forget()

    def encode_part(self, text: str) -> bytes:
        """Ids of a text that starts where no piece can reach across, as little-endian 32-bit integers."""
        return b"".join(map(self.__getitem__, self.units.findall(text.replace(BLANK, " "))))

    def encode_parts(self, texts: list[str]) -> list[bytes]:
        """As ``encode_part`` for each text; the library encodes most of the units not met so far, all in one go."""
        taken = [self.units.findall(text.replace(BLANK, " ")) for text in texts]
        self.forget()
        # The library puts a blank before a text, but none before an empty one.
        fresh = [u for u in set().union(*taken).difference(self, self.earlier) if u[0] == " " != u and len(u) <= LONG_UNIT]
        for i in range(0, len(fresh), 10_000):
            found = self.library.encode([u[1:] for u in fresh[i:i + 10_000]], num_threads=1)
            self.update((unit, array("I", ids).tobytes()) for unit, ids in zip(fresh[i:], found))
        return [b"".join(map(self.__getitem__, units)) for units in taken]

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text, without begin and end."""
        return self.encode_part(f" {text}") if text else b""

    def next_cut(self, text: str, start: int) -> int:
        """The first place from ``start`` on that no piece can reach across, or the end of ``text``."""
        for i in range(max(start, 1), len(text)):
            pair = text[i - 1:i + 1].replace(" ", BLANK)
            if (pair[0], pair[1]) not in self.joined:
                return i
        return len(text)

    def decode(self, ids: bytes) -> str:
        """The text that ``ids`` stand for; bytes that form no character turn into one U+FFFD each."""
        numbers = np.frombuffer(ids, "<u4")
        runs = np.split(numbers, np.flatnonzero(np.isin(numbers, self.special)))  # bytes of two runs form no character
        data = [b"".join(map(self.meanings.__getitem__, run.tolist())) for run in runs]
        first = next((i for i in numbers.tolist() if i not in self.special), None)
        text = "".join(run.decode(errors="one-mark-per-byte") for run in data)
        return text[1:] if first in self.led else text


@lru_cache(maxsize=1)
def vocabulary(name: str) -> PieceVocabulary:
    """The vocabulary that Spark has sent to this task under ``name``."""
    return PieceVocabulary(SparkFiles.get(name))


def _encoded(name: str, ends: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(name)
        first, last = (np.array([i], "<u4").tobytes() if ends else b"" for i in (words.library.bos_id(), words.library.eos_id()))
        for batch in by_size(batches, "text"):
            ids = [first + words.encode(t.as_py()) + last for t in batch["text"]]
            words.check()
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])
    return encoded


def encode(docs: DataFrame, tokenizer_dir: str, name: str = VOCABULARY, ends: bool = True) -> DataFrame:
    """Token ids of every text of ``docs`` (doc_id, text), exactly as the sentencepiece library gives.

    Returns doc_id and ids, the ids as little-endian unsigned 32-bit integers,
    between the ids for begin and end if ``ends``.  Null and empty texts have no
    others.  Repeated rows and rows without a doc_id are encoded like any other,
    an empty table gives an empty result, and other columns are ignored.  The
    vocabulary must be of the merge type and write unknown characters as bytes.
    """
    share_library(docs.sparkSession)
    docs.sparkSession.sparkContext.addFile(os.path.join(tokenizer_dir, name))
    return docs.select("doc_id", "text").mapInArrow(_encoded(name, ends), "doc_id long, ids binary")


def _decoded(name: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "ids"):
            texts = [vocabulary(name).decode(ids.as_py() or b"") for ids in batch["ids"]]
            yield batch.append_column("decoded", pa.array(texts, pa.string()))
    return decoded


def decode(encoded: DataFrame, tokenizer_dir: str, name: str = VOCABULARY) -> DataFrame:
    """Add ``decoded``, the text of the ids, to rows of doc_id and ids; null or no ids give an empty text."""
    share_library(encoded.sparkSession)
    encoded.sparkSession.sparkContext.addFile(os.path.join(tokenizer_dir, name))
    return encoded.select("doc_id", "ids").mapInArrow(_decoded(name), "doc_id long, ids binary, decoded string")
