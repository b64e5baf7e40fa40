"""Licence lookup by the digest of a canonical text.

Case, punctuation, white space, copyright lines, titles, list markers and spelling
variants vanish from a text before it is hashed, so that any copy of a known licence has the same
digest.  Whole documents and each of their lines are looked up by a hash join:
the former finds licence files, the latter notices such as a closing line that
names the licence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import md5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulametrics.llm.licence_texts import LICENCES, SPELLINGS, TITLE_WORDS
from aulametrics.llm.storage import share_library

_WORD = re.compile(r"[^\W_]+")
_COPYRIGHT = re.compile(r"\W*(?:copyright\b.*(?:\d{4}|©|\(c\)|[<\[])|©|\(c\)\s*\d{4}|all rights reserved\b)")
#: Numbers and letters of list items; at the end of a text, they belong to its last sentence.
_MARKER = re.compile(r"(?<!\S)\(?(?:\d{1,2}(?:\.\d{1,2})*|[a-z]|[ivx]{2,4})[.)](?=\s+\S)")
#: Addresses at which the Free Software Foundation was found over the years.
_ADDRESS = re.compile(r"\b(?:51\s+franklin\s+st|59\s+temple\s+pl|675\s+mass\s+ave)[^.]{0,80}?\busa\b")
_ONE_WORD = {a: b for a, b in SPELLINGS if " " not in a}
_TWO_WORDS = [(a, b) for a, b in SPELLINGS if " " in a]


def _one_spelling(words: list[str]) -> str:
    text = " ".join(words)
    for variant, usual in _TWO_WORDS:
        if variant in text:
            text = re.sub(rf"\b{variant}\b", usual, text)
    return text


def _words(line: str) -> list[str]:
    return [_ONE_WORD.get(w, w) for w in _WORD.findall(line)]


def _is_title(words: list[str]) -> bool:
    return all(w in TITLE_WORDS or w.isdigit() for w in words)


def canonical(text: str) -> tuple[str, list[str]]:
    """The words of a text in lower case and one spelling, without copyright lines: as a whole, and by line.

    The whole also lacks titles above the text and list markers.
    """
    kept = [line for line in text.lower().splitlines()
            if not ("copyright" in line or "©" in line or "(c)" in line or "all rights" in line) or not _COPYRIGHT.match(line)]
    lines = [_words(line) for line in kept]
    body = "\n".join(kept)
    if "free software foundation" in body:
        body = _ADDRESS.sub(" ", body)
    unmarked = _MARKER.sub(" ", body)
    whole = lines if unmarked == "\n".join(kept) else [_words(line) for line in unmarked.split("\n")]
    start = next((i for i, line in enumerate(whole) if not _is_title(line)), len(whole))
    return _one_spelling([w for line in whole[start:] for w in line]), [_one_spelling(line) for line in lines]


def digest(words: str) -> bytes | None:
    """Digest of a canonical text; None if it has no words."""
    return md5(words.encode(), usedforsecurity=False).digest() if words else None


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        index, whole, found = [], [], []
        for row, text in enumerate(batch["text"].to_pylist()):
            if text:
                words, lines = canonical(text)
                digests = [digest(words), *{digest(line) for line in lines}]
                index += [row] * len(digests)
                whole += [True] + [False] * (len(digests) - 1)
                found += digests
        yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(index, pa.int64())), pa.array(whole, pa.bool_()),
                                          pa.array(found, pa.binary())], ["found_id", "whole", "digest"])


def find_licences(docs: DataFrame, licences: list[tuple[str, str]] = LICENCES) -> DataFrame:
    """Known licences in every row of ``docs`` (doc_id, text).

    ``licences`` lists identifiers with the text of a licence or notice; of equal
    texts the last counts.  Returns doc_id, licence (of the document as a whole,
    else null) and notices (sorted identifiers that single lines give).  Null and
    blank texts have none, repeated rows with one doc_id share their findings, an
    empty table gives an empty result, and other columns are ignored.
    """
    share_library(docs.sparkSession)
    known = docs.sparkSession.createDataFrame(
        [(bytearray(d), name) for d, name in {digest(canonical(text)[0]): name for name, text in licences}.items()],
        "digest binary, known string")
    matches = (docs.select("doc_id", "text").mapInArrow(_digests, "found_id long, whole boolean, digest binary")
               .join(known, "digest").groupBy("found_id")
               .agg(F.min(F.when(F.col("whole"), F.col("known"))).alias("licence"),
                    F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("known")))).alias("notices")))
    return (docs.select("doc_id").join(matches, F.col("doc_id").eqNullSafe(F.col("found_id")), "left")
            .select("doc_id", "licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices")))
