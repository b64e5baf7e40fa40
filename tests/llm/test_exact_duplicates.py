"""Exact duplicates against a plain grouping of the same small rows."""

import hashlib
import re
from collections import defaultdict

from aulametrics.llm.exact_duplicates import find_copies

#: Made-up texts: copies that differ in white space only, blank and null texts, a repeated row.
ROWS = [(1, "one two\nthree"), (2, "one  two three "), (3, "onetwothree"), (4, None), (5, " \t\n"),
        (6, ""), (7, "other text"), (7, "other text"), (8, "x" * 5000), (9, "x" * 4999 + "y"),
        (10, "x" * 5000), (11, "same length"), (12, "came length"), (13, "a\u00a0b"), (14, "ab"),
        (15, "été"), (16, "é té")]


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[ \t-\r]", "", text or "")].append((-len(text or ""), doc_id))
    return sorted((doc_id, min(groups[body])[1], len(groups[body]), doc_id == min(groups[body])[1],
                   hashlib.sha256(body.encode()).hexdigest())
                  for doc_id, text in rows for body in [re.sub(r"[ \t-\r]", "", text or "")])


def test_matches_plain_grouping(spark):
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in ROWS], "doc_id long, text string, copies int, kept string")
    assert sorted(map(tuple, find_copies(docs, digest_all=True).collect())) == expected(ROWS)
    partly = {r.doc_id: r for r in find_copies(docs).collect()}
    assert partly[7].text_sha256 and partly[14].text_sha256 is None and partly[14].keep_id == 14


def test_missing_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b"), (3, "ab"), (None, "c")], "doc_id long, text string")
    found = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in find_copies(docs).collect()}
    assert (None, None, 1, True) in found and len(found) == 3
    assert find_copies(docs.limit(0)).count() == 0
