"""Groups, links and counts against a plain walk over the tokens of each whole text."""

import os
import random
from collections import Counter
from functools import reduce
from hashlib import sha256
from itertools import accumulate

import pytest

from aulametrics.llm.token_alignment import BYTE_VOCABULARY, PIECE_VOCABULARY, Pair, join, link_tokens, ranges, read

#: Made-up parts of texts with signs, rare letters, marks and unusual white space.
PARTS = ["a", "b", " ", "  ", "\n", "\r", ";", ")", "é", "你", "好", "\t", "'s", "(", "'ll", "the", "ing", "́", "\U0001f600", "1",
         "23", "\x00", "　", "X", "ß", "²", "_", "\x1c", "\x85", "<|endoftext|>", "don't", "³4"]


@pytest.fixture(scope="module")
def pair():
    return Pair(*(os.path.join(os.environ["TOKENIZER_DIR"], n) for n in (BYTE_VOCABULARY, PIECE_VOCABULARY)))


def walk(text, pair):
    """Groups of ids, as lists for both tokenizers; none if the tokens don't give the text back."""
    if not text:
        return []
    a, b = pair.a.library.encode(f" {text}", add_special_tokens=False).ids, pair.b.library.encode(text)
    parts = [[v.meanings[i] for i in ids] for v, ids in ((pair.a, a), (pair.b, b))]
    if any(b"".join(p) != f" {text}".encode() for p in parts):
        return []
    ends = [dict(zip(accumulate(map(len, p)), ids)) for p, ids in zip(parts, (a, b))]
    groups = []
    left = [list(e.items()) for e in ends]
    for end in sorted(ends[0].keys() & ends[1].keys()):
        group = []
        for tokens in left:
            size = next(n for n, (e, _) in enumerate(tokens, 1) if e == end)
            group.append([i for _, i in tokens[:size]])
            del tokens[:size]
        groups.append(group)
    return groups


def written(groups):
    return ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)


def test_fragments_compose_in_any_order(pair):
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choices(PARTS, k=rng.randrange(1, 25)))
        parts = read(list(ranges(f" {text}", pair, rng.randrange(1, 9))), pair)
        from_left = reduce(lambda x, y: join(x, y, pair), parts)
        from_right = reduce(lambda x, y: join(y, x, pair), parts[::-1])
        for whole in (from_left, from_right):
            assert b"".join(whole.groups)[:-1].decode() == written(walk(text, pair))


@pytest.mark.parametrize("size", [7, 1 << 16])
def test_equals_a_plain_walk(spark, pair, size):
    rng = random.Random(4)
    texts = [None, "", " ", "a▁b", "same text here", "same text here", "end\n\n", *("".join(rng.choices(PARTS, k=40)) for _ in range(30))]
    docs = spark.createDataFrame([(i, t, 5, b"") for i, t in enumerate(texts)] + [(None, "no id", 5, b"")],
                                 "doc_id long, text string, part long, links binary")
    groups = {i: walk(t, pair) for i, t in [*enumerate(texts), (None, "no id")]}
    counts = Counter((a[-1], b[-1]) for g in groups.values() for a, b in g)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    found = {r.doc_id: tuple(r)[1:] for r in link_tokens(docs, os.environ["TOKENIZER_DIR"], size).collect()}
    assert len(found) == len(groups)
    for i, g in groups.items():
        of = [counts[a[-1], b[-1]] for a, b in g]
        n_best = sum(n == best[b[-1]] for n, (_, b) in zip(of, g))
        assert found[i] == (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(g), n_best, sum(of),
                            sha256(written(g).encode()).hexdigest() if g else "")
    assert link_tokens(docs.limit(0), os.environ["TOKENIZER_DIR"]).count() == 0


def test_a_long_text_without_blanks(spark, pair):
    text = "".join(random.Random(5).choices(["abc", "12", "你好", "é", "-", "(x)"], k=60_000))
    row = link_tokens(spark.createDataFrame([(1, text)], "doc_id long, text string"), os.environ["TOKENIZER_DIR"]).first()
    assert row.groups_sha256 == sha256(written(walk(text, pair)).encode()).hexdigest()
