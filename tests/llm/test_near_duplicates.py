"""Near-duplicate groups against all pairs of whole shingle sets."""

import random

import numpy as np

from aulametrics.llm.components import components
from aulametrics.llm.near_duplicates import _WordHashes, minima, near_duplicates, shingles


def shingle_set(text):
    words = [w for w in (text or "").translate({i: " " for i in range(9, 14)}).split(" ") if w]
    words = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in words]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {i: shingle_set(t) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for x in ids:
        for y in ids:
            both = len(sets[x] & sets[y])
            if x < y and both and 100 * both >= 75 * len(sets[x] | sets[y]) and root(x) != root(y):
                parent[max(root(x), root(y))] = min(root(x), root(y))
    return {i: (len(sets[i]), root(i), root(i) == i) for i in ids}


def made_up_rows(seed=3):
    """Texts edited a few words at a time, so that chains of links drift away from their start."""
    rng = random.Random(seed)
    vocabulary = [f"Wörd{i}" if i % 9 == 0 else f"w{i}" for i in range(4000)]
    rows = [(0, None), (1, ""), (2, " \n\t "), (3, "one two"), (4, "ONE  two"), (5, "a b c d e"), (6, "a b c d f"),
            (7, "one two"), (8, "word " * 300), (9, "word " * 7)]
    for _ in range(40):
        words = rng.choices(vocabulary, k=rng.choice([12, 40, 150, 400]))
        for _ in range(rng.choice([1, 2, 3, 12])):
            rows.append((len(rows), rng.choice([" ", "\n", "  "]).join(words)))
            for _ in range(rng.choice([0, 1, max(1, len(words) // 60), max(1, len(words) // 38)])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
    rng.shuffle(rows)
    return rows


def test_matches_all_pairs(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, a string, band int")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert found == brute_force(rows)


def test_repeated_and_missing_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(5, "a b c d e f"), (5, "a b c d e f"), (5, "u v w x y z"), (3, "u v w x y z"),
                                  (None, "a b c d e f"), (None, None)], "doc_id long, text string")
    found = sorted(((r.doc_id or 0), (r.component_id or 0), r.kept) for r in near_duplicates(docs).collect())
    assert found == [(0, 0, True), (0, 3, False), (3, 3, True), (5, 3, False), (5, 3, False), (5, 3, False)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_minima_estimate_similarity():
    hashes = _WordHashes()
    words = [b"w%d" % i for i in range(3000)]
    one, two = shingles(b" ".join(words[:2500]), hashes), shingles(b" ".join(words[500:]), hashes)
    assert abs(np.mean(minima(one, 1024) == minima(two, 1024)) - 1996 / 2996) < 0.05


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 60)] + [(500, 499), (499, 500), (3, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 60)} | {499: 499, 500: 499}
