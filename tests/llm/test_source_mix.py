"""Water-filled targets against repeated resharing, and the words really taken."""

import random
import re

from aulametrics.llm.source_mix import mix_sources


def reshared(sizes, weights=(5, 2, 1), most=3):
    """Targets by the textbook loop: share, clamp, share the rest again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, free = {}, set(order)
    while True:
        left = sum(sizes.values()) - sum(target.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > most * sizes[s]}
        if not over:
            return target | share
        target |= {s: most * sizes[s] for s in over}
        free -= over


def test_targets_and_words_taken(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randint(1, 60), rng.choice(["big"] * 12 + ["a", "b", "c", "é", "", None]), 7)
            for i in range(3000)]
    rows += [(5000, None, "a", 7), (5001, " \n", "a", 7), (5002, "one two", "only", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    found = {r.doc_id: r for r in mix_sources(docs).collect()}
    sizes = {}
    for i, text, source, _ in rows:
        words = len(re.findall(r"[^ \t-\r]+", text or ""))
        assert found[i].size == words and found[i].taken <= 3 * words
        sizes[source] = sizes.get(source, 0) + words
    want = reshared(sizes)
    for source, size in sizes.items():
        mine = [found[i] for i, _, s, _ in rows if s == source]
        assert {r.source_size for r in mine} == {size}
        assert all(abs(r.target - want[source]) < 1e-6 * want[source] for r in mine)
        assert abs(sum(r.taken for r in mine) - want[source]) <= 60
    assert {r.doc_id: r.taken for r in mix_sources(docs).collect()} == {i: r.taken for i, r in found.items()}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix_sources(docs).count() == 0
