"""Search results against scores of all vectors."""

import math
import random

from aulametrics.llm import vector_search
from aulametrics.llm.vector_search import search


def brute_force(rows, asked, k):
    good = {}
    for i, v in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            good[i] = [math.floor(256 * x) for x in max(v, good.get(("raw", i), v))]
    out = {}
    for q in asked:
        if q in good:
            scores = sorted((-sum(a * b for a, b in zip(good[q], v)), i) for i, v in good.items() if i != q)
            out.update({(q, n): (i, -s) for n, (s, i) in enumerate(scores[:k], 1)})
    return out


def test_matches_all_scores(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 300)
    monkeypatch.setattr(vector_search, "BATCH_ROWS", 7)
    rng = random.Random(2)
    rows = [(i, [rng.randint(-64, 64) / 64 for _ in range(6)]) for i in range(900)]
    rows += [(1000 + i, list(rows[3][1])) for i in range(200)]
    rows += [(2000, None), (2001, [0.0] * 6), (2002, [float("nan")] * 6), (2003, [None] * 6), (None, [0.5] * 6),
             (2004, [float("inf")] + [0.0] * 5), rows[5]]
    vectors = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<float>, rank int")
    asked = {i for i, _ in rows if i is not None and i % 50 in (0, 1, 3)}
    found = search(vectors, vectors.where("vec_id % 50 in (0, 1, 3)")).collect()
    assert {(r.query_id, r.rank): (r.vec_id, r.score) for r in found} == brute_force(rows, asked, 5)


def test_few_or_no_vectors(spark):
    one = spark.createDataFrame([(1, [0.5]), (2, [0.25])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in search(one, one).orderBy("query_id").collect()] == [(1, 1, 2, 8192), (2, 1, 1, 8192)]
    assert search(one.limit(0), one.limit(0)).count() == 0
