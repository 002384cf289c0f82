"""Top-k search against sorting all scores."""

from __future__ import annotations

import math
import random

from staylens.llm import top_k_search
from staylens.llm.top_k_search import integer_vectors, top_k

SCHEMA = "vec_id long, embedding array<float>, score string"


def expected(rows: list[tuple], k: int, every: int) -> set[tuple]:
    good = {i: [math.floor(1024 * x) for x in v] for i, v, _ in rows
            if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in (i for i in good if i % every == 0):
        scores = sorted((-sum(a * b for a, b in zip(good[q], v, strict=False)), i) for i, v in good.items() if i != q)
        out |= {(q, r, i, -s) for r, (s, i) in enumerate(scores[:k], 1)}
    return out


def search(spark, rows, k, every):
    vectors = integer_vectors(spark.createDataFrame(rows, SCHEMA))
    queries = vectors.where(f"vec_id % {every} = 0").selectExpr("vec_id AS query_id")
    got = [tuple(r) for r in top_k(vectors, queries, k).collect()]
    assert len(got) == len(set(got))
    return set(got)


def test_equals_sorting_all_scores(spark, monkeypatch):
    monkeypatch.setattr(top_k_search, "BLOCK_VECTORS", 90)
    monkeypatch.setattr(top_k_search, "BLOCK_QUERIES", 7)
    rng = random.Random(3)
    single = lambda: rng.randint(-64, 64) / 64  # exact in 32 bits
    rows = [(i, [single() for _ in range(7)], "x") for i in range(300)]
    rows += [(i, [0.5] * 7, "x") for i in range(300, 400)]  # many copies of one vector
    rows += [(400, None, "x"), (401, [1.0, None], None), (402, [float("nan")] * 7, "x"), (403, [float("inf")] * 7, "x"),
             (None, [1.0] * 7, "x"), (404, [1.0, 1.0], "x"), (405, [], "x"), (406, [0.0] * 7, "x")]
    assert search(spark, rows, 5, 9) == expected(rows, 5, 9)


def test_fewer_vectors_than_asked_for(spark):
    rows = [(0, [-1.0, 0.5], "x"), (1, [1.0, 0.5], "x"), (2, [-1.0, 0.5], "x")]
    assert search(spark, rows, 10, 2) == expected(rows, 10, 2)
    assert search(spark, [], 10, 2) == set()
    assert search(spark, rows[:1], 10, 2) == set()
