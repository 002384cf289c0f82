"""Near-duplicate classes against all pairs compared by brute force; signatures; components."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from staylens.llm import near_duplicates
from staylens.llm.bag_minhash import signatures
from staylens.llm.graphs import components
from staylens.llm.near_duplicates import near_duplicate_classes


def test_signatures_agree_as_often_as_the_weighted_sets_overlap():
    rng = np.random.default_rng(1)
    element = rng.integers(0, 2**63, 300).astype(np.uint64)
    a = rng.integers(0, 40, 300)
    b = np.where(rng.random(300) < 0.7, a, rng.integers(0, 40, 300))
    owner = np.repeat([0, 1], [(a > 0).sum(), (b > 0).sum()])
    out = signatures(owner, np.concatenate([element[a > 0], element[b > 0]]), np.concatenate([a[a > 0], b[b > 0]]), 2, 9000)
    assert (out[0] == out[1]).mean() == pytest.approx(np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.02)


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 230)] + [(5, 5)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 141)} | {i: 7 for i in [7, *range(200, 230)]}


def shingles(text: str | None) -> Counter:
    words = (text or "").lower().split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def brute_force(rows: list[tuple]) -> dict[int, int]:
    bags = {i: shingles(t) for i, t, *_ in rows}
    label = {i: i for i in bags}
    for i in bags:
        for j in bags:
            if i < j and sum((bags[i] & bags[j]).values()) >= 0.8 * sum((bags[i] | bags[j]).values()):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = {k: new if v == old else v for k, v in label.items()}
    return label


def corpus() -> list[tuple]:
    """Made-up families of texts with more and more changed words, and odd rows."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    rows = [(0, None, "x"), (1, "", None), (2, " \n ", "x"), (3, "Two words", "x"), (4, "two WORDS", "x"),
            (5, "again " * 3000, "x"), (6, "again " * 2900, "x"), (7, "again " * 900, "x")]
    for family in range(5):
        base = [word() for _ in range(rng.choice([40, 200]))]
        for copy in range(30):
            text = [w if rng.random() > copy / 600 else word() for w in base]
            rows.append((100 * family + copy + 10, " ".join(text), "x"))
    return rows


@pytest.mark.parametrize("paired", [near_duplicates.PAIRED_MEMBERS, 1])
def test_classes_equal_brute_force(spark, monkeypatch, paired):
    monkeypatch.setattr(near_duplicates, "PAIRED_MEMBERS", paired)
    monkeypatch.setattr(near_duplicates, "TILE", 8)
    rows = corpus()
    got = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string, class_id string")).collect()
    assert {r.doc_id: r.class_id for r in got} == brute_force(rows)
    assert len(got) == len(rows)


def test_repeated_rows_null_ids_and_no_rows(spark):
    rows = [(1, "some text"), (1, "some text"), (None, "some text")]
    got = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [tuple(r) for r in got.collect()] == [(1, 1), (1, 1)]
    assert near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).collect() == []
