"""Targets against a plain loop, exact totals for each source, and the texts of the mix."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from staylens.llm import source_mixing
from staylens.llm.source_mixing import capped_targets, cycled_weights, mix_documents, mixed_texts

SCHEMA = "doc_id long, text string, source string, size int"


def filled(sizes: dict, weights: dict, most: float) -> dict:
    """Give every source its share, cap those above their limit, share the excess; one source at a time."""
    targets, open_, left = {}, set(sizes), float(sum(sizes.values()))
    while open_:
        level = left / sum(weights[s] for s in open_)
        over = [s for s in open_ if weights[s] * level >= most * sizes[s]]
        if not over:
            return targets | {s: weights[s] * level for s in open_}
        for s in over:
            targets[s] = most * sizes[s]
            left -= targets[s]
            open_.remove(s)
    return targets


def test_targets_equal_a_plain_loop(spark):
    rng = random.Random(3)
    for n in (1, 2, 7, 60):
        sizes = {f"s{i}": int(10 ** rng.uniform(0, 6)) for i in range(n)}
        weights = {s: rng.choice([1.0, 2.0, 3.0, 50.0]) for s in sizes}
        rows = [(s, sizes[s], weights[s]) for s in sizes]
        found = capped_targets(spark.createDataFrame(rows, "source string, source_size long, weight double")).collect()
        assert {r.source: r.target for r in found} == pytest.approx(filled(sizes, weights, 3.0))
        assert sum(r.target for r in found) == pytest.approx(sum(sizes.values()))


def test_weights_go_by_code_point_with_null_last(spark):
    names = ["b", "", "B", "é", "😀", "￿", None, *(f"x{i}" for i in range(30))]
    found = cycled_weights(spark.createDataFrame([(n,) for n in names], "source string").repartition(5), (1.0, 2.0, 3.0)).collect()
    ordered = sorted(names, key=lambda n: (n is None, n or ""))
    assert {r.source: r.weight for r in found} == {n: float(i % 3 + 1) for i, n in enumerate(ordered)}


def rows() -> list[tuple]:
    rng = random.Random(8)
    words = lambda n: "".join(rng.choice(["word", "é", "a-b"]) + rng.choice([" ", "\n", "  "]) for _ in range(n))
    made = [(i, words(rng.choice([0, 1, 5, 40])), rng.choice(["hot", "hot", "cold", None]), 1) for i in range(400)]
    return [*made, (400, words(5000), "cold", 2), (401, None, "empty", 3), (402, "one", "tiny", 4), made[7], made[7], (None, "no id", "cold", 5)]


@pytest.mark.parametrize("sent", [source_mixing.SENT_SOURCES, 0])
def test_each_source_meets_its_target(spark, monkeypatch, sent):
    monkeypatch.setattr(source_mixing, "SENT_SOURCES", sent)
    documents = spark.createDataFrame(rows(), SCHEMA)
    mix = mix_documents(documents, (1.0, 2.0, 3.0))
    found = mix.collect()
    assert sorted(map(str, found)) == sorted(map(str, mix_documents(documents.repartition(7), (1.0, 2.0, 3.0)).collect()))
    assert sorted((str(r.doc_id), r.size) for r in found) == sorted((str(i), len((t or "").split())) for i, t, _, _ in rows())
    sources = {r.source for r in found}
    sizes = {s: sum(r.size for r in found if r.source == s) for s in sources}
    weights = {s: float(i % 3 + 1) for i, s in enumerate(sorted(sources, key=lambda s: (s is None, s or "")))}
    assert {r.source: r.target for r in found} == pytest.approx(filled(sizes, weights, 3.0))
    for s in sources:
        assert sum(r.taken for r in found if r.source == s) == pytest.approx(filled(sizes, weights, 3.0)[s], abs=2)
    assert all(r.source_size == sizes[r.source] and 0 <= r.taken <= 3 * r.size for r in found)


def test_given_weights_and_the_mixed_texts(spark):
    documents = spark.createDataFrame([r for r in rows() if r[0] is not None], SCHEMA).dropDuplicates(["doc_id"])
    weights = spark.createDataFrame([("cold", 1.0), ("hot", 9.0), (None, 1.0)], "source string, weight double")
    mix = mix_documents(documents, weights, seed=5)
    by_id = {r.doc_id: r for r in mix.collect()}
    assert all(r.taken == 0 for r in by_id.values() if r.source in ("tiny", "empty"))
    texts = mixed_texts(documents, mix)
    assert texts.columns == ["doc_id", "text", "source", "size", "repetition"]
    counted = {r.doc_id: r.n for r in texts.groupBy("doc_id").agg(F.sum(source_mixing.word_count(F.col("text"))).alias("n")).collect()}
    assert counted == {i: r.taken for i, r in by_id.items() if r.taken}
    whole = {i: t for i, t, _, _ in rows()}
    assert all(whole[r.doc_id].startswith(r.text) for r in texts.collect())


def test_no_rows(spark):
    assert mix_documents(spark.createDataFrame([], SCHEMA), (1.0, 2.0, 3.0)).collect() == []
