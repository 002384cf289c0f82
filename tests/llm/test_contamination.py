"""Benchmark passages planted in made-up documents are found, copied or rephrased, and nothing else."""

from __future__ import annotations

import random

import numpy as np

from staylens.llm import contamination
from staylens.llm.contamination import common_words, contaminated_documents

DOCUMENTS, ITEMS = "doc_id long, text string, item_id string", "item_id long, text string"


def test_common_words_equals_dynamic_programming():
    rng = random.Random(1)
    for _ in range(50):
        a, b = ([rng.randint(0, 5) for _ in range(rng.randint(0, 70))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert common_words(np.array(a, int), np.array(b, int)) == table[-1][-1]


def test_words_are_numbered_as_by_plain_search():
    rng = np.random.default_rng(2)
    near = np.uint64(1 << 63) + np.arange(0, 40, 2, dtype=np.uint64)  # many terms with the same first bits
    terms = np.unique(np.concatenate([rng.integers(0, 1 << 64, 3000, np.uint64), near, np.array([0, (1 << 64) - 2], np.uint64)]))
    words = np.concatenate([rng.permutation(terms), terms + np.uint64(1), rng.integers(0, 1 << 64, 3000, np.uint64)])
    place = {term: i for i, term in enumerate(terms.tolist())}
    found = contamination.Benchmark(terms, [], []).numbers()(words)
    assert found.tolist() == [place.get(word, len(terms)) for word in words.tolist()]


def test_only_stretches_with_enough_common_words_are_compared_in_order(monkeypatch):
    compared = []
    monkeypatch.setattr(contamination, "common_words", lambda a, b: compared.append(b) or common_words(a, b))
    passage = np.arange(40)
    assert contamination._shared(passage, np.arange(25, 121)) == 0 and not compared
    assert contamination._shared(passage, np.arange(5, 101)) == 35 / 40 and compared


def test_planted_passages_are_found(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(3000)]
    prose = lambda n: [rng.choice(words[:40] if rng.random() < 0.5 else words) for _ in range(n)]
    items = [prose(rng.choice([12, 30, 60, 150])) for _ in range(25)]
    rows, planted = [], set()
    for i in range(400):
        text = prose(rng.randint(5, 600))
        if i % 8 == 0:
            item = rng.randrange(25)
            passage = list(items[item])
            if i % 16 == 0:  # rephrased: some words changed, but not the last ones
                for at in rng.sample(range(len(passage) - 6), len(passage) // 6):
                    passage[at] = rng.choice(words)
            at = rng.randint(0, len(text))
            text[at:at] = passage
            planted.add((i, item))
        rows.append((i, " ".join(text).upper() if i % 3 else "\n".join(text), "x"))
    rows += [(None, " ".join(items[0]), "x"), (900, None, "x"), (901, "", None), (0, rows[0][1], "x")]
    benchmark = [(i, " ".join(item)) for i, item in enumerate(items)] + [(90, None), (91, ""), (92, "the cat"), (None, rows[5][1])]
    found = contaminated_documents(spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame(benchmark, ITEMS)).collect()
    assert {(r.doc_id, r.item_id) for r in found} == planted
    assert len(found) == len(planted)


def test_copies_without_their_rarest_words_are_found(spark):
    rng = random.Random(4)
    common, rare = ([f"{kind}{i}" for i in range(n)] for kind, n in (("common", 60), ("rare", 8)))
    passage = rng.sample(common, 40)
    item = list(passage)
    for at, word in enumerate(rare):
        item.insert(at * 5, word)
    # Made-up documents: all have frequent words in some order, one has those of the item in theirs.
    rows = [(i, " ".join(rng.choices(common, k=90)), "x") for i in range(300)]
    rows.append((300, " ".join([*rng.choices(common, k=20), *passage, *rng.choices(common, k=20)]), "x"))
    found = contaminated_documents(spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame([(1, " ".join(item))], ITEMS))
    assert [(r.doc_id, r.item_id, round(r.shared, 3)) for r in found.collect()] == [(300, 1, 0.833)]


def test_empty_tables(spark):
    some, none = spark.createDataFrame([(1, "a b c d e f g h i", "x")], DOCUMENTS), spark.createDataFrame([], DOCUMENTS)
    items = spark.createDataFrame([(1, "a b c d e f g h i")], ITEMS)
    assert contaminated_documents(none, items).collect() == []
    assert contaminated_documents(some, items.limit(0)).collect() == []
    assert contaminated_documents(some, items).count() == 1
