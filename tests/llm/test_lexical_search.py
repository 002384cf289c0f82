"""Rankings against a plain scoring of every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from staylens.llm import lexical_search
from staylens.llm.lexical_search import best_documents

LETTERS = ["the", "The", "of", "één", "x1", "中文", "rare", "word", "a", "b", "c", "dd", "École"]


def words(text: str | None) -> list[str]:
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in word) for word in found]


def expected(documents: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    bags = [(doc_id, Counter(words(text))) for doc_id, text in documents]
    n_documents, total = sum(1 for _, bag in bags if bag), sum(sum(bag.values()) for _, bag in bags)
    df = Counter(word for _, bag in bags for word in bag)
    found = []
    for item_id, text in set(items):
        scores = []
        for doc_id, bag in bags:
            m = 100 - 25 + 25 * sum(bag.values()) * n_documents // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df[w] + 1))) * (10 ** 9 * bag[w] // (1000 * bag[w] + 12 * m))
                        for w in words(text) if bag[w])
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return found


def tables() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(4)
    text = lambda n: "".join(rng.choice(LETTERS) + rng.choice([" ", "-", "\n", "_", ", "]) for _ in range(n))
    documents = [(i, text(rng.choice([0, 1, 3, 30]))) for i in rng.sample(range(-50, 1000), 300)]
    copies = [(2000 - i, "rare word of the copies") for i in range(60)]
    odd = [(5000, None), (5001, ""), (5002, "..."), (None, "rare rare"), documents[0], documents[0], (5003, "word " * 3000)]
    items = [(i, text(rng.randint(1, 12))) for i in range(25)]
    return [*documents, *copies, *odd], [*items, items[0], (3, "rare"), (None, "word"), (90, None), (91, "!"), (92, "nowhere"), (93, "rare rare word")]


@pytest.mark.parametrize("sizes", [{}, {"ITEM_WORDS": 40, "CLASSES": 7, "SCORES": 30}])
def test_rankings_equal_a_plain_scoring(spark, monkeypatch, sizes):
    for name, size in sizes.items():
        monkeypatch.setattr(lexical_search, name, size)
    documents, items = tables()
    found = best_documents(spark.createDataFrame([(*d, "x") for d in documents], "doc_id long, text string, item string").repartition(5),
                           spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, doc_id int"), 20)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected(documents, items, 20), key=str)


def test_no_rows(spark):
    documents, items = "doc_id long, text string", "item_id long, text string"
    full = spark.createDataFrame([(1, "word")], documents), spark.createDataFrame([(1, "word")], items)
    assert best_documents(spark.createDataFrame([], documents), full[1]).collect() == []
    none = best_documents(full[0], spark.createDataFrame([], items))
    assert none.collect() == [] and none.columns == ["item_id", "rank", "doc_id", "score"]
