"""The quality classifier: held-out accuracy, odd rows, and what it must not look at."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from staylens.llm.quality_rules import score_quality
from tests.conftest import tables_dir

LABELS = "doc_id long, quality int"


def test_held_out_documents_are_told_apart(spark):
    rng = random.Random(2)
    words = ["the", "of", "garden", "was", "quiet", "in", "winter", "and", "people", "walked", "there."]
    rows, labels = [], []
    for i in range(600):
        text = [rng.choice(words) for _ in range(rng.randint(20, 90))]
        if i % 3 == 0:  # made-up junk
            text = [w.upper() + "!!" for w in text] if i % 2 else [text[0]] * len(text)
        rows.append((i, " ".join(text), "en"))
        labels.append((i, int(i % 3 != 0)))
    rows += [(1000, None, None), (1001, "", "en"), (None, "the garden", "en")]
    taught = labels[:400] + [(5000, 1), (None, 0), (7, None)]
    scored = score_quality(spark.createDataFrame(rows, "doc_id long, text string, words string"),
                           spark.createDataFrame(taught, LABELS)).collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    score = {r.doc_id: r.score for r in scored}
    right = [(score[i] >= 0.3) == bool(label) for i, label in labels[400:]]
    assert sum(right) >= 0.97 * len(right)


def test_without_both_labels_and_without_rows(spark):
    documents = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    for labels, expected in (([], 0.5), ([(1, 1)], 0.99)):
        assert score_quality(documents, spark.createDataFrame(labels, LABELS)).first().score >= expected
    assert score_quality(documents.limit(0), spark.createDataFrame([(1, 1)], LABELS)).collect() == []


def test_given_labels_are_learnt(spark):
    folder = tables_dir("sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    taught = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 0
    scored = score_quality(spark.read.parquet(f"{folder}/documents.parquet"), labels.where(taught))
    rows = scored.join(labels.where(~taught), "doc_id").collect()
    assert sum((r.score >= 0.3) == bool(r.quality) for r in rows) >= 0.93 * len(rows)
