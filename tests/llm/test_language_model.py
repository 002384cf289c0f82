"""The language model: counts and base scores by brute force, better held-out scores, probabilities that add up."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from staylens.llm import language_model as lm
from tests.conftest import tables_dir


def words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), "\n"]


@pytest.mark.parametrize("known", [lm.KNOWN_WORDS, 50])
def test_counts_and_base_scores_equal_brute_force(spark, monkeypatch, known):
    monkeypatch.setattr(lm, "KNOWN_WORDS", known)
    rows = [(r.doc_id, r.text, r.doc_id % 10 != 0, "x") for r in spark.read.parquet(f"{tables_dir('sf0.001')}/documents.parquet").collect()]
    rows += [(10_000, None, False, "x"), (10_001, "", True, None), (None, "The the THE", False, "x"), (rows[1][0], rows[1][1], True, "x")]
    got = lm.score_documents(spark.createDataFrame(rows, "doc_id long, text string, training boolean, words string")).collect()
    counts = Counter(w for _, t, training, _ in rows if training for w in words(t))
    n, whole = sum(counts.values()), sum(counts.values()) + 0.1 * (len(counts) + 1)
    expected = sorted((str(i), len(words(t)), sum(counts[w] > 0 for w in words(t)), n,
                       round(sum(math.log10((counts[w] + 0.1) / whole) for w in words(t)), 6)) for i, t, *_ in rows)
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == expected
    held_out = [r for r in got if not r.training]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_class_probabilities_add_up_to_one():
    model = lm.LogBilinear(np.arange(lm.CLASSES) + 1.0)
    context = np.tile(np.array([[3], [5], [lm.CLASSES - 1]]), lm.CLASSES)
    assert np.exp(model.log_probabilities(context, np.arange(lm.CLASSES))).sum() == pytest.approx(1, abs=1e-4)


def test_without_rows_or_without_training(spark):
    schema = "doc_id long, text string, training boolean"
    assert lm.score_documents(spark.createDataFrame([], schema)).collect() == []
    row = lm.score_documents(spark.createDataFrame([(1, "a b", False)], schema)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)
