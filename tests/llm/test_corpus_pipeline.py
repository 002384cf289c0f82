"""The pipeline over the small tables: every stage's decisions take effect, and odd rows pass."""

from __future__ import annotations

import random

import duckdb
import pytest

import corpus_pipeline
from staylens.llm.tokens import decode_documents, model_content
from tests.conftest import tables_dir


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_stages(spark, name):
    folder = tables_dir(name)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, sizes = docs.dtypes, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, folder)
        assert docs.dtypes == columns
        docs = docs.checkpoint()
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] == sizes[4] > 0.5 * sizes[0]
    encoded = corpus_pipeline.encoding(spark, docs, folder)
    assert encoded.count() == sizes[-1]
    texts = {r.doc_id: r.text for r in decode_documents(encoded, model_content()).collect()}
    assert all(texts[r.doc_id] == (r.text or "") for r in docs.collect())
    items = duckdb.sql(f"SELECT text FROM '{folder}/benchmark.parquet' WHERE length(text) > 100").fetchall()
    assert not any(item in text for item, in items for text in texts.values())


def test_run(spark):
    assert corpus_pipeline.run(spark, tables_dir("sf0.001")).count() > 100


DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"
#: Made-up rows: a repeated one, null and empty texts, and one without an id.
ODD = [(1, "A clean text of some words.", "en", "a", 27), (1, "A clean text of some words.", "en", "a", 27),
       (2, None, "en", None, None), (3, "", None, "a", 0), (None, "no id here", None, "b", 10)]


@pytest.mark.parametrize("rows,left", [([], []), (ODD, [1, 1, 2, None])])
def test_stages_on_odd_rows_and_empty_tables(spark, scratch, rows, left):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    given = spark.createDataFrame(rows, DOCUMENTS)
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, given, scratch).collect()
        expected = left if name == "near_duplicates" else [r[0] for r in rows]
        assert sorted(map(str, (r.doc_id for r in found))) == sorted(map(str, expected)), name
        if name == "personal_data":
            assert sorted(map(str, found)) == sorted(map(str, given.collect()))


def test_copies_without_their_rarest_words_are_rejected(spark, scratch):
    rng = random.Random(4)
    common = [f"common{i}" for i in range(60)]
    passage = rng.sample(common, 40)
    item = [word for i, w in enumerate(passage) for word in ([f"rare{i}", w] if i % 5 == 0 else [w])]
    spark.createDataFrame([(1, " ".join(item))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    # Made-up documents: all have frequent words in some order, one has those of the item in theirs.
    texts = [" ".join(rng.choices(common, k=90)) for _ in range(100)] + [" ".join([*rng.choices(common, k=20), *passage])]
    docs = spark.createDataFrame([(i, text, "en", "a", len(text)) for i, text in enumerate(texts)], DOCUMENTS)
    assert {r.doc_id for r in corpus_pipeline.decontamination(spark, docs, scratch).collect()} == set(range(100))
