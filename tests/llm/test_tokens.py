"""SentencePiece ids against the library, and exact round trips, of short and of very long documents."""

from __future__ import annotations

import random

import pytest
import sentencepiece

from staylens.llm import tokens
from staylens.llm.tokens import decode_documents, encode_documents, model_content

PARTS = ["the", "a", "  ", " ", "ing", "é", "\n", "☃", "😀", "1", ".", ",", "er", "http://", "\t", "==", "\x00", "ção", "中"]


def texts() -> list[str | None]:
    rng = random.Random(6)
    made = ["".join(rng.choices(PARTS, k=rng.randint(1, 200))) for _ in range(300)]
    return [None, "", " ", "\n", "x" * 700, "=" * 500, "interest" * 90, *made, made[0]]


@pytest.mark.parametrize("long_document", [tokens.LONG_DOCUMENT, 60])
def test_ids_equal_the_librarys_and_decode_to_the_text(spark, monkeypatch, long_document):
    monkeypatch.setattr(tokens, "LONG_DOCUMENT", long_document)
    monkeypatch.setattr(tokens, "CHUNK", 37)
    library = sentencepiece.SentencePieceProcessor(model_proto=model_content())
    rows = [(i, t, "x") for i, t in enumerate(texts())] + [(None, "no id", "x"), (3, "\n", "x")]
    encoded = encode_documents(spark.createDataFrame(rows, "doc_id long, text string, ids string"), model_content()).collect()
    assert sorted(((r.doc_id, r.ids) for r in encoded), key=str) == sorted(
        ((i, library.encode(t or "")) for i, t, _ in rows), key=str)
    assert all(r.exact and r.n_tokens == len(r.ids) for r in encoded)
    back = decode_documents(spark.createDataFrame(encoded), model_content()).collect()
    assert sorted(((r.doc_id, r.text) for r in back), key=str) == sorted(((i, t or "") for i, t, _ in rows), key=str)


def test_the_models_own_mark_decodes_to_a_space(spark):
    encoded = encode_documents(spark.createDataFrame([(1, "a▁b")], "doc_id long, text string"), model_content())
    assert not encoded.first().exact and decode_documents(encoded, model_content()).first().text == "a b"


def test_no_rows(spark):
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string"), model_content()).collect() == []
