"""Token groups and links against the tokenizers' own libraries and a count of every overlap."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from staylens.llm import token_alignment
from staylens.llm.token_alignment import align_tokens, model_files

PARTS = ["the", "a", "  ", " ", "ing", "é", "\n", "☃", "😀", "12", ".", ",", "er", "http://", "\t", "==", "\x00", "ção", "中", "'ll", "X"]


def texts() -> list[str | None]:
    rng = random.Random(6)
    made = ["".join(rng.choices(PARTS, k=rng.randint(1, 80))) for _ in range(120)]
    return [None, "", " ", "\n", "x" * 700, "<|endoftext|></s>", "a▁b", "<unk> <s>", *made, made[0], made[0]]


def spans(pieces: list[bytes]) -> list[tuple[int, int]]:
    ends = [0]
    for piece in pieces:
        ends.append(ends[-1] + len(piece))
    return list(zip(ends[:-1], ends[1:], strict=True))


def expected(rows: list[tuple[int | None, str | None]]) -> list[tuple]:
    """Every document by the libraries themselves, every pair of tokens compared."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    found, pairs = [], Counter()
    for doc_id, text in rows:
        if not text or "▁" in text:
            found.append((doc_id, [], [], [], ""))
            continue
        encoded = a.encode(" " + text, add_special_tokens=False)
        a_ids, b_ids = encoded.ids, b.encode(text)
        as_bytes = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
        a_spans = spans([len(a_bytes(a, i)) * b"x" for i in a_ids])
        b_spans = spans([as_bytes(i) for i in b_ids])
        links = [(i, j) for i, (s, e) in zip(a_ids, a_spans, strict=True) for j, (t, f) in zip(b_ids, b_spans, strict=True) if s < f and t < e]
        pairs.update(links)
        cuts = sorted({e for _, e in a_spans} & {e for _, e in b_spans})
        groups, start = [], 0
        for cut in cuts:
            inside = [",".join(str(i) for i, (_, e) in zip(ids, own, strict=True) if start < e <= cut)
                      for ids, own in ((a_ids, a_spans), (b_ids, b_spans))]
            groups.append("|".join(inside))
            start = cut
        found.append((doc_id, a_ids, b_ids, links, ";".join(groups)))
    best = Counter()
    for (_, j), n in pairs.items():
        best[j] = max(best[j], n)
    return [(doc_id, len(a_ids), len(b_ids), groups.count(";") + 1 if groups else 0, len(links),
             sum(pairs[link] == best[link[1]] for link in links), sum(pairs[link] for link in links), groups)
            for doc_id, a_ids, b_ids, links, groups in found]


def a_bytes(tokenizer: Tokenizer, i: int) -> str:
    """One character for each byte: that is how byte-level entries are written."""
    return tokenizer.id_to_token(i)


@pytest.mark.parametrize("frequent", [token_alignment.FREQUENT, 300, 1])
def test_groups_links_and_counts_equal_brute_force(spark, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT", frequent)
    rows = [*enumerate(texts()), (None, "no id"), (3, "\n")]
    documents = spark.createDataFrame([(i, t, 1.5) for i, t in rows], "doc_id long, text string, pair double")
    found = [tuple(row) for row in align_tokens(documents, *model_files()).collect()]
    assert sorted(found, key=str) == sorted(expected(rows), key=str)


def test_digests_are_those_of_the_groups(spark):
    documents = spark.createDataFrame([(1, "Some words, some more"), (2, None)], "doc_id long, text string")
    plain, digest = ({r.doc_id: r.groups for r in align_tokens(documents, *model_files(), digest=d).collect()} for d in (False, True))
    assert digest == {1: hashlib.sha256(plain[1].encode()).hexdigest(), 2: ""}


def test_no_rows(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), *model_files()).collect() == []
