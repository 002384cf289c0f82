"""Removed passages against looking up every run of 200 bytes."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from staylens.llm import repeated_bytes
from staylens.llm.repeated_bytes import remove_repeated_passages


def expected(texts: list[str | None]) -> list[tuple]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - 199):
            if seen[d[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        out.append((len(d), sum(gone), len(bytes(gone).replace(b"\0", b" ").split()), bytes(b for b, g in zip(d, gone, strict=True) if not g)))
    return out


def texts() -> list[str | None]:
    rng = random.Random(8)
    random_text = lambda n: "".join(rng.choices("abcdé fgh\n", k=n))
    shared = [random_text(n) for n in (150, 199, 200, 201, 260, 400, 1500)]
    made = [None, "", "x" * 199, "y" * 200, "z" * 201, "ab " * 300, "ab " * 250, "Ab " * 90, shared[6], shared[6]]
    for _ in range(120):
        parts = [random_text(rng.randint(0, 300)), rng.choice(shared), random_text(rng.randint(0, 40)), rng.choice(shared)]
        a, b = sorted(rng.choices(range(len(parts[3]) + 1), k=2))
        made.append("".join(parts[:3]) + parts[3][a:b] + rng.choice("xyz"))
    # One line that many texts hold, each time between other words, and some of these repeated.
    line = random_text(150)
    around = [random_text(80) for _ in range(9)]
    return made + [random_text(60) + rng.choice(around) + line + rng.choice(around) + random_text(60) for _ in range(80)]


@pytest.mark.parametrize("surroundings", [repeated_bytes.SURROUNDINGS, 3])
def test_equals_looking_up_every_passage(spark, monkeypatch, surroundings):
    monkeypatch.setattr(repeated_bytes, "SURROUNDINGS", surroundings)
    rows = [(i, t, "x") for i, t in enumerate(texts())] + [(None, "n" * 250, None), (3, "y" * 200, "x")]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)).collect()
    key = lambda r: (str(r[0]), r[1:])
    assert sorted(((r[0], *r[1:4], bytes(r.kept)) for r in got), key=key) == sorted(
        ((row[0], *e) for row, e in zip(rows, expected([r[1] for r in rows]), strict=True)), key=key)


def test_no_rows(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
