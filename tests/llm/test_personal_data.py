"""Personal data spans against Python's regular expressions, and masking.

All addresses and numbers are made up for the test or are public examples of their format.
"""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from staylens.llm.personal_data import FURTHER, PLAIN, mask_personal_data, personal_data_report

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(int(d) * 2, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def expected(text: str) -> list[str]:
    spans = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) < 256 for p in m[0].split(".")) if kind == "ip" else False,
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                spans.append((m.start(), rank, m.end(), kind))
    return [f"{k}:{s}:{e}" for s, _, e, k in sorted(spans)]


def awkward_texts() -> list[str | None]:
    rng = random.Random(5)
    parts = ["4111 1111-1111 1111", "4111111111111111", "a@b.c", "@", "_d@e.f", ".", "+1 (555) 010-4477", " ", "-", "é𝄞",
             "10.0.0.255", "999.1.1.1.7", "1.2.3.4.5.6.7.8", "0007", "+", "12", "x", "\n", "000.0300.1.1"]
    return [None, "", "a" * 3000, "1" * 3000, "1." * 3000, "a." * 999 + "@" + "b." * 999 + "c",
            *["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(600)]]


def test_plain_spans_equal_the_patterns_matches(spark):
    texts = awkward_texts()
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = {r.doc_id: r for r in personal_data_report(rows).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        spans = expected(text or "")
        assert got[i].base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest(), (text[:99], got[i].spans, spans)
        assert set(spans) <= set(got[i].spans.split(",")) or not spans
        assert [got[i][f"n_{k}"] for k in PATTERNS] == [sum(s.startswith(k) for s in spans) for k in PATTERNS]


def test_every_match_holds_the_core_of_its_kind(spark):
    numbers = ["GB82WEST12345698765432", "GB82 WEST 1234 56", "123-45-6789", "4111111111111111", "10.0.0.1", "4-1 1-1111111111"]
    texts = [*awkward_texts(), *numbers, *(f"é{n}. {n}, no" for n in numbers)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    for kind in (*PLAIN, *FURTHER):
        assert kind.needs or kind.core and not re.search(r"^\(\?|\\G", kind.core)  # nothing to test before the first character
        matched = rows.where(F.col("text").rlike(kind.pattern))
        holds = F.col("text").contains(kind.needs) if kind.needs else F.col("text").rlike(kind.core)
        assert matched.count() > 0 and matched.where(~holds).count() == 0, kind.name


def test_a_core_without_a_match_changes_nothing(spark):
    texts = ["1234567890123456789012", "x1.2.3.", "1.2.3.4x 12", "A123-45-67890", "xGB82 WEST 1234", None, ""]  # made up for the test
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.spans for r in personal_data_report(rows).orderBy("doc_id").collect()] == ["", "", "ip:0:7", "", "", "", ""]
    masked = [r.text for r in mask_personal_data(rows).orderBy("doc_id").collect()]
    assert masked == [*texts[:2], "<IP>x 12", *texts[3:]]


def test_checksums_and_context_confirm_further_kinds(spark):
    texts = ["to GB82 WEST 1234 5698 7654 32 now", "to GB82 WEST 1234 5698 7654 33 now", "her SSN: 123-45-6789.",
             "part 123-45-6789", "4111111111111111 5500005555555559"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.spans for r in personal_data_report(rows).orderBy("doc_id").collect()]
    assert got == ["iban:3:30", "", "national_id:9:20", "", "card:0:16,card:17:33"]
    masked = [r[0] for r in mask_personal_data(rows).orderBy("doc_id").select("text").collect()]
    assert masked == ["to <IBAN> now", texts[1], "her SSN: <NATIONAL_ID>.", texts[3], "<CARD> <CARD>"]


def test_masking_keeps_everything_else(spark):
    text = "mail a.b@c.org, call +1 (555) 010-4477 or 10.1.2.3; 4111-1111 1111 1111é\n"
    rows = spark.createDataFrame([(text,), (None,), ("",)], "text string")
    got = [r[0] for r in mask_personal_data(rows).collect()]
    assert got == ["mail <EMAIL>, call <PHONE> or <IP>; <CARD>é\n", None, ""]


def test_a_text_with_very_many_addresses(spark):
    text = " ".join(f"Né{i}: user{i}@example.org, 10.0.{i % 300}.1" for i in range(20_000))  # made up for the test
    found = personal_data_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    mails = [f"email:{m.start()}:{m.end()}" for m in re.finditer(r"user[0-9]+@example\.org", text)]
    hosts = [f"ip:{m.start()}:{m.end()}" for m in re.finditer(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", text) if int(m[0].split(".")[2]) < 256]
    assert (found.n_email, found.n_ip) == (len(mails), len(hosts))
    assert found.spans.split(",") == sorted(mails + hosts, key=lambda s: int(s.split(":")[1]))


def test_no_rows(spark):
    assert personal_data_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []
