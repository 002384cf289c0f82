"""Audits of published documents on made-up documents that exercise each rule."""

from __future__ import annotations

import pytest

from staylens.operators import index_audit as ia
from staylens.schemas import PREFERENCE_DOC_SCHEMA

# Made-up documents: doc_id, hotelId, batchTimestamp, withChildren, erroneousData, shortStay,
# standartStay, standartExtendedStay, longStay, mostPopularStay.
DOCS = [
    ("a1", 1, "1625310214", 0, 0, 1, 2, 0, 0, "standart_stay"),
    ("a2", 1, "1625310214", 0, 0, 1, 2, 0, 0, "standart_stay"),      # retried copy of a1
    ("a3", 1, "1625310300", 1, 0, 2, 3, 0, 1, "standart_stay"),
    ("b1", 2, None, 0, 0, 1, 9, 0, 2, "long_stay"),                   # legacy label, no timestamp
    ("b2", 2, "17x", 5, 0, 1, 1, 0, 0, "short_stay"),                 # children above stays, bad stamp
    ("b3", 2, "1625310224", 0, -1, 0, 0, 0, 3, "short_stay"),         # negative counter, wrong label
    ("c1", 3, "1625310234", 0, 1, 5, 0, 0, 0, "short_stay"),
    ("c2", 3, "1625310234", 0, 0, 6, 0, 0, 0, "short_stay"),          # same total as c1
    ("d1", 4, "1625310244", 0, 0, 0, 0, 0, 0, "short_stay"),
]


def _docs(spark):
    return spark.createDataFrame(DOCS, PREFERENCE_DOC_SCHEMA)


def test_consistency_problems(spark):
    got = {(r.doc_id, r.problem) for r in ia.consistency_check(_docs(spark)).collect()}
    assert got == {
        ("b1", "missing_timestamp"),
        ("b2", "children_exceed_stays"), ("b2", "missing_timestamp"),
        ("b3", "negative_counter"), ("b3", "label_mismatch"),
    }


def test_counter_regressions(spark):
    got = {r.hotelId: r.counter_names for r in ia.counter_regressions(_docs(spark)).collect()}
    # c1 and c2 share a total, so each counter that differs regresses one way or the other
    assert got[3] == ["erroneousData", "shortStay"]
    assert 1 not in got and 4 not in got
    # b3 (total 2) has more long stays than b2 (7) and b1 (12); b2 more children than b1
    assert got[2] == ["longStay", "withChildren"]


@pytest.mark.parametrize("width", [ia.TOTALS_PER_RANGE, 1, 3, 7])
def test_counter_regressions_by_brute_force(spark, width):
    counters = ["withChildren", "erroneousData", "shortStay", "standartStay", "standartExtendedStay", "longStay"]
    expected: dict[int, set[str]] = {}
    rows = [dict(zip(PREFERENCE_DOC_SCHEMA.fieldNames(), d)) for d in DOCS]
    for a in rows:
        for b in rows:
            if a["hotelId"] != b["hotelId"]:
                continue
            if sum(a[c] for c in counters) <= sum(b[c] for c in counters):
                for c in counters:
                    if a[c] > b[c]:
                        expected.setdefault(a["hotelId"], set()).add(c)
    got = {r.hotelId: r.counter_names for r in ia.counter_regressions(_docs(spark), width).collect()}
    assert got == {h: sorted(names) for h, names in expected.items()}


def test_retry_duplicates(spark):
    got = ia.retry_duplicates(_docs(spark)).collect()
    assert len(got) == 1 and got[0].hotelId == 1 and got[0].copies == 2


def test_label_migration(spark):
    got = {r.doc_id: (r.old_label, r.new_label, r.changed) for r in ia.label_migration(_docs(spark)).collect()}
    assert got["b1"] == ("long_stay", "standart_stay", True)
    assert got["a1"] == ("standart_stay", "standart_stay", False)
    assert got["b3"] == ("short_stay", "long_stay", True)


def test_current_totals(spark):
    got = {r.hotelId: r for r in ia.current_totals(_docs(spark)).collect()}
    assert (got[1].withChildren, got[1].shortStay, got[1].standartStay, got[1].longStay) == (1, 2, 3, 1)
    assert got[1].mostPopularStay == "standart_stay"
    assert got[4].mostPopularStay == "short_stay"


def test_counter_regressions_on_a_long_history(spark):
    """One hotel with many snapshots spread over several ranges; one late dip must be found."""
    rows = []
    for i in range(400):
        rows.append((f"h{i}", 9, "1625310294", 0, 0, i, i, 0, 0, "short_stay"))
    # made up: the largest snapshot, whose short stays dip below those of most earlier ones
    rows.append(("dip", 9, "1625310294", 0, 0, 10, 900, 0, 0, "standart_stay"))
    docs = spark.createDataFrame(rows, PREFERENCE_DOC_SCHEMA)
    for width in (1, 50, 10_000):
        got = {r.hotelId: r.counter_names for r in ia.counter_regressions(docs, width).collect()}
        assert got == {9: ["shortStay"]}


def test_cumulative_snapshots_raise_no_alarm_however_many(spark):
    from pyspark.sql import functions as F

    n = 60_000
    grown = spark.range(5 * n).select(
        F.col("id").cast("string").alias("doc_id"), (F.col("id") % 5).alias("hotelId"), F.lit("1625310204").alias("batchTimestamp"),
        F.lit(0).cast("long").alias("withChildren"), F.lit(0).cast("long").alias("erroneousData"), F.floor(F.col("id") / 5).alias("shortStay"),
        *[F.lit(0).cast("long").alias(c) for c in ("standartStay", "standartExtendedStay", "longStay")], F.lit("short_stay").alias("mostPopularStay"))
    assert ia.counter_regressions(grown).collect() == []
    dip = grown.where("doc_id = '7'").select(*[F.lit(n).cast("long").alias(c) if c == "longStay" else c for c in grown.columns])
    assert [tuple(r) for r in ia.counter_regressions(grown.union(dip)).collect()] == [(2, ["shortStay"])]
