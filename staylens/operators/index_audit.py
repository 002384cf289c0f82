"""Audits of the documents published to the search index.

Each document is a cumulative snapshot of one hotel's counters.  These views find retried
copies, relabel documents by the documented rule, flag documents that break the job's laws,
find hotels whose snapshots are not cumulative, and recover each hotel's current totals.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions import most_popular
from staylens.schemas import CLASS_COUNTER_COLUMNS, COUNTER_COLUMNS, PREFERENCE_COLUMNS


def _total(columns: list[str]):
    return reduce(lambda a, b: a + b, [F.col(c) for c in columns])


def retry_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of two or more documents with identical content: the content and copies."""
    return (docs.groupBy(*PREFERENCE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def label_migration(docs: DataFrame) -> DataFrame:
    """Every document with its stored label, the documented label and whether they differ."""
    return docs.select(
        "doc_id", "hotelId", F.col("mostPopularStay").alias("old_label"),
        most_popular("argmax").alias("new_label"),
    ).withColumn("changed", ~F.col("old_label").eqNullSafe(F.col("new_label")))


# Problems a document can have, with the condition that flags it.
def _problems() -> list[tuple[str, object]]:
    label = F.col("mostPopularStay")
    return [
        ("negative_counter", reduce(lambda a, b: a | b, [F.col(c) < 0 for c in COUNTER_COLUMNS])),
        ("children_exceed_stays", F.col("withChildren") > _total(CLASS_COUNTER_COLUMNS)),
        ("label_mismatch", ~(label.eqNullSafe(most_popular("argmax")) | label.eqNullSafe(most_popular("legacy")))),
        ("missing_timestamp", F.col("batchTimestamp").isNull() | ~F.col("batchTimestamp").rlike(r"^-?[0-9]+\z")),
    ]


def consistency_check(docs: DataFrame) -> DataFrame:
    """One row per (document, problem): negative_counter, children_exceed_stays,
    label_mismatch or missing_timestamp."""
    flags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in _problems()])
    return (docs.select("doc_id", F.explode(flags).alias("problem"))
            .where(F.col("problem").isNotNull()))


#: Totals are split into ranges this wide; a hotel has at most one row for each total.
TOTALS_PER_RANGE = 10_000


def counter_regressions(docs: DataFrame, width: int = TOTALS_PER_RANGE) -> DataFrame:
    """Hotels with two snapshots a, b where total(a) <= total(b) but a counter is larger in a.

    Snapshots are first reduced to one row per (hotel, total) with each counter's min and max;
    a counter regresses iff the max over all totals up to and including t exceeds the min at t.
    That running max is computed in two levels, so no hotel is ever sorted in one task and no
    pairs of snapshots are formed:

    1. totals are split into ranges of ``width``, so that a hotel with very many totals has many
       ranges of at most ``width`` rows; the running max is taken within each (hotel, range);
    2. each (hotel, range) also receives the max of the earlier ranges of the same hotel, from a
       summary holding at most one row per range and hotel.

    Output: hotelId and the sorted names of the regressing counters.
    """
    per_total = (docs.withColumn("_total", _total(COUNTER_COLUMNS))
                 .groupBy("hotelId", "_total")
                 .agg(*[F.min(c).alias(f"_min_{c}") for c in COUNTER_COLUMNS],
                      *[F.max(c).alias(f"_max_{c}") for c in COUNTER_COLUMNS]))
    ranged = per_total.withColumn("_range", F.floor(F.col("_total") / F.lit(width)))

    within = (Window.partitionBy("hotelId", "_range").orderBy("_total")
              .rangeBetween(Window.unboundedPreceding, 0))
    running = ranged.select(
        "hotelId", "_range", *[f"_min_{c}" for c in COUNTER_COLUMNS],
        *[F.max(f"_max_{c}").over(within).alias(f"_run_{c}") for c in COUNTER_COLUMNS])

    earlier = Window.partitionBy("hotelId").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carry = (ranged.groupBy("hotelId", "_range")
             .agg(*[F.max(f"_max_{c}").alias(f"_range_{c}") for c in COUNTER_COLUMNS])
             .select("hotelId", "_range",
                     *[F.max(f"_range_{c}").over(earlier).alias(f"_carry_{c}") for c in COUNTER_COLUMNS]))

    flagged = running.join(carry, ["hotelId", "_range"]).select(
        "hotelId",
        *[(F.greatest(f"_run_{c}", f"_carry_{c}") > F.col(f"_min_{c}")).alias(c) for c in COUNTER_COLUMNS])
    per_hotel = flagged.groupBy("hotelId").agg(*[F.max(F.col(c)).alias(c) for c in COUNTER_COLUMNS])
    names = F.array_sort(F.filter(
        F.array(*[F.when(F.col(c), F.lit(c)) for c in COUNTER_COLUMNS]), lambda x: x.isNotNull()))
    return (per_hotel.select("hotelId", names.alias("counter_names"))
            .where(F.size("counter_names") > 0))


def current_totals(docs: DataFrame) -> DataFrame:
    """Per hotel, each counter's largest value over its snapshots and the documented label."""
    totals = docs.groupBy("hotelId").agg(*[F.max(c).alias(c) for c in COUNTER_COLUMNS])
    return totals.select("hotelId", *COUNTER_COLUMNS, most_popular("argmax").alias("mostPopularStay"))


def differing_counters(published: DataFrame, recomputed: DataFrame) -> DataFrame:
    """(hotelId, counter, published, recomputed) where the two sides' counters differ.

    Both have hotelId once and the six counters.  A hotel on one side only gives all six rows, NULL on
    the other side.
    """
    sides = [side.select("hotelId", F.struct(*COUNTER_COLUMNS).alias(name))
             for side, name in ((published, "published"), (recomputed, "recomputed"))]
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("counter"), F.col(f"published.{c}").alias("published"),
                                         F.col(f"recomputed.{c}").alias("recomputed")) for c in COUNTER_COLUMNS]))
    return (sides[0].join(sides[1], "hotelId", "full").select("hotelId", pairs.alias("c")).select("hotelId", "c.*")
            .where(~F.col("published").eqNullSafe(F.col("recomputed"))))
