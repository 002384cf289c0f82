"""Per-hotel stay preferences: six counters, the most popular class and a batch timestamp.

The counters are additive, so preferences are an ordinary aggregation: the same code serves a
batch run, a streaming run in update mode and the seeding of one from the other.

``booking_stay_counts`` is the plan for large inputs.  Instead of materialising every
(booking, weather row) pair and shuffling it by hotel, it

1. reduces the weather rows to one row per warm hotel-day with a multiplicity ``weight``;
2. (batch) reduces the bookings to one row per hotel and check-in day with per-class counts,
   which Spark computes map-side before the shuffle, so a hotel holding a large share of all
   bookings sends one small row per day and task instead of all its rows;
3. joins the two on their unique (hotel, day) key and sums ``count * weight`` per hotel, again
   partially aggregated before the final shuffle.

The result equals counting the rows of ``stay_info`` (``count_stays``), which the tests check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions import (
    COUNTER_OF_CLASS,
    batch_time,
    bucket_timestamp,
    has_children,
    most_popular,
    stay_class,
    stay_duration,
)
from staylens.operators.stays import WARM_ABOVE_C, warm_day_weights
from staylens.schemas import COUNTER_COLUMNS, PREFERENCE_COLUMNS

DURATION_ONLY, EXTENDED = "duration_only", "extended"
MODES = (DURATION_ONLY, EXTENDED)
STAMPS = ("bucket", "batch_time")


def check_mode(mode: object) -> str:
    """Return ``mode`` if it names a preference mode exactly; raise ValueError naming it otherwise."""
    if not isinstance(mode, str) or mode not in MODES:
        raise ValueError(f"unknown preference mode: {mode!r}; expected one of {MODES}")
    return mode


def _class_count_aggs(class_col: Column, child_col: Column, mode: str,
                      weight: Column | None = None) -> list[Column]:
    """Aggregates of the six counters over rows carrying a class label and a children flag."""
    def count_where(cond: Column) -> Column:
        if weight is None:
            return F.count_if(cond)
        return F.sum(F.when(cond, weight).otherwise(F.lit(0)))

    aggs = []
    for counter in COUNTER_COLUMNS:
        if counter == "withChildren":
            agg = count_where(child_col) if mode == EXTENDED else F.lit(0).cast("long")
        else:
            label = next(lbl for lbl, cnt in COUNTER_OF_CLASS.items() if cnt == counter)
            agg = count_where(class_col == F.lit(label))
        aggs.append(agg.alias(counter))
    return aggs


def weighted_counters(mode: str) -> list[Column]:
    """The six counters that one row of ``weighted_stays`` adds to its hotel."""
    counted = {"withChildren": F.col("_child") if mode == EXTENDED else F.lit(False)}
    counted |= {counter: F.col("_class") == label for label, counter in COUNTER_OF_CLASS.items()}
    return [F.when(counted[c], F.col("weight")).otherwise(0).cast("long").alias(c) for c in COUNTER_COLUMNS]


def count_stays(stays: DataFrame, mode: str = EXTENDED, keys: Sequence[str] = ()) -> DataFrame:
    """Counters per hotel from stay rows (hotel_id, duration, srch_children_cnt).

    Output: ``keys``, hotelId and the six counters.  withChildren is 0 in duration-only mode.
    """
    mode = check_mode(mode)
    return (stays.groupBy(*keys, F.col("hotel_id").alias("hotelId"))
            .agg(*_class_count_aggs(stay_class("duration"), has_children("srch_children_cnt"), mode)))


def classified_bookings(bookings: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Bookings with their class label and children flag."""
    with_length = bookings.select(*keys, "hotel_id", "srch_ci", "srch_children_cnt",
                                  stay_duration("srch_ci", "srch_co").alias("_duration"))
    return with_length.select(*keys, "hotel_id", "srch_ci", stay_class("_duration").alias("_class"),
                              has_children("srch_children_cnt").alias("_child"))


def keyed_bookings(bookings: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Bookings that can meet weather, with their class label and children flag."""
    return classified_bookings(bookings.where(F.col("hotel_id").isNotNull() & F.col("srch_ci").isNotNull()), keys)


def _weights(weather: DataFrame | None, weights: DataFrame | None, above: float) -> DataFrame:
    w = weights if weights is not None else warm_day_weights(weather, above)
    return w.select(F.col("id").alias("_w_id"), F.col("wthr_date").alias("_w_date"), "weight")


def _on_day() -> Column:
    return (F.col("hotel_id") == F.col("_w_id")) & (F.col("srch_ci") == F.col("_w_date"))


def weighted_stays(bookings: DataFrame, weather: DataFrame | None = None, keys: Sequence[str] = (),
                   above: float = WARM_ABOVE_C, weights: DataFrame | None = None) -> DataFrame:
    """Bookings that form stays, each with ``weight`` = the number of stays it forms.

    Output: ``keys``, hotel_id, _class (length class), _child (children flag) and weight.
    Batch or streaming ``bookings``; ``weather`` (or precomputed ``weights``) is static.
    """
    b = keyed_bookings(bookings, keys)
    w = _weights(weather, weights, above)
    return b.join(w, _on_day()).select(*keys, "hotel_id", "_class", "_child", "weight")


def daily_counts(bookings: DataFrame, mode: str = EXTENDED, keys: Sequence[str] = ()) -> DataFrame:
    """The six counters of each hotel and check-in day, as if each booking formed one stay."""
    return keyed_bookings(bookings, keys).groupBy(*keys, "hotel_id", "srch_ci").agg(
        *_class_count_aggs(F.col("_class"), F.col("_child"), check_mode(mode)))


def stays_by_temperature(bookings: DataFrame, weather: DataFrame) -> DataFrame:
    """Counters and most popular class of the stays at each whole degree Celsius, cold days included.

    Weather is reduced to one row per hotel, day and degree, and bookings to one per hotel and day, before they meet.
    """
    degrees = F.floor("avg_tmpr_c")
    known = F.col("avg_tmpr_c").isNotNull() & ~F.isnan("avg_tmpr_c") & degrees.between(-(1 << 31), (1 << 31) - 1)
    days = (weather.where(known & F.col("id").isNotNull() & F.col("wthr_date").isNotNull() & (F.abs("avg_tmpr_c") < 1e10))
            .groupBy("id", "wthr_date", degrees.cast("int").alias("degrees")).agg(F.count(F.lit(1)).alias("weight")))
    met = daily_counts(bookings).join(days, (F.col("hotel_id") == F.col("id")) & (F.col("srch_ci") == F.col("wthr_date")))
    counts = met.groupBy("degrees").agg(*(F.sum(F.col(c) * F.col("weight")).alias(c) for c in COUNTER_COLUMNS))
    return counts.select("degrees", *COUNTER_COLUMNS, most_popular("argmax").alias("mostPopularStay"))


def booking_stay_counts(bookings: DataFrame, weather: DataFrame | None, mode: str = EXTENDED,
                        keys: Sequence[str] = (), above: float = WARM_ABOVE_C,
                        weights: DataFrame | None = None, pre_aggregate: bool = True) -> DataFrame:
    """Counters per hotel straight from bookings and weather rows (see the module notes).

    ``bookings`` may be batch or streaming; ``weather`` is static.  Pass ``weights`` (from
    ``warm_day_weights``) to reuse a stored weather snapshot instead of ``weather``.
    ``pre_aggregate=False`` joins booking rows to the weights directly and aggregates per hotel
    only; that saves a shuffle when the weights are broadcast (small weather), but sends every
    booking row through the join shuffle otherwise, so it is not the default.
    Output: ``keys``, hotelId and the six counters.
    """
    mode = check_mode(mode)
    if bookings.isStreaming or not pre_aggregate:
        # Rows are joined as they come and weighted (a stream allows only one aggregation).
        rows = weighted_stays(bookings, weather, keys, above, weights)
        aggs = _class_count_aggs(F.col("_class"), F.col("_child"), mode, weight=F.col("weight"))
        return rows.groupBy(*keys, F.col("hotel_id").alias("hotelId")).agg(*aggs)
    return (daily_counts(bookings, mode, keys).join(_weights(weather, weights, above), _on_day())
            .groupBy(*keys, F.col("hotel_id").alias("hotelId"))
            .agg(*[F.sum(F.col(c) * F.col("weight")).alias(c) for c in COUNTER_COLUMNS]))


def with_seed(counts: DataFrame, seed: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add a seed's counters to ``counts`` by hotelId; hotels found only in the seed are absent.

    The seed must hold each hotelId once (see ``check_unique_hotels``).
    """
    s = seed.select("hotelId", *[F.col(c).alias(f"_seed_{c}") for c in COUNTER_COLUMNS])
    return counts.join(s, "hotelId", "left").select(
        *keys, "hotelId",
        *[(F.col(c) + F.coalesce(F.col(f"_seed_{c}"), F.lit(0))).alias(c) for c in COUNTER_COLUMNS])


def finish_preferences(counts: DataFrame, label_rule: str = "argmax", stamp: str | Column = "bucket",
                       keys: Sequence[str] = ()) -> DataFrame:
    """The nine preference columns from counters: label by ``label_rule`` and a batchTimestamp.

    ``stamp`` is 'bucket' (fixed per-hotel stamp), 'batch_time' (micro-batch processing time)
    or any string Column.
    """
    if isinstance(stamp, str):
        if stamp not in STAMPS:
            raise ValueError(f"unknown timestamp rule: {stamp!r}; expected one of {STAMPS}")
        stamp = bucket_timestamp("hotelId") if stamp == "bucket" else batch_time()
    return counts.select(
        *keys, "hotelId", stamp.alias("batchTimestamp"), *COUNTER_COLUMNS,
        most_popular(label_rule).alias("mostPopularStay"))


def preferences(bookings: DataFrame, weather: DataFrame | None, mode: str = EXTENDED,
                seed: DataFrame | None = None, label_rule: str = "argmax",
                stamp: str | Column = "bucket", keys: Sequence[str] = (),
                weights: DataFrame | None = None) -> DataFrame:
    """Per-hotel preferences of ``bookings``, optionally added onto a ``seed``.

    The label is computed after the seed is added.  Works for batch and streaming bookings;
    a streaming result must be written in update mode.
    """
    counts = booking_stay_counts(bookings, weather, mode, keys, weights=weights)
    if seed is not None:
        counts = with_seed(counts, seed, keys)
    return finish_preferences(counts, label_rule, stamp, keys)


def label_table(counts: DataFrame, rule: str) -> DataFrame:
    """hotelId, the four class counters and mostPopularStay under ``rule``."""
    return counts.select("hotelId", "shortStay", "standartStay", "standartExtendedStay", "longStay",
                         most_popular(rule).alias("mostPopularStay"))


def label_disagreement(counts: DataFrame) -> DataFrame:
    """Hotels whose argmax and legacy labels differ, with both labels."""
    return (counts.select("hotelId", most_popular("argmax").alias("argmax_label"),
                          most_popular("legacy").alias("legacy_label"))
            .where(F.col("argmax_label") != F.col("legacy_label")))


def check_unique_hotels(seed: DataFrame) -> None:
    """Raise ValueError if ``seed`` holds some hotelId more than once (it would multiply rows)."""
    dup = seed.groupBy("hotelId").count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"seed holds hotelId {dup[0]['hotelId']} {dup[0]['count']} times")


__all__ = [
    "DURATION_ONLY", "EXTENDED", "MODES", "PREFERENCE_COLUMNS", "booking_stay_counts", "check_mode",
    "check_unique_hotels", "count_stays", "finish_preferences", "keyed_bookings",
    "label_disagreement", "label_table",
    "preferences", "weighted_stays", "with_seed",
]
