"""Final preferences of each check-in week, published once when the week closes.

A week runs from Monday to Sunday and closes some days after it ends, at midnight UTC.  A booking delivered by
then counts, a later one never does.  Each row is judged by its own delivery time, so the result does not
depend on which rows a stream happens to process together.

Open weeks are kept in state, a few rows for each week with the totals of many hotels, and removed when they are
published.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from staylens.functions import most_popular, strict_date
from staylens.operators import preferences as prefs
from staylens.schemas import COUNTER_COLUMNS

CLOSES_AFTER_DAYS = 14
_DAY_MS = 86_400_000
#: The hotels of a week are folded in so many groups: a call of Python for each hotel would take most of the time.
HOTEL_GROUPS = 16
_TOTALS = "hotel_id long, closes long, " + ", ".join(f"{c} long" for c in COUNTER_COLUMNS)
_STATE = ", ".join(f"{c} array<long>" for c in ["hotel_id", *COUNTER_COLUMNS])


def week_start(check_in: Column | str) -> Column:
    """The Monday of the week of a check-in day given as text; NULL if it is not a date."""
    day = strict_date(check_in)
    return F.date_sub(day, F.weekday(day))


def _closes(closes_after_days: int) -> Column:
    """The day, counted from 1970, at whose start the week of ``srch_ci`` closes."""
    return (F.unix_date(week_start("srch_ci")) + 7 + closes_after_days).cast("long")


def _in_time(closes: Column) -> Column:
    return F.unix_micros("delivered_at") < closes * (_DAY_MS * 1000)


def late_bookings(bookings: DataFrame, closes_after_days: int = CLOSES_AFTER_DAYS) -> DataFrame:
    """Booking rows delivered when their check-in week had closed, with its ``week_start``."""
    return bookings.where(~_in_time(_closes(closes_after_days))).withColumn("week_start", week_start("srch_ci"))


def _sum_per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each hotel and week among a task's bookings, with the latest delivery."""
    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        how = {c: "max" if c == "delivered" else "sum" for c in rows.columns[2:]}
        return rows.groupby(["hotel_id", "closes"], as_index=False).agg(how)

    sums = [add_up(batch) for batch in batches if len(batch)]
    if sums:
        yield add_up(pd.concat(sums))


def _close_weeks() -> Callable:
    """The fold of a week of some hotels; it holds all it needs, so workers need not import this package."""
    columns, day_ms = ["hotel_id", *COUNTER_COLUMNS], _DAY_MS

    def close_week(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        closes = int(key[0])
        totals = pd.DataFrame(dict(zip(columns, state.get, strict=True)), dtype="int64") if state.exists else None
        if state.hasTimedOut:
            state.remove()
            totals.insert(1, "closes", closes)
            yield totals
            return
        totals = pd.concat([totals, *(chunk[columns] for chunk in chunks)]).groupby("hotel_id", as_index=False).sum()
        state.update(tuple(totals[c].tolist() for c in columns))
        # Due when the watermark, a millisecond behind the latest delivery, has passed this instant.
        state.setTimeoutTimestamp(closes * day_ms - 2)

    return close_week


def weekly_preferences(bookings: DataFrame, weights: DataFrame, mode: str = prefs.EXTENDED,
                       closes_after_days: int = CLOSES_AFTER_DAYS, label_rule: str = "argmax") -> DataFrame:
    """Counters and most popular class of each hotel and check-in week, as an append stream.

    ``bookings`` is a stream with ``delivered_at``, read in that order; ``weights`` is a snapshot of
    ``warm_day_weights``.  A week is published when some booking was delivered at or after its close.
    """
    mode = prefs.check_mode(mode)
    w = weights.select(F.col("id").alias("hotel_id"), F.col("wthr_date").alias("srch_ci"), "weight")
    closes = _closes(closes_after_days)
    rows = prefs.classified_bookings(bookings, ["delivered_at"]).join(w, ["hotel_id", "srch_ci"], "left")
    counts = F.coalesce((F.col("weight") > 0) & _in_time(closes), F.lit(False))
    # The delivery of a booking that does not count moves time on too, so it stays in, under week 0 of hotel 0.
    sums = rows.select(F.when(counts, F.col("hotel_id")).otherwise(0).alias("hotel_id"), F.when(counts, closes).otherwise(0).alias("closes"),
                       F.unix_micros("delivered_at").alias("delivered"),
                       *(F.when(counts, c).otherwise(0).alias(name) for c, name in zip(prefs.weighted_counters(mode), COUNTER_COLUMNS, strict=True)))
    # A watermark drops what is not later than itself; a millisecond keeps rows delivered at one instant but read apart.
    timed = (sums.mapInPandas(_sum_per_task, sums.schema).withColumn("delivered_at", F.timestamp_micros("delivered"))
             .withWatermark("delivered_at", "1 millisecond").where(_in_time(F.col("closes"))))
    hotels = F.pmod(F.xxhash64("hotel_id"), F.lit(HOTEL_GROUPS))
    weeks = timed.withColumn("hotels", hotels).groupBy("closes", "hotels").applyInPandasWithState(
        _close_weeks(), _TOTALS, _STATE, "append", GroupStateTimeout.EventTimeTimeout)
    monday = F.date_from_unix_date((F.col("closes") - 7 - closes_after_days).cast("int"))
    return weeks.select(F.col("hotel_id").alias("hotelId"), monday.alias("week_start"), *COUNTER_COLUMNS,
                        most_popular(label_rule).alias("mostPopularStay"))
