"""Preferences from two live streams: bookings that wait for the weather of their check-in day.

A booking may arrive long before its day's weather, or after it.  So each hotel's state keeps, for every
check-in day, how many bookings of each kind and how many warm weather messages have arrived.  A day's
stays are the product of the two, whichever came first, and a hotel's totals are the sum over its days.

State therefore grows with hotels and days, not with bookings, and tasks add up what they read per hotel
and day before anything is shuffled: a hotel with very many bookings sends a few small rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from staylens.operators import preferences as prefs
from staylens.operators.stays import temperature_filter
from staylens.schemas import COUNTER_COLUMNS

_ARRIVED = ["weight", *COUNTER_COLUMNS]
_ROWS = "hotel_id long, day string, " + ", ".join(f"{c} long" for c in _ARRIVED)
_STATE = "days array<string>, " + ", ".join(f"{c} array<long>" for c in _ARRIVED)
_OUTPUT = "hotelId long, totals array<long>"


def _sum_per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each hotel and day among a task's rows."""
    keys = ["hotel_id", "day"]
    sums = [batch.groupby(keys, as_index=False).sum() for batch in batches if len(batch)]
    if sums:
        yield pd.concat(sums).groupby(keys, as_index=False).sum()


def _meet() -> Callable:
    """The fold of one hotel; it holds all it needs, so workers need not import this package."""
    arrived, counters = list(_ARRIVED), list(COUNTER_COLUMNS)

    def stays(days: pd.DataFrame) -> list[int]:
        return [int((days[c] * days["weight"]).sum()) for c in counters]

    def meet(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        names = ["day", *arrived]
        known = pd.DataFrame(dict(zip(names, state.get if state.exists else [[] for _ in names], strict=True)))
        days = pd.concat([known.astype({c: "int64" for c in arrived}), *(chunk[names] for chunk in chunks)])
        days = days.groupby("day", as_index=False).sum()
        state.update(tuple(days[c].tolist() for c in names))
        before, now = stays(known), stays(days)
        if now != before:
            yield pd.DataFrame({"hotelId": [key[0]], "totals": [now]})

    return meet


def awaited_preferences(bookings: DataFrame, weather: DataFrame, mode: str = prefs.EXTENDED, seed: DataFrame | None = None,
                        label_rule: str = "argmax", stamp: str | Column = "bucket") -> DataFrame:
    """Cumulative preferences of each hotel whose stays changed in a micro-batch (update mode).

    ``bookings`` and ``weather`` (decoded messages) are both streams.  Each pair of a booking and a warm
    weather row of its hotel and check-in day counts once, in whatever order the two arrive; neither
    is ever dropped for its age.  A ``seed`` is a table that holds each hotel once.
    """
    warm = temperature_filter(weather).where("id IS NOT NULL AND wthr_date IS NOT NULL").select(
        F.col("id").alias("hotel_id"), F.col("wthr_date").alias("day"), F.lit(1).cast("long").alias("weight"),
        *(F.lit(0).cast("long").alias(c) for c in COUNTER_COLUMNS))
    booked = prefs.keyed_bookings(bookings).withColumn("weight", F.lit(1)).select(
        "hotel_id", F.col("srch_ci").alias("day"), F.lit(0).cast("long").alias("weight"), *prefs.weighted_counters(prefs.check_mode(mode)))
    arrived = booked.union(warm).mapInPandas(_sum_per_task, _ROWS)
    totals = arrived.groupBy("hotel_id").applyInPandasWithState(_meet(), _OUTPUT, _STATE, "update", GroupStateTimeout.NoTimeout)
    counts = totals.select("hotelId", *(F.col("totals")[i].alias(c) for i, c in enumerate(COUNTER_COLUMNS)))
    if seed is not None:
        counts = prefs.with_seed(counts, seed)
    return prefs.finish_preferences(counts, label_rule, stamp)
