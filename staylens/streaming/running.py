"""Running per-hotel preferences over a stream of bookings.

Two forms are offered.

* ``running_preferences`` is a native streaming aggregation: the six counters are sums, so Spark
  keeps them in its state store (one entry per hotel, never expired) and emits, in update mode,
  one cumulative row per hotel touched by a micro-batch.  A seed is joined to the aggregate and
  added, and the label is computed after adding it.  Write it with ``start_update_stream``.
* ``append_fold_preferences`` folds each hotel's stays into its state with
  ``applyInPandasWithState`` and emits the same rows in append mode, which file sinks accept
  directly.  Rows reach Python workers as Arrow batches; the labels are Spark expressions.

In both, weather is a static table read once (pass a stored snapshot of ``warm_day_weights``),
and a booking whose weather row is missing when it is processed is not retried later.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from staylens.operators import preferences as prefs
from staylens.schemas import COUNTER_COLUMNS


def running_preferences(bookings: DataFrame, weights: DataFrame, mode: str = prefs.EXTENDED,
                        seed: DataFrame | None = None, label_rule: str = "argmax",
                        stamp: str | Column = "bucket") -> DataFrame:
    """Streaming per-hotel preferences (update mode) from a booking stream and warm-day weights."""
    return prefs.preferences(bookings, None, mode, seed, label_rule, stamp, weights=weights)


def start_update_stream(df: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
                        trigger: dict | None = None, query_name: str | None = None) -> StreamingQuery:
    """Start ``df`` in update mode, handing each micro-batch to ``sink`` (a foreachBatch writer).

    ``checkpoint`` must belong to this query alone; it records processed files and per-hotel
    state, so a restart resumes where the last committed micro-batch ended.  ``trigger`` is
    passed to ``DataStreamWriter.trigger``, e.g. ``{"availableNow": True}`` to stop once the
    files present are processed; by default the query runs until stopped.
    """
    writer = (df.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(sink))
    if trigger:
        writer = writer.trigger(**trigger)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


_STATE_SCHEMA = ", ".join(f"{c} long" for c in COUNTER_COLUMNS)
_FOLD_OUTPUT = "hotelId long, " + _STATE_SCHEMA
_SEED_PREFIX = "_seed_"


def _sum_per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row of counters for each hotel among a task's stays."""
    sums = [batch.groupby("hotel_id", as_index=False).sum() for batch in batches]
    if sums:
        yield pd.concat(sums).groupby("hotel_id", as_index=False).sum()


def _fold() -> Callable:
    """The per-hotel fold; it refers only to pandas and values captured here, so Python workers
    can run it without importing this package."""
    counters = list(COUNTER_COLUMNS)
    seed_cols = [f"{_SEED_PREFIX}{c}" for c in counters]

    def fold(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = state.exists
        totals = [int(v) for v in state.get] if known else [0] * len(counters)
        for chunk in chunks:
            if not len(chunk):
                continue
            if not known:
                if seed_cols[0] in chunk.columns:
                    first = chunk.iloc[0]
                    totals = [t + (0 if pd.isna(first[c]) else int(first[c])) for t, c in zip(totals, seed_cols)]
                known = True
            totals = [t + int(chunk[c].sum()) for t, c in zip(totals, counters)]
        state.update(tuple(totals))
        yield pd.DataFrame([[key[0], *totals]], columns=["hotelId", *counters])

    return fold


def append_fold_preferences(bookings: DataFrame, weights: DataFrame, mode: str = prefs.EXTENDED,
                            seed: DataFrame | None = None, label_rule: str = "argmax",
                            stamp: str | Column = "bucket") -> DataFrame:
    """Per-hotel preferences of a booking stream as an append stream: one cumulative row per
    hotel touched in each micro-batch, never changed once written.

    A hotel's state starts from its ``seed`` row (or zeros) the first time it is seen.  Each task
    adds up its stays per hotel first, so the fold gets one small row per hotel and task, however
    many bookings a hotel has.
    """
    mode = prefs.check_mode(mode)
    stays = prefs.weighted_stays(bookings, weights=weights)
    rows = stays.select("hotel_id", *prefs.weighted_counters(mode)).mapInPandas(
        _sum_per_task, "hotel_id long, " + _STATE_SCHEMA)
    if seed is not None:
        s = seed.select(F.col("hotelId").alias("hotel_id"),
                        *[F.col(c).alias(f"{_SEED_PREFIX}{c}") for c in COUNTER_COLUMNS])
        rows = rows.join(s, "hotel_id", "left")
    folded = rows.groupBy("hotel_id").applyInPandasWithState(
        _fold(), _FOLD_OUTPUT, _STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    return prefs.finish_preferences(folded, label_rule, stamp)
