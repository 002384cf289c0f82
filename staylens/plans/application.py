"""The hotel-stay application: seed preferences from a history year, then stream updates.

``backfill_then_stream`` runs the whole job:

1. reads the weather topic once (a bounded read, decoded) and stores its warm hotel-days as a
   snapshot in the work folder;
2. computes the history year's preferences (duration only, unseeded) once and stores them as
   the seed snapshot beside the checkpoint, rejecting a seed that holds a hotel twice;
3. streams the update year's booking files, turns them into stays and keeps running per-hotel
   totals that start from the seed;
4. publishes one cumulative row per touched hotel per micro-batch to the chosen sink.

Restarting with the same work folder reuses both snapshots and resumes from the checkpoint, so
no file is counted twice, none is skipped, and the seed is added exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from staylens.operators import preferences as prefs
from staylens.operators.stays import warm_day_weights
from staylens.plans.workspace import join_snapshot
from staylens.streaming import running_preferences, start_update_stream

Sink = Callable[[DataFrame, int], None]


def snapshot_paths(work_dir: str) -> dict[str, str]:
    """Where the application keeps its state inside ``work_dir``."""
    work_dir = work_dir.rstrip("/")
    return {"weather_days": f"{work_dir}/weather_days", "seed": f"{work_dir}/seed",
            "checkpoint": f"{work_dir}/checkpoint"}


def store_weather_days(weather: DataFrame, work_dir: str) -> DataFrame:
    """Warm hotel-days of the weather rows, stored once in ``work_dir`` for the stream to join.

    Bucketed by (id, wthr_date), so that each micro-batch shuffles only its own bookings (see
    ``join_snapshot``).
    """
    return join_snapshot(warm_day_weights(weather), snapshot_paths(work_dir)["weather_days"],
                         ["id", "wthr_date"])


def store_seed(history_bookings: DataFrame, weather: DataFrame | None, work_dir: str,
               mode: str = prefs.DURATION_ONLY, weights: DataFrame | None = None) -> DataFrame:
    """Unseeded preferences of the history bookings, stored once as the seed snapshot, bucketed
    by hotelId for the join after the running aggregate.

    Pass the stored ``weights`` to count stays against the same weather snapshot the stream uses.
    """
    history = prefs.preferences(history_bookings, weather, mode, weights=weights)
    seed = join_snapshot(history, snapshot_paths(work_dir)["seed"], ["hotelId"])
    prefs.check_unique_hotels(seed)
    return seed


def backfill_then_stream(history_bookings: DataFrame, update_stream: DataFrame, weather: DataFrame,
                         work_dir: str, sink: Sink, trigger: dict | None = None,
                         seed_mode: str = prefs.DURATION_ONLY, label_rule: str = "argmax",
                         stamp: str = "bucket", partitions: int | None = None,
                         refresh_weather: bool = False) -> StreamingQuery:
    """Seed from ``history_bookings``, then keep seeded totals over ``update_stream``.

    ``weather`` is the decoded weather topic, read once.  ``sink`` receives every micro-batch of
    updates.  Returns the running query; with ``trigger={"availableNow": True}`` it stops once
    the files present are processed, otherwise it runs until stopped.

    By default the stream joins to the weather as stored at the start.  With
    ``refresh_weather=True`` each micro-batch re-reads ``weather`` (for example a bounded topic read
    up to its latest offset), at the cost of decoding it again, and so also matches bookings that
    arrive after weather newer than the start.  In neither case does a booking wait: one that is
    processed before the weather of its check-in day exists never forms a stay (see
    ``bookings_before_weather``).  The seed always uses the stored snapshot.

    ``partitions`` sets the session's shuffle partitions before anything is stored: it becomes
    the number of state partitions (fixed by the checkpoint at the first start, since adaptive
    execution does not resize streams) and of the bucketed snapshots, which then line up.
    """
    if partitions:
        history_bookings.sparkSession.conf.set("spark.sql.shuffle.partitions", str(partitions))
    paths = snapshot_paths(work_dir)
    weights = store_weather_days(weather, work_dir)
    seed = store_seed(history_bookings, None, work_dir, seed_mode, weights=weights)
    if refresh_weather:
        weights = warm_day_weights(weather)
    updates = running_preferences(update_stream, weights, prefs.EXTENDED, seed, label_rule, stamp)
    return start_update_stream(updates, sink, paths["checkpoint"], trigger, query_name=None)
