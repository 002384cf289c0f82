"""Totals that correct themselves when a booking is amended.

Two streams, each with its own checkpoint, share the work.

* ``version_changes`` keeps the best version of every booking that has arrived.  When a better one comes, it
  gives out two rows: the new version, to be counted, and the earlier one, to be taken back.  Written to files,
  they are a log of changes, in which the changes of one booking add up to its best version.
* ``restated_preferences`` reads that log and adds it up per hotel.  Sums don't depend on order, so neither the
  order in which versions arrive nor the bounds of micro-batches change the result.

State holds the best version of each booking id, many ids to a row, and one small row for each hotel.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from staylens.operators import preferences as prefs
from staylens.schemas import BOOKING_TABLE_SCHEMA, COUNTER_COLUMNS, PREFERENCES_SCHEMA, YEAR_COLUMN

# What decides between two versions of a booking, in this order.
_VERSION = ["date_time", YEAR_COLUMN, "hotel_id", "srch_ci", "srch_co", "srch_children_cnt"]
CHANGE_SCHEMA = T.StructType([T.StructField("change", T.IntegerType())] + [BOOKING_TABLE_SCHEMA[c] for c in _VERSION])

WITHDRAWN = "withdrawn"
RESTATED_SCHEMA = T.StructType(PREFERENCES_SCHEMA.fields + [T.StructField(WITHDRAWN, T.BooleanType())])


#: Booking ids are folded in so many groups, by their hashes: a call of Python for each id would take most of the time.
ID_GROUPS = 4096


def _keep_best() -> Callable:
    """The fold of one group of booking ids; it holds all it needs, so workers need not import this package."""
    columns = ["id", *_VERSION]
    typed = pa.schema([(c, pa.string() if c in ("date_time", "srch_ci", "srch_co") else pa.int64()) for c in columns])
    text = pa.schema([(c, pa.string()) for c in columns])

    def keep_best(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        arrived = [pa.Table.from_pandas(chunk[columns], text, preserve_index=False).cast(typed) for chunk in chunks]
        counted = pa.ipc.open_stream(state.get[0]).read_all() if state.exists else typed.empty_table()
        rows = pa.concat_tables([*arrived, counted])
        # The best version of an id comes last, the counted one after its equals; of two years the earlier is better.
        is_counted = pa.array([False] * (len(rows) - len(counted)) + [True] * len(counted))
        order = [(c, "descending" if c == "year" else "ascending") for c in columns]
        by = rows.append_column("counted", is_counted).append_column("has_year", rows["year"].is_valid())
        order.insert(order.index(("year", "descending")), ("has_year", "ascending"))
        rows = by.take(pa.compute.sort_indices(by, [*order, ("counted", "ascending")], null_placement="at_start"))
        ids = rows["id"].combine_chunks().dictionary_encode("encode").indices.to_numpy()
        best = pa.array([*(ids[1:] != ids[:-1]), True])
        new = rows.filter(pa.compute.and_not(best, rows["counted"]))
        if len(new):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, typed) as stream:
                stream.write_table(rows.filter(best).select(columns).combine_chunks())
            state.update((sink.getvalue().to_pybytes(),))
            old = rows.filter(pa.compute.and_not(rows["counted"], best))
            changes = pa.concat_tables([new, old]).select(columns[1:]).cast(pa.schema(list(text)[1:])).to_pandas()
            changes.insert(0, "change", [1] * len(new) + [-1] * len(old))
            yield changes

    return keep_best


def version_changes(bookings: DataFrame) -> DataFrame:
    """Booking versions to count (``change`` 1) and to take back (-1), as an append stream.

    ``bookings`` is a stream of rows with their delivery year.  The best version of an id is the one that
    ``latest_versions`` keeps; a worse version or a repeated row gives no change.
    """
    # Fields travel as text: whole numbers beside NULLs would become floating point in pandas.
    versions = bookings.select(F.pmod(F.xxhash64("id"), F.lit(ID_GROUPS)).alias("ids"), *(F.col(c).cast("string") for c in ["id", *_VERSION]))
    changes = versions.groupBy("ids").applyInPandasWithState(
        _keep_best(), "change int, " + ", ".join(f"{c} string" for c in _VERSION), "versions binary", "append", GroupStateTimeout.NoTimeout)
    return changes.select("change", *(F.col(c).cast(CHANGE_SCHEMA[c].dataType) for c in _VERSION))


def restated_preferences(changes: DataFrame, weights: DataFrame, seed_year: int, update_year: int) -> DataFrame:
    """Seeded preferences of each hotel that a micro-batch of ``changes`` touched (update mode).

    Stays of ``seed_year`` and ``update_year`` count together, those of the seed year without their children.
    A hotel without stays in the update year comes with ``withdrawn`` true: it is not, or no longer, in the result.
    """
    in_update = F.col(YEAR_COLUMN) == update_year
    stays = (prefs.weighted_stays(changes.where(F.col(YEAR_COLUMN).isin(seed_year, update_year)), keys=[YEAR_COLUMN, "change"], weights=weights)
             .withColumn("weight", F.col("weight") * F.col("change")).withColumn("_child", F.col("_child") & in_update))
    counted = stays.select(F.col("hotel_id").alias("hotelId"), *prefs.weighted_counters(prefs.EXTENDED),
                           F.when(in_update, F.col("weight")).otherwise(0).alias("updates"))
    totals = counted.groupBy("hotelId").agg(*(F.sum(c).alias(c) for c in [*COUNTER_COLUMNS, "updates"]))
    rows = prefs.finish_preferences(totals.withColumn(WITHDRAWN, F.col("updates") == 0), keys=[WITHDRAWN])
    return rows.select(*RESTATED_SCHEMA.fieldNames())
