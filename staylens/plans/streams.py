"""Streaming jobs over the input tables, each run to completion and read back.

The booking table is read as a file stream (its rows of the update year), weather is read once
and stored, and the stream runs with an ``availableNow`` trigger: every file present is
processed, then the query stops.  Output goes to a fresh run folder under the session's
checkpoint folder, and the job returns what was written, reduced as the job describes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staylens.operators import preferences as prefs
from staylens.operators import stays as st
from staylens.operators.weather_checks import weather_latest_per_day
from staylens.plans.application import backfill_then_stream as run_application
from staylens.plans.application import store_seed, store_weather_days
from staylens.paths import fs_path
from staylens.plans.workspace import join_snapshot, new_run_dir
from staylens.schemas import BOOKING_TABLE_SCHEMA, DAILY_BOOKING_SCHEMA, MESSAGE_SCHEMA, PREFERENCE_COLUMNS, STAY_SCHEMA
from staylens.sinks import (
    BatchFolderSink,
    BulkFileSink,
    ConsoleSink,
    TeeSink,
    latest_per_key,
    read_batches,
    read_bulk_index,
    start_file_stream,
)
from staylens.sources import bookings_of_year, decode_weather, stream_bookings, tables
from staylens.sources.weather import DAY_FIELDS, MESSAGE_POSITION
from staylens.streaming import (
    append_fold_preferences,
    awaited_preferences,
    late_bookings,
    restated_preferences,
    running_preferences,
    start_update_stream,
    version_changes,
    weekly_preferences,
)
from staylens.streaming.restating import CHANGE_SCHEMA, RESTATED_SCHEMA, WITHDRAWN

UPDATE_YEAR, SEED_YEAR = 2017, 2016
UNTIL_DONE = {"availableNow": True}


def _weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather messages decoded to the fields a stay needs (hotel, day, temperature)."""
    return tables.weather(spark, tables_dir, fields=DAY_FIELDS)


def booking_stream(spark: SparkSession, tables_dir: str, year: int = UPDATE_YEAR,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The bookings table of ``tables_dir`` as a file stream of one delivery year's rows.

    A table stored as a folder is streamed file by file.  A table in a single file is picked out of
    its parent folder, as Spark streams only folders.  A missing table is an error.
    """
    path = tables.table_path(tables_dir, tables.BOOKINGS)
    fs, hpath = fs_path(spark, path)
    single = fs.getFileStatus(hpath).isFile()
    return stream_bookings(spark, tables_dir if single else path, fmt="parquet", year=year,
                           file_glob=f"{tables.BOOKINGS}.parquet" if single else None,
                           max_files_per_trigger=max_files_per_trigger)


def weather_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The weather topic's messages as a stream, decoded to the fields a stay needs."""
    messages = _table_stream(spark, tables_dir, tables.WEATHER_FEED, MESSAGE_SCHEMA, max_files_per_trigger)
    return decode_weather(messages, fields=DAY_FIELDS)


def _table_stream(spark: SparkSession, tables_dir: str, name: str, schema: StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A table as a file stream, whether it is stored as a folder or as a single file."""
    path = tables.table_path(tables_dir, name)
    fs, hpath = fs_path(spark, path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(path)


def _weather_rows_once(spark: SparkSession, tables_dir: str, run_dir: str) -> DataFrame:
    """Decoded weather rows read once and stored for the stream to join (keyed by hotel-day)."""
    return join_snapshot(_weather(spark, tables_dir), f"{run_dir}/weather_rows", ["id", "wthr_date"])


def _history(spark: SparkSession, tables_dir: str, year: int = SEED_YEAR) -> DataFrame:
    return bookings_of_year(tables.bookings(spark, tables_dir), year)


def _run_running(spark: SparkSession, tables_dir: str, name: str, mode: str = prefs.EXTENDED,
                 seeded: bool = False, label_rule: str = "argmax", stamp: str = "bucket",
                 changelog: bool = False) -> DataFrame:
    run_dir = new_run_dir(spark, name)
    weights = store_weather_days(_weather(spark, tables_dir), run_dir)
    seed = store_seed(_history(spark, tables_dir), None, run_dir, weights=weights) if seeded else None
    updates = running_preferences(booking_stream(spark, tables_dir), weights, mode, seed, label_rule, stamp)
    out = f"{run_dir}/changelog"
    start_update_stream(updates, BatchFolderSink(out, "parquet"), f"{run_dir}/checkpoint",
                        UNTIL_DONE).awaitTermination()
    rows = read_batches(spark, out, "parquet")
    return rows if changelog else latest_per_key(rows)


def stream_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unseeded running extended preferences; the latest row of each hotel."""
    return _run_running(spark, tables_dir, "stream_running_totals")


def stream_duration_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running preferences in duration-only mode; the latest row of each hotel."""
    return _run_running(spark, tables_dir, "stream_duration_only", mode=prefs.DURATION_ONLY)


def stream_legacy_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running preferences labelled by the rule as first written; the latest row of each hotel."""
    return _run_running(spark, tables_dir, "stream_legacy_label", label_rule="legacy")


def stream_batch_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running preferences stamped with each micro-batch's processing time; latest per hotel."""
    return _run_running(spark, tables_dir, "stream_batch_time", stamp="batch_time")


def stream_seeded_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running preferences starting from the stored history seed; the latest row of each hotel."""
    return _run_running(spark, tables_dir, "stream_seeded_totals", seeded=True)


def stream_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published changelog of the seeded stream: one cumulative row per touched hotel per
    micro-batch, with its batch_id."""
    return _run_running(spark, tables_dir, "stream_changelog", seeded=True, changelog=True)


def _run_append(spark: SparkSession, run_dir: str, rows: DataFrame) -> DataFrame:
    out = f"{run_dir}/rows"
    start_file_stream(rows, out, f"{run_dir}/checkpoint", "parquet", UNTIL_DONE).awaitTermination()
    return spark.read.schema(rows.schema).parquet(out)


def stream_static_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The booking stream joined in each micro-batch to the weather rows read once at start."""
    run_dir = new_run_dir(spark, "stream_static_join")
    weather = _weather_rows_once(spark, tables_dir, run_dir)
    return _run_append(spark, run_dir, st.weather_join(booking_stream(spark, tables_dir), weather))


def stream_stay_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stays extracted from the booking stream with the batch rules."""
    run_dir = new_run_dir(spark, "stream_stay_extraction")
    weather = _weather_rows_once(spark, tables_dir, run_dir)
    rows = st.stay_info(booking_stream(spark, tables_dir), weather)
    return _run_append(spark, run_dir, rows).select(*STAY_SCHEMA.fieldNames())


def stream_append_fold(spark: SparkSession, tables_dir: str, seeded: bool = False) -> DataFrame:
    """Running totals as a true append stream written by the file sink; latest row per hotel.

    Each emission adds at least one stay to a hotel's class counters, so a hotel's rows are
    ordered by their class total.
    """
    run_dir = new_run_dir(spark, "stream_append_fold")
    weights = store_weather_days(_weather(spark, tables_dir), run_dir)
    seed = store_seed(_history(spark, tables_dir), None, run_dir, weights=weights) if seeded else None
    rows = append_fold_preferences(booking_stream(spark, tables_dir), weights, seed=seed)
    out = f"{run_dir}/rows"
    start_file_stream(rows, out, f"{run_dir}/checkpoint", "parquet", UNTIL_DONE).awaitTermination()
    written = spark.read.schema(rows.schema).parquet(out)
    total = sum(F.col(c) for c in ["erroneousData", "shortStay", "standartStay", "standartExtendedStay", "longStay"])
    return latest_per_key(written.withColumn("_total", total), order="_total").select(*rows.columns)


def backfill_then_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The application over the input tables, publishing to bulk-request files of the index;
    returns the latest document of each hotel."""
    run_dir = new_run_dir(spark, "backfill_then_stream")
    out = f"{run_dir}/index"
    run_application(_history(spark, tables_dir), booking_stream(spark, tables_dir),
                    _weather(spark, tables_dir), run_dir, BulkFileSink(out),
                    UNTIL_DONE).awaitTermination()
    return latest_per_key(read_bulk_index(spark, out))


def search_upsert_by_hotel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded updates published with hotelId as document id; the resulting index contents."""
    run_dir = new_run_dir(spark, "search_upsert_by_hotel")
    out = f"{run_dir}/index"
    run_application(_history(spark, tables_dir), booking_stream(spark, tables_dir),
                    _weather(spark, tables_dir), run_dir, BulkFileSink(out, id_column="hotelId"),
                    UNTIL_DONE).awaitTermination()
    return read_bulk_index(spark, out, id_column="hotelId").drop("batch_id")


def console_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded updates printed per micro-batch (up to 100 rows of each, untruncated); returns all
    updates, with their batch_id."""
    run_dir = new_run_dir(spark, "console_sink")
    out = f"{run_dir}/printed"
    run_application(_history(spark, tables_dir), booking_stream(spark, tables_dir),
                    _weather(spark, tables_dir), run_dir,
                    TeeSink(ConsoleSink(100), BatchFolderSink(out, "parquet")), UNTIL_DONE).awaitTermination()
    return read_batches(spark, out, "parquet")


def _run_updates(spark: SparkSession, run_dir: str, updates: DataFrame) -> DataFrame:
    """Run a stream of cumulative preferences until its files are read; the latest row of each hotel."""
    out = f"{run_dir}/changelog"
    start_update_stream(updates, BatchFolderSink(out, "parquet"), f"{run_dir}/checkpoint", UNTIL_DONE).awaitTermination()
    return latest_per_key(read_batches(spark, out, "parquet"))


def stream_awaiting_weather(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Seeded totals where bookings and weather both arrive as streams and wait for each other.

    With the ``run_dir`` of an earlier run, the stream goes on where that one stopped.
    """
    run_dir = run_dir or new_run_dir(spark, "stream_awaiting_weather")
    seed = store_seed(_history(spark, tables_dir), _weather(spark, tables_dir), run_dir)
    bookings = booking_stream(spark, tables_dir, max_files_per_trigger=max_files_per_trigger)
    updates = awaited_preferences(bookings, weather_stream(spark, tables_dir, max_files_per_trigger), seed=seed)
    return _run_updates(spark, run_dir, updates)


def stream_with_weather_refresh(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Running totals of the daily booking files, each row with the weather produced before its delivery.

    With the ``run_dir`` of an earlier run, the stream goes on where that one stopped.
    """
    bookings = _table_stream(spark, tables_dir, tables.DAILY_BOOKINGS, DAILY_BOOKING_SCHEMA, max_files_per_trigger)
    stays = st.stays_known_at_delivery(bookings, tables.weather(spark, tables_dir, ["timestamp"], DAY_FIELDS))
    updates = prefs.finish_preferences(prefs.count_stays(stays))
    return _run_updates(spark, run_dir or new_run_dir(spark, "stream_with_weather_refresh"), updates)


def stream_restated_totals(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Seeded totals that correct themselves when an amended booking arrives; the hotels now in the result.

    The changelog under ``run_dir`` also has the hotels that left it.  With the ``run_dir`` of an earlier run,
    both streams go on where that one stopped.
    """
    run_dir = run_dir or new_run_dir(spark, "stream_restated_totals")
    messages = tables.weather(spark, tables_dir, MESSAGE_POSITION, DAY_FIELDS)
    weights = store_weather_days(weather_latest_per_day(messages), run_dir)
    bookings = _table_stream(spark, tables_dir, tables.BOOKINGS, BOOKING_TABLE_SCHEMA, max_files_per_trigger)
    changes, out = f"{run_dir}/changes", f"{run_dir}/changelog"
    start_file_stream(version_changes(bookings), changes, f"{run_dir}/versions_checkpoint", "parquet", UNTIL_DONE).awaitTermination()
    totals = restated_preferences(spark.readStream.schema(CHANGE_SCHEMA).parquet(changes), weights, SEED_YEAR, UPDATE_YEAR)
    start_update_stream(totals, BatchFolderSink(out, "parquet", RESTATED_SCHEMA.fieldNames()), f"{run_dir}/totals_checkpoint",
                        UNTIL_DONE).awaitTermination()
    latest = latest_per_key(read_batches(spark, out, "parquet", RESTATED_SCHEMA))
    return latest.where(~F.col(WITHDRAWN)).select(*PREFERENCE_COLUMNS)


def stream_weekly_preferences(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Preferences of each hotel and check-in week that has closed, published once from the daily booking files.

    Bookings delivered after their week closed are written to ``late`` under ``run_dir``.  With the ``run_dir`` of
    an earlier run, both streams go on where that one stopped.
    """
    run_dir = run_dir or new_run_dir(spark, "stream_weekly_preferences")
    bookings = _table_stream(spark, tables_dir, tables.DAILY_BOOKINGS, DAILY_BOOKING_SCHEMA, max_files_per_trigger)
    weeks = weekly_preferences(bookings, store_weather_days(_weather(spark, tables_dir), run_dir))
    for rows, name in ((late_bookings(bookings), "late"), (weeks, "weeks")):
        start_file_stream(rows, f"{run_dir}/{name}", f"{run_dir}/{name}_checkpoint", "parquet", UNTIL_DONE).awaitTermination()
    return spark.read.schema(weeks.schema).parquet(f"{run_dir}/weeks")
