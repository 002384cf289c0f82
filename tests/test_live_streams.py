"""Streams of bookings and weather that arrive live: any order of arrival, any files, and restarts."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from staylens.plans import batch, streams
from staylens.plans import expected_sql as E
from staylens.schemas import BOOKING_TABLE_SCHEMA, COUNTER_COLUMNS, DAILY_BOOKING_SCHEMA, MESSAGE_SCHEMA
from staylens.sinks import BatchFolderSink, latest_per_key, read_batches, start_file_stream
from staylens.sources import decode_weather, tables
from staylens.sources.weather import DAY_FIELDS
from staylens.streaming import awaited_preferences, start_update_stream, version_changes, weekly_preferences
from staylens.streaming.restating import ID_GROUPS, RESTATED_SCHEMA
from staylens.streaming.weekly import HOTEL_GROUPS
from tests.conftest import assert_same_rows, duck, rows_of_spark, rows_of_sql, tables_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_live_jobs_equal_their_batch_results(spark, folder):
    d = tables_dir(folder)
    assert_same_rows(rows_of_spark(streams.stream_awaiting_weather(spark, d)), rows_of_sql(duck(folder), E.SEEDED_PREFERENCES))
    assert_same_rows(rows_of_spark(streams.stream_with_weather_refresh(spark, d)),
                     rows_of_sql(duck(folder), E.STREAM_WITH_WEATHER_REFRESH))


@pytest.mark.parametrize("seed", [1, 2])
def test_bookings_and_weather_meet_in_any_order_and_after_a_restart(spark, scratch, seed):
    given = tables_dir("odd")
    part = F.pmod(F.xxhash64(F.lit(seed), "id", "date_time"), F.lit(4))
    bookings = tables.bookings(spark, given).where("year = 2017").withColumn("part", part)
    messages = tables.weather_messages(spark, given).withColumn("part", F.pmod(F.xxhash64(F.lit(seed), "offset"), F.lit(4)))
    history = batch.history_baseline(spark, given)
    for parts in ((0, 1), (2, 3)):  # the second run starts from the checkpoint of the first
        for i in parts:
            bookings.where(f"part = {i}").drop("part").coalesce(1).write.mode("append").parquet(f"{scratch}/bookings")
            messages.where(f"part = {3 - i}").drop("part").coalesce(1).write.mode("append").parquet(f"{scratch}/weather")
        read = lambda schema, name: spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(f"{scratch}/{name}")
        updates = awaited_preferences(read(BOOKING_TABLE_SCHEMA, "bookings"), decode_weather(read(MESSAGE_SCHEMA, "weather"), fields=DAY_FIELDS),
                                      seed=history)
        start_update_stream(updates, BatchFolderSink(f"{scratch}/out", "parquet"), f"{scratch}/checkpoint", {"availableNow": True}).awaitTermination()
    log = read_batches(spark, f"{scratch}/out", "parquet")
    assert log.select("batch_id").distinct().count() > 2
    assert_same_rows(rows_of_spark(latest_per_key(log)), rows_of_spark(batch.seeded_preferences(spark, given)))
    by_hotel = {}
    for row in log.orderBy("batch_id").collect():
        now, before = [row[c] for c in COUNTER_COLUMNS], by_hotel.get(row.hotelId, [0] * 6)
        assert all(a >= b for a, b in zip(now, before, strict=True))
        by_hotel[row.hotelId] = now


def test_later_weather_never_counts_however_files_are_split(spark, scratch):
    given = tables_dir("sf0.01")
    tables.weather_messages(spark, given).write.parquet(f"{scratch}/weather_feed.parquet")
    daily = spark.read.parquet(f"{given}/daily_bookings.parquet")
    half = daily.select(F.percentile_approx(F.unix_micros("delivered_at"), 0.5)).first()[0]
    for delivered in (F.unix_micros("delivered_at") < half, F.unix_micros("delivered_at") >= half):
        daily.where(delivered).repartition(3).write.mode("append").parquet(f"{scratch}/daily_bookings.parquet")
        found = streams.stream_with_weather_refresh(spark, scratch, f"{scratch}/run", max_files_per_trigger=1)
    assert_same_rows(rows_of_spark(found), rows_of_sql(duck("sf0.01"), E.STREAM_WITH_WEATHER_REFRESH))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_amended_bookings_are_restated(spark, folder):
    found = streams.stream_restated_totals(spark, tables_dir(folder))
    assert_same_rows(rows_of_spark(found), rows_of_spark(batch.restated_preferences(spark, tables_dir(folder))))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_weeks_that_have_closed(spark, folder):
    found = rows_of_spark(streams.stream_weekly_preferences(spark, tables_dir(folder)))
    assert found
    assert_same_rows(found, rows_of_sql(duck(folder), E.STREAM_WEEKLY_PREFERENCES))


def test_restated_totals_in_any_order_and_after_a_restart(spark, scratch):
    given = tables_dir("odd")
    tables.weather_messages(spark, given).write.parquet(f"{scratch}/weather_feed.parquet")
    bookings = tables.bookings(spark, given).where("hotel_id % 4 = 1 OR hotel_id IS NULL").withColumn("part", F.pmod(F.xxhash64("date_time", "srch_ci"), F.lit(4)))
    for part in (3, 1, 0, 2):  # every run but the first goes on from the checkpoints
        bookings.where(f"part = {part}").drop("part").repartition(2).write.mode("append").parquet(f"{scratch}/bookings.parquet")
        found = rows_of_spark(streams.stream_restated_totals(spark, scratch, f"{scratch}/run", max_files_per_trigger=1))
        assert_same_rows(found, rows_of_spark(batch.restated_preferences(spark, scratch)))


def test_a_hotel_leaves_the_result_when_its_last_stay_is_taken_back(spark, scratch):
    row = Row(id=1, date_time="2017-01-01 10:00:00", year=2017, hotel_id=7, srch_ci="2017-02-01", srch_co="2017-02-03", srch_children_cnt=1)
    moved = Row(**{**row.asDict(), "date_time": "2017-01-02 10:00:00", "hotel_id": 8})
    spark.createDataFrame([Row(key=None, value=bytearray(f'{{"id": {hotel}, "wthr_date": "2017-02-01", "avg_tmpr_c": 5.0}}', "utf-8"), topic="w",
                               partition=0, offset=hotel, timestamp=None, timestampType=0) for hotel in (7, 8)],
                          MESSAGE_SCHEMA).write.parquet(f"{scratch}/weather_feed.parquet")
    for version, hotel in ((row, 7), (moved, 8), (row, 8)):
        typed = spark.createDataFrame([version]).withColumns({c: F.col(c).cast("int") for c in ("year", "srch_children_cnt")})
        typed.write.mode("append").parquet(f"{scratch}/bookings.parquet")
        found = streams.stream_restated_totals(spark, scratch, f"{scratch}/run")
        assert [(r.hotelId, r.withChildren, r.standartStay) for r in found.collect()] == [(hotel, 1, 1)]
    log = read_batches(spark, f"{scratch}/run/changelog", "parquet", RESTATED_SCHEMA)
    assert log.where("withdrawn").select("hotelId").collect() == [Row(hotelId=7)]


def test_weeks_close_once_however_files_are_split(spark, scratch):
    given = tables_dir("sf0.01")
    tables.weather_messages(spark, given).write.parquet(f"{scratch}/weather_feed.parquet")
    daily = spark.read.parquet(f"{given}/daily_bookings.parquet")
    seen = Counter()
    for months in ("< 4", "BETWEEN 4 AND 8", "> 8 OR year(delivered_at) = 2018"):
        part = "month(delivered_at) " + (months if "OR" in months else f"{months} AND year(delivered_at) = 2017")
        daily.where(part).orderBy("delivered_at").coalesce(1).write.mode("append").parquet(f"{scratch}/daily_bookings.parquet")
        found = rows_of_spark(streams.stream_weekly_preferences(spark, scratch, f"{scratch}/run", max_files_per_trigger=1))
        assert not seen - found and len(found) > len(seen)  # what was published stays as it was
        seen = found
    assert_same_rows(seen, rows_of_sql(duck("sf0.01"), E.STREAM_WEEKLY_PREFERENCES))
    late = spark.read.parquet(f"{scratch}/run/late")
    closed = "delivered_at >= timestamp(date_add(date_trunc('week', try_cast(srch_ci AS date)), 21))"
    assert late.count() == late.where(closed).count() == daily.where(closed).count() > 0


def _rows_in_state(spark, scratch, made, schema, job):
    """How many rows of state a stream over the ``made`` bookings keeps, and its output."""
    made.select(*(F.col(f.name).cast(f.dataType) if f.name in made.columns else F.lit(None).cast(f.dataType).alias(f.name)
                  for f in schema)).write.parquet(f"{scratch}/in")
    rows = job(spark.readStream.schema(schema).parquet(f"{scratch}/in"))
    query = start_file_stream(rows, f"{scratch}/out", f"{scratch}/checkpoint", "parquet", streams.UNTIL_DONE)
    query.awaitTermination()
    return max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]), spark.read.parquet(f"{scratch}/out")


def test_versions_of_many_bookings_share_a_row_of_state(spark, scratch):
    made = spark.range(3 * ID_GROUPS).selectExpr("id", "'2017-01-01' AS date_time", "2017 AS year", "id + 9007199254740993 AS hotel_id")
    kept, changes = _rows_in_state(spark, scratch, made, BOOKING_TABLE_SCHEMA, version_changes)
    assert kept <= ID_GROUPS
    assert changes.where("change = 1").select("hotel_id").distinct().count() == changes.count() == 3 * ID_GROUPS


def test_hotels_of_a_week_share_rows_of_state(spark, scratch):
    made = spark.range(1, 301).selectExpr("id", "id AS hotel_id", "'2017-02-01' AS srch_ci", "'2017-02-03' AS srch_co",
                                          "timestamp'2017-01-05' AS delivered_at")
    weights = made.selectExpr("id", "srch_ci AS wthr_date", "1L AS weight")
    kept, _ = _rows_in_state(spark, scratch, made, DAILY_BOOKING_SCHEMA, lambda bookings: weekly_preferences(bookings, weights))
    assert 0 < kept <= HOTEL_GROUPS
