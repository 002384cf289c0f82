"""Every batch job against the SQL that states its result, on the sample tables and on the
small copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from staylens.operators import hotels
from staylens.operators.weather_checks import weather_latest_per_day
from staylens.plans import audits, batch
from staylens.plans import expected_sql as E
from tests.conftest import assert_same_rows, duck, rows_of_spark, rows_of_sql, tables_dir

JOBS = {
    "weather_join": (batch.weather_join, E.WEATHER_JOIN),
    "temperature_filter": (batch.temperature_filter, E.TEMPERATURE_FILTER),
    "stay_duration": (batch.stay_duration_job, E.STAY_DURATION),
    "stay_info": (batch.stay_info, E.STAY_INFO),
    "stay_class": (batch.stay_class, E.STAY_CLASS),
    "erroneous_stays": (batch.erroneous_stays, E.ERRONEOUS_STAYS),
    "stays_per_hotel": (batch.stays_per_hotel, E.STAYS_PER_HOTEL),
    "stay_class_counts": (batch.stay_class_counts, E.STAY_CLASS_COUNTS),
    "children_counts": (batch.children_counts, E.CHILDREN_COUNTS),
    "extended_preferences": (batch.extended_preferences, E.EXTENDED_PREFERENCES),
    "duration_preferences": (batch.duration_preferences, E.DURATION_PREFERENCES),
    "preferences_by_mode": (batch.preferences_by_mode, E.PREFERENCES_BY_MODE),
    "yearly_preferences": (batch.yearly_preferences, E.YEARLY_PREFERENCES),
    "most_popular_stay": (batch.most_popular_stay, E.MOST_POPULAR_STAY),
    "most_popular_stay_legacy": (batch.most_popular_stay_legacy, E.MOST_POPULAR_STAY_LEGACY),
    "label_disagreement": (batch.label_disagreement, E.LABEL_DISAGREEMENT),
    "bucket_timestamp": (batch.bucket_timestamp_job, E.BUCKET_TIMESTAMP),
    "history_baseline": (batch.history_baseline, E.HISTORY_BASELINE),
    "seeded_preferences": (batch.seeded_preferences, E.SEEDED_PREFERENCES),
    "seeded_preferences_extended_history": (batch.seeded_preferences_extended_history,
                                            E.SEEDED_PREFERENCES_EXTENDED_HISTORY),
    "popular_class_shift": (batch.popular_class_shift, E.POPULAR_CLASS_SHIFT),
    "monthly_preferences": (batch.monthly_preferences, E.MONTHLY_PREFERENCES),
    "seed_only_hotels": (batch.seed_only_hotels, E.SEED_ONLY_HOTELS),
    "stays_by_temperature": (batch.stays_by_temperature, E.STAYS_BY_TEMPERATURE),
    "peak_occupancy": (batch.peak_occupancy, E.PEAK_OCCUPANCY),
    "hotel_history": (batch.hotel_history, E.HOTEL_HISTORY),
    "nearest_hotel_weather": (batch.nearest_hotel_weather, E.NEAREST_HOTEL_WEATHER),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, name, folder):
    job, sql = JOBS[name]
    actual = rows_of_spark(job(spark, tables_dir(folder)))
    assert_same_rows(actual, rows_of_sql(duck(folder), sql))


AUDITS = {
    "index_reconciliation": (batch.index_reconciliation, E.INDEX_RECONCILIATION),
    "weather_topic_scan": (audits.weather_topic_scan, E.WEATHER_TOPIC_SCAN),
    "avro_year_scan": (audits.avro_year_scan, E.AVRO_YEAR_SCAN),
    "duplicate_booking_rows": (audits.duplicate_booking_rows, E.DUPLICATE_BOOKING_ROWS),
    "amended_bookings": (audits.amended_bookings, E.AMENDED_BOOKINGS),
    "late_booking_rows": (audits.late_booking_rows, E.LATE_BOOKING_ROWS),
    "unmatched_bookings": (audits.unmatched_bookings, E.UNMATCHED_BOOKINGS),
    "booking_funnel": (audits.booking_funnel, E.BOOKING_FUNNEL),
    "weather_duplicates": (audits.weather_duplicates, E.WEATHER_DUPLICATES),
    "weather_latest_per_day": (audits.weather_latest_per_day, E.WEATHER_LATEST_PER_DAY),
    "hotel_directory": (audits.hotel_directory, E.HOTEL_DIRECTORY),
    "weather_decode_failures": (audits.weather_decode_failures, E.WEATHER_DECODE_FAILURES),
    "late_weather_messages": (audits.late_weather_messages, E.LATE_WEATHER_MESSAGES),
    "index_retry_duplicates": (audits.index_retry_duplicates, E.INDEX_RETRY_DUPLICATES),
    "index_label_migration": (audits.index_label_migration, E.INDEX_LABEL_MIGRATION),
    "index_consistency_check": (audits.index_consistency_check, E.INDEX_CONSISTENCY_CHECK),
    "index_counter_regressions": (audits.index_counter_regressions, E.INDEX_COUNTER_REGRESSIONS),
    "current_totals_from_index": (audits.current_totals_from_index, E.CURRENT_TOTALS_FROM_INDEX),
    "weather_gaps_per_hotel": (audits.weather_gaps_per_hotel, E.WEATHER_GAPS_PER_HOTEL),
    "bookings_before_weather": (audits.bookings_before_weather, E.BOOKINGS_BEFORE_WEATHER),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(AUDITS))
def test_audit_matches_sql(spark, name, folder):
    job, sql = AUDITS[name]
    actual = rows_of_spark(job(spark, tables_dir(folder)))
    assert_same_rows(actual, rows_of_sql(duck(folder), sql))


def test_yearly_preferences_stack_the_single_years(spark):
    from functools import reduce

    from pyspark.sql import functions as F

    from staylens.sources import tables

    d = tables_dir("odd")
    years = [r.year for r in tables.bookings(spark, d).select("year").distinct().collect()]
    stacked = reduce(lambda a, b: a.unionByName(b), [
        batch.extended_preferences(spark, d, y).select(F.lit(y).cast("int").alias("year"), "*") for y in years])
    assert rows_of_spark(batch.yearly_preferences(spark, d)) == rows_of_spark(stacked)


def test_seed_only_hotels_on_built_tables(spark, scratch):
    import json
    import os
    from datetime import datetime, timezone

    from staylens.schemas import BOOKING_TABLE_SCHEMA, MESSAGE_SCHEMA

    # Made-up tables: hotel 3 has a 2016 stay only, hotel 1 has stays in both years.
    weather = [(1, "2016-10-01", 12.0), (3, "2016-10-01", 5.0), (1, "2017-08-01", 20.0)]
    messages = [(None, bytearray(json.dumps({"id": h, "wthr_date": d, "avg_tmpr_c": t}).encode()), "weather-by-hotel",
                 0, i, datetime(2017, 1, 1, tzinfo=timezone.utc), 0) for i, (h, d, t) in enumerate(weather)]
    spark.createDataFrame(messages, MESSAGE_SCHEMA).write.parquet(os.path.join(scratch, "weather_feed.parquet"))
    cols = BOOKING_TABLE_SCHEMA.fieldNames()
    rows = []
    for i, (hotel, ci, co, year) in enumerate([(1, "2016-10-01", "2016-10-04", 2016), (3, "2016-10-01", "2016-10-08", 2016),
                                               (1, "2017-08-01", "2017-08-02", 2017)]):
        rec = dict.fromkeys(cols)
        rec.update(id=i, date_time=f"{year}-01-01 00:00:00", hotel_id=hotel, srch_ci=ci, srch_co=co, year=year)
        rows.append(tuple(rec[c] for c in cols))
    spark.createDataFrame(rows, BOOKING_TABLE_SCHEMA).write.parquet(os.path.join(scratch, "bookings.parquet"))
    got = [tuple(r) for r in batch.seed_only_hotels(spark, scratch).collect()]
    assert got == [(3, 0, 0, 0, 1, 0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_restated_preferences_equal_seeded_ones_over_cleaned_tables(spark, folder):
    import duckdb

    con, given = duckdb.connect(), tables_dir(folder)
    con.sql(f"""CREATE VIEW bookings AS SELECT * FROM '{given}/bookings.parquet' QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY date_time DESC, year, hotel_id DESC NULLS LAST, srch_ci DESC NULLS LAST,
        srch_co DESC NULLS LAST, srch_children_cnt DESC NULLS LAST) = 1""")
    con.sql(f"CREATE VIEW every_message AS SELECT * FROM '{given}/weather_feed.parquet'")
    fields = 'json_extract_string(try(decode(value)), \'$.id\'), json_extract_string(try(decode(value)), \'$.wthr_date\')'
    con.sql(f"""CREATE VIEW weather_feed AS SELECT * FROM every_message WHERE json_valid(try(decode(value)))
        AND json_type(try(decode(value)), '$.id') IN ('UBIGINT', 'BIGINT')
        QUALIFY row_number() OVER (PARTITION BY {fields} ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1""")
    assert_same_rows(rows_of_spark(batch.restated_preferences(spark, given)), rows_of_sql(con, E.SEEDED_PREFERENCES))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_guests_are_estimated_within_five_percent(spark, folder):
    spans = ((2016, 2016), (2017, 2017), (2016, 2017), (2015, 2015))
    found = {tuple(r)[:3]: r.guests for r in batch.guests_per_hotel(spark, tables_dir(folder), spans).collect()}
    exact = {(hotel, a, b): n for a, b in spans for hotel, n in duck(folder).sql(
        f"SELECT hotel_id, count(DISTINCT user_id) AS n FROM bookings WHERE hotel_id IS NOT NULL AND year BETWEEN {a} AND {b} "
        "GROUP BY 1 HAVING n > 0").fetchall()}
    assert found.keys() == exact.keys() and found == pytest.approx(exact, rel=0.05)


def test_hotels_at_one_place_are_compared_once(spark):
    weather = spark.range(1, 61).selectExpr(
        "id", "'h' AS name", "'c' AS country", "'t' AS city", "'a' AS address", "'g' AS geohash", "IF(id <= 30, 10.0D, 10.5D) AS longitude",
        "50.0D AS latitude", "'2017-02-01' AS wthr_date", "IF(id <= 30, NULL, double(id)) AS avg_tmpr_c", "timestamp'2017-01-01' AS timestamp",
        "0 AS partition", "id AS offset")
    bookings = spark.range(1, 31).selectExpr("id AS hotel_id", "'2017-02-01' AS srch_ci")
    sizes = []

    def stored(df):
        sizes.append(df.cache().count())
        return df

    found = hotels.nearest_hotel_weather(bookings, weather, stored).collect()
    assert sorted((r.hotel_id, r.source_id, r.avg_tmpr_c) for r in found) == [(i, 31, 31.0) for i in range(1, 31)]
    assert sum(sizes[-len(hotels.CUBES):]) == 1  # one place with gaps, settled once


def test_messages_at_one_position_give_one_temperature_in_any_order(spark):
    rows = [(1, "2017-02-01", t, 5, 0, 7) for t in (None, 3.0, 8.0, 4.0)] + [(1, "2017-02-01", 9.0, 4, 1, 8), (2, None, 1.0, 5, 0, 9), (2, "x", None, 6, 0, 9)]
    for given in (rows, rows[::-1]):
        weather = spark.createDataFrame(given, "id long, wthr_date string, avg_tmpr_c double, timestamp long, partition int, offset long").coalesce(1)
        found = weather_latest_per_day(weather)
        assert found.columns == ["id", "wthr_date", "avg_tmpr_c", "timestamp"]
        assert sorted(map(tuple, found.collect())) == [(1, "2017-02-01", 8.0, 5), (2, "x", None, 6)]


def test_days_without_any_temperature_are_not_searched(spark):
    weather = spark.createDataFrame(
        [(1, "2017-02-01", None), (1, "2017-02-02", None), (2, "2017-02-01", 5.0), (3, "2017-02-02", float("nan")), (None, "2017-02-03", 1.0)],
        "id long, wthr_date string, avg_tmpr_c double").selectExpr(
        "*", "'h' AS name", "'c' AS country", "'t' AS city", "'a' AS address", "'g' AS geohash", "double(id) AS longitude", "50.0D AS latitude",
        "timestamp'2017-01-01' AS timestamp", "0 AS partition", "1L AS offset")
    days = ["2017-02-01", "2017-02-01", "2017-02-02", "2017-02-03", "2030-01-01", "no day", None]
    bookings = spark.createDataFrame([(hotel, day) for day in days for hotel in (1, None)], "hotel_id long, srch_ci string")
    gaps = []

    def stored(df):
        if df.columns == ["id", "day", "longitude", "latitude"]:
            gaps.extend(str(r.day) for r in df.collect())
        return df.cache()

    found = hotels.nearest_hotel_weather(bookings, weather, stored).collect()
    assert [(r.hotel_id, str(r.day), r.source_id, r.avg_tmpr_c) for r in found] == [(1, "2017-02-01", 2, 5.0)]
    assert gaps == ["2017-02-01"]


@pytest.mark.parametrize("reach", hotels.CUBES)
def test_eight_cubes_hold_every_place_within_reach(spark, reach):
    rng, degrees = random.Random(3), math.degrees(min(reach, 1.0))
    edges = [(0.0, 0.0), (180.0, 0.0), (-180.0, 0.0), (90.0, 0.0), (0.0, 90.0), (7.0, -90.0)]
    near = edges + [(rng.uniform(-180, 180), math.degrees(math.asin(rng.uniform(-1, 1)))) for _ in range(300)]
    pairs = [(i, lon, lat, max(-180.0, min(180.0, lon + rng.uniform(-degrees, degrees))), max(-90.0, min(90.0, lat + rng.uniform(-degrees, degrees))))
             for i, (lon, lat) in enumerate(near * 4)]
    places = spark.createDataFrame(pairs, "pair long, longitude double, latitude double, lon double, lat double")
    around = places.select("pair", hotels._cubes(reach, True).alias("cube"))
    assert {r["count"] for r in around.groupBy("pair").count().collect()} == {8}
    chord = 2 * F.sin(hotels.distance_km("longitude", "latitude", "lon", "lat") / (2 * hotels.EARTH_KM))
    within = places.where(chord <= reach).select("pair", F.col("lon").alias("longitude"), F.col("lat").alias("latitude"))
    assert within.count() > 300
    assert within.select("pair", hotels._cubes(reach, False).alias("cube")).join(around, ["pair", "cube"], "left_anti").count() == 0
