"""Streaming jobs: the final state of every stream equals its batch counterpart, and a hand-built
scenario checks exact rows per micro-batch across a stop and restart."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from staylens.operators import preferences as prefs
from staylens.plans import application, batch, streams
from staylens.schemas import BOOKING_SCHEMA, PREFERENCE_COLUMNS
from staylens.sinks import BatchFolderSink, latest_per_key, read_batches
from staylens.operators.stays import warm_day_weights
from staylens.sources import AVRO, bookings_of_year, stream_bookings, tables
from tests.conftest import assert_same_rows, rows_of_spark, tables_dir

SF = "sf0.01"


def _drop(df, *cols):
    return df.select(*[c for c in df.columns if c not in cols])


@pytest.mark.parametrize("stream_job,batch_job", [
    (streams.stream_running_totals, batch.extended_preferences),
    (streams.stream_duration_only, batch.duration_preferences),
    (streams.stream_seeded_totals, batch.seeded_preferences),
    (streams.stream_append_fold, batch.extended_preferences),
    (streams.backfill_then_stream, batch.seeded_preferences),
    (streams.search_upsert_by_hotel, batch.seeded_preferences),
    (streams.stream_static_join, batch.weather_join),
    (streams.stream_stay_extraction, batch.stay_info),
])
def test_stream_final_state_equals_batch(spark, stream_job, batch_job):
    d = tables_dir(SF)
    assert_same_rows(rows_of_spark(stream_job(spark, d)), rows_of_spark(batch_job(spark, d)))


@pytest.mark.parametrize("stream_job,batch_job", [
    (streams.stream_running_totals, batch.extended_preferences),
    (streams.stream_append_fold, batch.extended_preferences),
    (streams.backfill_then_stream, batch.seeded_preferences),
    (streams.stream_stay_extraction, batch.stay_info),
])
def test_stream_final_state_equals_batch_on_odd_rows(spark, stream_job, batch_job):
    d = tables_dir("odd")
    assert_same_rows(rows_of_spark(stream_job(spark, d)), rows_of_spark(batch_job(spark, d)))


def test_seeded_append_fold_equals_seeded_batch(spark):
    d = tables_dir(SF)
    folded = streams.stream_append_fold(spark, d, seeded=True)
    assert_same_rows(rows_of_spark(folded), rows_of_spark(batch.seeded_preferences(spark, d)))


def test_legacy_label_stream(spark):
    d = tables_dir(SF)
    got = streams.stream_legacy_label(spark, d)
    counts = prefs.booking_stay_counts(
        bookings_of_year(tables.bookings(spark, d), 2017), tables.weather(spark, d), prefs.EXTENDED)
    expected = prefs.finish_preferences(counts, label_rule="legacy")
    assert_same_rows(rows_of_spark(got), rows_of_spark(expected))


def test_batch_time_stream(spark):
    d = tables_dir(SF)
    got = streams.stream_batch_time(spark, d)
    assert got.where(~F.col("batchTimestamp").rlike("^[0-9]+$")).count() == 0
    expected = batch.extended_preferences(spark, d)
    assert_same_rows(rows_of_spark(_drop(got, "batchTimestamp")), rows_of_spark(_drop(expected, "batchTimestamp")))


def test_console_sink_prints_and_returns_updates(spark, capfd):
    d = tables_dir(SF)
    printed = streams.console_sink(spark, d)
    assert_same_rows(rows_of_spark(latest_per_key(printed)), rows_of_spark(batch.seeded_preferences(spark, d)))


def test_changelog_rows_are_cumulative_snapshots(spark):
    d = tables_dir(SF)
    log = streams.stream_changelog(spark, d)
    assert set(log.columns) == set(PREFERENCE_COLUMNS) | {"batch_id"}
    # each (hotel, micro-batch) appears once
    assert log.groupBy("hotelId", "batch_id").count().where("count > 1").count() == 0


# ---- a hand-built scenario: weather, history and two delivered micro-batches ----
# All rows below are made up for the test.

WEATHER = [  # hotel id, day, average Celsius
    (1, "2016-10-01", 12.0), (1, "2017-08-01", 20.0), (1, "2017-08-02", 0.0),
    (2, "2017-08-01", 0.1), (2, "2017-08-02", -3.0), (3, "2016-10-01", 5.0),
    (9, "2017-08-01", 18.0), (9, "2017-08-01", 19.0), (9, "2017-08-02", None),
]
HISTORY = [  # hotel, check-in, check-out, children
    (1, "2016-10-01", "2016-10-02", 2), (1, "2016-10-01", "2016-10-04", 0), (3, "2016-10-01", "2016-10-08", 1),
]
BATCHES = [
    [(1, "2017-08-01", "2017-08-03", 3), (1, "2017-08-02", "2017-08-03", 1), (2, "2017-08-01", "2017-08-01", 1),
     (2, "2017-08-02", "2017-08-05", 0), (4, "2017-08-01", "2017-08-02", 0)],
    [(1, "2017-08-01", "2017-08-07", 0), (1, "2017-08-01", "2017-08-15", 0), (1, "2017-08-01", "2017-08-31", None),
     (1, "2017-08-01", "junk", 0), (9, "2017-08-01", "2017-08-14", 1), (9, "2017-08-02", "2017-08-03", 0),
     (2, "2017-8-1", "2017-08-02", 0)],
]
# micro-batch, hotel, six counters, argmax label, legacy label
EXPECTED = [
    (0, 1, 1, 0, 1, 2, 0, 0, "standart_stay", "standart_stay"),
    (0, 2, 1, 1, 0, 0, 0, 0, "short_stay", "short_stay"),
    (1, 1, 1, 1, 1, 3, 0, 2, "standart_stay", "long_stay"),
    (1, 9, 2, 0, 0, 0, 2, 0, "standart_extended_stay", "standart_extended_stay"),
]


def _bookings(spark, rows, first_id):
    data = []
    for i, (hotel, ci, co, kids) in enumerate(rows):
        rec = dict.fromkeys(BOOKING_SCHEMA.fieldNames())
        rec.update(id=first_id + i, date_time="2017-07-01 10:00:00", hotel_id=hotel, srch_ci=ci, srch_co=co,
                   srch_children_cnt=kids)
        data.append(tuple(rec[c] for c in BOOKING_SCHEMA.fieldNames()))
    return spark.createDataFrame(data, BOOKING_SCHEMA)


@pytest.mark.parametrize("rule,refresh", [("argmax", False), ("legacy", False), ("argmax", True)])
def test_seeded_stream_rows_per_micro_batch_across_restart(spark, scratch, rule, refresh):
    weather = spark.createDataFrame(WEATHER, "id long, wthr_date string, avg_tmpr_c double")
    history = _bookings(spark, HISTORY, 100)
    year_dir = os.path.join(scratch, "bookings", "year=2017")
    work = os.path.join(scratch, "work")
    out = os.path.join(scratch, "out")
    for n, rows in enumerate(BATCHES):
        _bookings(spark, rows, 1000 * (n + 1)).write.format(AVRO).mode("append").save(year_dir)
        stream = stream_bookings(spark, year_dir, fmt="avro")
        query = application.backfill_then_stream(history, stream, weather, work, BatchFolderSink(out, "avro"),
                                                 trigger={"availableNow": True}, label_rule=rule,
                                                 refresh_weather=refresh)
        query.awaitTermination()
        query.stop()
    got = read_batches(spark, out, "avro").select("batch_id", "hotelId", *PREFERENCE_COLUMNS[2:])
    label = 8 if rule == "argmax" else 9
    expected = Counter(tuple(e[:8]) + (e[label],) for e in EXPECTED)
    assert rows_of_spark(got) == expected


def test_seed_with_repeated_hotel_is_rejected(spark):
    seed = spark.createDataFrame([(1, 0, 0, 1, 0, 0, 0), (1, 0, 0, 0, 1, 0, 0)],
                                 "hotelId long, withChildren long, erroneousData long, shortStay long, "
                                 "standartStay long, standartExtendedStay long, longStay long")
    with pytest.raises(ValueError, match="hotelId 1"):
        prefs.check_unique_hotels(seed)


def test_large_static_sides_are_bucketed_not_broadcast(spark, scratch, capsys):
    d = tables_dir(SF)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        weather = tables.weather(spark, d)
        weights = application.store_weather_days(weather, scratch)
        seed = application.store_seed(bookings_of_year(tables.bookings(spark, d), 2016), None, scratch, weights=weights)
        updates = streams.running_preferences(streams.booking_stream(spark, d), weights, seed=seed)
        out = os.path.join(scratch, "log")
        q = streams.start_update_stream(updates, BatchFolderSink(out, "parquet"), os.path.join(scratch, "ck"),
                                        streams.UNTIL_DONE)
        q.awaitTermination()
        capsys.readouterr()
        q.explain()
        stream_plan = capsys.readouterr().out
        assert "BroadcastHashJoin" not in stream_plan and "Bucketed: true" in stream_plan
        got = latest_per_key(read_batches(spark, out, "parquet"))
        assert_same_rows(rows_of_spark(got), rows_of_spark(batch.seeded_preferences(spark, d)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_snapshot_keeps_its_buckets_across_sessions_settings(spark, scratch):
    from staylens.plans.workspace import join_snapshot

    d = tables_dir(SF)
    path = os.path.join(scratch, "weights")
    weights = warm_day_weights(tables.weather(spark, d))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "5")
        first = rows_of_spark(join_snapshot(weights, path, ["id", "wthr_date"]))
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        again = join_snapshot(weights, path, ["id", "wthr_date"])
        assert rows_of_spark(again) == first
        kept = sorted(n.split("-")[0] for n in os.listdir(path) if not n.startswith("."))
        assert kept == ["buckets_5"]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_a_small_snapshot_is_not_broadcast(spark, scratch):
    from staylens.plans.workspace import join_snapshot

    side = join_snapshot(spark.range(10), os.path.join(scratch, "small"), ["id"])
    plan = spark.range(5).join(side, "id")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


@pytest.mark.parametrize("files", [1, 4])
def test_streams_read_a_table_stored_as_a_folder(spark, scratch, files):
    for name in ("bookings", "weather_feed"):
        rows = spark.read.parquet(f"{tables_dir(SF)}/{name}.parquet")
        rows.repartition(files).write.parquet(f"{scratch}/{name}.parquet")
    expected = rows_of_spark(batch.extended_preferences(spark, tables_dir(SF)))
    assert expected and rows_of_spark(streams.stream_running_totals(spark, scratch)) == expected
    assert rows_of_spark(streams.stream_append_fold(spark, scratch)) == expected
    one_by_one = streams.booking_stream(spark, scratch, max_files_per_trigger=1)
    rows = streams._run_append(spark, os.path.join(scratch, "run"), one_by_one)
    assert rows.count() == tables.bookings(spark, tables_dir(SF)).where("year = 2017").count()


def test_a_missing_table_is_an_error(spark, scratch):
    with pytest.raises(Exception, match="does not exist"):
        streams.booking_stream(spark, scratch)


def test_reused_seed_snapshot_with_repeated_hotel_is_rejected(spark, scratch):
    from staylens.plans.workspace import join_snapshot

    weather = spark.createDataFrame(WEATHER, "id long, wthr_date string, avg_tmpr_c double")
    history = _bookings(spark, HISTORY, 100)
    # A made-up seed snapshot that holds hotel 1 twice, left where the application keeps its seed.
    bad = spark.createDataFrame([(1, "x", 0, 0, 1, 0, 0, 0, "short_stay"), (1, "x", 0, 0, 0, 1, 0, 0, "standart_stay")],
                                "hotelId long, batchTimestamp string, withChildren long, erroneousData long, "
                                "shortStay long, standartStay long, standartExtendedStay long, longStay long, "
                                "mostPopularStay string")
    join_snapshot(bad, application.snapshot_paths(scratch)["seed"], ["hotelId"])
    with pytest.raises(ValueError, match="hotelId 1 2 times"):
        application.store_seed(history, weather, scratch)


def test_a_half_written_snapshot_attempt_is_skipped(spark, scratch):
    from staylens.plans.workspace import join_snapshot

    path = os.path.join(scratch, "snap")
    # made up: an earlier attempt that stopped before its commit marker
    half = os.path.join(path, "buckets_3-00000000000000000001-dead")
    os.makedirs(half)
    side = join_snapshot(spark.range(3), path, ["id"])
    assert sorted(r.id for r in side.collect()) == [0, 1, 2]
    assert os.path.isdir(half)
    again = join_snapshot(spark.range(5), path, ["id"])  # the complete snapshot is reused
    assert again.count() == 3


def test_changelog_is_cumulative_and_ends_at_the_seeded_totals(spark):
    from pyspark.sql import Window

    d = tables_dir(SF)
    log = streams.stream_changelog(spark, d)
    assert_same_rows(rows_of_spark(latest_per_key(log)), rows_of_spark(batch.seeded_preferences(spark, d)))
    previous = Window.partitionBy("hotelId").orderBy("batch_id")
    counters = PREFERENCE_COLUMNS[2:8]
    drops = log.select("hotelId", *[(F.col(c) < F.lag(c).over(previous)).alias(c) for c in counters])
    assert drops.where(" OR ".join(counters)).count() == 0


@pytest.mark.parametrize("rule", ["argmax", "legacy"])
def test_seeded_append_fold_rows_across_restart(spark, scratch, rule):
    from staylens.sinks import start_file_stream
    from staylens.streaming import append_fold_preferences

    weather = spark.createDataFrame(WEATHER, "id long, wthr_date string, avg_tmpr_c double")
    history = _bookings(spark, HISTORY, 100)
    year_dir = os.path.join(scratch, "bookings", "year=2017")
    work = os.path.join(scratch, "work")
    out = os.path.join(scratch, "out")
    weights = application.store_weather_days(weather, work)
    seed = application.store_seed(history, None, work, weights=weights)
    for n, rows in enumerate(BATCHES):
        _bookings(spark, rows, 1000 * (n + 1)).write.format(AVRO).mode("append").save(year_dir)
        folded = append_fold_preferences(stream_bookings(spark, year_dir, fmt="avro"), weights, seed=seed,
                                         label_rule=rule)
        start_file_stream(folded, out, os.path.join(work, "fold-checkpoint"), "avro",
                          {"availableNow": True}).awaitTermination()
    got = spark.read.format(AVRO).load(out).select("hotelId", *PREFERENCE_COLUMNS[2:])
    label = 8 if rule == "argmax" else 9
    assert rows_of_spark(got) == Counter(tuple(e[1:8]) + (e[label],) for e in EXPECTED)


@pytest.mark.parametrize("refresh", [True, False])
def test_weather_arriving_between_runs(spark, scratch, refresh):
    weather_dir = os.path.join(scratch, "weather")
    later = [w for w in WEATHER if w[0] == 9]
    spark.createDataFrame([w for w in WEATHER if w[0] != 9], "id long, wthr_date string, avg_tmpr_c double") \
        .write.parquet(weather_dir)
    history = _bookings(spark, HISTORY, 100)
    year_dir = os.path.join(scratch, "bookings", "year=2017")
    work, out = os.path.join(scratch, "work"), os.path.join(scratch, "out")
    for n, rows in enumerate(BATCHES):
        if n == 1:  # hotel 9's weather is produced only now
            spark.createDataFrame(later, "id long, wthr_date string, avg_tmpr_c double") \
                .write.mode("append").parquet(weather_dir)
        _bookings(spark, rows, 1000 * (n + 1)).write.format(AVRO).mode("append").save(year_dir)
        q = application.backfill_then_stream(history, stream_bookings(spark, year_dir, fmt="avro"),
                                             spark.read.parquet(weather_dir), work, BatchFolderSink(out, "avro"),
                                             trigger={"availableNow": True}, refresh_weather=refresh)
        q.awaitTermination()
    hotels_in_second = {r.hotelId for r in read_batches(spark, out, "avro").where("batch_id = 1").collect()}
    assert hotels_in_second == ({1, 9} if refresh else {1})
