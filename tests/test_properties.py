"""Generated inputs: the fused per-hotel counts equal counting stay rows one by one, and the
five class counters always add up to the number of stays."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from staylens.operators import preferences as prefs
from staylens.operators import stays
from staylens.schemas import CLASS_COUNTER_COLUMNS
from tests.conftest import rows_of_spark

HOTELS = st.sampled_from([1, 2, 7, -3])
DAYS = st.sampled_from(["2017-08-01", "2017-08-02", "2017-8-1", "", None])
CHECKOUTS = st.sampled_from(["2017-08-01", "2017-08-02", "2017-08-09", "2017-08-20", "2017-09-15",
                             "2017-07-30", "n/a", None])
TEMPS = st.sampled_from([-1.0, 0.0, 0.5, 21.0, float("nan"), None])

BOOKINGS = st.lists(st.tuples(st.one_of(HOTELS, st.none()), DAYS, CHECKOUTS,
                              st.sampled_from([None, 0, 1, 2])), min_size=0, max_size=25)
WEATHER = st.lists(st.tuples(st.one_of(HOTELS, st.none()), DAYS, TEMPS), min_size=0, max_size=15)

BOOKING_DDL = "hotel_id long, srch_ci string, srch_co string, srch_children_cnt int"
WEATHER_DDL = "id long, wthr_date string, avg_tmpr_c double"


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(bookings=BOOKINGS, weather=WEATHER, mode=st.sampled_from(list(prefs.MODES)))
def test_fused_counts_equal_counting_stays(spark, bookings, weather, mode):
    b = spark.createDataFrame(bookings, BOOKING_DDL)
    w = spark.createDataFrame(weather, WEATHER_DDL)
    fused = prefs.booking_stay_counts(b, w, mode)
    direct = prefs.count_stays(stays.stay_info(b, w), mode)
    assert rows_of_spark(fused) == rows_of_spark(direct)
    assert rows_of_spark(prefs.booking_stay_counts(b, w, mode, pre_aggregate=False)) == rows_of_spark(direct)

    per_hotel = Counter(r.hotel_id for r in stays.stay_info(b, w).collect())
    for row in fused.collect():
        assert sum(row[c] for c in CLASS_COUNTER_COLUMNS) == per_hotel[row.hotelId]
        assert mode == prefs.EXTENDED or row.withChildren == 0


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(bookings=BOOKINGS, weather=WEATHER)
def test_stay_rows_match_a_plain_python_count(spark, bookings, weather):
    b = spark.createDataFrame(bookings, BOOKING_DDL)
    w = spark.createDataFrame(weather, WEATHER_DDL)
    expected = 0
    for hotel, ci, _, _ in bookings:
        for wid, day, temp in weather:
            if None not in (hotel, ci, wid, day) and hotel == wid and ci == day and temp is not None \
                    and (temp != temp or temp > 0):
                expected += 1
    assert stays.stay_info(b, w).count() == expected


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(bookings=st.lists(st.tuples(HOTELS, DAYS, CHECKOUTS, st.sampled_from([None, 0, 1, 2])),
                         min_size=1, max_size=30),
       weather=WEATHER, parts=st.integers(min_value=1, max_value=4))
def test_any_split_into_micro_batches_ends_at_the_batch_result(spark, bookings, weather, parts):
    import os
    import tempfile

    from staylens.schemas import BOOKING_SCHEMA
    from staylens.sinks import BatchFolderSink, latest_per_key, read_batches, start_file_stream
    from staylens.sources import AVRO, stream_bookings
    from staylens.streaming import append_fold_preferences, running_preferences, start_update_stream

    root = tempfile.mkdtemp(prefix="staylens-split-")
    folder = os.path.join(root, "year=2017")
    cols = BOOKING_SCHEMA.fieldNames()
    rows = []
    for i, (hotel, ci, co, kids) in enumerate(bookings):
        rec = dict.fromkeys(cols)
        rec.update(id=i, date_time="2017-01-01 00:00:00", hotel_id=hotel, srch_ci=ci, srch_co=co,
                   srch_children_cnt=kids)
        rows.append(tuple(rec[c] for c in cols))
    for k in range(parts):
        part = rows[k::parts]
        if part:
            spark.createDataFrame(part, BOOKING_SCHEMA).coalesce(1).write.format(AVRO).mode("append").save(folder)
    w = spark.createDataFrame(weather, WEATHER_DDL)
    weights = stays.warm_day_weights(w)
    expected = rows_of_spark(prefs.preferences(spark.createDataFrame(rows, BOOKING_SCHEMA), w))

    running = running_preferences(stream_bookings(spark, folder, "avro", max_files_per_trigger=1), weights)
    q = start_update_stream(running, BatchFolderSink(os.path.join(root, "log"), "parquet"),
                            os.path.join(root, "ck1"), {"availableNow": True})
    q.awaitTermination()
    log = os.path.join(root, "log")
    got = rows_of_spark(latest_per_key(read_batches(spark, log, "parquet"))) if os.path.exists(log) else Counter()
    assert got == expected

    folded = append_fold_preferences(stream_bookings(spark, folder, "avro", max_files_per_trigger=1), weights)
    out = os.path.join(root, "fold")
    start_file_stream(folded, out, os.path.join(root, "ck2"), "parquet", {"availableNow": True}).awaitTermination()
    written = spark.read.schema(folded.schema).parquet(out)
    total = sum(written[c] for c in CLASS_COUNTER_COLUMNS)
    got_fold = rows_of_spark(latest_per_key(written.withColumn("_t", total), order="_t").select(*folded.columns))
    assert got_fold == expected
