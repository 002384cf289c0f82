"""Column functions on small hand-built rows: classes, labels, stamps, dates and decoding."""

from __future__ import annotations

import pytest

from staylens.functions import (
    argmax_label,
    bucket_timestamp,
    erroneous_reason,
    has_children,
    legacy_label,
    stay_class,
    stay_duration,
    strict_date,
    utc_date,
)
from staylens.operators import preferences as prefs
from staylens.sources import decode_weather


def test_stay_class_boundaries(spark):
    cases = [(-1, "erroneous"), (0, "erroneous"), (1, "short_stay"), (2, "standart_stay"), (6, "standart_stay"),
             (7, "standart_extended_stay"), (13, "standart_extended_stay"), (14, "long_stay"), (30, "long_stay"),
             (31, "erroneous"), (None, "erroneous")]
    df = spark.createDataFrame([(d,) for d, _ in cases], "d int")
    got = [r[0] for r in df.select(stay_class("d")).collect()]
    assert got == [c for _, c in cases]


def test_erroneous_reason(spark):
    df = spark.createDataFrame([(None,), (0,), (-4,), (31,), (5,)], "d int")
    assert [r[0] for r in df.select(erroneous_reason("d")).collect()] == [
        "unparseable", "non_positive", "non_positive", "too_long", None]


def test_children_flag(spark):
    df = spark.createDataFrame([(None,), (0,), (1,), (3,)], "c int")
    assert [r[0] for r in df.select(has_children("c")).collect()] == [False, False, True, True]


# short, standart, extended, long -> argmax label, legacy label
POPULAR = [
    (0, 0, 0, 0, "short_stay", "short_stay"),
    (5, 1, 1, 1, "short_stay", "short_stay"),
    (3, 3, 3, 3, "short_stay", "short_stay"),
    (1, 9, 2, 0, "standart_stay", "standart_extended_stay"),
    (1, 9, 0, 2, "standart_stay", "long_stay"),
    (0, 4, 4, 0, "standart_stay", "standart_extended_stay"),
    (2, 1, 5, 2, "standart_extended_stay", "standart_extended_stay"),
    (0, 1, 2, 3, "long_stay", "long_stay"),
]


def test_label_rules(spark):
    df = spark.createDataFrame([p[:4] for p in POPULAR], "s long, m long, e long, l long")
    got = df.select(argmax_label("s", "m", "e", "l"), legacy_label("s", "m", "e", "l")).collect()
    assert [tuple(r) for r in got] == [p[4:] for p in POPULAR]


def test_bucket_timestamp(spark):
    ids = [0, 10, 3, 9, 19, -1, 7301648213]
    df = spark.createDataFrame([(i,) for i in ids], "h long")
    got = [r[0] for r in df.select(bucket_timestamp("h")).collect()]
    assert got == ["1625310204", "1625310204", "1625310234", "1625310294", "1625310294", "1625310294",
                   "1625310234"]


def test_strict_dates_and_duration(spark):
    rows = [("2017-8-1", "2017-08-03", 2), ("2017-08-01", "2017-08-01", 0), ("2017-08-05", "2017-08-01", -4),
            ("2017-08-01", None, None), ("2017-08-01", "", None), ("2017-08-01", "n/a", None),
            ("2017-08-01", "0000-00-00", None), ("2017-08-01", "2017-13-45", None), ("2017-08-01", "TBD", None),
            ("2017", "2017-01-05", None), ("2017-01", "2017-01-05", None), (" 2017-01-01", "2017-01-05", None),
            ("2017-01-01 x", "2017-01-05", None), ("2016-02-28", "2016-03-01", 2)]
    df = spark.createDataFrame([r[:2] for r in rows], "ci string, co string")
    got = [r[0] for r in df.select(stay_duration("ci", "co")).collect()]
    assert got == [r[2] for r in rows]
    assert df.select(strict_date("ci")).first()[0].isoformat() == "2017-08-01"


def test_utc_date_ignores_session_zone(spark):
    df = spark.sql("SELECT TIMESTAMP '2017-08-01 23:30:00 UTC' AS ts")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date("ts")).first()[0].isoformat() == "2017-08-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_weather_decoding_rules(spark):
    # Made-up payloads for the test, some deliberately broken (not JSON, truncated, quoted numbers).
    payloads = [
        '{"id":1,"wthr_date":"2017-08-01","avg_tmpr_c":2,"x":1}',
        "nope",
        None,
        '{"id":"1","name":"Hôtel Ünïcode  ","wthr_date":"2017-08-01","avg_tmpr_c":1.5}',
        '{"ID":1,"wthr_date":"2017-08-01"}',
        '{"id":1,"avg_tmpr_c":"2.5"}',
        '{"id":1,"avg_tmpr_c":"NaN"}',
        '{"id":1,"avg_tmpr_c":null,"src":"feed"}',
        '{"id":1,"name":"cut',
    ]
    msgs = spark.createDataFrame([(None if p is None else bytearray(p.encode()),) for p in payloads], "value binary")
    got = [r.asDict() for r in decode_weather(msgs).collect()]
    assert (got[0]["id"], got[0]["wthr_date"], got[0]["avg_tmpr_c"]) == (1, "2017-08-01", 2.0)
    assert all(v is None for v in got[1].values()) and all(v is None for v in got[2].values())
    assert got[3]["id"] is None and got[3]["name"] == "Hôtel Ünïcode  " and got[3]["avg_tmpr_c"] == 1.5
    assert got[4]["id"] is None and got[4]["wthr_date"] == "2017-08-01"
    assert got[5]["id"] == 1 and got[5]["avg_tmpr_c"] is None
    assert got[6]["avg_tmpr_c"] != got[6]["avg_tmpr_c"]  # NaN
    assert got[7]["avg_tmpr_c"] is None
    assert all(v is None for v in got[8].values())
    assert len(got) == len(payloads)


@pytest.mark.parametrize("mode", [None, "EXTENDED", "duration", "", 1])
def test_unknown_mode_is_rejected(mode):
    with pytest.raises(ValueError, match="unknown preference mode"):
        prefs.check_mode(mode)


def test_unknown_mode_fails_before_running(spark):
    from staylens.plans import batch

    with pytest.raises(ValueError, match="'weekly'"):
        batch.preferences_by_mode(spark, "/nonexistent", mode="weekly")


def test_temperature_threshold(spark):
    from staylens.operators.stays import temperature_filter

    w = spark.createDataFrame([(1, "d", 0.0), (1, "d", -0.5), (1, "d", None), (1, "d", float("nan")), (1, "d", 0.1)],
                              "id long, wthr_date string, avg_tmpr_c double")
    kept = [r.avg_tmpr_c for r in temperature_filter(w).collect()]
    assert len(kept) == 2 and 0.1 in kept and any(v != v for v in kept)


def test_decoding_fewer_fields_changes_no_value(spark):
    from staylens.sources import tables
    from tests.conftest import rows_of_spark, tables_dir

    msgs = tables.weather_messages(spark, tables_dir("odd"))
    fields = ["id", "wthr_date", "avg_tmpr_c"]
    full = decode_weather(msgs).select(*fields)
    assert rows_of_spark(decode_weather(msgs, fields=fields)) == rows_of_spark(full)


def test_decoding_a_message_stream(spark, scratch):
    import os

    from staylens.schemas import MESSAGE_SCHEMA
    from staylens.sources import tables
    from tests.conftest import rows_of_spark, tables_dir

    folder = tables_dir("odd")
    stream = spark.readStream.schema(MESSAGE_SCHEMA).option("pathGlobFilter", "weather_feed.parquet").parquet(folder)
    decoded = decode_weather(stream, keep=["partition", "offset"], fields=["id", "wthr_date", "avg_tmpr_c"])
    out = os.path.join(scratch, "out")
    (decoded.writeStream.format("parquet").option("checkpointLocation", os.path.join(scratch, "ck"))
     .trigger(availableNow=True).start(out).awaitTermination())
    batch_decoded = decode_weather(tables.weather_messages(spark, folder), ["partition", "offset"],
                                   ["id", "wthr_date", "avg_tmpr_c"])
    assert rows_of_spark(spark.read.parquet(out)) == rows_of_spark(batch_decoded)


def test_only_one_complete_json_object_is_a_payload(spark):
    from staylens.sources.weather import is_json_object

    # Made-up payloads, deliberately broken: trailing text, two objects, single quotes, a bare NaN, a list.
    broken = ['{"id":1} junk', '{"id":1}{"id":2}', '{"id":1},{"id":2}', "{'id':1}", '{"id":1,"avg_tmpr_c":NaN}', '[{"id":1}]',
              "1", '"x"', "null", "", '{"id":1', '{"id":1}]', '{"id":1}] junk', '{"id":1}],"x":[1', '{"name":"]"}]', None]
    whole = ['{"id":1}', ' {"id":1,"avg_tmpr_c":"NaN"}\n', '{"other":[1]}', "{}", '{"id":1,"name":"a \\" ] NaN","id":1}']
    rows = spark.createDataFrame([(None if p is None else bytearray(p.encode()),) for p in broken + whole], "value binary")
    got = decode_weather(rows.coalesce(1), ["value"]).collect()
    assert len(got) == len(broken) + len(whole)
    assert all(r[1:] == (None,) * 11 for r in got if r.value is None or r.value.decode() in broken)
    assert [r.id for r in got if r.value is not None and r.value.decode() in whole] == [1, 1, None, None, 1]
    assert [r[0] for r in rows.select(is_json_object("value")).collect()] == [False] * len(broken) + [True] * len(whole)


def test_a_date_followed_by_a_line_end_is_no_date(spark):
    rows = spark.createDataFrame([("2017-08-01\n", "2017-08-02"), ("2017-08-01", "2017-08-02")], "a string, b string")
    assert [r[0] for r in rows.select(stay_duration("a", "b")).collect()] == [None, 1]
