"""Sinks: file round trips keep every row and value, replays add nothing, bulk requests keep
each action with its document and parse back to the input."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from staylens.schemas import PREFERENCES_SCHEMA
from staylens.sinks import (
    BatchFolderSink,
    BulkFileSink,
    bulk_lines,
    latest_per_key,
    read_batches,
    read_bulk_index,
)
from tests.conftest import rows_of_spark

# Made-up preference rows, with NULLs, odd text and large ids.
ROWS = [
    (7301648213, "1625310234", 3, 1, 2, 5, 0, 1, "standart_stay"),
    (1, None, 0, 0, 0, 0, 0, 0, "short_stay"),
    (-9, "1625310294", 2, 4, 1, 1, 7, 2, None),
    (42, "1625310224", 1, 0, 9, 0, 0, 0, "Ünïcode — täst"),
]


def _prefs(spark, rows=ROWS):
    return spark.createDataFrame(rows, PREFERENCES_SCHEMA)


def _round_trip(spark, scratch, fmt):
    out = os.path.join(scratch, fmt)
    df = _prefs(spark)
    sink = BatchFolderSink(out, fmt)
    sink(df, 0)
    sink(df, 0)  # the same micro-batch again, as after a failure
    back = read_batches(spark, out, fmt)
    assert back.schema["hotelId"].dataType == PREFERENCES_SCHEMA["hotelId"].dataType
    assert rows_of_spark(back.drop("batch_id")) == rows_of_spark(df)


def test_avro_round_trip_and_replay(spark, scratch):
    _round_trip(spark, scratch, "avro")


def test_json_round_trip_and_replay(spark, scratch):
    _round_trip(spark, scratch, "json")


def test_latest_per_key_takes_newest_batch(spark, scratch):
    out = os.path.join(scratch, "log")
    sink = BatchFolderSink(out, "parquet")
    sink(_prefs(spark, ROWS[:2]), 0)
    newer = [(7301648213, "1625310234", 4, 1, 2, 6, 0, 1, "standart_stay")]
    sink(_prefs(spark, newer), 1)
    latest = {r.hotelId: r.withChildren for r in latest_per_key(read_batches(spark, out, "parquet")).collect()}
    assert latest == {7301648213: 4, 1: 0}


def test_bulk_lines_pair_action_with_document(spark):
    lines = bulk_lines(_prefs(spark)).collect()
    assert len(lines) == len(ROWS)
    for line in lines:
        assert json.loads(line.action) == {"index": {"_index": "preferences"}}
    doc = json.loads(lines[1].doc)
    assert "batchTimestamp" not in doc and doc["hotelId"] == 1
    parsed = bulk_lines(_prefs(spark)).select(F.from_json("doc", PREFERENCES_SCHEMA).alias("d")).select("d.*")
    assert rows_of_spark(parsed) == rows_of_spark(_prefs(spark))


def test_bulk_lines_with_document_id(spark):
    action = json.loads(bulk_lines(_prefs(spark), id_column="hotelId").first().action)
    assert action == {"index": {"_index": "preferences", "_id": "7301648213"}}


def test_bulk_files_as_index_contents(spark, scratch):
    out = os.path.join(scratch, "index")
    sink = BulkFileSink(out, id_column="hotelId")
    sink(_prefs(spark, ROWS[:2]), 0)
    newer = [(1, "1625310214", 0, 0, 1, 0, 0, 0, "short_stay")]
    sink(_prefs(spark, newer), 1)
    sink(_prefs(spark, newer), 1)  # replay
    contents = read_bulk_index(spark, out, id_column="hotelId").drop("batch_id")
    assert rows_of_spark(contents) == rows_of_spark(_prefs(spark, [ROWS[0]] + newer))
    appended = read_bulk_index(spark, out)
    assert appended.count() == 3


def test_reading_before_any_micro_batch_is_empty(spark, scratch):
    assert read_batches(spark, os.path.join(scratch, "none"), "avro").count() == 0
    assert read_bulk_index(spark, os.path.join(scratch, "none"), id_column="hotelId").count() == 0


def test_bulk_export_of_the_sample_tables_parses_back_exactly(spark):
    from staylens.plans import batch, publishing
    from tests.conftest import tables_dir

    d = tables_dir("sf0.01")
    lines = publishing.search_bulk_export(spark, d)
    assert lines.where(F.col("action") != F.lit('{"index":{"_index":"preferences"}}')).count() == 0
    parsed = lines.select(F.from_json("doc", PREFERENCES_SCHEMA).alias("d")).select("d.*")
    assert rows_of_spark(parsed) == rows_of_spark(batch.extended_preferences(spark, d))


def test_search_index_sink_options():
    from staylens.sinks import SearchIndexSink

    plain = SearchIndexSink("preferences", "es1", 9201)
    assert plain.options == {"es.nodes": "es1", "es.port": "9201", "es.nodes.wan.only": "true"}
    keyed = SearchIndexSink(id_column="hotelId")
    assert keyed.options["es.mapping.id"] == "hotelId" and keyed.index == "preferences"


def test_console_sinks(spark, scratch, capsys):
    from staylens.sinks import ConsoleSink, console_writer

    ConsoleSink(100)(_prefs(spark), 3)
    out = capsys.readouterr().out
    assert "batch 3" in out and "7301648213" in out and "Ünïcode — täst" in out

    folder = os.path.join(scratch, "in")
    _prefs(spark).write.parquet(folder)
    stream = spark.readStream.schema(PREFERENCES_SCHEMA).parquet(folder)
    q = (console_writer(stream, num_rows=100, output_mode="append")
         .option("checkpointLocation", os.path.join(scratch, "ck")).trigger(availableNow=True).start())
    q.awaitTermination()
    assert sum(p["numInputRows"] for p in q.recentProgress) == len(ROWS)


def test_replay_safe_ids(spark, scratch):
    from staylens.sinks import SearchIndexSink

    sink = SearchIndexSink(replay_safe=True)
    assert sink.options["es.mapping.id"] == "_doc_id" and sink.options["es.mapping.exclude"] == "_doc_id"
    out = os.path.join(scratch, "bulk")
    BulkFileSink(out, replay_safe=True)(_prefs(spark), 7)
    actions = [json.loads(r.value) for r in spark.read.text(out).collect() if r.value.startswith('{"index"')]
    assert sorted(a["index"]["_id"] for a in actions) == sorted(f"{r[0]}-7" for r in ROWS)
