"""Booking sources on the delivery layout (Avro files in year=YYYY folders) and the command line."""

from __future__ import annotations

import os

import pytest

from staylens.__main__ import main
from staylens.plans import batch
from staylens.schemas import BOOKING_COLUMNS
from staylens.sinks import latest_per_key, read_batches, read_bulk_index
from staylens.sources import scan_booking_year, stream_bookings, tables, write_booking_years
from tests.conftest import rows_of_spark, tables_dir


def _stage_years(spark, scratch, folder="sf0.001"):
    root = os.path.join(scratch, "bookings")
    write_booking_years(tables.bookings(spark, tables_dir(folder)), root, fmt="avro")
    return root


def test_year_scan_reads_one_folder_with_fixed_schema(spark, scratch):
    root = _stage_years(spark, scratch)
    got = scan_booking_year(spark, root, 2017, fmt="avro")
    assert got.columns == BOOKING_COLUMNS
    expected = tables.bookings(spark, tables_dir("sf0.001")).where("year = 2017").select(*BOOKING_COLUMNS)
    assert rows_of_spark(got) == rows_of_spark(expected)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "(year" in plan


def test_stream_of_one_year_folder_reads_each_file_once(spark, scratch):
    root = _stage_years(spark, scratch)
    year_dir = os.path.join(root, "year=2017")
    stream = stream_bookings(spark, year_dir, fmt="avro", max_files_per_trigger=1)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for _ in range(2):  # the second run finds nothing new
        q = (stream.writeStream.format("parquet").option("checkpointLocation", ckpt)
             .trigger(availableNow=True).start(out))
        q.awaitTermination()
    got = spark.read.parquet(out)
    expected = scan_booking_year(spark, root, 2017, fmt="avro")
    assert rows_of_spark(got) == rows_of_spark(expected)


@pytest.mark.parametrize("sink", ["bulk", "avro", "json"])
def test_command_line_runs_the_application(spark, scratch, sink):
    root = _stage_years(spark, scratch)
    folder = tables_dir("sf0.001")
    out = os.path.join(scratch, "out")
    args = ["--bookings", root, "--weather-dump", tables.table_path(folder, tables.WEATHER_FEED),
            "--work-dir", os.path.join(scratch, "work"), "--sink", sink, "--sink-path", out, "--until-done",
            "--partitions", "4", "--max-files-per-trigger", "2"]
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        main(args)
        main(args)  # a restart over the same files adds nothing
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    written = read_bulk_index(spark, out) if sink == "bulk" else read_batches(spark, out, sink)
    got = latest_per_key(written)
    assert rows_of_spark(got) == rows_of_spark(batch.seeded_preferences(spark, folder))


def test_topic_read_names_the_kafka_source(spark):
    from pyspark.errors import AnalysisException

    from staylens.sources import read_topic

    try:
        read_topic(spark, "localhost:9092", "weather-by-hotel").schema
    except AnalysisException as error:  # no Kafka connector on this class path
        assert "kafka" in str(error).lower()
    else:
        pytest.skip("a Kafka connector is present; reading needs a live broker")


def test_running_one_job_writes_its_result(spark, scratch):
    from staylens.plans import batch
    from staylens.plans.run import main as run_job

    out = os.path.join(scratch, "prefs")
    run_job(["batch.extended_preferences", tables_dir("sf0.001"), out])
    assert rows_of_spark(spark.read.parquet(out)) == rows_of_spark(batch.extended_preferences(spark, tables_dir("sf0.001")))
    with pytest.raises(SystemExit):
        run_job(["batch._counts", tables_dir("sf0.001"), os.path.join(scratch, "x")])
