"""Jobs that publish preference rows: bulk requests for the search index and file sinks.

The file sinks write one micro-batch folder per batch id, so writing a batch again after a
failure replaces it; the jobs write the 2017 extended preferences as batch 0 and read the
folder back with the explicit nine-column schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.plans import batch
from staylens.plans.streams import UNTIL_DONE, booking_stream
from staylens.plans.workspace import new_run_dir
from staylens.schemas import BOOKING_SCHEMA
from staylens.sinks import BatchFolderSink, bulk_lines, read_batches, start_file_stream
from staylens.sources import AVRO


def search_bulk_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulk-indexing requests (action, doc) for the 2017 extended preferences, one per row."""
    return bulk_lines(batch.extended_preferences(spark, tables_dir))


def _round_trip(spark: SparkSession, tables_dir: str, fmt: str) -> DataFrame:
    out = f"{new_run_dir(spark, f'{fmt}_sink')}/preferences"
    BatchFolderSink(out, fmt)(batch.extended_preferences(spark, tables_dir), 0)
    return read_batches(spark, out, fmt).drop("batch_id")


def avro_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2017 extended preferences written as Avro files and read back."""
    return _round_trip(spark, tables_dir, "avro")


def json_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2017 extended preferences written as JSON lines and read back."""
    return _round_trip(spark, tables_dir, "json")


def avro_stream_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2017 bookings read as a file stream with the fixed schema, written by Spark's Avro
    file sink and read back: every delivered row once."""
    run_dir = new_run_dir(spark, "avro_stream_scan")
    out = f"{run_dir}/rows"
    start_file_stream(booking_stream(spark, tables_dir), out, f"{run_dir}/checkpoint", "avro",
                      UNTIL_DONE).awaitTermination()
    return spark.read.format(AVRO).schema(BOOKING_SCHEMA).load(out)
