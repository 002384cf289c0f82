"""File sinks for preference rows: Avro, JSON lines or Parquet.

An update-mode stream (running totals) is written through ``BatchFolderSink`` with
``foreachBatch``: each micro-batch replaces the folder ``batch_id=N``, so a micro-batch replayed
after a failure overwrites its own output instead of adding a second copy, and ``batch_id``
orders the changelog.  An append-mode stream can use Spark's own file sink
(``start_file_stream``), whose commit log makes it exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from staylens.paths import path_exists
from staylens.schemas import PREFERENCE_COLUMNS, PREFERENCES_SCHEMA
from staylens.sources.bookings import data_format

BATCH_ID = "batch_id"


class BatchFolderSink:
    """``foreachBatch`` writer: micro-batch N goes to ``<path>/batch_id=N`` in ``fmt``."""

    def __init__(self, path: str, fmt: str = "avro", columns: list[str] | None = None):
        self.path, self.fmt = path.rstrip("/"), fmt
        self.columns = list(columns or PREFERENCE_COLUMNS)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        (batch.select(*self.columns).write.format(data_format(self.fmt)).mode("overwrite")
         .save(f"{self.path}/{BATCH_ID}={batch_id}"))


def read_batches(spark: SparkSession, path: str, fmt: str = "avro",
                 schema: T.StructType = PREFERENCES_SCHEMA) -> DataFrame:
    """Everything a ``BatchFolderSink`` wrote, with the explicit ``schema`` and a batch_id column;
    empty if no micro-batch has been written yet."""
    full = T.StructType(schema.fields + [T.StructField(BATCH_ID, T.LongType(), True)])
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.format(data_format(fmt)).schema(full).load(path)


def latest_per_key(changelog: DataFrame, key: str = "hotelId", order: str = BATCH_ID,
                   keep_order: bool = False) -> DataFrame:
    """The newest row of each ``key`` in a changelog, by ``order`` (kept only if ``keep_order``).

    ``max_by`` inside an aggregation is combined map-side, so a key with many rows is never
    gathered in one place.
    """
    value_cols = [c for c in changelog.columns if c not in (key, order)] + ([order] if keep_order else [])
    latest = F.max_by(F.struct(*value_cols), F.col(order))
    return changelog.groupBy(key).agg(latest.alias("_v")).select(key, *[f"_v.{c}" for c in value_cols])


def start_file_stream(df: DataFrame, path: str, checkpoint: str, fmt: str = "avro",
                      trigger: dict | None = None) -> StreamingQuery:
    """Append a stream to files with Spark's file sink; source progress and output commits
    are tracked in ``checkpoint``, so a restart neither loses nor repeats rows."""
    writer = (df.writeStream.format(data_format(fmt)).outputMode("append")
              .option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(path)
