"""Console output of micro-batches, for watching a stream by eye."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


def console_writer(df: DataFrame, num_rows: int = 100, output_mode: str = "update") -> DataStreamWriter:
    """Spark's console sink: up to ``num_rows`` rows of each micro-batch, untruncated."""
    return (df.writeStream.format("console").outputMode(output_mode)
            .option("numRows", str(num_rows)).option("truncate", "false"))


class ConsoleSink:
    """``foreachBatch`` writer that prints up to ``num_rows`` rows of each micro-batch, untruncated."""

    def __init__(self, num_rows: int = 100):
        self.num_rows = num_rows

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        print(f"-------- batch {batch_id} --------")
        batch.show(self.num_rows, truncate=False)


class TeeSink:
    """``foreachBatch`` writer that hands each micro-batch to several sinks, computing it once."""

    def __init__(self, *sinks):
        self.sinks = sinks

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for sink in self.sinks:
                sink(batch, batch_id)
        finally:
            batch.unpersist()
