"""Booking records delivered as files, one folder per delivery year (``year=YYYY``).

Every reader is given the fixed booking schema, so nothing is inferred.  Two layouts are read:

* a root whose sub-folders are ``year=YYYY`` (the delivery layout), where a year filter prunes
  whole folders before any file is listed or opened;
* a table that carries the delivery year as a ``year`` column, where the same filter is pushed
  into the scan and skips row groups by their statistics.

Avro is addressed by its data source class, which works wherever the Avro module is on the
class path even when the short name ``avro`` is not registered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.schemas import BOOKING_COLUMNS, BOOKING_SCHEMA, BOOKING_TABLE_SCHEMA, YEAR_COLUMN

AVRO = "org.apache.spark.sql.avro.AvroFileFormat"
_FORMATS = {"avro": AVRO}


def data_format(fmt: str) -> str:
    """Spark data source name of a file format ('avro', 'parquet', 'json', ...)."""
    return _FORMATS.get(fmt, fmt)


def bookings_of_year(bookings: DataFrame, year: int | None) -> DataFrame:
    """Rows of one delivery year, reduced to the 20 booking columns; all rows when year is None."""
    if year is not None:
        bookings = bookings.where(F.col(YEAR_COLUMN) == F.lit(year))
    return bookings.select(*BOOKING_COLUMNS)


def read_bookings(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """All booking rows with their delivery ``year`` (21 columns).

    ``path`` is either a table that stores ``year`` as a column or a root of ``year=YYYY``
    folders; in both cases ``year`` filters reach the scan.
    """
    return spark.read.format(data_format(fmt)).schema(BOOKING_TABLE_SCHEMA).load(path)


def scan_booking_year(spark: SparkSession, path: str, year: int, fmt: str = "avro") -> DataFrame:
    """One delivery year's bookings with the fixed 20-column schema; the year is not returned."""
    return bookings_of_year(read_bookings(spark, path, fmt), year)


def stream_bookings(spark: SparkSession, path: str, fmt: str = "avro", year: int | None = None,
                    file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Booking files of a folder as a stream: the files present first, then each new file once.

    Point ``path`` at one year's folder (``.../year=2017``) and leave ``year`` unset, as the
    delivery layout intends, so that only that folder is listed.  When the files carry the
    delivery year as a column, pass ``year`` to keep that year's rows.  ``file_glob`` limits
    the files picked up by name.  Processed files are recorded in the query's checkpoint, so a
    restart never reads a file twice.  Without ``max_files_per_trigger`` there is no rate limit.
    """
    reader = spark.readStream.format(data_format(fmt))
    reader = reader.schema(BOOKING_TABLE_SCHEMA if year is not None else BOOKING_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return bookings_of_year(reader.load(path), year)


def write_booking_years(bookings: DataFrame, path: str, fmt: str = "avro", mode: str = "errorifexists") -> None:
    """Lay booking rows (with ``year``) out as ``year=YYYY`` folders, the delivery layout."""
    (bookings.select(*BOOKING_COLUMNS, YEAR_COLUMN)
     .write.format(data_format(fmt)).mode(mode).partitionBy(YEAR_COLUMN).save(path))
