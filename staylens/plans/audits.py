"""Jobs that inspect the inputs and the published documents rather than compute preferences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import booking_checks as bc
from staylens.operators import index_audit as ia
from staylens.operators import weather_checks as wc
from staylens.sources import bookings_of_year, scan_booking_year, tables
from staylens.sources.weather import DAY_FIELDS, MESSAGE_POSITION

UPDATE_YEAR = 2017


def weather_topic_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every weather message once, decoded into the 11 weather fields."""
    return tables.weather(spark, tables_dir)


def avro_year_scan(spark: SparkSession, tables_dir: str, year: int = UPDATE_YEAR) -> DataFrame:
    """One delivery year's bookings with the fixed 20-column schema, from the bookings table."""
    return scan_booking_year(spark, tables.table_path(tables_dir, tables.BOOKINGS), year, fmt="parquet")


def duplicate_booking_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking rows delivered more than once."""
    return bc.duplicate_booking_rows(tables.bookings(spark, tables_dir))


def amended_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking ids delivered in more than one version."""
    return bc.amended_bookings(tables.bookings(spark, tables_dir))


def late_booking_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking rows delivered into another year's folder."""
    return bc.late_booking_rows(tables.bookings(spark, tables_dir))


def unmatched_bookings(spark: SparkSession, tables_dir: str, year: int = UPDATE_YEAR) -> DataFrame:
    """Bookings of ``year`` that find no weather row for their hotel and check-in day."""
    b = bookings_of_year(tables.bookings(spark, tables_dir), year)
    return bc.unmatched_bookings(b, tables.weather(spark, tables_dir, fields=["id", "wthr_date"]))


def booking_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year and hotel: rows delivered, rows with weather, stays, erroneous stays."""
    weather = tables.weather(spark, tables_dir, fields=DAY_FIELDS)
    return bc.booking_funnel(tables.bookings(spark, tables_dir), weather)


def weather_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotel-days with several weather rows."""
    return wc.weather_duplicates(tables.weather(spark, tables_dir, fields=DAY_FIELDS))


def weather_latest_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One weather row per hotel-day, from its latest message."""
    return wc.weather_latest_per_day(tables.weather(spark, tables_dir, MESSAGE_POSITION, DAY_FIELDS))


def hotel_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current record per hotel from the weather messages."""
    return wc.hotel_directory(tables.weather(spark, tables_dir, MESSAGE_POSITION, ["id", *wc.HOTEL_FIELDS]))


def weather_decode_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather messages whose hotel id, date or temperature failed to decode."""
    return wc.weather_decode_failures(tables.weather_messages(spark, tables_dir))


def late_weather_messages(spark: SparkSession, tables_dir: str, days: int = 2) -> DataFrame:
    """Weather messages produced more than ``days`` days after the day they describe."""
    weather = tables.weather(spark, tables_dir, MESSAGE_POSITION, ["id", "wthr_date"])
    return wc.late_weather_messages(weather, days)


def index_retry_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published documents that are retried copies of one another."""
    return ia.retry_duplicates(tables.preference_docs(spark, tables_dir))


def index_label_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every published document relabelled by the documented rule."""
    return ia.label_migration(tables.preference_docs(spark, tables_dir))


def index_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published documents that break the job's laws, one row per problem."""
    return ia.consistency_check(tables.preference_docs(spark, tables_dir))


def index_counter_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotels whose published snapshots are not cumulative."""
    return ia.counter_regressions(tables.preference_docs(spark, tables_dir))


def current_totals_from_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current totals and documented label of every hotel, from its published snapshots."""
    return ia.current_totals(tables.preference_docs(spark, tables_dir))


def weather_gaps_per_hotel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hotel, the days within its weather span that have no weather message."""
    return wc.weather_gaps(tables.weather(spark, tables_dir, fields=["id", "wthr_date"]))


def bookings_before_weather(spark: SparkSession, tables_dir: str, year: int = UPDATE_YEAR) -> DataFrame:
    """Per hotel, bookings of ``year`` booked before their check-in day's weather was produced."""
    b = bookings_of_year(tables.bookings(spark, tables_dir), year)
    weather = tables.weather(spark, tables_dir, ["timestamp"], ["id", "wthr_date"])
    return bc.bookings_before_weather(b, weather)
