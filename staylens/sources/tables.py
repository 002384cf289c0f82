"""Locating the job's input tables in one folder.

A folder of tables holds ``bookings`` (booking rows with their delivery ``year``),
``weather_feed`` (the weather topic as messages) and ``preference_docs`` (the documents of the
search index), each as one Parquet table named ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from staylens.schemas import BOOKING_TABLE_SCHEMA, MESSAGE_SCHEMA, PREFERENCE_DOC_SCHEMA
from staylens.sources.bookings import read_bookings
from staylens.sources.weather import decode_weather

BOOKINGS, WEATHER_FEED, PREFERENCE_DOCS = "bookings", "weather_feed", "preference_docs"
DAILY_BOOKINGS = "daily_bookings"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking rows with their delivery year (21 columns)."""
    return read_bookings(spark, table_path(tables_dir, BOOKINGS), "parquet")


def weather_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weather topic as delivered messages."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(tables_dir, WEATHER_FEED))


def weather(spark: SparkSession, tables_dir: str, keep: list[str] | None = None,
            fields: list[str] | None = None) -> DataFrame:
    """Decoded weather messages, one row per message: ``keep`` message columns and ``fields``."""
    return decode_weather(weather_messages(spark, tables_dir), keep, fields)


def preference_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published preference documents with their document ids."""
    return spark.read.schema(PREFERENCE_DOC_SCHEMA).parquet(table_path(tables_dir, PREFERENCE_DOCS))


__all__ = ["BOOKING_TABLE_SCHEMA", "bookings", "preference_docs", "table_path", "weather",
           "weather_messages"]
