"""Data-quality views of the delivered booking rows and how far they get through the job.

All of them are aggregations or joins that Spark combines map-side before shuffling, so a
group holding a large share of the rows (a hot hotel, a file delivered many times) is reduced
in every task before it meets the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions import ERRONEOUS_CLASS, stay_class, stay_duration
from staylens.schemas import BOOKING_COLUMNS, YEAR_COLUMN

ALL_COLUMNS = BOOKING_COLUMNS + [YEAR_COLUMN]


def duplicate_booking_rows(bookings: DataFrame) -> DataFrame:
    """Rows delivered more than once, identical in all 21 columns: id, date_time, hotel_id, year, copies."""
    return (bookings.groupBy(*ALL_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select("id", "date_time", "hotel_id", YEAR_COLUMN, "copies"))


def amended_bookings(bookings: DataFrame) -> DataFrame:
    """Ids with two or more distinct rows: versions, first_seen and last_seen booking times."""
    versions = bookings.select(*ALL_COLUMNS).repartition("id").distinct()  # one shuffle serves both steps
    return (versions.groupBy("id")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.min("date_time").alias("first_seen"), F.max("date_time").alias("last_seen"))
            .where(F.col("versions") >= 2))


def latest_versions(bookings: DataFrame, further: Sequence[str] = ()) -> DataFrame:
    """One row per booking id, its latest version: the columns that form stays, ``further`` ones, and the delivery year.

    The greatest booking time wins, then the earliest delivery year, then the greatest hotel, dates and
    number of children, then the ``further`` columns; a NULL is lower than any value.
    """
    version = F.max(F.struct("date_time", (-F.col(YEAR_COLUMN)).alias("_year"), "hotel_id", "srch_ci", "srch_co",
                             "srch_children_cnt", *further)).alias("_v")
    return (bookings.groupBy("id").agg(version)
            .select("id", "_v.hotel_id", "_v.srch_ci", "_v.srch_co", "_v.srch_children_cnt", *(f"_v.{c}" for c in further), (-F.col("_v._year")).alias(YEAR_COLUMN)))


def late_booking_rows(bookings: DataFrame) -> DataFrame:
    """Rows whose delivery year differs from the year written at the start of date_time."""
    booked = F.substring("date_time", 1, 4).try_cast("int")
    return bookings.where(F.col(YEAR_COLUMN) != booked).select("id", "date_time", YEAR_COLUMN)


def weather_days(weather: DataFrame) -> DataFrame:
    """Distinct (id, wthr_date) pairs that have at least one weather row."""
    return (weather.where(F.col("id").isNotNull() & F.col("wthr_date").isNotNull())
            .select("id", "wthr_date").distinct())


def unmatched_bookings(bookings: DataFrame, weather: DataFrame) -> DataFrame:
    """Booking rows without any weather row for their hotel and check-in day: id, hotel_id, srch_ci."""
    days = weather_days(weather)
    b = bookings.select("id", "hotel_id", "srch_ci")
    on = (b["hotel_id"] == days["id"]) & (b["srch_ci"] == days["wthr_date"])
    return b.join(days, on, "left_anti")


def booking_funnel(bookings: DataFrame, weather: DataFrame, above: float = 0.0) -> DataFrame:
    """Per (year, hotel_id): delivered rows, rows with weather, stays formed, erroneous stays.

    Bookings are first reduced to one row per (year, hotel, check-in day) and weather to one row
    per hotel-day, so the join meets unique keys on the weather side and few rows per hotel.
    """
    w = (weather.where(F.col("id").isNotNull() & F.col("wthr_date").isNotNull())
         .groupBy("id", "wthr_date")
         .agg(F.count_if(F.col("avg_tmpr_c") > F.lit(above)).alias("weight")))
    err = stay_class(stay_duration("srch_ci", "srch_co")) == F.lit(ERRONEOUS_CLASS)
    daily = (bookings.where(F.col("hotel_id").isNotNull())
             .groupBy(YEAR_COLUMN, "hotel_id", "srch_ci")
             .agg(F.count(F.lit(1)).alias("rows"), F.count_if(err).alias("err_rows")))
    on = (daily["hotel_id"] == w["id"]) & (daily["srch_ci"] == w["wthr_date"])
    weight = F.coalesce(F.col("weight"), F.lit(0))
    return (daily.join(w, on, "left")
            .groupBy(YEAR_COLUMN, "hotel_id")
            .agg(F.sum("rows").alias("bookings"),
                 F.sum(F.when(F.col("weight").isNotNull(), F.col("rows")).otherwise(F.lit(0))).alias("matched"),
                 F.sum(F.col("rows") * weight).alias("stays"),
                 F.sum(F.col("err_rows") * weight).alias("erroneous")))


def bookings_before_weather(bookings: DataFrame, weather: DataFrame) -> DataFrame:
    """Per hotel: bookings that have weather for their check-in day (matched_bookings) and how
    many of them were booked before the first message about that day was produced
    (weather_after_booking).

    A stream that joins bookings as they arrive to weather read once can never match the
    latter.  Booking times are read as UTC; ``weather`` must keep the message timestamp.
    """
    first = (weather.where(F.col("id").isNotNull() & F.col("wthr_date").isNotNull())
             .groupBy("id", "wthr_date").agg(F.min("timestamp").alias("_first")))
    booked = F.unix_micros(F.concat(F.col("date_time"), F.lit("Z")).try_cast("timestamp"))
    b = (bookings.where(F.col("hotel_id").isNotNull() & F.col("srch_ci").isNotNull())
         .select("hotel_id", "srch_ci", booked.alias("_booked")))
    on = (b["hotel_id"] == first["id"]) & (b["srch_ci"] == first["wthr_date"])
    return (b.join(first, on).groupBy("hotel_id")
            .agg(F.count(F.lit(1)).alias("matched_bookings"),
                 F.count_if(F.unix_micros("_first") > F.col("_booked")).alias("weather_after_booking")))
