"""Views of the weather topic: repeats, the latest message per day or hotel, failures, lateness.

"Latest" means the greatest message timestamp, ties going to the greater (partition, offset);
it is taken with ``max`` or ``max_by`` inside an aggregation, so no group is ever sorted or collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions import strict_date, utc_date
from staylens.sources.weather import DAY_FIELDS, decode_payload

def _latest_first():
    """Order of messages: greatest timestamp, then partition, then offset."""
    return F.struct("timestamp", "partition", "offset")


HOTEL_FIELDS = ["name", "country", "city", "address", "longitude", "latitude", "geohash"]


def _keyed_days(weather: DataFrame) -> DataFrame:
    return weather.where(F.col("id").isNotNull() & F.col("wthr_date").isNotNull())


def weather_duplicates(weather: DataFrame) -> DataFrame:
    """Hotel-days with two or more rows: copies and the number of distinct temperatures."""
    return (_keyed_days(weather).groupBy("id", "wthr_date")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("avg_tmpr_c").alias("distinct_temps"))
            .where(F.col("copies") >= 2))


def weather_latest_per_day(weather: DataFrame) -> DataFrame:
    """One row per hotel-day from its latest message: id, wthr_date, avg_tmpr_c, timestamp.

    ``weather`` must keep the message position columns (partition, offset, timestamp).  If two messages have one
    position, the higher temperature counts.
    """
    latest = F.max(F.struct("timestamp", "partition", "offset", "avg_tmpr_c"))
    return (_keyed_days(weather).groupBy("id", "wthr_date").agg(latest.alias("_m"))
            .select("id", "wthr_date", "_m.avg_tmpr_c", "_m.timestamp"))


def hotel_directory(weather: DataFrame) -> DataFrame:
    """One record per hotel from its latest message, and how many messages name it."""
    latest = F.max_by(F.struct(*HOTEL_FIELDS), _latest_first())
    return (weather.where(F.col("id").isNotNull()).groupBy("id")
            .agg(latest.alias("_h"), F.count(F.lit(1)).alias("messages"))
            .select("id", *[F.col(f"_h.{f}").alias(f) for f in HOTEL_FIELDS], "messages"))


def weather_decode_failures(messages: DataFrame) -> DataFrame:
    """Messages that can never form a stay, with the first field that failed.

    reason is 'payload' (NULL or not a JSON object), else 'id', else 'date', else 'temperature'; NaN is a
    temperature.
    """
    decoded = decode_payload(messages, ["partition", "offset"], DAY_FIELDS)
    reason = (F.when(F.col("payload").isNull(), F.lit("payload"))
              .when(F.col("payload.id").isNull(), F.lit("id"))
              .when(F.col("payload.wthr_date").isNull(), F.lit("date"))
              .when(F.col("payload.avg_tmpr_c").isNull(), F.lit("temperature")))
    return decoded.select("partition", "offset", reason.alias("reason")).where(F.col("reason").isNotNull())


def late_weather_messages(weather: DataFrame, days: int = 2) -> DataFrame:
    """Messages produced (UTC day) more than ``days`` days after the day they describe."""
    lag = F.datediff(utc_date("timestamp"), strict_date("wthr_date"))
    return (weather.select("partition", "offset", "id", "wthr_date", lag.alias("lag_days"))
            .where(F.col("lag_days") > F.lit(days)))


def weather_gaps(weather: DataFrame) -> DataFrame:
    """Per hotel, the span of days its messages describe and how many days in it have none.

    Output: id, first_day, last_day, days_with_weather, missing_days.  Bookings checking in on
    a missing day can never form a stay.  Only dates written year-month-day count.
    """
    days = (weather.where(F.col("id").isNotNull())
            .select("id", strict_date("wthr_date").alias("_day"))
            .where(F.col("_day").isNotNull()).distinct())
    per_hotel = days.groupBy("id").agg(F.min("_day").alias("first_day"), F.max("_day").alias("last_day"),
                                       F.count(F.lit(1)).alias("days_with_weather"))
    span = F.datediff("last_day", "first_day") + F.lit(1)
    return per_hotel.withColumn("missing_days", span - F.col("days_with_weather"))
