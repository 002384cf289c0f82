"""From bookings and weather rows to stays.

A stay is a booking paired with a weather row of its hotel on its check-in day whose average
temperature is above zero.  Dates are matched as identical text, so ``2017-8-1`` never meets
``2017-08-01``; NULL keys never match; every combination of repeated rows on either side is
its own stay, exactly as an inner join produces them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions import erroneous_reason, stay_class, stay_duration

# Weather rows at or below this average temperature (Celsius) never form a stay.
WARM_ABOVE_C = 0.0


def _day_key(bookings: DataFrame, weather: DataFrame):
    return (bookings["hotel_id"] == weather["_w_id"]) & (bookings["srch_ci"] == weather["_w_date"])


def _weather_keyed(weather: DataFrame, *cols: str) -> DataFrame:
    return weather.select(F.col("id").alias("_w_id"), F.col("wthr_date").alias("_w_date"), *cols)


def weather_join(bookings: DataFrame, weather: DataFrame) -> DataFrame:
    """Every (booking, weather row) pair of the same hotel and check-in day; no temperature test.

    Output: id, hotel_id, srch_ci, srch_co, srch_children_cnt (booking) and avg_tmpr_c (weather).
    """
    b = bookings.select("id", "hotel_id", "srch_ci", "srch_co", "srch_children_cnt")
    w = _weather_keyed(weather, "avg_tmpr_c")
    return b.join(w, _day_key(b, w)).select(
        "id", "hotel_id", "srch_ci", "srch_co", "srch_children_cnt", "avg_tmpr_c")


def temperature_filter(weather: DataFrame, above: float = WARM_ABOVE_C) -> DataFrame:
    """Weather rows whose avg_tmpr_c is strictly above ``above``: 0.0 and NULL fail, NaN passes."""
    return weather.where(F.col("avg_tmpr_c") > F.lit(above)).select("id", "wthr_date", "avg_tmpr_c")


def warm_day_weights(weather: DataFrame, above: float = WARM_ABOVE_C) -> DataFrame:
    """One row per hotel-day with ``weight`` = how many warm weather rows it has (at least one).

    A booking on that day forms ``weight`` stays, so joining bookings to this table, which has a
    unique key, gives the same counts as joining them to the raw rows without multiplying rows.
    """
    return (weather.where((F.col("avg_tmpr_c") > F.lit(above))
                          & F.col("id").isNotNull() & F.col("wthr_date").isNotNull())
            .groupBy("id", "wthr_date").agg(F.count(F.lit(1)).alias("weight")))


def stay_info(bookings: DataFrame, weather: DataFrame, above: float = WARM_ABOVE_C) -> DataFrame:
    """Stays as rows: hotel_id, duration (nights, NULL if a date is malformed), srch_children_cnt.

    Works for a batch or a streaming ``bookings``; ``weather`` is a static table.
    """
    b = bookings.select("hotel_id", "srch_ci", "srch_co", "srch_children_cnt")
    w = _weather_keyed(temperature_filter(weather, above))
    return b.join(w, _day_key(b, w)).select(
        "hotel_id",
        stay_duration("srch_ci", "srch_co").alias("duration"),
        "srch_children_cnt",
    )


def stays_known_at_delivery(bookings: DataFrame, weather: DataFrame, above: float = WARM_ABOVE_C) -> DataFrame:
    """Stays as in ``stay_info``, but with only the weather produced by the time a booking was delivered.

    ``bookings`` has delivered_at and ``weather`` the message timestamp.  Later weather never counts for a
    row, so the stays don't depend on when, or together with what, a live stream processes it.
    """
    b = bookings.select("hotel_id", "srch_ci", "srch_co", "srch_children_cnt", "delivered_at")
    w = _weather_keyed(weather.where(F.col("avg_tmpr_c") > F.lit(above)), F.col("timestamp").alias("_w_produced"))
    return b.join(w, _day_key(b, w) & (F.col("_w_produced") <= F.col("delivered_at"))).select(
        "hotel_id", stay_duration("srch_ci", "srch_co").alias("duration"), "srch_children_cnt")


def classify_stays(stays: DataFrame) -> DataFrame:
    """Each stay with its length class: hotel_id, duration, class."""
    return stays.select("hotel_id", "duration", stay_class("duration").alias("class"))


def erroneous_stays(stays: DataFrame) -> DataFrame:
    """Stays of invalid length with the reason: 'unparseable', 'non_positive' or 'too_long'."""
    return (stays.select("hotel_id", "duration", erroneous_reason("duration").alias("reason"))
            .where(F.col("reason").isNotNull()))
