"""How full hotels get, and how many different guests they have."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions import strict_date
from staylens.operators.booking_checks import latest_versions

#: Guest summaries have 2 to this power of registers: a standard error of 0.8 %, in at most 16 KB.
SUMMARY_BITS = 14


def peak_occupancy(bookings: DataFrame) -> DataFrame:
    """For each hotel, the most rooms booked for one night and the first such night.

    Every booking counts once, by its latest version, if it lasts 1 to 30 nights; without a number of
    rooms it takes one.  Arrivals and departures are added up per hotel and day before they are put in
    order, so a hotel has at most one row for each day of the calendar, however many bookings it has.
    """
    stays = latest_versions(bookings, ["srch_rm_cnt"]).where("hotel_id IS NOT NULL").select(
        "hotel_id", strict_date("srch_ci").alias("first"), strict_date("srch_co").alias("last"),
        F.greatest(F.coalesce("srch_rm_cnt", F.lit(1)), F.lit(1)).cast("long").alias("rooms"))
    stays = stays.where(F.datediff("last", "first").between(1, 30))
    moves = stays.select("hotel_id", F.inline(F.array(F.struct(F.col("first").alias("night"), F.col("rooms").alias("change")),
                                                      F.struct(F.col("last").alias("night"), (-F.col("rooms")).alias("change")))))
    daily = moves.groupBy("hotel_id", "night").agg(F.sum("change").alias("change"))
    filled = daily.withColumn("rooms", F.sum("change").over(Window.partitionBy("hotel_id").orderBy("night")))
    peak = F.max(F.struct("rooms", (-F.unix_date("night")).alias("before"))).alias("peak")
    return filled.groupBy("hotel_id").agg(peak).select(
        "hotel_id", F.col("peak.rooms").alias("peak_rooms"), F.date_from_unix_date(-F.col("peak.before")).alias("peak_night"))


def guest_summaries(bookings: DataFrame) -> DataFrame:
    """One small summary of each hotel's guests in each delivery year: hotel_id, year, guests (a sketch)."""
    return bookings.where("hotel_id IS NOT NULL AND user_id IS NOT NULL").groupBy("hotel_id", "year").agg(
        F.hll_sketch_agg("user_id", SUMMARY_BITS).alias("guests"))


def guests_per_hotel(summaries: DataFrame, spans: Sequence[tuple[int, int]]) -> DataFrame:
    """The estimated number of different guests of each hotel in each span of years, from summaries alone."""
    years = F.array(*(F.struct(F.lit(a).alias("first_year"), F.lit(b).alias("last_year")) for a, b in spans))
    inside = F.filter(years, lambda span: F.col("year").between(span["first_year"], span["last_year"]))
    return summaries.select("hotel_id", "guests", F.inline(inside)).groupBy("hotel_id", "first_year", "last_year").agg(
        F.hll_sketch_estimate(F.hll_union_agg("guests")).cast("double").alias("guests"))
