"""Batch jobs over the bookings and weather tables: stays, counters, labels and seeds.

Each job takes the Spark session and the folder holding the input tables, and returns a lazy
DataFrame.  Booking years are delivery-folder years, not the year of the booking time.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions import bucket_timestamp, most_popular, stay_duration, strict_date
from staylens.operators import hotels, occupancy
from staylens.operators import preferences as prefs
from staylens.operators import stays as st
from staylens.operators.booking_checks import latest_versions
from staylens.operators.index_audit import current_totals, differing_counters
from staylens.operators.weather_checks import HOTEL_FIELDS, weather_latest_per_day
from staylens.plans.workspace import join_snapshot, new_run_dir
from staylens.schemas import CLASS_COUNTER_COLUMNS, COUNTER_COLUMNS
from staylens.sources import bookings_of_year, tables
from staylens.sources.weather import DAY_FIELDS, MESSAGE_POSITION

UPDATE_YEAR, SEED_YEAR = 2017, 2016


def _weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather messages decoded to the fields a stay needs (hotel, day, temperature)."""
    return tables.weather(spark, tables_dir, fields=DAY_FIELDS)


def _year_bookings(spark: SparkSession, tables_dir: str, year: int) -> DataFrame:
    return bookings_of_year(tables.bookings(spark, tables_dir), year)


def _counts(spark: SparkSession, tables_dir: str, year: int, mode: str) -> DataFrame:
    return prefs.booking_stay_counts(_year_bookings(spark, tables_dir, year),
                                     _weather(spark, tables_dir), mode)


def weather_join(spark: SparkSession, tables_dir: str, year: int = UPDATE_YEAR) -> DataFrame:
    """Each booking of ``year`` paired with every weather row of its hotel and check-in day."""
    return st.weather_join(_year_bookings(spark, tables_dir, year), _weather(spark, tables_dir))


def temperature_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather rows warmer than 0 °C: id, wthr_date, avg_tmpr_c."""
    return st.temperature_filter(_weather(spark, tables_dir))


def stay_duration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every booking row with its length in nights (NULL when a date is malformed)."""
    b = tables.bookings(spark, tables_dir)
    return b.select("id", "hotel_id", "srch_ci", "srch_co",
                    stay_duration("srch_ci", "srch_co").alias("duration"))


def stay_info(spark: SparkSession, tables_dir: str, year: int = UPDATE_YEAR) -> DataFrame:
    """Stays of ``year``: hotel_id, duration, srch_children_cnt, one row per warm pair."""
    return st.stay_info(_year_bookings(spark, tables_dir, year), _weather(spark, tables_dir))


def stay_class(spark: SparkSession, tables_dir: str, year: int = UPDATE_YEAR) -> DataFrame:
    """Stays of ``year`` with their length class."""
    return st.classify_stays(stay_info(spark, tables_dir, year))


def erroneous_stays(spark: SparkSession, tables_dir: str, year: int = UPDATE_YEAR) -> DataFrame:
    """Stays of ``year`` whose length is invalid, with the reason."""
    return st.erroneous_stays(stay_info(spark, tables_dir, year))


def stays_per_hotel(spark: SparkSession, tables_dir: str, year: int = UPDATE_YEAR) -> DataFrame:
    """Number of stays per hotel in ``year``."""
    counts = _counts(spark, tables_dir, year, prefs.DURATION_ONLY)
    total = sum((F.col(c) for c in CLASS_COUNTER_COLUMNS[1:]), F.col(CLASS_COUNTER_COLUMNS[0]))
    return counts.select(F.col("hotelId").alias("hotel_id"), total.alias("stays"))


def stay_class_counts(spark: SparkSession, tables_dir: str, year: int = UPDATE_YEAR) -> DataFrame:
    """Per hotel, stays in each of the five length classes."""
    return _counts(spark, tables_dir, year, prefs.DURATION_ONLY).select("hotelId", *CLASS_COUNTER_COLUMNS)


def children_counts(spark: SparkSession, tables_dir: str, year: int = UPDATE_YEAR) -> DataFrame:
    """Per hotel, stays that include children (once per stay)."""
    return _counts(spark, tables_dir, year, prefs.EXTENDED).select("hotelId", "withChildren")


def preferences_by_mode(spark: SparkSession, tables_dir: str, year: int = UPDATE_YEAR,
                        mode: str = prefs.EXTENDED) -> DataFrame:
    """Unseeded preferences of ``year`` in ``mode``; any other mode fails before anything runs."""
    prefs.check_mode(mode)
    return prefs.finish_preferences(_counts(spark, tables_dir, year, mode))


def extended_preferences(spark: SparkSession, tables_dir: str, year: int = UPDATE_YEAR) -> DataFrame:
    """Per hotel: stays by length class, stays with children and the most popular class."""
    return preferences_by_mode(spark, tables_dir, year, prefs.EXTENDED)


def duration_preferences(spark: SparkSession, tables_dir: str, year: int = UPDATE_YEAR) -> DataFrame:
    """As extended_preferences with children not counted (withChildren is 0)."""
    return preferences_by_mode(spark, tables_dir, year, prefs.DURATION_ONLY)


def yearly_preferences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extended preferences of every delivery year at once, in one pass keyed by year."""
    counts = prefs.booking_stay_counts(tables.bookings(spark, tables_dir),
                                       _weather(spark, tables_dir), prefs.EXTENDED, keys=["year"])
    return prefs.finish_preferences(counts, keys=["year"])


def _labels(spark: SparkSession, tables_dir: str, rule: str, year: int) -> DataFrame:
    return prefs.label_table(_counts(spark, tables_dir, year, prefs.EXTENDED), rule)


def most_popular_stay(spark: SparkSession, tables_dir: str, year: int = UPDATE_YEAR) -> DataFrame:
    """Per hotel, the four class counters and the most popular class (documented rule)."""
    return _labels(spark, tables_dir, "argmax", year)


def most_popular_stay_legacy(spark: SparkSession, tables_dir: str, year: int = UPDATE_YEAR) -> DataFrame:
    """Per hotel, the four class counters and the label of the rule as first written."""
    return _labels(spark, tables_dir, "legacy", year)


def label_disagreement(spark: SparkSession, tables_dir: str, year: int = UPDATE_YEAR) -> DataFrame:
    """Hotels whose label differs between the two rules."""
    return prefs.label_disagreement(_counts(spark, tables_dir, year, prefs.EXTENDED))


def bucket_timestamp_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fixed batchTimestamp of every hotel that appears in bookings."""
    hotels = tables.bookings(spark, tables_dir).select("hotel_id").where(F.col("hotel_id").isNotNull()).distinct()
    return hotels.select("hotel_id", bucket_timestamp("hotel_id").alias("batchTimestamp"))


def history_counts(spark: SparkSession, tables_dir: str, year: int = SEED_YEAR,
                   mode: str = prefs.DURATION_ONLY) -> DataFrame:
    """Unseeded preferences of the history year, the seed of later years."""
    return preferences_by_mode(spark, tables_dir, year, mode)


def store_history_baseline(spark: SparkSession, tables_dir: str, path: str, year: int = SEED_YEAR,
                           mode: str = prefs.DURATION_ONLY) -> DataFrame:
    """Write the history baseline once as an immutable snapshot keyed (bucketed) by hotelId and
    return it, ready to be joined by hotel.

    An existing complete snapshot at ``path`` is reused.  A snapshot holding a hotelId twice
    is rejected.
    """
    seed = join_snapshot(history_counts(spark, tables_dir, year, mode), path, ["hotelId"])
    prefs.check_unique_hotels(seed)
    return seed


def history_baseline(spark: SparkSession, tables_dir: str, year: int = SEED_YEAR,
                     mode: str = prefs.DURATION_ONLY) -> DataFrame:
    """The history baseline, stored as a snapshot in a fresh run folder and read back."""
    return store_history_baseline(spark, tables_dir, new_run_dir(spark, "history_baseline"), year, mode)


def _two_years(bookings: DataFrame, weather: DataFrame, seed_year: int, update_year: int,
               seed_mode: str = prefs.DURATION_ONLY) -> tuple[DataFrame, Column, Column]:
    """Per hotel, the counters of both years from one pass: structs ``seed`` and ``total`` (both years
    together), and whether the hotel has stays in the seed year and in the update year."""
    prefs.check_mode(seed_mode)
    bookings = bookings.where(F.col("year").isin(seed_year, update_year))
    counts = prefs.booking_stay_counts(bookings, weather, prefs.EXTENDED, keys=["year"])
    is_seed, is_update = F.col("year") == seed_year, F.col("year") == update_year

    def of_seed(counter: str) -> Column:
        counted = seed_mode == prefs.EXTENDED or counter != "withChildren"
        return F.sum(F.when(is_seed, F.col(counter)).otherwise(0)) if counted else F.lit(0).cast("long")

    seed = [of_seed(c).alias(c) for c in COUNTER_COLUMNS]
    total = [(of_seed(c) + F.sum(F.when(is_update, F.col(c)).otherwise(0))).alias(c) for c in COUNTER_COLUMNS]
    both = counts.groupBy("hotelId").agg(F.struct(*seed).alias("seed"), F.struct(*total).alias("total"),
                                         F.max(is_seed).alias("in_seed"), F.max(is_update).alias("in_update"))
    return both, F.col("in_seed"), F.col("in_update")


def seeded_preferences(spark: SparkSession, tables_dir: str, seed_year: int = SEED_YEAR,
                       update_year: int = UPDATE_YEAR, seed_mode: str = prefs.DURATION_ONLY) -> DataFrame:
    """Extended preferences of ``update_year`` added onto the ``seed_year`` baseline, in one pass."""
    both, _, in_update = _two_years(tables.bookings(spark, tables_dir), _weather(spark, tables_dir), seed_year, update_year, seed_mode)
    return prefs.finish_preferences(both.where(in_update).select("hotelId", "total.*"))


def seeded_preferences_extended_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded preferences whose seed also counts stays with children."""
    return seeded_preferences(spark, tables_dir, seed_mode=prefs.EXTENDED)


def popular_class_shift(spark: SparkSession, tables_dir: str, seed_year: int = SEED_YEAR,
                        update_year: int = UPDATE_YEAR) -> DataFrame:
    """Hotels whose most popular class changed from the baseline to the seeded totals."""
    both, in_seed, in_update = _two_years(tables.bookings(spark, tables_dir), _weather(spark, tables_dir), seed_year, update_year)
    both = both.where(in_seed & in_update)
    label = lambda totals: most_popular("argmax", *(f"{totals}.{c}" for c in CLASS_COUNTER_COLUMNS[1:]))
    return both.select("hotelId", label("seed").alias("label_2016"), label("total").alias("label_2017")).where("label_2016 != label_2017")


def monthly_preferences(spark: SparkSession, tables_dir: str, year: int = UPDATE_YEAR) -> DataFrame:
    """Extended preferences of ``year`` per hotel and check-in month (``YYYY-MM``), to show how
    the most popular class moves through the seasons.  Check-ins that are not dates fall under
    a NULL month."""
    bookings = _year_bookings(spark, tables_dir, year).withColumn(
        "month", F.date_format(strict_date("srch_ci"), "yyyy-MM"))
    counts = prefs.booking_stay_counts(bookings, _weather(spark, tables_dir), prefs.EXTENDED, keys=["month"])
    return prefs.finish_preferences(counts, keys=["month"]).drop("batchTimestamp")


def seed_only_hotels(spark: SparkSession, tables_dir: str, seed_year: int = SEED_YEAR,
                     update_year: int = UPDATE_YEAR) -> DataFrame:
    """Hotels with stays in the seed year but none in the update year, with their seed counters.

    Seeded totals are published only for hotels touched by the update year, so these hotels
    never reach the index.
    """
    both, _, in_update = _two_years(tables.bookings(spark, tables_dir), _weather(spark, tables_dir), seed_year, update_year)
    return both.where(~in_update).select("hotelId", *[F.col(f"seed.{c}").alias(c) for c in CLASS_COUNTER_COLUMNS])


def restated_preferences(spark: SparkSession, tables_dir: str, seed_year: int = SEED_YEAR,
                         update_year: int = UPDATE_YEAR) -> DataFrame:
    """Seeded preferences in which every booking id counts once, by its latest version, and every
    hotel-day has only its latest weather message.  A booking belongs to the year of its kept version."""
    messages = tables.weather(spark, tables_dir, MESSAGE_POSITION, DAY_FIELDS)
    both, _, in_update = _two_years(latest_versions(tables.bookings(spark, tables_dir)),
                                    weather_latest_per_day(messages), seed_year, update_year)
    return prefs.finish_preferences(both.where(in_update).select("hotelId", "total.*"))


def index_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published hotel counters that differ from the totals recomputed from bookings and weather."""
    published = current_totals(tables.preference_docs(spark, tables_dir))
    return differing_counters(published, seeded_preferences(spark, tables_dir))


def stays_by_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How stay length and travel with children change with the temperature of the check-in day."""
    return prefs.stays_by_temperature(tables.bookings(spark, tables_dir), _weather(spark, tables_dir))


def peak_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each hotel, the most rooms booked for one night and the first such night."""
    return occupancy.peak_occupancy(tables.bookings(spark, tables_dir))


def guests_per_hotel(spark: SparkSession, tables_dir: str,
                     spans: tuple[tuple[int, int], ...] = ((2016, 2016), (2017, 2017), (2016, 2017))) -> DataFrame:
    """Estimated different guests of each hotel in spans of delivery years, from stored yearly summaries."""
    stored = _stored(spark, "guests_per_hotel")
    return occupancy.guests_per_hotel(stored(occupancy.guest_summaries(tables.bookings(spark, tables_dir))), spans)


def hotel_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The versions of each hotel's name, address and place, from when until when."""
    return hotels.hotel_history(tables.weather(spark, tables_dir, MESSAGE_POSITION, ["id", *HOTEL_FIELDS]))


def nearest_hotel_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For booked check-in days without a temperature, that of the nearest hotel which has one."""
    stored = _stored(spark, "nearest_hotel_weather")
    fields = ["id", "wthr_date", "avg_tmpr_c", *HOTEL_FIELDS]
    weather = stored(tables.weather(spark, tables_dir, MESSAGE_POSITION, fields))
    return hotels.nearest_hotel_weather(tables.bookings(spark, tables_dir), weather, stored)


def _stored(spark: SparkSession, name: str) -> Callable[[DataFrame], DataFrame]:
    """Writes tables into a new folder of this run, and reads each back."""
    folder, numbers = new_run_dir(spark, name), count()

    def store(table: DataFrame) -> DataFrame:
        path = f"{folder}/{next(numbers)}"
        table.write.parquet(path)
        return spark.read.schema(table.schema).parquet(path)

    return store
