"""Hotels as the weather messages describe them: their history, and which others are near."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions import strict_date
from staylens.operators.weather_checks import HOTEL_FIELDS, hotel_directory

EARTH_KM = 6371.0
#: Half the edges of the cubes in which neighbours are looked for, in radii of the earth: about 6, 100 and 800 km, then everywhere.
CUBES = (1 / 1024, 1 / 64, 1 / 8, 2.0)


def _position() -> Column:
    """Where a message stands among all others."""
    return F.struct("timestamp", "partition", "offset")


def _runs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Neighbouring rows (``at``, ``until``, ``hotel``, ``messages``) of one key with equal attributes, merged."""
    order = Window.partitionBy(*keys).orderBy("at")
    begins = (~F.col("hotel").eqNullSafe(F.lag("hotel").over(order))) | (F.row_number().over(order) == 1)
    numbered = rows.withColumn("begins", begins).withColumn("run", F.sum(F.col("begins").cast("long")).over(order))
    return numbered.groupBy(*keys, "run").agg(F.min("at").alias("at"), F.min_by("hotel", "at").alias("hotel"), F.sum("messages").alias("messages"))


def hotel_history(weather: DataFrame) -> DataFrame:
    """The versions of each hotel's name, address and place, with the time from which and until which each held.

    ``weather`` must keep the message position.  Messages are merged within each month first, so that only
    a hotel's few versions, not its messages, have to be put in order in one place.
    """
    rows = weather.where("id IS NOT NULL").select(
        "id", F.date_trunc("month", "timestamp").alias("month"), _position().alias("at"), F.struct(*HOTEL_FIELDS).alias("hotel"),
        F.lit(1).cast("long").alias("messages"))
    versions = _runs(_runs(rows, ["id", "month"]).drop("run"), ["id"])
    following = F.lead("at.timestamp").over(Window.partitionBy("id").orderBy("run"))
    return versions.select("id", F.col("run").alias("version"), F.col("at.timestamp").alias("valid_from"), following.alias("valid_to"),
                           *(F.col(f"hotel.{c}").alias(c) for c in HOTEL_FIELDS), "messages")


def distance_km(longitude: str, latitude: str, other_longitude: str, other_latitude: str) -> Column:
    """The great-circle distance of two places given in degrees."""
    half = lambda a, b: F.pow(F.sin((F.radians(a) - F.radians(b)) / 2), 2)
    square = half(latitude, other_latitude) + F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * half(longitude, other_longitude)
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(square)))


def _cubes(reach: float, around: bool) -> Column:
    """The cube of a place on the unit sphere, or the 8 that hold all places within ``reach``, half a cube's edge."""
    across = F.cos(F.radians("latitude"))
    point = (across * F.cos(F.radians("longitude")), across * F.sin(F.radians("longitude")), F.sin(F.radians("latitude")))
    if not around:
        return F.struct(*(F.floor(x / (2 * reach)).alias(name) for x, name in zip(point, "xyz", strict=True)))
    lowest = [F.floor(x / (2 * reach) - 0.5) for x in point]
    steps = [(i, j, k) for i in (0, 1) for j in (0, 1) for k in (0, 1)]
    return F.explode(F.array(*(F.struct(*((a + s).alias(n) for a, s, n in zip(lowest, step, "xyz", strict=True))) for step in steps)))


def _days(rows: DataFrame) -> DataFrame:
    """The different days of ``rows``: few enough for every task, however many hotels and bookings there are."""
    return F.broadcast(rows.select("day").distinct())


def nearest_hotel_weather(bookings: DataFrame, weather: DataFrame, stored: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """For check-in days without a temperature, that of the nearest hotel which has one.

    ``weather`` must keep the message position; ``stored`` writes a table and reads it back.  Hotels at one
    place have the same neighbours, so places are compared, each day's gaps with the places in the cubes of
    space around them.  A place found within half a cube's edge is the nearest; gaps without one go on to larger
    cubes.  Days on which no hotel has a temperature, such as those still to come, are left out from the start.
    """
    directory = hotel_directory(weather).where("longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90")
    places = stored(directory.select("id", "longitude", "latitude"))
    finite = F.col("avg_tmpr_c").isNotNull() & (F.abs("avg_tmpr_c") < float("inf"))
    days = weather.withColumn("day", strict_date("wthr_date")).where(finite & F.col("day").isNotNull())
    known = stored(days.groupBy("id", "day").agg(F.max_by("avg_tmpr_c", _position()).alias("avg_tmpr_c")).join(places, "id"))
    booked = bookings.select(F.col("hotel_id").alias("id"), strict_date("srch_ci").alias("day"))
    booked = booked.join(_days(known), "day", "left_semi").distinct()
    gaps = stored(booked.join(known, ["id", "day"], "left_anti").join(places, "id"))

    # A hotel with a gap is not among that day's sources, so no hotel meets itself.
    place = ["day", "longitude", "latitude"]
    sources = stored(known.groupBy(*place).agg(F.min(F.struct("id", "avg_tmpr_c")).alias("source")))
    open_places, found = stored(gaps.select(*place).distinct()), []
    for reach in CUBES:
        others = sources.join(_days(open_places), "day", "left_semi").select(
            "day", _cubes(reach, False).alias("cube"), F.col("longitude").alias("source_longitude"),
            F.col("latitude").alias("source_latitude"), "source")
        # Spark sizes a table without the copies made of its rows, and would broadcast the open places when they are many.
        near = open_places.withColumn("cube", _cubes(reach, True)).hint("merge").join(others, ["day", "cube"])
        distance = distance_km("longitude", "latitude", "source_longitude", "source_latitude")
        best = near.groupBy(*place).agg(F.min(F.struct(
            distance.alias("distance_km"), F.col("source.id").alias("source_id"), F.col("source.avg_tmpr_c").alias("avg_tmpr_c"))).alias("best"))
        sure = 2 * F.sin(F.col("best.distance_km") / (2 * EARTH_KM)) <= reach
        found.append(stored(best.where(sure if reach < 2 else F.lit(True)).select(*place, "best.*")))
        open_places = open_places.join(found[-1], place, "left_anti")
    settled = reduce(DataFrame.union, found)
    return gaps.join(settled, place).select(F.col("id").alias("hotel_id"), "day", "source_id", "distance_km", "avg_tmpr_c")
