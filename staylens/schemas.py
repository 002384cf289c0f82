"""Fixed record layouts of the hotel-stay job.

Nothing is inferred: every reader is given one of these schemas, so a file with a missing
column reads it as NULL and a stray column is ignored.  The misspellings (``is_mbile``,
``srch_adults_int``, ``standart...``) are part of the published data format and are kept.
"""

from __future__ import annotations

from pyspark.sql import types as T

_LONG, _INT, _STR, _DBL = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# One booking record, in file order (20 columns).
BOOKING_SCHEMA = _struct([
    ("id", _LONG), ("date_time", _STR), ("site_name", _STR), ("posa_continent", _INT),
    ("user_location_country", _INT), ("user_location_region", _INT), ("user_location_city", _INT),
    ("orig_destination_distance", _DBL), ("user_id", _INT), ("is_mbile", _INT), ("is_package", _INT),
    ("channel", _INT), ("srch_ci", _STR), ("srch_co", _STR), ("srch_adults_int", _INT),
    ("srch_children_cnt", _INT), ("srch_rm_cnt", _INT), ("srch_destination_id", _INT),
    ("srch_destination_type_id", _INT), ("hotel_id", _LONG),
])
BOOKING_COLUMNS = BOOKING_SCHEMA.fieldNames()

# The delivery-year folder a booking file sits in (``year=YYYY``).
YEAR_COLUMN = "year"
BOOKING_TABLE_SCHEMA = T.StructType(BOOKING_SCHEMA.fields + [T.StructField(YEAR_COLUMN, _INT, True)])

# A record of the daily booking files, with the time its file was delivered.
DAILY_BOOKING_SCHEMA = _struct([
    ("id", _LONG), ("date_time", _STR), ("hotel_id", _LONG), ("srch_ci", _STR), ("srch_co", _STR),
    ("srch_children_cnt", _INT), ("delivered_at", T.TimestampType()),
])

# The JSON payload of one hotel-weather message (11 fields).
WEATHER_SCHEMA = _struct([
    ("id", _LONG), ("name", _STR), ("country", _STR), ("city", _STR), ("address", _STR),
    ("longitude", _DBL), ("latitude", _DBL), ("geohash", _STR), ("wthr_date", _STR),
    ("avg_tmpr_f", _DBL), ("avg_tmpr_c", _DBL),
])
WEATHER_COLUMNS = WEATHER_SCHEMA.fieldNames()

# A message as a bounded read of the topic returns it.
MESSAGE_SCHEMA = _struct([
    ("key", T.BinaryType()), ("value", T.BinaryType()), ("topic", _STR), ("partition", _INT),
    ("offset", _LONG), ("timestamp", T.TimestampType()), ("timestampType", _INT),
])

# One stay: a booking paired with a warm weather row of its check-in day.
STAY_SCHEMA = _struct([("hotel_id", _LONG), ("duration", _INT), ("srch_children_cnt", _INT)])

# Counters of a hotel's preferences, in output order.
COUNTER_COLUMNS = [
    "withChildren", "erroneousData", "shortStay", "standartStay", "standartExtendedStay", "longStay",
]
CLASS_COUNTER_COLUMNS = COUNTER_COLUMNS[1:]

# Per-hotel preferences: the state, the published document and every sink's row (9 columns).
PREFERENCES_SCHEMA = _struct(
    [("hotelId", _LONG), ("batchTimestamp", _STR)]
    + [(name, _LONG) for name in COUNTER_COLUMNS]
    + [("mostPopularStay", _STR)]
)
PREFERENCE_COLUMNS = PREFERENCES_SCHEMA.fieldNames()

# A published document of the search index: a preferences row under its document id.
PREFERENCE_DOC_SCHEMA = T.StructType([T.StructField("doc_id", _STR, True)] + PREFERENCES_SCHEMA.fields)
