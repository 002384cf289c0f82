"""The hotel-weather topic: a bounded read from earliest to latest offset, then JSON decoding.

Message keys are ignored, so a later message for a hotel-day never replaces an earlier one;
every message is a row.  Decoding is permissive and case-sensitive against the fixed payload
schema: a field that is missing, null or of another JSON type is NULL (a quoted number is NULL,
the quoted text ``NaN`` reads as NaN for a number), an integer fills a number field, unknown
fields are ignored, and a payload that is NULL or not a JSON object yields eleven NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.schemas import WEATHER_SCHEMA

# Message columns kept beside the decoded fields when a job needs to order or address messages.
MESSAGE_POSITION = ["partition", "offset", "timestamp"]


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
               options: dict[str, str] | None = None) -> DataFrame:
    """Every message of ``topic`` once, from the earliest to the latest offset of each partition.

    Needs the Kafka connector on the class path.  The result has the message columns
    (key, value, topic, partition, offset, timestamp, timestampType) that ``decode_weather``
    expects; a dump of the topic with the same columns can be used instead.
    """
    reader = (spark.read.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest")
              .option("endingOffsets", "latest"))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


# The fields a stay needs: hotel, day and temperature.
DAY_FIELDS = ["id", "wthr_date", "avg_tmpr_c"]


def payload_schema(fields: list[str] | None = None) -> T.StructType:
    """The payload schema, or the part of it holding ``fields`` (in payload order)."""
    if fields is None:
        return WEATHER_SCHEMA
    unknown = set(fields) - set(WEATHER_SCHEMA.fieldNames())
    if unknown:
        raise ValueError(f"not weather fields: {sorted(unknown)}")
    return T.StructType([f for f in WEATHER_SCHEMA.fields if f.name in fields])


# A quoted text in JSON, and numbers that Spark's reader lets pass though JSON has none.
_QUOTED, _NO_NUMBER = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"', "NaN|INF|Infinity"


def _parsed(text: Column, schema: T.StructType) -> Column:
    """An array of one struct: the JSON object that is all of ``text``, or NULL.

    The text is read as the only element of an array, so text after the object, a second object or
    an unfinished one makes it no object at all.  A text with a bracket of its own could end that array
    early; it must also be the value of a field.
    """
    options = {"allowSingleQuotes": "false"}
    elements = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema), options)
    held = F.from_json(F.concat(F.lit('{"held":'), text, F.lit("}")), "held struct<id: string>", options)["held"]
    strict = (F.when(text.contains("]"), held.isNotNull()).otherwise(True)
              & F.when(text.rlike(_NO_NUMBER), ~F.regexp_replace(text, _QUOTED, "").rlike(_NO_NUMBER)).otherwise(True))
    return F.transform(F.array(elements), lambda found: F.when((F.size(found) == 1) & strict, found[0]))


def payload_struct(value: Column | str = "value", fields: list[str] | None = None) -> Column:
    """The message value, read as UTF-8 JSON, as a struct of the weather fields (all 11 by default).

    Each field decodes on its own, so asking for fewer fields changes no value, it only skips
    converting the others.
    """
    value = F.col(value) if isinstance(value, str) else value
    return _parsed(value.cast("string"), payload_schema(fields))[0]


def is_json_object(value: Column | str = "value") -> Column:
    """True when the message value is one complete JSON object (NULL payloads are not)."""
    return payload_struct(value, ["id"]).isNotNull()


def decode_payload(messages: DataFrame, keep: list[str], fields: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns of each message and its ``payload``, a struct that is NULL if there is no JSON object."""
    return messages.select(*keep, F.explode(_parsed(F.col("value").cast("string"), payload_schema(fields))).alias("payload"))


def decode_weather(messages: DataFrame, keep: list[str] | None = None,
                   fields: list[str] | None = None) -> DataFrame:
    """One row per message with the decoded weather ``fields`` (default all 11), preceded by the
    ``keep`` columns.

    The payload struct is spread into columns by a one-element generator.  Filters on decoded
    fields then stay above the parse instead of being pushed into the scan with a copy of
    ``from_json`` each, so every payload is parsed exactly once.
    """
    keep = list(keep or [])
    return messages.select(*keep, F.inline(_parsed(F.col("value").cast("string"), payload_schema(fields))))
