"""Labels and stamps of a preferences row: the most popular class and the batch timestamp.

Two labelling rules exist.  ``argmax`` is the documented one: the largest of the four valid class
counters, ties going to the shorter class.  ``legacy`` is the rule the job was first written
with: each class is compared only with short stays and the last one that beats them wins.
Erroneous stays never compete under either rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylens.functions.dates import _col

LABEL_RULES = ("argmax", "legacy")

# Fixed per-hotel batch timestamps: base + step * (hotel id mod 10), as epoch seconds.
BUCKET_TIMESTAMP_BASE = 1625310204
BUCKET_TIMESTAMP_STEP = 10


def argmax_label(short: Column | str, standart: Column | str, extended: Column | str,
                 long_: Column | str) -> Column:
    """Class with the largest counter; ties go to the shorter class, so all zeros is short_stay."""
    s, m, e, lg = (_col(c) for c in (short, standart, extended, long_))
    return (
        F.when((s >= m) & (s >= e) & (s >= lg), F.lit("short_stay"))
        .when((m >= e) & (m >= lg), F.lit("standart_stay"))
        .when(e >= lg, F.lit("standart_extended_stay"))
        .otherwise(F.lit("long_stay"))
    )


def legacy_label(short: Column | str, standart: Column | str, extended: Column | str,
                 long_: Column | str) -> Column:
    """Last class, in length order, whose counter is strictly above short stays; else short_stay."""
    s, m, e, lg = (_col(c) for c in (short, standart, extended, long_))
    return (
        F.when(lg > s, F.lit("long_stay"))
        .when(e > s, F.lit("standart_extended_stay"))
        .when(m > s, F.lit("standart_stay"))
        .otherwise(F.lit("short_stay"))
    )


def most_popular(rule: str, short: Column | str = "shortStay", standart: Column | str = "standartStay",
                 extended: Column | str = "standartExtendedStay",
                 long_: Column | str = "longStay") -> Column:
    """The label of ``rule`` ('argmax' or 'legacy') over the four class counters."""
    if rule == "argmax":
        return argmax_label(short, standart, extended, long_)
    if rule == "legacy":
        return legacy_label(short, standart, extended, long_)
    raise ValueError(f"unknown label rule: {rule!r}; expected one of {LABEL_RULES}")


def bucket_timestamp(hotel_id: Column | str) -> Column:
    """Fixed stamp of a hotel: base + step * r as text, r = hotel id mod 10 taken non-negative."""
    r = F.pmod(_col(hotel_id), F.lit(10))
    return (F.lit(BUCKET_TIMESTAMP_BASE) + F.lit(BUCKET_TIMESTAMP_STEP) * r).cast("string")


def batch_time() -> Column:
    """Processing time of the current micro-batch as decimal epoch seconds.

    ``current_timestamp()`` is fixed once per query execution, so every row of one micro-batch
    gets the same value.
    """
    return F.unix_seconds(F.current_timestamp()).cast("string")
