"""Date handling for booking and weather strings.

Dates travel as text.  A value counts as a date only when it is written year-month-day with a
4-digit year and a 1- or 2-digit month and day (``2017-8-1`` is read); anything else, such as
``''``, ``n/a``, ``0000-00-00`` or ``2017-13-45``, is NULL rather than an error, so one bad
row never stops a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a date the job accepts: 4-digit year, 1- or 2-digit month and day.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(text: Column | str) -> Column:
    """The date written in ``text``, or NULL when it is not a valid year-month-day date."""
    text = _col(text)
    return F.when(text.rlike(DATE_TEXT_PATTERN), text.try_cast("date"))


def stay_duration(check_in: Column | str, check_out: Column | str) -> Column:
    """Nights from check-in to check-out; NULL if either is not a date, and may be 0 or negative."""
    return F.datediff(strict_date(check_out), strict_date(check_in))


def utc_date(ts: Column | str) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))
