"""Date helpers built from Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text shapes for a date: hyphenated day-month-year with a one- or
# two-digit day and month and a four-digit year, or ISO year-month-day.
DAY_FIRST_SHAPE = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"
ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_day_first_date(text: Column) -> Column:
    """Text to date: ``d-M-yyyy`` first, then ``yyyy-MM-dd``; anything else is null.

    Leading and trailing spaces are stripped first. Impossible dates such as
    ``31-02-2023`` or ``00-00-0000`` become null instead of failing the job.
    """
    s = F.trim(text)
    return (
        F.when(s.rlike(DAY_FIRST_SHAPE), F.try_to_date(s, "d-M-yyyy"))
        .when(s.rlike(ISO_SHAPE), F.try_to_date(s, "yyyy-MM-dd"))
    )


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def month_index(d: Column) -> Column:
    """Months since January of year 0, so that differences count calendar months."""
    return F.year(d) * 12 + F.month(d) - 1
