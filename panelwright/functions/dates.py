"""Column expressions for dates and timestamps."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def is_year_in(date: Column, years: Iterable[int]) -> Column:
    """Return true if the date string equals one of `years`. Monthly and daily dates don't match."""
    return date.isin([str(year) for year in years])


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
