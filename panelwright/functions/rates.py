"""Per-capita rates and their comparison with an average."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelwright.functions.numbers import as_double

HUNDRED_THOUSAND = 100_000


def unrounded_rate(
    count: Column | str, population: Column | str, per: int = HUNDRED_THOUSAND
) -> Column:
    """Return events per `per` residents, or null if an input is null or the population is 0."""
    return F.try_divide(as_double(count), as_double(population)) * per


def rate_per(
    count: Column | str, population: Column | str, per: int = HUNDRED_THOUSAND
) -> Column:
    """Return the rate rounded down to an integer.

    Divides before multiplying, in double precision, so 29 out of 100 gives 28999. Published labels
    depend on this order of operations.
    """
    return F.floor(unrounded_rate(count, population, per))


def rounded_mean(value: Column | str) -> Column:
    """Aggregate to the unweighted mean, rounded to a whole number (half away from zero)."""
    return F.round(F.avg(value))


def flag_above(value: Column, threshold: Column | float) -> Column:
    """Return 1.0 if the value exceeds the threshold, else 0.0. Ties and nulls give 0.0."""
    return F.when(value > threshold, 1.0).otherwise(0.0)


def relative_change(value: Column | str, previous: Column | str) -> Column:
    """Return the fractional change from `previous`, or null if `previous` is null or 0."""
    return F.try_divide(value, previous) - 1
