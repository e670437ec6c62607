"""Column expressions for handling missing and non-finite numbers.

Spark sorts NaN above every number and floors it to 0, so NaN is converted to null before any
comparison or rounding.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers and false for NaN, infinity and null. Never returns null."""
    return F.coalesce(F.abs(as_double(value)) < math.inf, F.lit(False))


def finite(value: Column | str) -> Column:
    """Cast the value to double, returning null if it is NaN or infinite."""
    number = as_double(value)
    return F.when(F.abs(number) < math.inf, number)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Infinite values are preserved."""
    return F.nanvl(value, F.lit(None))


def whole_part(value: Column | str) -> Column:
    """Truncate the value to a bigint, returning null on overflow."""
    return as_double(value).try_cast("bigint")


def log_bin(
    value: Column | str, *, width: float = 1e-3, min_magnitude: float = 1e-9
) -> Column:
    """Return an order-preserving log-scale bin index. Each bin spans `width` of a value's magnitude.

    No scan is needed to find the data's range, and all doubles fit in fewer than 1.5 million bins.
    """
    number = as_double(value)
    return F.signum(number) * F.floor(F.log1p(F.abs(number) / min_magnitude) / width)


def as_double(value: Column | str) -> Column:
    """Cast any numeric type, including decimal, to double."""
    return (F.col(value) if isinstance(value, str) else value).cast("double")
