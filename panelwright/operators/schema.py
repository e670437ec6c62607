"""Schema validation that runs before any data is processed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, TimestampNTZType, TimestampType

_TYPE_CATEGORIES = {
    "text": (StringType,),
    "number": (NumericType,),
    "timestamp": (TimestampType, TimestampNTZType),
}


class SchemaError(ValueError):
    """Raised when an input column is missing, duplicated or of the wrong type."""


def named(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def require_columns(
    df: DataFrame, expected_types: Mapping[str, str], *, table: str
) -> DataFrame:
    """Validate that each column exists once (case-insensitive) and has the expected type.

    `expected_types` maps column names to "text", "number" or "timestamp". All errors are reported
    together. The returned columns are renamed to match the casing in `expected_types`.
    """
    errors, renames = [], {}
    for name, category in expected_types.items():
        matches = [field for field in df.schema if field.name.lower() == name.lower()]
        if not matches:
            errors.append(f"column {name} is missing")
        elif len(matches) > 1:
            errors.append(f"column {name} occurs {len(matches)} times")
        elif not isinstance(matches[0].dataType, _TYPE_CATEGORIES[category]):
            errors.append(
                f"column {name} is {matches[0].dataType.simpleString()}, not {category}"
            )
        elif matches[0].name != name:
            renames[matches[0].name] = name
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    return df.withColumnsRenamed(renames) if renames else df
