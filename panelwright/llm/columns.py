"""Text expressions and column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.operators.schema import SchemaError


class AliasedTable:
    """An input DataFrame with its columns aliased to avoid collisions with intermediate columns."""

    def __init__(self, df: DataFrame) -> None:
        self._names = df.columns
        self.columns = [f"_input{i}" for i in range(len(self._names))]
        self.rows = df.toDF(*self.columns)

    def __getitem__(self, name: str) -> Column:
        """Return the first column with this name, falling back to a case-insensitive match."""
        indices = [
            i for i, column in enumerate(self._names) if column.lower() == name.lower()
        ]
        if not indices:
            raise SchemaError(f"column {name} is missing")
        return F.col(self.columns[min(indices, key=lambda i: self._names[i] != name)])

    def text(self, name: str) -> Column:
        """Return a column as valid UTF-8, replacing nulls with empty strings."""
        return F.coalesce(F.make_valid_utf8(self[name].cast("string")), F.lit(""))

    def restore(self, df: DataFrame, *added_cols: str) -> DataFrame:
        """Restore the input column names and append `added_cols`, replacing same-named columns."""
        replaced = {name.lower() for name in added_cols}
        input_cols = [
            F.col(alias).alias(name)
            for alias, name in zip(self.columns, self._names, strict=True)
            if name.lower() not in replaced
        ]
        return df.select(*input_cols, *added_cols)


def text_digest(text: Column) -> Column:
    """Return a 16-byte hash of the text for use as a join or grouping key."""
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and reuse it throughout `body`.

    Spark re-evaluates expressions inside a lambda for every array element, which would take
    quadratic time on long texts.
    """
    return F.transform(F.array(value), body)[0]


def window_starts(items: Column, width: Column | int) -> Column:
    """Return the 1-based start positions of all sliding windows of `width` array elements."""
    count = F.size(items) - width + 1
    return F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(
        F.array().cast("array<int>")
    )
