r"""Column expressions for parsing and formatting CSV text.

Spark's CSV source applies one schema to every file in a read. These expressions parse text
without a schema, so a single query plan can handle files with any number of layouts.

Fields are comma-delimited and records end in LF or CRLF. A field that starts with a double quote
may contain commas, line breaks and doubled quotes. Backslashes are literal and nothing is trimmed.
The patterns use possessive quantifiers to keep matching linear and avoid stack overflows on long
fields. They anchor with `\z` because `$` would also match before a trailing line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings treated as missing values, matching the NA markers that pandas recognises.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Matches unquoted text, a quoted section at the start of a field, a stray quote, or a bare CR.
_RECORD_PATTERN = r'(?:[^"\r\n]++|(?<![^,\n])(?:"[^"]*+")++|"|\r(?!\n))++'
# Captures a quoted field's contents or a whole unquoted field, then consumes the delimiter.
_FIELD_PATTERN = r'"?((?<=")(?:[^"]++|"")*+(?=",)|(?<!")[^,]*+)"?+,'
_INTEGER_PATTERN = r"^ *+[+-]?+[0-9]++ *+\z"
_WHOLE_NUMBER_PATTERN = r"^ *+[+-]?+[0-9]++(?:\.0*+)?+ *+\z"
_NUMBER_PATTERN = (
    r"^ *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_BOOLEAN_PATTERN = r"(?i)^(?:true|false)\z"


def strip_byte_order_mark(text: Column) -> Column:
    """Remove a leading byte order mark, if present."""
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )


def split_records(text: Column) -> Column:
    """Split CSV text into records, preserving quoting and order. Empty lines are skipped."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields."""
    escaped = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    fields = F.transform(
        escaped, lambda field: F.replace(field, F.lit('""'), F.lit('"'))
    )
    return F.when(record.contains('"'), fields).otherwise(F.split(record, ","))


def split_values(record: Column) -> Column:
    """Like `split_fields`, but an empty field is null unless it is quoted."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_PATTERN), 0
    )
    fields = split_fields(record)
    values = F.zip_with(
        raw_fields, fields, lambda raw_field, field: F.when(raw_field != ",", field)
    )
    empty_as_null = F.transform(fields, lambda field: F.when(field != "", field))
    return F.when(record.contains('""'), values).otherwise(empty_as_null)


def join_fields(*values: Column) -> Column:
    """Format values as a CSV record that `split_fields` can parse. Nulls become empty fields."""
    return F.concat_ws(
        ",", *[_quote(F.coalesce(v.cast("string"), F.lit(""))) for v in values]
    )


def null_if_missing(cell: Column) -> Column:
    """Replace missing-value markers with null."""
    return F.when(~cell.isin(*MISSING_MARKERS), cell)


def is_number(cell: Column) -> Column:
    """Return true for a decimal number with optional sign, point, exponent and surrounding spaces."""
    return cell.rlike(_NUMBER_PATTERN)


def as_number(cell: Column) -> Column:
    """Parse a cell in decimal notation as a double, or return null."""
    return F.when(is_number(cell), cell.try_cast("double"))


def as_integer(cell: Column) -> Column:
    """Parse a cell with no decimal point or exponent as a bigint, or return null."""
    return F.when(cell.rlike(_INTEGER_PATTERN), cell.try_cast("bigint"))


def as_whole_number(cell: Column) -> Column:
    """Parse a whole number such as `2011`, `2011.0` or `2.011e3` as a bigint, or return null.

    A number is whole if rounding preserves its significant digits. Doubles lack the precision to
    check this for large values. Common formats take a fast path that skips this expensive check.
    """
    digits = _significant_digits(cell)
    rounded = cell.try_cast("decimal(38,0)")
    is_whole = digits == _significant_digits(rounded.cast("string"))
    value = F.when(digits == "", 0).when(is_whole, rounded.try_cast("bigint"))
    integer_part = F.substring_index(cell, ".", 1).try_cast("bigint")
    return F.when(cell.rlike(_WHOLE_NUMBER_PATTERN), integer_part).when(
        is_number(cell), value
    )


def is_boolean(cell: Column) -> Column:
    """Return true if the cell is `true` or `false`, ignoring case."""
    return cell.rlike(_BOOLEAN_PATTERN)


def _significant_digits(number: Column) -> Column:
    """Return the mantissa without its sign, decimal point, or leading and trailing zeros."""
    mantissa = F.substring_index(F.substring_index(number, "e", 1), "E", 1)
    return F.btrim(F.replace(mantissa, F.lit(".")), F.lit(" +-0"))


def _quote(text: Column) -> Column:
    escaped = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(r'[",\r\n]'), escaped).otherwise(text)
