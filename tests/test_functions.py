"""Edge-case tests for the column expression helpers."""

from __future__ import annotations

import csv
import io
import math
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelwright.functions import csv_text
from panelwright.functions.dates import utc_day
from panelwright.functions.numbers import finite, log_bin, nan_to_null, whole_part
from panelwright.functions.postal_codes import US_POSTAL_CODES, us_postal_code
from panelwright.functions.rates import rate_per
from panelwright.sources.literals import literal_table
from tests import support

HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate(spark, function, data_type, values):
    df = literal_table(spark, zip(values), f"x {data_type}")
    return [result for (result,) in df.select(function(F.col("x"))).collect()]


def test_rate_divides_first_and_rounds_down(spark):
    data = [(29, 100), (5, 0), (None, 9), (9, None), (-1, 300_000)]
    rates_df = literal_table(spark, data, "crime bigint, people bigint").select(
        rate_per("crime", "people")
    )
    assert [rate for (rate,) in rates_df.collect()] == [28999, None, None, None, -1]


def test_non_finite_numbers(spark):
    values = [-1.9, None, math.nan, math.inf, 1e30]
    assert evaluate(spark, finite, "double", values) == [-1.9, None, None, None, 1e30]
    assert evaluate(spark, nan_to_null, "double", values) == [
        -1.9,
        None,
        None,
        math.inf,
        1e30,
    ]
    assert evaluate(spark, whole_part, "double", values) == [-1, None, None, None, None]


def test_log_bin_preserves_order_across_magnitudes(spark):
    values = [-1e200, -1.01, -1.0, -1e-7, 0.0, 1e-7, 1.01e-7, 1.0, 1.01, 1e200]
    bins = evaluate(spark, log_bin, "double", values)
    assert bins == sorted(set(bins))


def test_utc_day_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2021, 3, 1, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=UTC),
    ]
    with support.settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        days = evaluate(spark, utc_day, "timestamp", timestamps)
    assert days == [date(2021, 3, 1), date(1969, 12, 31)]


def test_postal_code_lookup_requires_exact_match(spark):
    assert len(set(US_POSTAL_CODES.values())) == 57
    names = ["Ohio", "Puerto Rico", "ohio", None]
    assert evaluate(spark, us_postal_code, "string", names) == ["OH", "PR", None, None]


def parse(text):
    return F.transform(csv_text.split_records(text), csv_text.split_fields)


RECORDS = st.lists(
    st.lists(st.text('a ,"\n\r\\é', max_size=5), min_size=1, max_size=4), max_size=5
)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(RECORDS, min_size=25, max_size=25),
    st.sampled_from(["\n", "\r\n"]),
    st.booleans(),
)
def test_parser_round_trips_stdlib_csv_output(spark, files, line_end, quote_all):
    def to_csv(records):
        buffer = io.StringIO()
        quoting = csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
        csv.writer(buffer, lineterminator=line_end, quoting=quoting).writerows(records)
        return buffer.getvalue()

    assert evaluate(spark, parse, "string", map(to_csv, files)) == files


def test_parses_multi_megabyte_field(spark):
    field = 'say "hi",\n' * 200_000
    text = '"' + field.replace('"', '""') + '",end'
    assert evaluate(spark, parse, "string", [text]) == [[[field, "end"]]]


def test_unbalanced_quote_does_not_corrupt_other_records(spark):
    # Synthetic, intentionally malformed CSV.
    malformed_texts = ['5" nail,a\n6" nail,b\n', 'a,"open\nb,c\n']
    assert evaluate(spark, parse, "string", malformed_texts) == [
        [['5" nail', "a"], ['6" nail', "b"]],
        [["a", '"open'], ["b", "c"]],
    ]


def test_join_fields_round_trips_through_parser(spark):
    fields = ["plain", " a,b ", '"', "x\r\ny", ""]
    record = csv_text.join_fields(*map(F.lit, [*fields, None, 0.1]))
    assert spark.range(1).select(parse(record)).first()[0] == [[*fields, "", "0.1"]]


def test_as_number_accepts_only_decimal_notation(spark):
    valid = {" 1 ": 1.0, "+.5": 0.5, "5.": 5.0, "-1E-2": -0.01, "007": 7.0}
    invalid = [
        "",
        ".",
        "1d",
        "0x1",
        "1_0",
        "1 0",
        "\t1",
        "1\n",
        "e5",
        "1e",
        "inf",
        "NaN",
    ]
    actual = evaluate(spark, csv_text.as_number, "string", [*valid, *invalid])
    assert actual == [*valid.values(), *[None] * len(invalid)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_as_whole_number_matches_exact_decimal_parsing(spark, ansi):
    mantissas = [
        "0",
        "-0.00",
        "2011.0",
        "2.011",
        ".50",
        "1500",
        "9007199254740993.0",
        "10.",
    ]
    mantissas += [
        "9223372036854775807.0",
        "9223372036854775808",
        "1." + "0" * 45 + "1",
        "0.001",
    ]
    cells = [
        m + e for m in mantissas for e in ("", " ", "e1", "E+3", "e-2", "e400", "e-400")
    ]

    def parse_exact_bigint(cell):
        value = Decimal(cell)
        return int(value) if value == int(value) and -(2**63) <= value < 2**63 else None

    with support.settings(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = evaluate(
            spark, csv_text.as_whole_number, "string", [*cells, "1e99999999999"]
        )
    assert actual == [*map(parse_exact_bigint, cells), None]
