"""Tests for column functions, using synthetic and deliberately malformed strings."""

from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from shoptide.functions import numbers, packed, text, times
from tests.support import collect_sorted_rows


def evaluate(spark, function, inputs) -> dict:
    df = spark.createDataFrame(pa.table({"value": pa.array(list(inputs), pa.string())}))
    return dict(
        collect_sorted_rows(df.select("value", function(col("value")).alias("result")))
    )


CASES = {
    text.words: {
        None: [],
        "": [""],
        "  ": [],
        "a  ! b. ": ["a", "", "!", "b."],
        " a\tb\n": ["", "a\tb\n"],
        "a　b ": ["a　b "],
    },
    text.is_empty: {None: True, "": True, "null": False, " ": False},
    text.is_populated: {None: False, "": False, "null": False, "NULL": True, " ": True},
    text.trim_commas: {
        None: None,
        ",a,": "a",
        ",,a,,": ",a,",
        ",": "",
        ",,": "",
        "a, ": "a, ",
        "a,\n": "a,\n",
    },
    text.pad_code: {
        None: None,
        "": "0",
        "5": "05",
        "12": "12",
        "-1": "-1",
        "123": "0123",
    },
    numbers.parse_integer: {
        "+007": 7,
        "-9223372036854775808": -(2**63),
        "0" * 30 + "1": 1,
        **dict.fromkeys(
            [None, "", "-", " 1", "1\n", "1.0", "1e2", "１", "9223372036854775808"]
        ),
    },
    numbers.parse_price: {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.00499999999999999999999999999999999999999": Decimal("1.00"),
        "1.505E2": Decimal("150.50"),
        "9999999999999999.994": Decimal("9999999999999999.99"),
        "1e-99999999": Decimal("0.00"),
        "0e50": Decimal("0.00"),
        **dict.fromkeys(
            [
                None,
                "",
                "free",
                "NaN",
                " 1",
                "1,000",
                "9999999999999999.995",
                "1e99999999",
            ]
        ),
    },
    times.parse_time: {
        "2017-03-12 02:30:01": datetime(2017, 3, 12, 2, 30, 1),
        "0001-01-01 00:00:00": datetime(1, 1, 1),
        "1582-10-10 00:00:00": datetime(1582, 10, 10),
        **dict.fromkeys(
            [
                None,
                "2017-10-15",
                "2017-02-30 00:00:00",
                "2017-10-15 9:05:01",
                "0000-01-01 00:00:00",
            ]
        ),
    },
    times.parse_date: {
        "2016-02-29": date(2016, 2, 29),
        **dict.fromkeys(
            [None, "2017-02-29", "2017-10-15 ", "2017-1-5", "20171015", "0000-01-01"]
        ),
    },
    times.hour_label: {
        "2017-10-15 09:05:01": "2017-10-15_09",
        "2017-10-15 9:5:1": "2017-10-15_9",
        "2017-10-15  09:05:01": "2017-10-15_",
        " 2017-10-15 09:05:01": "_2017-10-15",
        "a :5": "a_",
        **dict.fromkeys([None, "", "2017-10-15", "2017-10-15 ", "a ::"], ""),
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_function_returns_expected_values(spark, function, far_time_zone):
    assert evaluate(spark, function, CASES[function]) == CASES[function]


def test_format_amount_adds_thousands_separators_and_strips_trailing_zeros(spark):
    cases = {
        "1234567.5": "1,234,567.5",
        "301.00": "301",
        "-0.05": "-0.05",
        "0": "0",
        "0.0625": "0.062",
        "12345678901234567890.01": "12,345,678,901,234,567,890.01",
        None: None,
    }
    assert (
        evaluate(
            spark,
            lambda value: numbers.format_amount(value.cast("decimal(30,4)")),
            cases,
        )
        == cases
    )


def test_timestamps_round_trip_regardless_of_time_zone(spark, far_time_zone):
    timestamps = [
        "2017-03-12 02:30:00",
        "2017-11-05 04:00:00",
        "1969-12-31 23:59:59",
        "0001-01-01 00:00:00",
    ]
    results = evaluate(
        spark, lambda value: times.format_time(times.parse_time(value)), timestamps
    )
    assert results == {value: value for value in timestamps}


def strip_trailing_empty_strings(parts: list[str]) -> list[str]:
    while parts and not parts[-1]:
        parts.pop()
    return parts


def generate_short_records(delimiter: str) -> list[str]:
    symbols = ["a.", "1", "=", "\n", delimiter]
    return [
        "".join(parts)
        for length in range(7)
        for parts in product(symbols, repeat=length)
    ]


@pytest.mark.parametrize("delimiter", ["|", "$;"])
def test_get_field_value_matches_reference_implementation(spark, delimiter):
    def get_expected_value(record):
        segments = [
            strip_trailing_empty_strings(segment.split("="))
            for segment in record.split(delimiter)
        ]
        return next(
            (parts[1] for parts in segments if len(parts) == 2 and parts[0] == "a."),
            None,
        )

    records = generate_short_records(delimiter)
    results = evaluate(
        spark, lambda record: packed.get_field_value(record, "a.", delimiter), records
    )
    assert results == {record: get_expected_value(record) for record in records}


@pytest.mark.parametrize("delimiter", ["|", "$;"])
def test_with_field_matches_reference_implementation(spark, delimiter):
    def build_expected_record(record):
        segments = strip_trailing_empty_strings(record.split(delimiter))
        field_names = [segment.partition("=")[0] for segment in segments]
        if "a." in field_names:
            segments[field_names.index("a.")] = "a.=$1"
        return delimiter.join(segments)

    records = generate_short_records(delimiter)
    results = evaluate(
        spark,
        lambda record: packed.with_field(record, "a.", lit("$1"), delimiter),
        records,
    )
    assert results == {record: build_expected_record(record) for record in records}


def test_long_records_are_read_and_updated_without_truncation(spark):
    padding, value = "x=1|" * 100_000, "7" * 200_000
    record = f"{padding}a={value}|{padding}z=1"
    assert evaluate(
        spark, lambda column: packed.get_field_value(column, "a"), [record]
    ) == {record: value}
    updated = evaluate(
        spark, lambda column: packed.with_field(column, "a", lit(0)), [record]
    )
    assert updated == {record: f"{padding}a=0|{padding}z=1"}
