"""Test the helpers for ERP-formatted dates, codes and prices."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from pricepact.functions import dates
from pricepact.functions.codes import last_non_empty, zero_pad
from pricepact.functions.prices import exact_price_per_piece


def evaluate_column(spark, column, schema: str, *rows: tuple) -> list:
    return [
        value
        for (value,) in spark.createDataFrame(rows, schema).select(column).collect()
    ]


def test_parse_date_accepts_only_valid_dates_from_1900(spark):
    valid = {
        "20240229": date(2024, 2, 29),
        "19000101": date(1900, 1, 1),
        "99991231": date.max,
    }
    invalid = [
        "20230229",
        "18991231",
        "00000000",
        "2024061",
        "2024-6-1",
        "20240614\n",
        "",
        None,
    ]
    rows = [(text,) for text in (*valid, *invalid)]
    actual = evaluate_column(spark, dates.parse_date("day"), "day string", *rows)
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_to_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2024, 6, 13, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 1, tzinfo=UTC),
    ]
    actual = evaluate_column(
        spark, dates.to_utc_date("at"), "at timestamp", *zip(timestamps)
    )
    assert actual == [timestamp.date() for timestamp in timestamps]


def test_date_arithmetic():
    assert dates.add_days("20240301", -1) == "20240229"
    assert dates.subtract_month("20240331") == "20240229"
    assert dates.subtract_month("20240114") == "20231214"
    assert dates.previous_month_ends("20240229", 2) == ["20231231", "20240131"]
    assert dates.quarter_start("20240630") == "20240401"


@pytest.mark.parametrize("day", ["2024-06-14", "2024614", "20240631"])
def test_rejects_invalid_run_date(day):
    with pytest.raises(ValueError):
        dates.checked_day(day)


def test_zero_pad_pads_or_truncates_without_trimming(spark):
    rows = zip(["42", " 42", "1234567"])
    assert evaluate_column(spark, zero_pad("line", 5), "line string", *rows) == [
        "00042",
        "00 42",
        "12345",
    ]


def test_last_non_empty_skips_blanks_and_nulls(spark):
    paths = [("1", "2", "3"), ("1", "2", ""), ("1", None, None), ("", "", None)]
    actual = evaluate_column(
        spark, last_non_empty("a", "b", "c"), "a string, b string, c string", *paths
    )
    assert actual == ["3", "2", "1", ""]


def test_prices_per_piece_compare_exactly(spark):
    prices = [("12.30", 100), ("123", 1000), ("123.0000001", 1000), ("1", 0)]
    rows = [(Decimal(amount), unit) for amount, unit in prices]
    schema = "amount decimal(24,7), unit int"
    base, equal, higher, zero_unit = evaluate_column(
        spark, exact_price_per_piece("amount", "unit"), schema, *rows
    )
    assert base == equal < higher and zero_unit is None
