"""Tests for column expressions against plain Python reference results."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, date_add, lit

from footwatch.functions import dates, labels
from footwatch.functions.series import SpikeRule
from footwatch.operators.frames import create_literal_df
from footwatch.session import default_settings
from tests.compare import assert_rows_equal
from tests.rows import aug


def parse_day_strict(text: str, suffix_length: int) -> date | None:
    """Return the date in ``text`` if it round-trips exactly through ISO formatting, else None."""
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return (
        timestamp.date()
        if timestamp.isoformat(" ")[: 10 + suffix_length] == text
        else None
    )


@st.composite
def damaged_texts(draw) -> str:
    """Generate a valid date or hour string, then replace, insert or delete up to two characters."""
    text = draw(st.datetimes()).isoformat(" ")[: draw(st.sampled_from([10, 13]))]
    start = draw(st.integers(0, len(text)))
    replacement = draw(st.text("0123459-+ T\n:٣", max_size=2))
    return text[:start] + replacement + text[start + draw(st.integers(0, 2)) :]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(damaged_texts(), min_size=80, max_size=80))
def test_parses_only_valid_date_and_hour_strings(spark, texts):
    text_col = col("text")
    parsed_df = create_literal_df(spark, text=texts).select(
        text_col,
        dates.parse_day(text_col),
        dates.day_of_hour(text_col),
        dates.is_valid_date(text_col),
        dates.is_valid_hour(text_col),
    )
    expected = [
        (text, parse_day_strict(text, 0), parse_day_strict(text, 3)) for text in texts
    ]
    assert_rows_equal(
        parsed_df, [(*row, row[1] is not None, row[2] is not None) for row in expected]
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_date_from_parts_never_raises(spark, ansi):
    def date_or_none(*parts):
        try:
            return date(*parts)
        except (TypeError, ValueError):
            return None

    cases = list(
        product(
            [None, 0, 1, 1900, 2024, 9999, 10000],
            [None, 0, 2, 12, 13],
            [None, -(2**31), 0, 1, 29, 31, 32],
        )
    )
    parts_df = spark.createDataFrame(cases, "y int, m int, d int")
    with default_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        result_df = parts_df.select(
            "*", dates.date_from_parts(parts_df.y, parts_df.m, parts_df.d)
        )
        assert_rows_equal(result_df, [(*case, date_or_none(*case)) for case in cases])


def test_epoch_conversions_ignore_daylight_saving(spark):
    dst_gap_time = datetime(2024, 3, 10, 2)
    epoch_hour = dates.to_epoch_hour(dates.date_literal(dst_gap_time.date()), lit(2))
    hour_start = dates.epoch_hour_to_timestamp(epoch_hour)
    epoch_seconds = Decimal(
        (dst_gap_time - datetime(1970, 1, 1)) // timedelta(seconds=1)
    )
    assert_rows_equal(
        spark.range(1).select(hour_start, dates.to_epoch_seconds(hour_start)),
        [(dst_gap_time, epoch_seconds)],
    )


def test_partition_path_week_start_and_hour_format(spark):
    sunday = dates.date_literal(aug(4))
    columns = [
        dates.date_partition_path(sunday),
        dates.week_start(sunday),
        dates.format_date_hour(sunday, lit(3)),
    ]
    assert_rows_equal(
        spark.range(1).select(*columns),
        [("y=2024/m=08/d=04/", aug(-2), "2024-08-04 03")],
    )


def test_date_range_includes_all_hours_of_end_date(spark):
    in_range = ["2024-08-02", "2024-08-02 00", "2024-08-03", "2024-08-03 23"]
    input_df = create_literal_df(spark, text=["2024-08-01 23", *in_range, "2024-08-04"])
    filtered_df = input_df.filter(
        dates.DateRange(aug(2), aug(3)).holds_text(col("text"))
    )
    assert_rows_equal(filtered_df, [(text,) for text in in_range])


@pytest.mark.parametrize("days", [[], [2], [1, 2, 3, 7, 9, 10], range(0, 600, 2)])
def test_date_set_matches_exactly_its_dates(spark, days):
    date_set = dates.DateSet(map(aug, days))
    date_col = date_add(dates.date_literal(aug(0)), col("id").cast("int"))
    for predicate in (
        date_set.holds(date_col),
        date_set.holds_text(dates.format_date_hour(date_col, lit(23))),
    ):
        assert_rows_equal(
            spark.range(-5, 700).filter(predicate), [(day,) for day in days]
        )


def test_device_type_requires_exact_string_match(spark):
    expected = {
        "app": "mobile",
        "web,app": "mobile",
        "desktop": "desktop",
        "ott": "ott",
        "ott,ctv": "ctv",
        "app,desktop": None,
        "App": None,
        None: None,
    }
    rules_df = create_literal_df(spark, text=list(expected))
    assert_rows_equal(
        rules_df.select("text", labels.device_type(rules_df.text)),
        list(expected.items()),
    )


def test_business_labels(spark):
    expected = [
        (0, None, "Managed"),
        (1, 2, "Reseller"),
        (1, 5, "Platform"),
        (1, 4, "Holding Co"),
        (1, 7, ""),
        (1, None, ""),
        (None, 1, ""),
    ]
    lines, kinds, _ = zip(*expected)
    codes_df = create_literal_df(spark, line=lines, kind=kinds)
    assert_rows_equal(
        codes_df.select("*", labels.business_label(codes_df.line, codes_df.kind)),
        expected,
    )


def test_spike_threshold_is_exclusive_and_baseline_averages_observed_days(spark):
    series_df = create_literal_df(
        spark, key=[1] * 4, day=[aug(1), aug(3), aug(4), aug(8)], value=[10, 15, 19, 99]
    )
    result_df = series_df.withColumns(
        SpikeRule(days=3, factor=1.5).columns(["key"], "day", "value")
    )
    assert_rows_equal(
        result_df.select("value", "baseline", "is_spike"),
        [(10, None, False), (15, 10.0, False), (19, 12.5, True), (99, None, False)],
    )
