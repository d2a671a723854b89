"""Tests for trading day and market hours operators."""

import pytest

from tapehouse.operators import trading_calendar
from tests.builders import make_df, rows


@pytest.fixture(scope="module")
def calendar(spark):
    holidays = ["2026-01-01", "2026-01-19", "2026-04-02", "2026-04-03", "2026-04-06"]
    records = [
        dict(date=day, is_trading_day=False, holiday_name="Holiday") for day in holidays
    ]
    records += [("2026-01-14", True), ("2026-01-17", True)]
    records.append(dict(date="2026-02-03", is_trading_day=True, early_close=780))
    return make_df(spark, "market_calendar", records)


def test_weekends_are_closed_and_unlisted_weekdays_open(spark, calendar):
    expected = [
        ("2026-01-17", False, None),
        ("2026-01-19", False, "Holiday"),
        ("2026-01-20", True, None),
    ]
    tagged_df = trading_calendar.tag_trading_day(
        make_df(spark, "date date", expected), calendar
    )
    assert rows(tagged_df, "date", "is_trading_day", "holiday_name") == expected


def test_market_hours_are_inclusive_and_respect_dst(spark, calendar):
    expected = [
        ("2026-01-19 16:00:00", "2026-01-19", False),
        ("2026-01-20 14:29:59.999999", "2026-01-20", False),
        ("2026-01-20 14:30:00", "2026-01-20", True),
        ("2026-01-20 21:00:00", "2026-01-20", True),
        ("2026-01-20 21:00:00.000001", "2026-01-20", False),
        ("2026-01-21 04:59:59", "2026-01-20", False),
        ("2026-02-03 18:00:00", "2026-02-03", True),
        ("2026-02-03 18:00:01", "2026-02-03", False),
        ("2026-03-06 13:30:00", "2026-03-06", False),
        ("2026-03-09 13:30:00", "2026-03-09", True),
        ("2026-03-10 04:00:00", "2026-03-10", False),
    ]
    tagged_df = trading_calendar.tag_market_open(
        make_df(spark, "at timestamp", expected), calendar, "at"
    )
    assert rows(tagged_df, "at", "local_date", "is_market_open") == expected


def test_next_trading_day_skips_consecutive_closures(spark, calendar):
    expected = [
        ("1999-12-31", "2000-01-03"),
        ("2026-01-02", "2026-01-05"),
        ("2026-01-16", "2026-01-20"),
        ("2026-04-01", "2026-04-07"),
        ("2026-04-04", "2026-04-07"),
        (None, None),
    ]
    assert (
        rows(
            trading_calendar.with_next_trading_day(
                make_df(spark, "day date", expected), calendar, "day"
            )
        )
        == expected
    )


def test_next_listed_trading_day_falls_back_to_the_next_weekday(spark, calendar):
    expected = [
        ("2026-01-02", "2026-01-14"),
        ("2026-01-14", "2026-01-17"),
        ("2026-01-17", "2026-02-03"),
        ("2026-04-01", "2026-04-02"),
        (None, None),
    ]
    days_df = make_df(spark, "day date", expected)
    assert (
        rows(
            trading_calendar.with_next_trading_day(
                days_df, calendar, "day", listed_only=True
            )
        )
        == expected
    )


def test_trading_days_between(spark, calendar):
    periods = [
        (1, "2026-01-14", "2026-01-20"),
        (2, "2026-01-20", "2026-01-14"),
        (3, None, "2026-01-20"),
    ]
    periods_df = make_df(spark, "id int, start_date date, end_date date", periods)
    assert rows(
        trading_calendar.with_trading_days_between(periods_df, calendar),
        "id",
        "trading_dates",
        "day_count",
    ) == [
        (1, ["2026-01-14", "2026-01-15", "2026-01-16", "2026-01-20"], 4),
        (2, [], 0),
        (3, [], 0),
    ]
    listed_only_df = trading_calendar.with_trading_days_between(
        periods_df, calendar, listed_only=True
    )
    assert rows(listed_only_df, "id", "trading_dates")[0] == (
        1,
        ["2026-01-14", "2026-01-17"],
    )
    without_calendar_df = trading_calendar.with_trading_days_between(
        periods_df, make_df(spark, "market_calendar")
    )
    assert rows(without_calendar_df, "id", "day_count")[0] == (1, 5)
