"""Tests for daily health metrics and the weekly summary."""

from datetime import date

from pytest import approx

from tapehouse.operators import health
from tapehouse.operators.trading_calendar import build_date_spine
from tests.builders import make_bar, make_df, parse_utc_timestamp, rows, sample_bars


def collect_metrics_by_date(spark, bars, active_count, validation_results, as_of):
    bars_df = make_df(spark, "daily_bars", bars)
    quality_log_df = make_df(
        spark,
        "quality_log",
        [
            ("job", "run", "2026-01-20 21:00:00", passed, 0)
            for passed in validation_results
        ],
    )
    universe_df = make_df(
        spark, "stock_universe", [*[("AAA", True)] * active_count, ("BBB", None)]
    )
    metrics_df = health.compute_daily_metrics(
        build_date_spine(bars_df),
        bars_df,
        universe_df,
        quality_log_df,
        parse_utc_timestamp(as_of),
    )
    return {row.date: row.asDict() for row in metrics_df.collect()}


def test_daily_metrics_for_days_with_and_without_bars(spark):
    metrics = collect_metrics_by_date(
        spark, sample_bars(), 4, [True, None], "2026-01-20 21:25:00"
    )
    assert len(metrics) == 8
    assert list(metrics[date(2026, 1, 20)].values())[1:] == approx(
        [
            4,
            3,
            1,
            75,
            200 / 3,
            100,
            100,
            10,
            True,
            3050,
            3050,
            32.5,
            55,
            2,
            50,
            0,
            875 / 12,
            1,
            3,
            100 / 3,
        ]
    )
    empty_day_values = list(metrics[date(2026, 1, 15)].values())[1:]
    assert empty_day_values == [
        4,
        0,
        4,
        0,
        None,
        None,
        None,
        None,
        None,
        0,
        0,
        0,
        0,
        0,
        None,
        None,
        0,
        0,
        3,
        0,
    ]


def test_sla_checks_at_exact_thresholds(spark):
    bars = [make_bar(f"T{i}", "2026-01-20", close=10.5, high=10.5) for i in range(99)]
    metrics = collect_metrics_by_date(
        spark, bars, 100, [False, *[True] * 199], "2026-01-20 21:30:00"
    )[date(2026, 1, 20)]
    assert (
        metrics["collection_rate"],
        metrics["validation_pass_rate"],
        metrics["data_freshness_minutes"],
    ) == (99, 99.5, 15)
    assert (
        metrics["sla_freshness_met"],
        metrics["sla_checks_passed"],
        metrics["large_movers_count"],
    ) == (False, 2, 0)


def test_collection_rate_is_zero_when_no_tickers_are_expected(spark):
    metrics = collect_metrics_by_date(
        spark, [make_bar("AAA", "2026-01-20")], 0, [], "2026-01-20 21:30:00"
    )[date(2026, 1, 20)]
    assert (metrics["collection_rate"], metrics["tickers_missing"]) == (0, -1)


def test_unpivot_drops_only_null_metrics(spark):
    metrics_df = make_df(
        spark,
        "date date, avg_volume double, met boolean, rate double",
        [("2026-01-20", 9e18, True, None)],
    )
    assert rows(health.unpivot_metrics(metrics_df), "metric_name", "metric_value") == [
        ("avg_volume", 9e18),
        ("met", 1),
    ]


def test_summary_window_spans_eight_dates(spark):
    metric_history = [
        (day, f"2026-01-0{day}", "collection_rate", day) for day in range(1, 10)
    ]
    metric_history.append((0, "2026-01-09", "overall_health_score", None))
    quality_log = [
        ("a", "run", "2026-01-01 23:59:59", False),
        ("b", "run", "2026-01-02 00:00:00", False),
        ("b", "run", "2026-01-05 00:00:00", None),
        (None, "run", "2026-01-09 23:59:59", False),
    ]
    summary = rows(
        health.compute_health_summary(
            make_df(spark, "metric_history", metric_history),
            make_df(spark, "quality_log", quality_log),
        )
    )
    assert summary[-1] == (
        "2026-01-09",
        "2026-01-02",
        7,
        5.5,
        0,
        0,
        0,
        8,
        approx(800 / 7),
        2,
        1,
    )
