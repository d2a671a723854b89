"""Tests for built-in queries using datasets small enough to verify by hand."""

import pytest
from pytest import approx

from tapehouse.cli import get_builtin_queries
from tapehouse.jobs import load_report, momentum
from tapehouse.storage.catalog import BARS
from tapehouse.storage.store import Store
from tests.builders import (
    RUN_AT,
    SAMPLE_SPLITS,
    make_bar_arrival,
    make_bar,
    make_df,
    write_input_file,
    make_payload,
    make_price_response,
    make_quote,
    rows,
    sample_bars,
    make_series_entry,
)

NEXT_RUN_AT = "2026-03-17 20:15:00"
CSV_HEADER = "Date,Open,High,Low,Close,Volume\n"


@pytest.fixture
def ask(spark, tmp_path):
    """Return a helper that writes input tables (sample bars and splits by default) and collects a query's rows."""

    def run_query(query_name: str, *columns: str, **tables) -> list[tuple]:
        for table, records in (
            {"daily_bars": sample_bars(), "stock_splits": SAMPLE_SPLITS} | tables
        ).items():
            write_input_file(tmp_path / query_name, table, records)
        return rows(
            get_builtin_queries()[query_name](spark, str(tmp_path / query_name)),
            *columns,
        )

    return run_query


def test_monthly_bars_aggregates_split_adjusted_bars(ask):
    assert ask("monthly_bars")[0] == (
        "AAA",
        "2026-01-01",
        33.3333,
        40,
        33,
        39.6,
        3000 + 6000 + 5 + 6000,
        4,
    )


def test_recent_bars_returns_latest_ten(ask):
    bars = [make_bar("AAA", f"2026-01-{day:02}") for day in range(1, 13)]
    expected = [(f"2026-01-{day:02}", 13 - day) for day in range(3, 13)]
    assert ask("recent_bars", "date", "recency", daily_bars=bars) == expected


def test_latest_price_lookup_deduplicates_requests_and_skips_unknown_tickers(ask):
    requests = [
        (1, "x", RUN_AT, "BBB"),
        (1, "x", RUN_AT, "BBB"),
        (2, "x", RUN_AT, "bbb"),
        (3, "x", RUN_AT, None),
    ]
    assert ask("latest_price_lookup", price_requests=requests) == [
        (1, "BBB", "2026-01-20", 9, 100)
    ]


def test_sql_views_return_latest_prices_with_top_mover_and_active_flags(ask):
    universe = [("AAA", True), ("AAA", True), ("BBB", None), ("DDD-B", True)]
    assert ask(
        "sql_views",
        "ticker",
        "price",
        "is_top_mover",
        "is_active",
        stock_universe=universe,
    ) == [
        ("AAA", 39.6, True, True),
        ("BBB", 9, True, False),
        ("CCC", 1, True, False),
        ("DDD-B", 400, False, True),
    ]


def test_time_partitioned_write_reports_totals_per_partition(ask):
    quotes = [
        make_quote(1),
        make_quote(1),
        make_quote(2, ticker=None, volume=None),
        make_quote(3, quoted_at="2026-03-11 00:00:00"),
    ]
    assert ask("write_time_partitioned", option_quotes=quotes) == [
        ("daily_bars", "2026-01-01", 8, 4, 9613),
        ("option_quotes", "2026-03-10", 3, 1, 10),
        ("option_quotes", "2026-03-11", 1, 1, 5),
    ]


def test_volume_statistics_ignore_bars_without_trades(ask):
    assert ask("volume_stats")[-2:] == [
        ("2026-01-16", 251.5, 251.5, 3, 500),
        ("2026-01-20", 3050, 3050, 100, 6000),
    ]


def test_json_and_csv_feeds_are_unioned_and_reconciled(ask):
    payloads = [
        make_price_response(
            1,
            {
                "2026-03-12": make_series_entry("10"),
                "2026-03-13": make_series_entry("10"),
            },
        ),
        make_payload(
            2,
            "bars_csv",
            CSV_HEADER + "2026-03-12,10,10,10,10,100\n2026-03-13,10,12,10,12,100",
        ),
    ]
    assert ask(
        "combine_batches", "date", "feed", "close", feed_payloads=payloads * 2
    ) == [
        ("2026-03-12", "csv", 10),
        ("2026-03-12", "json", 10),
        ("2026-03-13", "csv", 12),
        ("2026-03-13", "json", 10),
    ]
    assert ask("reconcile_bar_feeds", feed_payloads=payloads) == [
        ("AAA", "2026-03-12", 10, 10, 100, 100, "equal"),
        ("AAA", "2026-03-13", 10, 12, 100, 100, "different"),
    ]


def test_indicator_revisions_include_only_changed_values(ask):
    values = enumerate([2.5, 2.75, 2.75, None], 1)
    payloads = [
        make_payload(payload_id, "series", {"DFF": {"2026-03-12": value}})
        for payload_id, value in values
    ]
    stored_indicators = [("DFF", "2026-03-12", None, 2.5, "2026-03-13 00:00:00")]
    assert ask(
        "indicator_revisions",
        feed_payloads=payloads,
        economic_indicators=stored_indicators,
    ) == [
        ("DFF", "2026-03-12", 2, RUN_AT, 2.5, 2.75),
        ("DFF", "2026-03-12", 4, RUN_AT, 2.75, None),
    ]


def test_realized_volatility_of_a_price_that_doubles_and_halves(ask):
    days = [f"2026-02-{day}" for day in range(18, 29)] + [
        f"2026-03-{day:02}" for day in range(1, 11)
    ]
    bars = [make_bar("BBB", day, 10 * (1 + i % 2)) for i, day in enumerate(days)]
    result = ask(
        "implied_vs_realized_volatility",
        daily_bars=bars,
        option_quotes=[make_quote(1, ticker="BBB")],
    )
    assert result == [
        (
            "BBB",
            "2026-03-10",
            "2026-03-20",
            10,
            0.3,
            approx(0.75 * (20 / 19 * 252) ** 0.5),
        )
    ]


def test_option_flow_handles_volume_decrease_null_and_daily_reset(ask):
    polls = [
        ("10 15:00", 3),
        ("10 15:02", 5),
        ("10 15:15", 4),
        ("10 15:30", None),
        ("10 15:45", 9),
        ("11 15:00", 2),
    ]
    quotes = [
        make_quote(i, quoted_at=f"2026-03-{polled_at}:00", volume=volume, last=2)
        for i, (polled_at, volume) in enumerate(polls)
    ]
    quotes.append(make_quote(9, option_type="put", volume=7, last=None))
    assert ask("intraday_option_flow", option_quotes=quotes * 2) == [
        ("AAA", "2026-03-10 15:00:00", 2, 5, 7, 10),
        ("AAA", "2026-03-10 15:15:00", 1, 0, 0, 0),
        ("AAA", "2026-03-10 15:45:00", 1, 4, 0, 8),
        ("AAA", "2026-03-11 15:00:00", 1, 2, 0, 4),
    ]


def test_live_lookup_includes_loaded_bars_and_announced_dividends(ask):
    tables = dict(
        bar_arrivals=[
            make_bar_arrival(1, day="2026-01-16", price=60),
            make_bar_arrival(2, day="2026-02-16"),
        ],
        price_requests=[
            (i, "x", "2026-02-16 02:00:00", ticker)
            for i, ticker in enumerate(["AAA", "AAA", "ZZZ", None])
        ],
        dividends=[
            ("AAA", day, None, 0.5)
            for day in ("2026-01-15", "2026-01-20", "2026-06-01")
        ],
    )
    assert ask("live_lookup_job", "as_of", "date", "close", "dividend", **tables) == [
        ("2026-02-15", "2026-01-16", 40, None),
        ("2026-02-15", "2026-01-20", 39.6, 0.5),
        ("2026-02-15", "2026-06-01", None, 0.5),
    ]


def test_snapshots_expire_at_ttl_and_colliding_keys_are_deduplicated(ask):
    quality_log = [
        ("a:b", "c", "2026-03-12 20:30:00", True),
        ("a", "b:c", "2026-03-12 20:31:00", False),
    ]
    columns = (
        "kind",
        "read_at",
        "expired",
        "close",
        "contracts",
        "tickers_collected",
        "validation_success",
    )
    tables = dict(
        daily_bars=[make_bar("AAA", "2026-03-13")],
        option_quotes=[make_quote(1), make_quote(2, strike=11)],
        quality_log=quality_log,
    )
    result = ask("serve_snapshots_job", *columns, **tables)
    expired = (True, None, None, None, None)
    chain = (False, None, 2, None, None)
    price = (False, 10, None, None, None)
    market = (False, None, None, 1, None)
    validation = (False, None, None, None, False)
    expected = [
        chain,
        chain,
        expired,
        market,
        expired,
        expired,
        price,
        price,
        expired,
        validation,
        validation,
        expired,
    ]
    assert [row[2:] for row in result] == expected


def test_load_report_attributes_each_key_to_its_first_load(spark, tmp_path):
    write_input_file(tmp_path, "daily_bars", [make_bar("AAA", "2026-03-11")])
    store = Store(spark, str(tmp_path / "store"), str(tmp_path))
    arrivals = [
        make_bar_arrival(1, day="2026-03-11"),
        make_bar_arrival(2, day="2026-03-12"),
        make_bar_arrival(3, day="2026-03-12"),
    ]
    arrivals += [
        make_bar_arrival(4, low=None),
        make_bar_arrival(5, day="2026-03-13", price=5, run_at=NEXT_RUN_AT),
    ]
    csv = CSV_HEADER + "2026-03-12,7,7,7,7,1\n2026-03-13,7,7,7,7,1"
    payloads_df = make_df(
        spark,
        "feed_payloads",
        [make_payload(1, "bars_csv", csv), make_payload(2, "series", None)],
    )
    assert rows(
        load_report.run(
            store, make_df(spark, "bar_arrivals", arrivals * 2), payloads_df
        )
    ) == [
        ("backfill_bars_job", "2026-03-16", 2, 1, 1, 3),
        ("economic_indicators_job", "2026-03-16", 0, 0, 0, 0),
        ("upsert_bars", "2026-03-16", 3, 1, 1, 2),
        ("upsert_bars", "2026-03-17", 1, 0, 1, 3),
    ]
    _, *loaded_bars = rows(store[BARS].read(), "date", "close", "created_at")
    assert loaded_bars == [("2026-03-12", 10, RUN_AT), ("2026-03-13", 5, RUN_AT)]


def test_momentum_portfolios_with_a_tie_a_split_and_a_missing_price(spark, tmp_path):
    closes = {"AAA": [10, 20, 15, 18], "BBB": [3, 6, 3, 6], "CCC": [10, 5, 0, 5]}
    bars = [
        make_bar(ticker, f"2026-0{i + 1}-15", close)
        for ticker in closes
        for i, close in enumerate(closes[ticker])
    ]
    write_input_file(tmp_path, "daily_bars", bars)
    write_input_file(tmp_path, "stock_splits", [("AAA", "2026-03-01", 2)])
    store = Store(spark, str(tmp_path / "store"), str(tmp_path))
    assert rows(momentum.backtest(store, lookback=1, portfolios=2)) == [
        ("2026-03-01", 1, 2, 0.25, 1.25),
        ("2026-03-01", 2, 1, -0.5, 0.5),
        ("2026-04-01", 1, 1, 1, 2.5),
        ("2026-04-01", 2, 1, approx(0.2), approx(0.6)),
    ]
    assert rows(store[momentum.HOLDINGS].read(), "month_start", "ticker", "portfolio")[
        :3
    ] == [
        ("2026-03-01", "AAA", 1),
        ("2026-03-01", "BBB", 2),
        ("2026-03-01", "CCC", 1),
    ]
