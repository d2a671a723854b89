"""Tests for cache snapshots and the request quota."""

import json
from datetime import timedelta

from pyspark.sql.functions import inline

from tapehouse.operators import quota, snapshots
from tapehouse.plans import serving
from tapehouse.storage.catalog import SNAPSHOTS
from tests.builders import (
    make_bar_arrival,
    make_bar,
    column,
    make_df,
    parse_utc_timestamp,
    make_quote,
    rows,
    sample_bars,
)
from tests.compare import assert_same_rows, run_named_statement

NOW = parse_utc_timestamp("2026-01-20 21:25:00")


def test_price_snapshot_is_overwritten_and_expires_after_ttl(spark, store):
    table = store[SNAPSHOTS]
    bars = make_df(spark, "daily_bars", sample_bars())
    table.replace(snapshots.build_price_snapshots(bars, NOW))
    table.replace(snapshots.build_market_stats_snapshot(bars, NOW))
    new_bars = make_df(spark, "daily_bars", [make_bar("AAA", "2026-01-21", 41.0001)])
    table.replace(snapshots.build_price_snapshots(new_bars, NOW + timedelta(seconds=1)))

    values = {
        key: json.loads(value)
        for key, value in rows(table.read(), "cache_key", "value")
    }
    assert len(values) == 5
    assert values["market:stats:latest"] == dict(
        date="2026-01-20", tickers_collected=3, avg_volume=3050, large_movers_count=2
    )
    assert values["price:latest:AAA"] == dict.fromkeys(
        ("open", "high", "low", "close"), 41.0001
    ) | dict(volume=1000, date="2026-01-21", timestamp="2026-01-20T21:25:01.000000Z")

    keys = make_df(spark, "ticker string", zip(["AAA", "BBB", "ZZZ"])).select(
        "*", snapshots.PRICES.key("ticker")
    )
    lookups = snapshots.look_up_snapshots(
        keys, table.read(), snapshots.PRICES, NOW + timedelta(seconds=900)
    )
    assert rows(lookups, "ticker", "content.close") == [
        ("AAA", 41.0001),
        ("BBB", None),
        ("ZZZ", None),
    ]


def test_chain_snapshot_contains_latest_quotes_from_latest_15_minute_window(spark):
    quote_rows = [
        make_quote(1, strike=5, quoted_at="2026-03-10 14:59:59"),
        make_quote(2, bid=0.5, received_at="2026-03-11 09:00:00"),
        make_quote(
            3,
            quoted_at="2026-03-10 15:02:00",
            received_at="2026-03-10 15:03:00",
            implied_volatility=float("nan"),
        ),
        make_quote(4, strike=9, option_type="put"),
        make_quote(5, ask=None, quoted_at="2026-03-10 16:00:00"),
    ]
    [(key, value, *metadata)] = rows(
        snapshots.build_chain_snapshots(make_df(spark, "option_quotes", quote_rows))
    )
    assert (key, *metadata) == (
        "Options:AAA:snapshot",
        "2026-03-10 15:18:00",
        "2026-03-10 15:02:00",
        2,
    )
    chain = [
        (entry["strike"], entry["bid"], entry["implied_volatility"])
        for entry in json.loads(value)
    ]
    assert chain == [(9, 1, 0.3), (10, 1, None)]


def test_validation_snapshot_breaks_ties_by_severity_and_expires_after_ttl(spark):
    logged_at = "2026-01-20 10:00:00"
    log = [
        ("job", "tie", logged_at, *outcome)
        for outcome in [(True, 9, 9), (None, 9, 9), (False, None, 9), (False, 1, 2)]
    ]
    log += [
        ("job", "tie", "2026-01-20 21:25:01", True),
        ("job", "old", "2026-01-19 21:25:00", True),
        ("job", None, logged_at),
    ]
    log += [("a:b", "c", logged_at, True), ("a", "b:c", logged_at, False)]
    result = snapshots.read_validation_snapshots(
        snapshots.build_validation_snapshots(make_df(spark, "quality_log", log), NOW),
        NOW,
    )
    assert rows(result.drop("cache_key", "expires_at")) == [
        ("a", "b:c", False, False, None, None),
        ("a:b", "c", False, True, None, None),
        ("job", "old", True, None, None, None),
        ("job", "tie", False, False, 1, 2),
    ]


def test_historical_correction_refreshes_ttl_without_changing_price(spark):
    arrivals = [
        make_bar_arrival(1, price=10, run_at="2026-03-16 20:15:00"),
        make_bar_arrival(2, day="2026-03-02", price=7, run_at="2026-03-17 20:19:00"),
        make_bar_arrival(
            3, day="2026-03-17", volume=None, run_at="2026-03-17 10:00:00"
        ),
    ]
    times = [
        "16 20:14:59",
        "16 20:15:00",
        "16 20:29:59",
        "16 20:30:00",
        "17 10:00:00",
        "17 20:33:59",
    ]
    requests = [(i, "caller", f"2026-03-{time}", "AAA") for i, time in enumerate(times)]
    requests += [requests[1], (6, "caller", "2026-03-16 20:16:00", None)]
    lookups = snapshots.replay_price_lookups(
        make_df(spark, "price_requests", requests),
        make_df(spark, "bar_arrivals", arrivals),
    )
    statuses = ["absent", "hit", "hit", "expired", "expired", "hit", "absent"]
    expected = [
        (i, status, 10 if status == "hit" else None)
        for i, status in enumerate(statuses)
    ]
    assert rows(lookups, "request_id", "status", "close") == expected


def test_rejected_requests_extend_session(spark):
    log = [
        (i, "caller", NOW + timedelta(seconds=offset))
        for i, offset in enumerate([0, 3000, 6600, 9000, 12600.000001])
    ]
    numbered = quota.number_requests(
        make_df(spark, "price_requests", [*log, log[0], (9, None, NOW)]), limit=2
    )
    assert rows(numbered, "request_id", "request_number") == [
        (0, 1),
        (1, 2),
        (2, 3),
        (3, 4),
        (4, 1),
    ]
    assert column(numbered.filter("allowed"), "request_id") == [0, 1, 4]


def test_published_prices_match_stored_bars(spark, sample_dir):
    published = serving.publish_price_snapshot(spark, sample_dir)
    assert_same_rows(
        published.drop("value"), run_named_statement(sample_dir, "published_prices")
    )


def test_published_market_stats_match_latest_daily_metrics(spark, sample_dir):
    published = serving.publish_market_stats(spark, sample_dir)
    assert_same_rows(
        published.drop("value"),
        run_named_statement(sample_dir, "published_market_stats"),
    )


def test_published_chains_decode_to_latest_quotes(spark, sample_dir):
    published = serving.publish_option_snapshot(spark, sample_dir)
    decoded = published.select("*", inline(snapshots.CHAINS.content())).drop("value")
    assert_same_rows(decoded, run_named_statement(sample_dir, "published_chain_quotes"))


def test_served_snapshots_match_reference_sql(spark, sample_dir):
    served = serving.serve_snapshots_job(spark, sample_dir)
    assert_same_rows(
        served.drop("value"), run_named_statement(sample_dir, "served_snapshots")
    )
    assert served.filter("expired != (value IS NULL)").isEmpty()
