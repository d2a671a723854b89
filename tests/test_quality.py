"""Tests for validation rules, batch validation results, table constraints and data audits."""

from pyspark.sql.functions import lit
from pytest import approx

from tapehouse.quality import discrepancies, gaps
from tapehouse.quality.bars import validate_bars
from tapehouse.quality.indicators import check_series
from tapehouse.quality.quotes import validate_quotes
from tapehouse.quality.rules import apply_quality_gate, verdicts
from tapehouse.sources import indicators
from tapehouse.sources.tables import read_with_inferred_schema, get_table_path
from tapehouse.storage import catalog
from tests.builders import (
    make_bar_arrival,
    make_bar,
    column,
    make_df,
    make_payload,
    make_quote,
    rows,
)


def get_violations_by_batch(findings) -> dict:
    results = rows(verdicts(findings, "test data"), "batch_id", "errors", "warnings")
    return {batch_id: errors + warnings for batch_id, errors, warnings in results}


def test_bar_rules_at_boundary_values(spark):
    cases = [
        (dict(price=0.01), []),
        (dict(price=100_000, volume=0), []),
        (dict(high=15, close=15), []),
        (dict(high=15.0001, close=15.0001), ["extreme_move"]),
        (dict(open=0, low=0), ["range_low", "range_open", "extreme_move"]),
        (dict(price=0), ["range_close", "range_high", "range_low", "range_open"]),
        (dict(high=100_000.0001), ["range_high"]),
        (dict(open=11), ["high_below_open"]),
        (dict(close=11), ["high_below_close"]),
        (dict(low=11), ["high_below_low", "low_above_close", "low_above_open"]),
        (dict(volume=-1), ["negative_volume", "low_volume"]),
        (dict(day="2026-03-17", run_at="2026-03-17 03:59:59"), ["future_date"]),
        (dict(day="2026-03-17", run_at="2026-03-17 04:00:00"), []),
        *[
            (dict(ticker=ticker), ["ticker_format"])
            for ticker in ("AA-B", "aaa", "AAA\n", "ABCDEF", "")
        ],
        *[
            ({name: None}, [f"null_{name}"])
            for name in ("ticker", "date", "open", "high", "low", "close", "volume")
        ],
    ]
    arrivals = make_df(
        spark,
        "bar_arrivals",
        [
            make_bar_arrival(i, batch_id=i, **overrides)
            for i, (overrides, _) in enumerate(cases)
        ],
    )
    assert get_violations_by_batch(validate_bars(arrivals)) == {
        i: rules for i, (_, rules) in enumerate(cases)
    }


def test_low_volume_triggers_above_ten_percent_and_duplicates_are_counted_by_key(spark):
    volumes = {
        1: [9, 10, *[1000] * 8],
        2: [9, 10, *[1000] * 7],
        3: [1, 99, 102, 5000, None],
    }
    tickers = ["A", "A", "A", None, None, "B", "B", "C", "D", "E"]
    arrivals = [
        make_bar_arrival(0, t, batch_id=batch_id, volume=v)
        for batch_id in volumes
        for t, v in zip(tickers, volumes[batch_id])
    ]
    findings = validate_bars(make_df(spark, "bar_arrivals", arrivals)).filter(
        "rule IN ('low_volume', 'duplicate_key')"
    )
    assert rows(findings, "rule", "batch_id", "violations", "total", "triggered") == [
        ("duplicate_key", 1, 2, 10, True),
        ("duplicate_key", 2, 2, 9, True),
        ("duplicate_key", 3, 1, 5, True),
        ("low_volume", 1, 1, 10, False),
        ("low_volume", 2, 1, 9, True),
        ("low_volume", 3, 1, 5, True),
    ]


def test_schema_is_validated_before_values(spark, tmp_path):
    arrivals = make_df(spark, "bar_arrivals", [make_bar_arrival(1)])
    malformed = arrivals.drop("high").withColumns(
        {"volume": lit("7"), "low": lit(float("nan"))}
    )
    assert get_violations_by_batch(validate_bars(malformed)) == {
        1: ["missing_high", "null_low", "type_volume"]
    }
    make_df(spark, "option_quotes", [make_quote(1)]).drop("ask").write.parquet(
        get_table_path(str(tmp_path), "option_quotes")
    )
    assert get_violations_by_batch(
        validate_quotes(
            read_with_inferred_schema(spark, str(tmp_path), "option_quotes")
        )
    ) == {1: ["missing_ask"]}


def test_quote_rules_at_boundary_values(spark):
    cases = [
        (dict(strike=0.01, ask=1, expiration="2026-03-10", implied_volatility=5.0), []),
        (
            dict(
                option_type=None,
                strike=None,
                bid=None,
                expiration=None,
                implied_volatility=float("nan"),
            ),
            [],
        ),
        (dict(option_type="put "), ["option_type"]),
        (dict(strike=0.0099), ["strike"]),
        (dict(ask=0.9999), ["spread"]),
        (dict(expiration="2026-03-09"), ["expired"]),
        (dict(implied_volatility=-0.01), ["implied_volatility"]),
    ]
    quotes = make_df(
        spark,
        "option_quotes",
        [
            make_quote(i, batch_id=i, **overrides)
            for i, (overrides, _) in enumerate(cases)
        ],
    )
    assert get_violations_by_batch(validate_quotes(quotes)) == {
        i: rules for i, (_, rules) in enumerate(cases)
    }


def test_single_error_fails_batch_but_warnings_do_not(spark):
    quote_rows = [
        make_quote(1),
        make_quote(2, strike=0, implied_volatility=9.0),
        make_quote(3, batch_id=2, implied_volatility=9.0),
    ]
    quotes = make_df(spark, "option_quotes", quote_rows)
    results = verdicts(validate_quotes(quotes), "option quotes")
    assert rows(results, "batch_id", "success", "rows_admitted") == [
        (1, False, 0),
        (2, True, 1),
    ]
    assert column(apply_quality_gate(quotes, results), "quote_id") == [3]
    assert column(results, "report")[0].splitlines() == [
        "Validation of option quotes, batch 1",
        "Time: 2026-03-10 15:00:00 UTC",
        "Outcome: FAILED",
        "Errors:",
        "  - strike: 1 of 2 (50.00%)",
        "Warnings:",
        "  - implied_volatility: 1 of 2 (50.00%)",
    ]


def test_conform_reports_all_invalid_columns(spark):
    quote_rows = [
        make_quote(
            1,
            ticker="É" * 10,
            volume=2**31 - 1,
            implied_volatility=99.9999994,
            bid=None,
        ),
        make_quote(2, implied_volatility=float("nan")),
        make_quote(
            3,
            ticker="A" * 11,
            volume=2**31,
            implied_volatility=99.9999995,
            option_type="CALL",
            strike=None,
        ),
        make_quote(4, implied_volatility=float("-inf"), option_type=None),
    ]
    conformed = catalog.QUOTES.conform(make_df(spark, "option_quotes", quote_rows))
    assert rows(
        conformed, "quote_id", "volume", "implied_volatility", "accepted", "bad_columns"
    ) == [
        (1, 2**31 - 1, 99.999999, True, []),
        (2, 5, None, True, []),
        (
            3,
            None,
            None,
            False,
            ["implied_volatility", "option_type", "strike", "ticker", "volume"],
        ),
        (4, 5, None, False, ["implied_volatility", "option_type"]),
    ]


def test_conform_casts_strings_and_fills_defaults(spark):
    raw_rows = [("AAA", "2026-01-09", "0.25"), ("BBB", "soon", None)]
    conformed = catalog.DIVIDENDS.conform(
        make_df(spark, "ticker string, ex_date string, amount string", raw_rows)
    )
    assert rows(conformed, "ex_date", "amount", "currency", "bad_columns") == [
        ("2026-01-09", 0.25, "USD", []),
        (None, None, "USD", ["amount", "ex_date"]),
    ]


def test_flags_missing_and_stale_series(spark):
    series = {
        "DFF": {"2025-12-16": None},
        "UNRATE": {},
        "GDP": {"2025-12-15": 1, "2026-13-01": 1},
        "CPI": None,
    }
    responses = [
        make_payload(1, "series", series),
        make_payload(2, "series", None, run_at="2026-03-23 14:00:00"),
    ]
    checks = check_series(
        indicators.parse_economic_series(make_df(spark, "feed_payloads", responses))
    )
    assert [row[1:] for row in rows(checks)] == [
        ("DFF", None, "2025-12-16", 90),
        ("GDP", "stale", "2025-12-15", 91),
        *[
            (code, "missing", None, None)
            for code in ("T10Y2Y", "UNRATE", "DFF", "T10Y2Y", "UNRATE")
        ],
    ]


def test_gap_detection_ignores_non_trading_days(spark):
    days = {
        "AAA": [12, 14, 17, 19, 21],
        "LATE": [18, 22],
        "FULL": [21, 22],
        "IDLE": [12],
    }
    bars = make_df(
        spark,
        "daily_bars",
        [make_bar(ticker, f"2026-01-{day}") for ticker in days for day in days[ticker]],
    )
    universe_rows = [
        (ticker, True) for ticker in ("AAA", "AAA", "LATE", "FULL", "NONE", None)
    ] + [("IDLE", None), ("AAA", False)]
    calendar = make_df(spark, "market_calendar", [("2026-01-19", False)])
    assert rows(
        gaps.find_bar_gaps(
            bars, make_df(spark, "stock_universe", universe_rows), calendar
        )
    ) == [
        ("AAA", "2026-01-13", "2026-01-13", 1),
        ("AAA", "2026-01-15", "2026-01-20", 3),
        ("AAA", "2026-01-22", "2026-01-22", 1),
        ("LATE", "2026-01-20", "2026-01-21", 2),
        ("NONE", "2026-01-12", "2026-01-22", 8),
    ]


def test_polls_are_expected_from_market_open_to_close_inclusive(spark):
    times = [
        "10 13:29:59",
        "10 13:30:00",
        "10 13:44:59",
        "10 20:14:59",
        "10 20:15:00",
        "12 17:15:00",
        "14 15:00:00",
    ]
    quote_rows = [
        make_quote(i, quoted_at=f"2026-03-{time}") for i, time in enumerate(times)
    ]
    calendar_rows = [
        ("2026-03-11", False),
        dict(date="2026-03-12", is_trading_day=True, early_close=780),
    ]
    calendar_rows.append(dict(date="2026-03-13", is_trading_day=True, early_close=500))
    assert rows(
        gaps.count_missed_polls(
            make_df(spark, "option_quotes", quote_rows),
            make_df(spark, "market_calendar", calendar_rows),
        )
    ) == [
        ("AAA", "2026-03-10", 27, 2, 25, approx(200 / 27)),
        ("AAA", "2026-03-12", 15, 0, 15, 0),
        ("AAA", "2026-03-13", 0, 0, 0, 0),
    ]


def test_price_jump_threshold_is_exact_after_split_adjustment(spark):
    closes = {
        "EDGE": (0.7, 1),
        "OVER": (0.7, 1.0001),
        "SPLIT": (9, 3),
        "CRASH": (9, 3),
        "FALSE": (9, 9),
        "NIL": (0, 9),
    }
    bars = [
        make_bar(ticker, day, close)
        for ticker in closes
        for day, close in zip(["2026-01-09", "2026-01-12"], closes[ticker])
    ]
    splits = [
        ("EDGE", "2026-01-12", 1.05),
        ("OVER", "2026-01-12", 1.05),
        ("CRASH", "2026-01-09", 3),
    ]
    splits += [
        ("SPLIT", "2026-01-10", 2),
        ("SPLIT", "2026-01-11", 1.5),
        ("FALSE", "2026-01-12", 2),
    ]
    jumps = discrepancies.find_unexplained_jumps(
        make_df(spark, "daily_bars", bars), make_df(spark, "stock_splits", splits)
    )
    assert rows(jumps, "ticker", "split_factor", "change_pct") == [
        ("CRASH", 1, approx(-200 / 3)),
        ("FALSE", 2, 100),
        ("OVER", 1.05, approx(50.015)),
    ]


def test_corrections_are_detected_against_previous_version(spark):
    arrivals = [
        make_bar_arrival(1, day="2026-03-13"),
        *[make_bar_arrival(2, day="2026-03-13", high=11, volume=5)] * 2,
        make_bar_arrival(3, day="2026-03-13", price=99, volume=None),
        make_bar_arrival(0, day="2026-03-13", high=11, run_at="2026-03-18 02:00:00"),
        make_bar_arrival(5, "NEW"),
    ]
    stored = make_df(spark, "daily_bars", [make_bar("AAA", "2026-03-13")])
    corrections = discrepancies.find_bar_corrections(
        make_df(spark, "bar_arrivals", arrivals), stored
    )
    assert rows(
        corrections,
        "arrival_id",
        "changed_columns",
        "old_volume",
        "new_volume",
        "days_late",
    ) == [
        (0, ["volume"], 5, 1000, 4),
        (2, ["high", "volume"], 1000, 5, 3),
    ]
