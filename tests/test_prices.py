"""Test split adjustment, rankings, returns, dividends and indicator as-of joins."""

import random
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction
from math import floor, prod

import pytest
from pyspark.errors import PySparkException
from pytest import approx

from tapehouse import sql_api
from tapehouse.operators import dividends, prices, returns
from tapehouse.operators.indicators import join_indicators_as_of
from tapehouse.operators.splits import adjust_for_splits
from tests.builders import SAMPLE_SPLITS, make_bar, column, make_df, rows, sample_bars


@pytest.fixture(scope="module")
def bars(spark):
    return make_df(spark, "daily_bars", sample_bars())


@pytest.fixture(scope="module")
def splits(spark):
    return make_df(
        spark,
        "stock_splits",
        [*SAMPLE_SPLITS, ("BBB", "2026-01-20", 0), ("aaa", "2026-02-01", 7)],
    )


def day(offset: int) -> date:
    return date(2026, 1, 1) + timedelta(days=offset)


def test_splits_compound_and_adjust_only_earlier_bars(bars, splits):
    adjusted = rows(
        adjust_for_splits(bars, splits),
        "ticker",
        "date",
        "open",
        "close",
        "volume",
        "adjusted_for_splits",
    )
    assert adjusted[:5] == [
        ("AAA", "2026-01-13", 33.3333, 34, 3000, True),
        ("AAA", "2026-01-14", 34, 36, 6000, True),
        ("AAA", "2026-01-16", 36, 36.6667, 5, True),
        ("AAA", "2026-01-20", 36, 39.6, 6000, False),
        ("BBB", "2026-01-16", 20, 20, 500, False),
    ]
    assert len(adjusted) == len(sample_bars())


def test_split_adjustment_matches_exact_fractions_rounded_once(spark):
    def round_half_away_from_zero(value: Fraction) -> int:
        return floor(abs(value) + Fraction(1, 2)) * (1 if value > 0 else -1)

    rng = random.Random(1)
    ratios = [
        "2",
        "3",
        "6",
        "1.5",
        "1.05",
        "1.2",
        "0.1",
        "0.333333",
        "0.142857",
        "1.000001",
    ]
    split_histories = {
        f"T{i}": rng.choices(ratios, k=rng.choice([1, 1, 2, 2, 3, 7]))
        for i in range(150)
    }
    split_histories["MANY"] = ["1.05"] * 60
    unscaled_values = [*range(-10, 30), 99_999_999, 3_000_028_101]
    bar_rows = [
        make_bar(ticker, day(i), Decimal(n) / 10_000, volume=n)
        for ticker in split_histories
        for i, n in enumerate(unscaled_values)
    ]
    split_rows = [
        (ticker, day(100 + i), ratio)
        for ticker, history in split_histories.items()
        for i, ratio in enumerate(history)
    ]

    adjusted = adjust_for_splits(
        make_df(spark, "daily_bars", bar_rows),
        make_df(spark, "stock_splits", split_rows),
    ).collect()
    assert len(adjusted) == len(bar_rows)
    for row in adjusted:
        factor = prod(map(Fraction, split_histories[row.ticker]))
        unadjusted = unscaled_values[(row.date - day(0)).days]
        assert (row.close * 10_000, row.volume) == (
            round_half_away_from_zero(unadjusted / factor),
            round_half_away_from_zero(unadjusted * factor),
        )


def test_split_adjustment_handles_extreme_cumulative_ratio(spark):
    splits_df = make_df(
        spark, "stock_splits", [("AAA", day(i), 1000) for i in range(1, 5)]
    )
    adjusted_df = adjust_for_splits(
        make_df(spark, "daily_bars", [make_bar("AAA", day(0), 99_999_999)]), splits_df
    )
    assert rows(adjusted_df, "close", "volume") == [(0.0001, 10**15)]


@pytest.mark.parametrize(
    "volume, ratios, expected",
    [
        (10**16 + 1, [2], 2 * 10**16 + 2),
        (-(2**63) + 3, [0.5], -(2**62) + 1),
        (3, [1000] * 6 + [1.5], 45 * 10**17),
        (5 * 10**17, [0.000001] * 3, 1),
        (7, [1000] * 20 + [0.001] * 20 + [1.5], 11),
        (3 * 2**59, [0.5] * 60, 2),
        (3 * 2**59 - 1, [0.5] * 40, 3 * 2**19),
        (3 * 2**59 - 1, [0.5] * 60, 1),
        (2**63 - 1, [0.001] * 30, 0),
        (0, [1000] * 30, 0),
    ],
)
def test_volume_adjustment_is_exact_at_any_magnitude(spark, volume, ratios, expected):
    splits_df = make_df(
        spark,
        "stock_splits",
        [("AAA", day(i), ratio) for i, ratio in enumerate(ratios, 1)],
    )
    adjusted_df = adjust_for_splits(
        make_df(spark, "daily_bars", [make_bar("AAA", day(0), 0, volume=volume)]),
        splits_df,
    )
    assert column(adjusted_df, "volume") == [expected]


def test_adjusted_volume_overflow_raises(spark):
    bars_df = make_df(spark, "daily_bars", [make_bar("AAA", day(0), volume=2**62)])
    with pytest.raises(PySparkException, match="too large"):
        adjust_for_splits(
            bars_df, make_df(spark, "stock_splits", [("AAA", day(1), 2)])
        ).collect()


def test_latest_prices_use_latest_bar_per_ticker(bars):
    assert rows(prices.latest_prices(bars)) == [
        ("AAA", "2026-01-20", 39.6, 6000, 10),
        ("BBB", "2026-01-20", 9, 100, -55),
        ("CCC", "2026-01-20", 1, 0, None),
        ("DDD-B", "2026-01-14", 400, 10, 0),
    ]


def test_top_movers_rank_zero_open_first(bars):
    assert rows(prices.get_top_movers(bars), "mover_rank", "ticker") == [
        (1, "CCC"),
        (2, "BBB"),
        (3, "AAA"),
    ]
    assert column(prices.get_top_movers(bars, 2), "ticker") == ["BBB", "CCC"]


def test_daily_top_movers_break_exact_ties_by_ticker(spark):
    opens = {"A": "0.7", "B": "3", "C": "0.1", "D": "110", "E": "9.9"}
    tied_bars = [
        make_bar(ticker, day(0), price, close=Decimal(price) * Decimal("1.1"))
        for ticker, price in opens.items()
    ]
    movers_df = prices.daily_top_movers(
        make_df(spark, "daily_bars", [*tied_bars, make_bar("Z", day(0), 0, close=5)]), 4
    )
    assert rows(movers_df, "mover_rank", "ticker", "change_pct") == [
        (i + 1, ticker, 10) for i, ticker in enumerate("ABCD")
    ]


def test_reports_use_documented_sort_order(spark, bars):
    history = prices.price_history(
        bars.repartition(3), date(2026, 1, 20), days=6
    ).collect()
    assert [row.date.day for row in history if row.ticker == "AAA"] == [14, 16, 20]
    bars_df = make_df(
        spark,
        "daily_bars",
        [make_bar(ticker, day(0)) for ticker in ("é", "a", "Z", " Z")],
    )
    assert [row.ticker for row in prices.distinct_tickers(bars_df).collect()] == [
        " Z",
        "Z",
        "a",
        "é",
    ]
    dividends_df = make_df(
        spark, "dividends", [("AAA", day(offset)) for offset in (10, 9, 70, 40)]
    )
    assert [
        row.ex_date
        for row in dividends.get_recent_dividends(dividends_df, day(40)).collect()
    ] == [day(70), day(40), day(10)]


def test_coverage_and_row_count_handle_empty_table(spark):
    empty_df = make_df(spark, "daily_bars")
    assert rows(prices.compute_coverage(empty_df)) == [(None, None, 0)]
    assert rows(prices.count_table_rows({"daily_bars": empty_df})) == [
        ("daily_bars", 0)
    ]


def test_return_stats(bars):
    stats = rows(returns.return_stats(bars))
    assert stats[0] == approx(("AAA", 3, -0.237306, 0.277259, -0.855900), abs=1e-6)
    assert stats[1:3] == [("BBB", 1, -0.55, None, None), ("CCC", 0, None, None, None)]


def test_rolling_stats_require_full_window_and_sharpe_requires_nonzero_volatility(
    spark,
):
    closes = [1, 0, 1, 2, 4, 8, 4]
    bars_df = make_df(
        spark,
        "daily_bars",
        [make_bar("AAA", day(i), close) for i, close in enumerate(closes)],
    )
    stats = [
        row[2:] for row in rows(returns.compute_rolling_return_stats(bars_df, length=3))
    ]
    assert stats == [
        *[(None, None, None)] * 5,
        (1, 0, None),
        approx((0.5, 0.75**0.5, 0.5 / 0.75**0.5)),
    ]


def test_period_returns_resolve_start_and_end_independently(spark, bars):
    periods = [
        (1, "AAA", "2026-01-13", "2026-01-15"),
        (1, "AAA", "2026-01-13", "2026-01-15"),
        (2, "BBB", "2026-01-17", "2026-01-19"),
        (3, "AAA", "2026-02-01", "2026-02-05"),
        (4, "AAA", "2026-01-14", None),
        (5, None, "2026-01-13", "2026-01-15"),
    ]
    requests_df = make_df(
        spark, "request_id long, ticker string, start_date date, end_date date", periods
    )
    assert rows(returns.compute_period_returns(requests_df, bars)) == [
        (1, "AAA", "2026-01-13", 102, "2026-01-14", 108, approx(5.882353)),
        (2, "BBB", "2026-01-20", 9, "2026-01-16", 20, approx(122.222222)),
        (3, "AAA", None, None, "2026-01-20", 39.6, None),
        (4, "AAA", "2026-01-14", 108, None, None, None),
        (5, None, None, None, None, None, None),
    ]


def test_sql_functions_return_latest_price_and_period_return(spark, bars, splits):
    sql_api.register_tables({"daily_bars": bars, "stock_splits": splits})
    sql_api.register_functions(spark)
    assert rows(spark.sql("SELECT * FROM get_latest_price('BBB')")) == [
        ("BBB", "2026-01-20", 9, 100)
    ]
    assert rows(spark.sql("SELECT * FROM get_latest_price('bbb')")) == []
    result_df = spark.sql(
        """SELECT calculate_returns('AAA', DATE '2026-01-14', DATE '2026-01-31'),
            calculate_returns('AAA', DATE '2026-02-01', DATE '2026-02-05'),
            calculate_returns('ZZZ', DATE '2026-01-14', DATE '2026-01-31')"""
    )
    assert rows(result_df) == [(approx(10), None, None)]


def test_dividends_are_split_adjusted_to_latest_bar(spark, bars, splits):
    amounts = {
        "2025-01-19": 9,
        "2025-01-20": 3,
        "2026-01-16": 1.5,
        "2026-01-20": 1.96,
        "2026-01-21": 9,
    }
    dividends_df = make_df(
        spark,
        "dividends",
        [
            dict(ticker="AAA", ex_date=ex_date, amount=amount)
            for ex_date, amount in amounts.items()
        ],
    )
    assert rows(dividends.compute_dividend_yield(bars, dividends_df, splits))[:2] == [
        ("AAA", "2026-01-20", 39.6, 3, approx(3.96), approx(10)),
        ("BBB", "2026-01-20", 9, 0, 0, 0),
    ]


def test_corporate_actions_between_bars_apply_at_next_positive_close(spark):
    bars_df = make_df(
        spark,
        "daily_bars",
        [
            make_bar("AAA", day(1), 100),
            make_bar("AAA", day(3), 0),
            make_bar("AAA", day(5), 55),
        ],
    )
    dividends_df = make_df(
        spark,
        "dividends",
        [dict(ticker="AAA", ex_date=day(i), amount=2.5) for i in (1, 2, 5, 6)],
    )
    splits_df = make_df(
        spark,
        "stock_splits",
        [("AAA", day(0), 5), ("AAA", day(3), 2), ("AAA", day(4), 0)],
    )
    indexes = rows(
        dividends.total_return_index(bars_df, dividends_df, splits_df),
        "price_index",
        "total_return_index",
    )
    assert indexes == [(100, 100), approx((110, 120))]


def test_indicator_as_of_join_matches_brute_force(spark):
    rng = random.Random(2)

    def make_random_timestamp(offset: int) -> str:
        return f"{day(offset + rng.choice([-3, 0, 0, 1, 2, 45]))} {rng.choice([0, 12, 21]):02}:00:00"

    observations = [
        dict(
            indicator_code=code,
            date=day(i),
            value=rng.choice([None, i, i, i]),
            created_at=make_random_timestamp(i),
        )
        for code, offsets in {
            "DFF": range(5, 120),
            "UNRATE": range(-60, 40, 30),
            "dff": range(120),
        }.items()
        for i in offsets
    ]
    bar_rows = [
        make_bar(ticker, day(i), created_at=make_random_timestamp(i))
        for ticker in "ABC"
        for i in range(120)
    ]

    def get_value_as_of(bar: dict, code: str):
        candidates = [
            r
            for r in observations
            if r["indicator_code"] == code and r["value"] is not None
        ]
        available = [
            r
            for r in candidates
            if r["date"] <= bar["date"] and r["created_at"] <= bar["created_at"]
        ]
        return available[-1]["value"] if available else None

    joined_df = join_indicators_as_of(
        make_df(spark, "daily_bars", bar_rows),
        make_df(spark, "economic_indicators", observations),
    )
    assert rows(joined_df, "ticker", "date", "dff", "unrate", "vix") == [
        (
            bar["ticker"],
            str(bar["date"]),
            get_value_as_of(bar, "DFF"),
            get_value_as_of(bar, "UNRATE"),
            None,
        )
        for bar in bar_rows
    ]
