"""Selections and summaries of option quotes."""

from pytest import approx

from tapehouse.operators import options
from tests.builders import make_bar, make_df, make_quote, rows

LATER_QUOTED_AT = "2026-03-10 19:00:00"


def test_expirations_are_ranked_within_each_poll(spark):
    expirations = [
        "2026-04-17",
        "2026-03-06",
        "2026-03-20",
        "2026-03-20",
        "2026-03-27",
        None,
    ]
    quotes = [
        make_quote(i, expiration=expiry, implied_volatility=float("nan"))
        for i, expiry in enumerate(expirations)
    ]
    quotes += [
        quotes[1],
        make_quote(6, expiration="2026-04-17", quoted_at=LATER_QUOTED_AT),
        make_quote(7, ticker=None),
    ]
    nearest_df = options.nearest_expirations(make_df(spark, "option_quotes", quotes))
    assert rows(nearest_df, "quote_id", "expiration_rank", "implied_volatility") == [
        (1, 1, None),
        (2, 2, None),
        (3, 2, None),
        (4, 3, None),
        (6, 1, 0.3),
    ]


def test_chain_summary_uses_latest_uncrossed_quote_per_contract(spark):
    quotes = [
        make_quote(9, volume=1),
        make_quote(2, volume=4, quoted_at=LATER_QUOTED_AT, implied_volatility=5.1),
        make_quote(3, volume=99, quoted_at=LATER_QUOTED_AT, bid=2),
        make_quote(
            4,
            option_type="put",
            volume=6,
            open_interest=None,
            ask=1,
            quoted_at="2026-03-11 03:59:59",
        ),
        make_quote(
            5,
            option_type="put",
            volume=None,
            implied_volatility=float("nan"),
            quoted_at="2026-03-11 04:00:00",
        ),
    ]
    assert rows(
        options.summarise_chains(make_df(spark, "option_quotes", quotes)).drop(
            "ticker", "expiration"
        )
    ) == [
        ("2026-03-10", 2, 4, 6, 50, 1.5, approx(0.1), 0.3),
        ("2026-03-11", 1, 0, 0, 50, None, approx(0.2), None),
    ]


def test_at_the_money_call_prefers_next_expiration_then_nearest_then_lower_strike(
    spark,
):
    quotes = [
        make_quote(1, strike=10, expiration="2026-03-10"),
        make_quote(2, strike=10, expiration="2026-03-27"),
        make_quote(3, strike=10, option_type="put"),
        make_quote(4, strike=10, implied_volatility=float("nan")),
        make_quote(5, strike=11),
        make_quote(
            6, strike=9, quoted_at=LATER_QUOTED_AT, implied_volatility=0.4, bid=None
        ),
        make_quote(7, strike=9),
        make_quote(8, strike=5),
    ]
    bars = make_df(
        spark,
        "daily_bars",
        [make_bar("AAA", "2026-03-10"), make_bar("AAA", "2026-03-11")],
    )
    atm_calls_df = options.get_at_the_money_calls(
        make_df(spark, "option_quotes", quotes), bars
    )
    assert rows(atm_calls_df) == [("AAA", "2026-03-10", "2026-03-20", 9, 0.4)]
