"""Selections and summaries of polled option quotes.

One underlying can hold a large share of all quotes, so nothing here groups or ranks raw quotes by ticker.
They are first reduced by option, and only the reduced rows meet per chain.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    lit,
    row_number,
    try_divide,
    when,
)

from tapehouse.functions.clock import QUARTER_HOUR_SECONDS, floor_time, market_date
from tapehouse.functions.parsing import nan_to_null
from tapehouse.operators.returns import compute_rolling_return_stats
from tapehouse.operators.rows import get_first_per_key, join_skewed, get_last_per_key
from tapehouse.operators.splits import adjust_for_splits
from tapehouse.schemas import BAR_KEY, OPTION_KEY, OPTION_TYPES, QUOTE_VALUES

NUM_NEAREST_EXPIRATIONS = 3
MAX_VOLATILITY = 5.0
TRADING_DAYS_PER_YEAR = 252


def has_plausible_volatility() -> Column:
    """Check whether a quote's implied volatility is in [0, 5]. NaN fails the check."""
    return col("implied_volatility").between(0, MAX_VOLATILITY)


def filter_complete_quotes(quotes: DataFrame) -> DataFrame:
    """Keep call and put quotes with a complete option key, a bid and an ask. Convert NaN volatility to null."""
    complete = quotes.dropna(subset=[*OPTION_KEY, "bid", "ask"]).filter(
        col("option_type").isin(*OPTION_TYPES)
    )
    return complete.withColumn("implied_volatility", nan_to_null("implied_volatility"))


def with_quarter_hour(quotes: DataFrame) -> DataFrame:
    """Add `window_start`, the quote timestamp rounded down to the quarter hour."""
    return quotes.withColumn(
        "window_start", floor_time("quoted_at", QUARTER_HOUR_SECONDS)
    )


def with_market_date(quotes: DataFrame) -> DataFrame:
    """Add `date`, the quote's date in New York time."""
    return quotes.withColumn("date", market_date("quoted_at"))


def get_latest_quotes(quotes: DataFrame, period_col: str) -> DataFrame:
    """Return the latest quote per option and `period_col` value."""
    return get_last_per_key(quotes, [*OPTION_KEY, period_col], "quoted_at", "quote_id")


def newest_chains(quotes: DataFrame) -> DataFrame:
    """Return each option's latest quote within the most recent quarter hour in which its ticker was quoted."""
    quotes = with_quarter_hour(filter_complete_quotes(quotes))
    latest_windows = quotes.groupBy("ticker").agg(
        F.max("window_start").alias("window_start")
    )
    current_quotes = join_skewed(
        quotes, latest_windows, ["ticker", "window_start"], "left_semi"
    )
    return get_latest_quotes(current_quotes, "window_start")


def nearest_expirations(
    quotes: DataFrame, count: int = NUM_NEAREST_EXPIRATIONS
) -> DataFrame:
    """Return the distinct quotes for each chain's `count` earliest expirations, with their `expiration_rank`.

    A chain is the set of quotes with the same ticker and timestamp.
    """
    expiration_key = ["ticker", "quoted_at", "expiration"]
    rank = row_number().over(
        Window.partitionBy("ticker", "quoted_at").orderBy("expiration")
    )
    ranks = (
        quotes.select(expiration_key)
        .dropna()
        .distinct()
        .withColumn("expiration_rank", rank)
    )
    return (
        join_skewed(
            quotes, ranks.filter(col("expiration_rank") <= count), expiration_key
        )
        .withColumn("implied_volatility", nan_to_null("implied_volatility"))
        .select("quote_id", *OPTION_KEY, "quoted_at", *QUOTE_VALUES, "expiration_rank")
        .distinct()
    )


def summarise_chains(quotes: DataFrame) -> DataFrame:
    """Aggregate volume, open interest, spread and volatility per ticker, date and expiration.

    Uses each option's last non-crossed quote (ask >= bid) of the day.
    """

    def sum_or_zero(amount: Column) -> Column:
        return coalesce(F.sum(amount), lit(0))

    def sum_volume(option_type: str) -> Column:
        return sum_or_zero(when(col("option_type") == option_type, col("volume")))

    valid = with_market_date(filter_complete_quotes(quotes)).filter(
        col("ask") >= col("bid")
    )
    closing_quotes = get_latest_quotes(valid, "date")
    return closing_quotes.groupBy("ticker", "date", "expiration").agg(
        F.count("*").alias("contracts"),
        sum_volume("call").alias("call_volume"),
        sum_volume("put").alias("put_volume"),
        sum_or_zero(col("open_interest")).alias("open_interest"),
        try_divide(sum_volume("put"), sum_volume("call")).alias("put_call_ratio"),
        avg((col("ask") - col("bid")).cast("double")).alias("avg_spread"),
        avg(when(has_plausible_volatility(), col("implied_volatility"))).alias(
            "avg_implied_volatility"
        ),
    )


def get_at_the_money_calls(quotes: DataFrame, bars: DataFrame) -> DataFrame:
    """For each bar, return the day's last quote of the next-expiring call with the strike nearest the raw close."""
    calls = with_market_date(quotes).filter(
        (col("option_type") == "call")
        & (col("strike") > 0)
        & (col("expiration") > col("date"))
        & has_plausible_volatility()
    )
    candidates = get_latest_quotes(calls, "date").join(
        bars.select(*BAR_KEY, "close"), list(BAR_KEY)
    )
    nearest = get_first_per_key(
        candidates, BAR_KEY, "expiration", F.abs(col("strike") - col("close")), "strike"
    )
    return nearest.select(*BAR_KEY, "expiration", "strike", "implied_volatility")


def implied_vs_realized_volatility(
    quotes: DataFrame, bars: DataFrame, splits: DataFrame
) -> DataFrame:
    """Join daily at-the-money implied volatility to the annualised volatility of the last 20 returns."""
    underlying_bars = bars.join(
        quotes.select("ticker").distinct(), "ticker", "left_semi"
    )
    realized = compute_rolling_return_stats(
        adjust_for_splits(underlying_bars, splits)
    ).select(
        *BAR_KEY,
        (col("volatility") * TRADING_DAYS_PER_YEAR**0.5).alias("realized_volatility")
    )
    return get_at_the_money_calls(quotes, bars).join(realized, list(BAR_KEY))


def compute_intraday_flow(quotes: DataFrame) -> DataFrame:
    """Compute call volume, put volume and turnover per ticker and quarter hour from cumulative daily volumes.

    An option's traded volume is its last polled volume in the quarter hour minus its highest earlier volume that
    day. Trades during a missed poll are attributed to the next poll, and a decrease in volume counts as zero.
    """
    valid = quotes.dropna(subset=OPTION_KEY).filter(
        col("option_type").isin(*OPTION_TYPES) & (col("volume") >= 0)
    )
    polls = with_market_date(
        get_latest_quotes(with_quarter_hour(valid), "window_start")
    )
    prior = (
        Window.partitionBy(*OPTION_KEY, "date")
        .orderBy("window_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    volume_delta = greatest(
        col("volume") - coalesce(F.max("volume").over(prior), lit(0)), lit(0)
    )

    def sum_volume(option_type: str) -> Column:
        return F.sum(
            when(col("option_type") == option_type, col("traded")).otherwise(0)
        )

    return (
        polls.withColumn("traded", volume_delta)
        .groupBy("ticker", "window_start")
        .agg(
            F.count("*").alias("contracts"),
            sum_volume("call").alias("call_volume"),
            sum_volume("put").alias("put_volume"),
            F.sum(col("traded") * coalesce(col("last").cast("double"), lit(0))).alias(
                "turnover"
            ),
        )
    )
