"""Completeness audits: missing daily bars and missed option quote polls."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_count,
    bit_or,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    floor,
    get,
    greatest,
    inline,
    isnull,
    lag,
    least,
    lit,
    map_from_entries,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from tapehouse.functions.clock import market_date, market_minute
from tapehouse.functions.prices import percent
from tapehouse.operators.trading_calendar import (
    OPEN_MINUTE,
    build_date_spine,
    tag_trading_day,
)
from tapehouse.operators.universe import get_active_tickers

POLL_MINUTES = 15
_POLLS_UNTIL_MIDNIGHT = (24 * 60 - OPEN_MINUTE) // POLL_MINUTES


def find_bar_gaps(
    bars: DataFrame, universe: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Find ranges of consecutive trading days on which an active ticker has no bar.

    Bars are expected from the ticker's first bar, or the table's earliest date if it has none, through the
    table's latest date. Trading days are indexed and gaps are detected as jumps in the index between a
    ticker's bars, which avoids a cross join of tickers and dates.
    """
    date_spine = tag_trading_day(build_date_spine(bars), calendar)
    trading_days = (
        date_spine.filter("is_trading_day")
        .agg(sort_array(collect_list("date")))
        .scalar()
    )
    trading_flag = col("is_trading_day").cast("int")
    running_count = F.sum(trading_flag).over(Window.orderBy("date"))
    # One row per calendar date: the number of trading days before it, and up to and including it.
    day_index = date_spine.select(
        "date",
        (running_count - trading_flag).alias("before"),
        running_count.alias("through"),
    )

    # Add a sentinel row after the last date for each active ticker, so that trailing gaps are detected.
    sentinels = get_active_tickers(universe).withColumn("before", size(trading_days))
    indexed_bars = bars.join(broadcast(day_index), "date").select(
        "ticker", "before", "through"
    )
    gap_start = col("covered")
    gap_end = col("before")
    is_sentinel = isnull("through")
    prev_count = lag("through").over(
        Window.partitionBy("ticker").orderBy("before", asc_nulls_last("through"))
    )
    return (
        indexed_bars.unionByName(sentinels, allowMissingColumns=True)
        .withColumns(
            {
                "covered": prev_count,
                "is_active": bool_or(is_sentinel).over(Window.partitionBy("ticker")),
            }
        )
        # A bar on a non-trading day can start a ticker's history, but cannot split a gap.
        .filter(
            col("is_active")
            & (is_sentinel | gap_start.isNull() | (col("through") > gap_end))
        )
        .withColumn("covered", coalesce(prev_count, when(is_sentinel, 0)))
        .filter(gap_end > gap_start)
        .select(
            "ticker",
            get(trading_days, gap_start.cast("int")).alias("first_missing"),
            get(trading_days, (gap_end - 1).cast("int")).alias("last_missing"),
            (gap_end - gap_start).alias("missing_days"),
        )
    )


def count_missed_polls(quotes: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count the expected, seen and missed 15-minute polls from market open to close, per ticker and trading day.

    A day's polls fit in one 64-bit bitmask, so quotes are aggregated into one mask per ticker and date before
    the shuffle. Each ticker's masks are then checked against the trading day schedule.
    """
    polls_per_day = greatest(
        floor((col("close_minute") - OPEN_MINUTE) / POLL_MINUTES) + 1, lit(0)
    ).cast("int")
    trading_days = tag_trading_day(
        build_date_spine(quotes, market_date("quoted_at")), calendar
    ).filter("is_trading_day")
    schedule = trading_days.agg(
        collect_list(struct("date", polls_per_day.alias("polls_expected")))
    ).scalar()

    def make_bitmask(position: Column) -> Column:
        return call_function("shiftleft", lit(1).cast("bigint"), position)

    poll_index = floor((market_minute("quoted_at") - OPEN_MINUTE) / POLL_MINUTES).cast(
        "int"
    )
    masks = (
        quotes.dropna(subset="ticker")
        .groupBy("ticker", market_date("quoted_at").alias("date"))
        .agg(bit_or(when(poll_index >= 0, make_bitmask(poll_index))).alias("mask"))
        .groupBy("ticker")
        .agg(map_from_entries(collect_list(struct("date", "mask"))).alias("masks"))
    )
    expected = col("polls_expected")
    expected_mask = make_bitmask(least(expected, lit(_POLLS_UNTIL_MIDNIGHT))) - 1
    seen = coalesce(
        bit_count(try_element_at("masks", "date").bitwiseAND(expected_mask)), lit(0)
    )
    return (
        masks.withColumn("schedule", schedule)
        .select("ticker", "masks", inline("schedule"))
        .select(
            "ticker",
            "date",
            expected,
            seen.alias("polls_seen"),
            (expected - seen).alias("polls_missed"),
            coalesce(percent(seen, expected), lit(0.0)).alias("collection_rate"),
        )
    )
