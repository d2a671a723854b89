"""Lookups, rankings and aggregations of daily bars. All functions expect one row per ticker and date in `bars`."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    lit,
    max_by,
    min_by,
    row_number,
    trunc,
)

from tapehouse.functions.prices import change_pct
from tapehouse.operators.rows import join_skewed
from tapehouse.schemas import BAR_KEY, BAR_VALUES

NUM_TOP_MOVERS = 50
NUM_RECENT_BARS = 10
RECENT_DAYS = 30


def get_latest_bars(
    bars: DataFrame, value_cols: Sequence[str] = BAR_VALUES
) -> DataFrame:
    """Return the date and `value_cols` of each ticker's latest bar, regardless of its age."""
    latest_values = [max_by(name, "date").alias(name) for name in value_cols]
    return bars.groupBy("ticker").agg(F.max("date").alias("date"), *latest_values)


def filter_latest_date(bars: DataFrame) -> DataFrame:
    """Keep only the bars for the latest date in the table."""
    return bars.filter(col("date") == bars.agg(F.max("date")).scalar())


def latest_prices(bars: DataFrame) -> DataFrame:
    """Return each ticker's latest close as `price`, with that day's volume and open-to-close change."""
    return get_latest_bars(bars, ["open", "close", "volume"]).select(
        *BAR_KEY,
        col("close").alias("price"),
        "volume",
        change_pct("open", "close").alias("day_change_pct")
    )


def look_up_latest_prices(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Join each request to its ticker's latest date, close and volume. Requests for unknown tickers are dropped."""
    latest_bars = get_latest_bars(bars, ["close", "volume"])
    return join_skewed(requests, latest_bars, ["ticker"]).select(
        *requests.columns, "date", "close", "volume"
    )


def _select_moves(bars: DataFrame) -> DataFrame:
    return bars.select(
        *BAR_KEY, "close", change_pct("open", "close").alias("change_pct"), "volume"
    )


def _largest_move_order() -> list[Column]:
    return [F.abs("change_pct").desc_nulls_first(), col("ticker")]


def _with_mover_rank(moves: DataFrame) -> DataFrame:
    date_window = Window.partitionBy("date").orderBy(*_largest_move_order())
    return moves.withColumn("mover_rank", row_number().over(date_window))


def get_top_movers(bars: DataFrame, limit: int = NUM_TOP_MOVERS) -> DataFrame:
    """Return the latest date's largest open-to-close moves. An open of 0 gives a null change, which ranks first."""
    return _with_mover_rank(
        _select_moves(filter_latest_date(bars))
        .orderBy(*_largest_move_order())
        .limit(limit)
    )


def daily_top_movers(bars: DataFrame, limit: int = NUM_TOP_MOVERS) -> DataFrame:
    """Return the largest moves per date among bars with a positive open.

    Spark also applies the rank limit before the shuffle, so each task emits at most `limit` rows per date.
    """
    top_movers = _with_mover_rank(_select_moves(bars.filter(col("open") > 0))).filter(
        col("mover_rank") <= limit
    )
    return top_movers.select(
        "date", "ticker", "close", "change_pct", "volume", "mover_rank"
    )


def recent_bars(bars: DataFrame, limit: int = NUM_RECENT_BARS) -> DataFrame:
    """Return each ticker's `limit` most recent bars, ranked by `recency` (1 is the latest)."""
    recency = row_number().over(Window.partitionBy("ticker").orderBy(desc("date")))
    return bars.withColumn("recency", recency).filter(col("recency") <= limit)


def price_history(bars: DataFrame, today: date, days: int = RECENT_DAYS) -> DataFrame:
    """Return the bars dated on or after `today` minus `days`, partitioned by ticker and sorted oldest first."""
    recent = bars.filter(col("date") >= lit(today - timedelta(days=days))).select(
        *BAR_KEY, *BAR_VALUES
    )
    return recent.repartition("ticker").sortWithinPartitions(*BAR_KEY)


def monthly_bars(bars: DataFrame) -> DataFrame:
    """Aggregate daily bars into one bar per ticker and calendar month."""
    return bars.groupBy("ticker", trunc("date", "month").alias("month_start")).agg(
        min_by("open", "date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", "date").alias("close"),
        F.sum("volume").alias("volume"),
        count("*").alias("bar_count"),
    )


def compute_coverage(bars: DataFrame) -> DataFrame:
    """Return a single row with the earliest date, latest date and number of distinct tickers."""
    return bars.agg(
        F.min("date").alias("earliest_date"),
        F.max("date").alias("latest_date"),
        count_distinct("ticker").alias("num_tickers"),
    )


def distinct_tickers(bars: DataFrame) -> DataFrame:
    """Return the distinct tickers in `bars`, sorted by code point."""
    return bars.select("ticker").distinct().orderBy("ticker")


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count (`records`) for each `table_name`."""
    row_count = count("*").alias("records")
    counts = [
        df.select(lit(name).alias("table_name"), row_count)
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)
