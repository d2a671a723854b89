"""Returns and return statistics. Bars must be split-adjusted, or splits will appear as large price drops.

Windows are partitioned by ticker. A ticker has at most one bar per date, so each window partition is
bounded by the number of dates rather than the size of the table.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    desc,
    isnull,
    lag,
    last,
    lit,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from tapehouse.functions.prices import change, change_pct
from tapehouse.operators.partitions import repartition_by_size
from tapehouse.schemas import BAR_KEY

ROLLING_WINDOW_BARS = 20


def daily_returns(bars: DataFrame) -> DataFrame:
    """Compute fractional close-to-close returns. The return is null for a ticker's first bar and after a close of 0."""
    previous_close = lag("close").over(Window.partitionBy("ticker").orderBy("date"))
    return bars.withColumn("previous", previous_close).select(
        *BAR_KEY,
        col("close").alias("adjusted_close"),
        change("previous", "close").alias("daily_return"),
    )


def _with_sharpe(stats: DataFrame) -> DataFrame:
    return stats.withColumn("sharpe", try_divide("mean_return", "volatility"))


def return_stats(bars: DataFrame) -> DataFrame:
    """Compute the mean, sample standard deviation and Sharpe ratio of daily returns per ticker, not annualised."""
    stats = (
        daily_returns(bars)
        .groupBy("ticker")
        .agg(
            count("daily_return").alias("return_count"),
            avg("daily_return").alias("mean_return"),
            stddev_samp("daily_return").alias("volatility"),
        )
    )
    return _with_sharpe(stats)


def compute_rolling_return_stats(
    bars: DataFrame, length: int = ROLLING_WINDOW_BARS
) -> DataFrame:
    """Compute return statistics over a trailing window of bars. They are null unless all `length` returns exist."""
    rolling_window = (
        Window.partitionBy("ticker").orderBy("date").rowsBetween(1 - length, 0)
    )
    is_full_window = count("daily_return").over(rolling_window) == length
    stats = daily_returns(bars).select(
        *BAR_KEY,
        when(is_full_window, avg("daily_return").over(rolling_window)).alias(
            "mean_return"
        ),
        when(is_full_window, stddev_samp("daily_return").over(rolling_window)).alias(
            "volatility"
        ),
    )
    return _with_sharpe(stats)


def _find_nearest_bars(lookup_dates: DataFrame, bars: DataFrame) -> DataFrame:
    """Find the nearest bar `on_or_before` and `on_or_after` each distinct (ticker, date) in `lookup_dates`."""

    def nearest_bar(date_order: Column) -> Column:
        bars_first_window = Window.partitionBy("ticker").orderBy(
            date_order, isnull("bar")
        )
        return last("bar", ignorenulls=True).over(
            bars_first_window.rowsBetween(Window.unboundedPreceding, 0)
        )

    lookups = (
        lookup_dates.select(*BAR_KEY).dropna().distinct().withColumn("asked", lit(True))
    )
    return (
        repartition_by_size(
            bars.select(*BAR_KEY, "close").unionByName(
                lookups, allowMissingColumns=True
            ),
            "ticker",
        )
        .withColumn("bar", when(col("asked").isNull(), struct("date", "close")))
        .withColumns(
            {
                "on_or_before": nearest_bar(asc("date")),
                "on_or_after": nearest_bar(desc("date")),
            }
        )
        .filter("asked")
        .select(*BAR_KEY, "on_or_before", "on_or_after")
    )


def compute_period_returns(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute the percentage return for each request (request_id, ticker, start_date, end_date).

    Uses the first close on or after the start and the last close on or before the end. The endpoints are resolved
    independently, so for a period that falls inside a data gap, `start_used` is later than `end_used`.

    Each distinct (ticker, date) is looked up once regardless of the number of requests, and no request is
    joined to a ticker's full history.
    """
    is_start = col("is_start")
    bounds = requests.selectExpr(
        "request_id",
        "ticker",
        "stack(2, true, start_date, false, end_date) (is_start, date)",
    )
    start_bar = when(is_start, col("on_or_after"))
    end_bar = when(~is_start, col("on_or_before"))
    resolved_bounds = bounds.join(
        _find_nearest_bars(bounds, bars), list(BAR_KEY), "left"
    )
    return (
        repartition_by_size(resolved_bounds, "request_id")
        .groupBy("request_id", "ticker")
        .agg(
            F.max(start_bar["date"]).alias("start_used"),
            F.max(start_bar["close"]).alias("start_price"),
            F.max(end_bar["date"]).alias("end_used"),
            F.max(end_bar["close"]).alias("end_price"),
        )
        .withColumn("return_pct", change_pct("start_price", "end_price"))
    )
