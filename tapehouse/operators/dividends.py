"""Dividend lists, yields and total returns, computed from raw bars and the stored dividends and splits."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    desc,
    lag,
    lit,
    product,
    try_divide,
    when,
)

from tapehouse.functions import split_factor
from tapehouse.functions.prices import percent
from tapehouse.operators.partitions import repartition_by_size
from tapehouse.operators.prices import RECENT_DAYS, get_latest_bars
from tapehouse.operators.splits import get_ratios_between, collect_split_histories
from tapehouse.schemas import BAR_KEY

TRAILING_DAYS = 365
INDEX_BASE = 100.0


def get_recent_dividends(
    dividends: DataFrame, today: date, days: int = RECENT_DAYS
) -> DataFrame:
    """Return dividends with an ex-date on or after `today` minus `days`, including upcoming ones, newest first."""
    recent = dividends.filter(col("ex_date") >= lit(today - timedelta(days=days)))
    return recent.select("ticker", "ex_date", "amount").orderBy(
        desc("ex_date"), "ticker"
    )


def compute_dividend_yield(
    bars: DataFrame, dividends: DataFrame, splits: DataFrame, days: int = TRAILING_DAYS
) -> DataFrame:
    """Compute each ticker's split-adjusted dividend yield over the trailing `days`, as of its latest close."""
    payouts = dividends.filter(col("amount") > 0).select(
        col("ticker").alias("payer"), "ex_date", "amount"
    )
    is_trailing = col("ex_date").between(date_sub("date", days), col("date"))
    split_adjustment = split_factor.cumulative_split_factor(
        get_ratios_between(col("splits"), col("ex_date"), col("date"))
    )
    adjusted_amount = try_divide("amount", split_factor.value(split_adjustment))
    return (
        get_latest_bars(bars, ["close"])
        .join(collect_split_histories(splits), "ticker", "left")
        .join(payouts, (col("payer") == col("ticker")) & is_trailing, "left")
        .groupBy(*BAR_KEY, col("close").alias("price"))
        .agg(
            count("amount").alias("dividend_count"),
            coalesce(F.sum(adjusted_amount), lit(0.0)).alias("trailing_amount"),
        )
        .withColumn(
            "yield_pct",
            when(col("price") > 0, percent(col("trailing_amount"), col("price"))),
        )
    )


def total_return_index(
    bars: DataFrame, dividends: DataFrame, splits: DataFrame
) -> DataFrame:
    """Compute price and total return (dividends reinvested) indices, both 100 at a ticker's first positive close.

    A corporate action takes effect on the first bar with a positive close on or after its ex-date. Bars and actions
    are shuffled once by ticker, with at most three rows per date, and all later steps preserve that partitioning.
    """
    events = bars.filter(col("close") > 0).select(*BAR_KEY, col("close").cast("double"))
    for actions, value_col in ((dividends, "amount"), (splits, "split_ratio")):
        valid_actions = actions.filter(col(value_col) > 0)
        action_events = valid_actions.select(
            "ticker", col("ex_date").alias("date"), col(value_col).cast("double")
        )
        events = events.unionByName(action_events, allowMissingColumns=True)

    close = col("close")
    date_desc_window = Window.partitionBy("ticker").orderBy(desc("date"))
    effective_date = F.min(when(close.isNotNull(), col("date"))).over(date_desc_window)
    daily_events = (
        repartition_by_size(events, "ticker")
        .withColumn("date", effective_date)
        .dropna(subset="date")
        .groupBy(*BAR_KEY)
        .agg(
            F.max(close).alias("close"),
            coalesce(F.sum("amount"), lit(0.0)).alias("paid"),
            coalesce(product("split_ratio"), lit(1.0)).alias("factor"),
        )
    )

    date_window = Window.partitionBy("ticker").orderBy("date")

    def compound_returns(share_value: Column) -> Column:
        growth = coalesce(
            col("factor") * share_value / col("previous"), lit(INDEX_BASE)
        )
        return product(growth).over(
            date_window.rowsBetween(Window.unboundedPreceding, 0)
        )

    return daily_events.withColumn("previous", lag(close).over(date_window)).select(
        *BAR_KEY,
        compound_returns(close).alias("price_index"),
        compound_returns(close + col("paid")).alias("total_return_index")
    )
