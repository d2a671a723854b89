"""Stock split adjustment.

Only raw prices are stored and adjusted prices are derived from them, which prevents double adjustment.
A ticker has at most one split per date, which bounds the size of the per-ticker arrays built here.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    size,
    sort_array,
    struct,
    transform,
)

from tapehouse.functions import split_factor
from tapehouse.schemas import BAR_KEY, BAR_PRICES


def collect_split_histories(splits: DataFrame) -> DataFrame:
    """Collect each ticker's `splits` with a positive ratio into an array of (ex_date, split_ratio), oldest first."""
    history = sort_array(collect_list(struct("ex_date", "split_ratio")))
    return (
        splits.filter(col("split_ratio") > 0)
        .groupBy("ticker")
        .agg(history.alias("splits"))
    )


def get_ratios_between(history: Column, start_date: Column, end_date: Column) -> Column:
    """Return the ratios of splits with an ex-date in (`start_date`, `end_date`]. A null history counts as empty."""
    in_range = F.filter(
        history,
        lambda split: (split["ex_date"] > start_date) & (split["ex_date"] <= end_date),
    )
    return coalesce(in_range["split_ratio"], array())


def build_split_periods(splits: DataFrame) -> DataFrame:
    """Build disjoint [`since`, `until`) periods per ticker, each with the cumulative `factor` of all later splits."""
    history = col("splits")

    def build_period_before(split: Column, index: Column) -> Column:
        later_ratios = F.slice(history["split_ratio"], index + 1, size(history))
        return struct(
            get(history, index - 1)["ex_date"].alias("since"),
            split["ex_date"].alias("until"),
            split_factor.cumulative_split_factor(later_ratios).alias("factor"),
        )

    return collect_split_histories(splits).select(
        "ticker", inline(transform(history, build_period_before))
    )


def adjust_for_splits(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """Back-adjust raw bars, dividing prices and multiplying volume by the cumulative factor of all later splits.

    A split does not affect the bar on its own ex-date. Each bar matches at most one period, so the join does
    not fan out. Spark broadcasts the periods if they are small enough and otherwise shuffles by ticker.
    """
    bar_date, factor = col("date"), col("factor")
    periods = build_split_periods(splits).withColumn(
        "factor", split_factor.to_fixed_point(factor)
    )
    periods = periods.withColumnRenamed("ticker", "split_ticker")
    in_period = (col("since").isNull() | (bar_date >= col("since"))) & (
        bar_date < col("until")
    )
    return bars.join(
        periods, (col("ticker") == col("split_ticker")) & in_period, "left"
    ).select(
        *BAR_KEY,
        *[
            split_factor.adjust_price(col(name), factor).alias(name)
            for name in BAR_PRICES
        ],
        split_factor.adjust_volume(col("volume"), factor).alias("volume"),
        factor.isNotNull().alias("adjusted_for_splits"),
    )
