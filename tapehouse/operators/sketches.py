"""Approximate aggregations using fixed-size mergeable sketches, for when an exact result is not worth the shuffle."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from tapehouse.functions.clock import utc_date
from tapehouse.quality.bars import LOW_VOLUME_TOLERANCE_PCT, is_low_volume
from tapehouse.schemas import OPTION_KEY

VOLUME_QUANTILES = {"median_volume": 0.5, "p90_volume": 0.9, "p99_volume": 0.99}

# 2**14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def estimate_volume_quantiles(bars: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate the median and upper quantiles of positive volumes per date, with rank error up to 1/`accuracy`."""
    estimates = percentile_approx("volume", list(VOLUME_QUANTILES.values()), accuracy)
    return (
        bars.filter(col("volume") > 0)
        .groupBy("date")
        .agg(
            count("*").alias("bar_count"),
            *[estimates[i].alias(name) for i, name in enumerate(VOLUME_QUANTILES)]
        )
    )


def check_low_volume(bars: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Run the low-volume check on all bars as one batch, using a median with rank error up to 1/`accuracy`."""
    median = bars.agg(percentile_approx("volume", 0.5, accuracy)).scalar()
    total_count = count("*")
    low_volume_count = count_if(is_low_volume(col("median")))
    return bars.withColumn("median", median).agg(
        total_count.alias("total"),
        F.max("median").alias("median_volume"),
        low_volume_count.alias("low_volume_count"),
        (low_volume_count * 100 > total_count * LOW_VOLUME_TOLERANCE_PCT).alias(
            "triggered"
        ),
    )


def estimate_option_coverage(quotes: DataFrame) -> DataFrame:
    """Count quotes per UTC date and estimate distinct tickers, distinct options and cumulative distinct options."""

    def sketch(*columns: str) -> Column:
        return hll_sketch_agg(xxhash64(*columns), _SKETCH_BITS)

    daily_sketches = (
        quotes.dropna(subset=OPTION_KEY)
        .groupBy(utc_date("quoted_at").alias("date"))
        .agg(
            count("*").alias("quote_rows"),
            sketch("ticker").alias("tickers"),
            sketch(*OPTION_KEY).alias("options"),
        )
    )
    # This unpartitioned window processes only one sketch per day, not the raw quotes.
    cumulative_sketch = hll_union_agg("options").over(Window.orderBy("date"))
    return daily_sketches.select(
        "date",
        "quote_rows",
        hll_sketch_estimate("tickers").alias("tickers"),
        hll_sketch_estimate("options").alias("contracts"),
        hll_sketch_estimate(cumulative_sketch).alias("contracts_to_date"),
    )
