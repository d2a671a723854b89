"""Consistency audits: price jumps, revised values and mismatches between feeds."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    datediff,
    lag,
    lit,
    size,
    struct,
    when,
)

from tapehouse.functions import split_factor
from tapehouse.functions.clock import market_date
from tapehouse.functions.prices import change_exceeds_pct, percent, to_ticks
from tapehouse.operators.rows import with_pushdown_barrier
from tapehouse.operators.splits import get_ratios_between, collect_split_histories
from tapehouse.operators.timeline import with_previous
from tapehouse.quality.bars import EXTREME_MOVE_PCT
from tapehouse.schemas import BAR_KEY, BAR_VALUES


def find_unexplained_jumps(
    bars: DataFrame, splits: DataFrame, threshold_pct: int = EXTREME_MOVE_PCT
) -> DataFrame:
    """Find raw closes that differ from the previous close by more than `threshold_pct` after split adjustment.

    These indicate a bad price, a missing split or a recorded split that never happened.
    """
    ticker_window = Window.partitionBy("ticker").orderBy("date")
    prev_close = col("previous_close")
    close = col("close")
    factor = col("factor")
    ratios = get_ratios_between(col("splits"), col("previous_date"), col("date"))
    candidates = (
        bars.withColumns(
            {
                "previous_date": lag("date").over(ticker_window),
                "previous_close": lag("close").over(ticker_window),
            }
        )
        .join(collect_split_histories(splits), "ticker", "left")
        .filter(
            (prev_close > 0)
            & (
                change_exceeds_pct(prev_close, close, threshold_pct)
                | (size(ratios) > 0)
            )
        )
        .select(
            *BAR_KEY,
            "previous_date",
            prev_close,
            close,
            split_factor.cumulative_split_factor(ratios).alias("factor"),
        )
    )
    change_pct = percent(
        to_ticks(close) * split_factor.value(factor) - to_ticks(prev_close),
        to_ticks(prev_close),
    )
    return (
        with_pushdown_barrier(candidates, "factor")
        .filter(
            split_factor.adjusted_change_exceeds_pct(
                prev_close, close, factor, threshold_pct
            )
        )
        .withColumns(
            {"split_factor": split_factor.value(factor), "change_pct": change_pct}
        )
        .drop("factor")
    )


def find_bar_corrections(arrivals: DataFrame, bars: DataFrame) -> DataFrame:
    """Find null-free incoming bars that differ from their previous version, and how many days late they arrived."""
    incoming = (
        arrivals.dropna()
        .select("arrival_id", "run_at", *BAR_KEY, *BAR_VALUES)
        .distinct()
    )
    existing = bars.select(*BAR_KEY, *BAR_VALUES).join(
        incoming.select(*BAR_KEY).distinct(), list(BAR_KEY), "left_semi"
    )
    history = incoming.unionByName(existing, allowMissingColumns=True)
    versions = with_previous(history, BAR_KEY, "run_at", "arrival_id", BAR_VALUES)
    previous = col("previous")
    changed_columns = array_compact(
        array(*[when(previous[name] != col(name), name) for name in BAR_VALUES])
    )
    return versions.filter(previous != struct(*BAR_VALUES)).select(
        "arrival_id",
        *BAR_KEY,
        "run_at",
        changed_columns.alias("changed_columns"),
        previous["close"].alias("old_close"),
        col("close").alias("new_close"),
        previous["volume"].alias("old_volume"),
        col("volume").alias("new_volume"),
        datediff(market_date("run_at"), "date").alias("days_late"),
    )


def indicator_revisions(observations: DataFrame, indicators: DataFrame) -> DataFrame:
    """Find fetched observations whose value differs from the previous version, using a null-safe comparison."""
    keys = ["indicator_code", "date"]
    history = observations.unionByName(
        indicators.select(*keys, "value"), allowMissingColumns=True
    )
    versions = with_previous(history, keys, "run_at", "payload_id", ["value"])
    old_value = col("previous.value")
    new_value = col("value")
    return versions.filter(
        col("previous").isNotNull() & ~old_value.eqNullSafe(new_value)
    ).select(
        *keys,
        "payload_id",
        col("run_at").alias("revised_at"),
        old_value.alias("old_value"),
        new_value.alias("new_value"),
    )


def combine_feeds(json_bars: DataFrame, csv_lines: DataFrame) -> DataFrame:
    """Union the two price feeds by column name without deduplicating, tagging each row with its `feed`."""
    return json_bars.withColumn("feed", lit("json")).unionByName(
        csv_lines.withColumn("feed", lit("csv")), allowMissingColumns=True
    )


def reconcile_feeds(json_bars: DataFrame, csv_lines: DataFrame) -> DataFrame:
    """Compare each feed's latest bar per ticker and date. `status` is equal, different, json_only or csv_only."""

    def get_latest_bar(feed: str) -> Column:
        version = struct(
            "run_at", "payload_id", "line_number", struct(*BAR_VALUES).alias("bar")
        )
        return F.max(when(col("feed") == feed, version))["bar"].alias(feed)

    json_bar, csv_bar = col("json"), col("csv")
    status = (
        when(csv_bar.isNull(), "json_only")
        .when(json_bar.isNull(), "csv_only")
        .when(json_bar == csv_bar, "equal")
        .otherwise("different")
    )
    return (
        combine_feeds(json_bars, csv_lines)
        .groupBy(*BAR_KEY)
        .agg(get_latest_bar("json"), get_latest_bar("csv"))
        .select(
            *BAR_KEY,
            json_bar["close"].alias("json_close"),
            csv_bar["close"].alias("csv_close"),
            json_bar["volume"].alias("json_volume"),
            csv_bar["volume"].alias("csv_volume"),
            status.alias("status"),
        )
    )
