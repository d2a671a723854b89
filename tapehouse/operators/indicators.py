"""Point-in-time lookups of economic indicators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    trunc,
    unix_date,
    when,
)

from tapehouse.functions.clock import DAY_SECONDS
from tapehouse.schemas import BAR_KEY
from tapehouse.session import broadcast_if_small

MARKET_INDICATORS = ("DFF", "T10Y2Y", "UNRATE", "VIX")


def _utc_midnight(date_col: str) -> Column:
    return timestamp_seconds(unix_date(date_col).cast("bigint") * DAY_SECONDS)


def _compute_lookback_ranges(
    bars: DataFrame, observations: DataFrame, codes: Sequence[str]
) -> DataFrame:
    """Compute the lookback start (`since`) and latest bar ingestion time (`last_stored`) per bar date and code.

    An observation that was dated and known before both the start of the day and the ingestion of its first
    bar is visible to every bar of that day, so older observations can be pruned.
    """
    bar_dates = bars.groupBy("date").agg(
        least(F.min("created_at"), _utc_midnight("date")).alias("at"),
        F.max("created_at").alias("last_stored"),
    )
    known = observations.select(
        "indicator_code",
        "read_on",
        greatest("known_at", _utc_midnight("read_on")).alias("at"),
    )
    by_code = Window.partitionBy("indicator_code")
    lookback_start = coalesce(
        F.max("read_on").over(by_code.orderBy("at")), F.min("read_on").over(by_code)
    )
    return (
        bar_dates.withColumn("indicator_code", explode(lit(list(codes))))
        .unionByName(known, allowMissingColumns=True)
        .select("indicator_code", "date", lookback_start.alias("since"), "last_stored")
        .filter(col("since") <= col("date"))
    )


def _build_validity_intervals(
    bars: DataFrame, observations: DataFrame, codes: Sequence[str]
) -> DataFrame:
    """Build disjoint [`known_at`, `superseded_at`) intervals per bar date, with each code's point-in-time value."""
    months = sequence(
        trunc("since", "month"), trunc("date", "month"), expr("interval 1 month")
    )
    known_at_window = Window.partitionBy("date").orderBy("known_at")

    def latest_value(code: str) -> Column:
        observation = when(col("indicator_code") == code, struct("read_on", "value"))
        return F.max(observation).over(known_at_window)["value"].alias(code.lower())

    return (
        _compute_lookback_ranges(bars, observations, codes)
        .withColumn("month", explode(months))
        .join(
            observations.withColumn("month", trunc("read_on", "month")),
            ["indicator_code", "month"],
        )
        .filter("read_on >= since AND read_on <= date AND known_at <= last_stored")
        .select(
            col("date").alias("bar_date"),
            "known_at",
            lead("known_at").over(known_at_window).alias("superseded_at"),
            *map(latest_value, codes),
        )
        .filter("known_at IS DISTINCT FROM superseded_at")
    )


def join_indicators_as_of(
    bars: DataFrame, indicators: DataFrame, codes: Sequence[str] = MARKET_INDICATORS
) -> DataFrame:
    """Add a column per code with the latest value dated on or before the bar and known when the bar was ingested.

    Indicators can be published months after their observation date, so joining on date alone would introduce
    look-ahead bias into a backtest. The lookup table does not grow with the number of tickers and usually has
    a few rows per date. It is broadcast when small enough, which avoids shuffling the bars.
    """
    observations = indicators.filter(
        col("indicator_code").isin(*codes) & col("value").isNotNull()
    ).selectExpr("indicator_code", "date AS read_on", "created_at AS known_at", "value")
    condition = expr(
        "date = bar_date AND created_at >= known_at AND (superseded_at IS NULL OR created_at < superseded_at)"
    )
    joined = bars.join(
        broadcast_if_small(_build_validity_intervals(bars, observations, codes)),
        condition,
        "left",
    )
    return joined.select(*BAR_KEY, "close", *[code.lower() for code in codes])
