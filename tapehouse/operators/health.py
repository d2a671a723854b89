"""Daily metrics and weekly summaries of data completeness, validity and freshness.

All rates are percentages.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    explode,
    greatest,
    least,
    lit,
    sequence,
    size,
    try_divide,
    unix_micros,
    when,
)

from tapehouse.functions.clock import MICROS_PER_SECOND, instant, utc_date
from tapehouse.functions.prices import change_pct, change_exceeds_pct, percent
from tapehouse.operators.median import compute_exact_median
from tapehouse.operators.trading_calendar import build_date_spine
from tapehouse.schemas import BAR_PRICES, METRIC_VALUE

LARGE_MOVE_PCT = 5
SUMMARY_DAYS = 7

# Maps each summary column to the stored metric it averages.
SUMMARY_METRICS = {
    "avg_collection_rate": "collection_rate",
    "avg_validation_rate": "validation_pass_rate",
    "avg_freshness_minutes": "data_freshness_minutes",
    "avg_health_score": "overall_health_score",
}


@dataclass(frozen=True)
class ServiceLevels:
    """SLA thresholds for the daily metrics."""

    min_collection_rate: float = 99.0
    min_validation_rate: float = 99.5
    max_freshness_minutes: float = 15.0


SERVICE_LEVELS = ServiceLevels()


def _zero_if_null(col_name: str) -> Column:
    return coalesce(col_name, lit(0)).alias(col_name)


def is_large_move() -> Column:
    """Return whether a bar has a positive open and closed more than 5% away from it."""
    return (col("open") > 0) & change_exceeds_pct("open", "close", LARGE_MOVE_PCT)


def compute_bar_stats(bars: DataFrame) -> DataFrame:
    """Compute the bar count, validity rates, latest load time, and volume and price move stats per date in one pass."""

    def pass_rate(condition: Column) -> Column:
        return percent(count_if(condition), F.count("*"))

    positive_volume = when(col("volume") > 0, col("volume"))
    abs_change_pct = when(col("open") > 0, F.abs(change_pct("open", "close")))
    return bars.groupBy("date").agg(
        F.count("*").alias("tickers_collected"),
        pass_rate(least(*BAR_PRICES) > 0).alias("price_validity_rate"),
        pass_rate(col("high") >= greatest(*BAR_PRICES)).alias("ohlc_logic_rate"),
        pass_rate(col("volume") >= 0).alias("volume_validity_rate"),
        F.max("created_at").alias("newest_load"),
        avg(positive_volume).alias("avg_volume"),
        F.min(positive_volume).alias("min_volume"),
        F.max(positive_volume).alias("max_volume"),
        avg(abs_change_pct).alias("avg_price_change_pct"),
        F.max(abs_change_pct).alias("max_price_change_pct"),
        count_if(is_large_move()).alias("large_movers_count"),
    )


def compute_median_volumes(bars: DataFrame) -> DataFrame:
    """Compute the exact `median_volume` per date over bars with positive volume."""
    return compute_exact_median(
        bars.filter(col("volume") > 0), "date", "volume"
    ).withColumnRenamed("median", "median_volume")


def volume_stats(bars: DataFrame) -> DataFrame:
    """Compute the mean, median, minimum and maximum positive volume for each date with trades."""
    stats = compute_bar_stats(bars).join(compute_median_volumes(bars), "date")
    return stats.select(
        "date", "avg_volume", "median_volume", "min_volume", "max_volume"
    )


def compute_validation_stats(
    quality_log: DataFrame, sla: ServiceLevels = SERVICE_LEVELS
) -> DataFrame:
    """Count validations, passes, errors and warnings per UTC date. Supports streaming DataFrames."""
    validation_count = F.count("*")
    passed_count = count_if("validation_success")
    return (
        quality_log.filter(col("validation_timestamp").isNotNull())
        .groupBy(utc_date("validation_timestamp").alias("date"))
        .agg(
            validation_count.alias("validations"),
            passed_count.alias("passed"),
            percent(passed_count, validation_count).alias("validation_pass_rate"),
            (percent(passed_count, validation_count) >= sla.min_validation_rate).alias(
                "sla_met"
            ),
            F.sum(_zero_if_null("error_count")).alias("total_errors"),
            F.sum(_zero_if_null("warning_count")).alias("total_warnings"),
        )
    )


def compute_daily_metrics(
    dates: DataFrame,
    bars: DataFrame,
    universe: DataFrame,
    quality_log: DataFrame,
    as_of: datetime | None = None,
    sla: ServiceLevels = SERVICE_LEVELS,
) -> DataFrame:
    """Compute one row of health metrics for each distinct `date` in `dates`, including dates with no bars.

    Freshness is measured at `as_of` if given, otherwise at the time in each row's `as_of` column.
    The collection rate compares ticker counts rather than sets, so it can exceed 100. A rate that cannot
    be measured is null; it counts as 0 in the health score and fails its SLA check.
    """
    expected = col("tickers_expected")
    collected = _zero_if_null("tickers_collected")
    freshness_minutes = (unix_micros("as_of") - unix_micros("newest_load")) / (
        60 * MICROS_PER_SECOND
    )
    metrics = (
        dates.select("date", instant(as_of).alias("as_of") if as_of else "as_of")
        .join(compute_bar_stats(bars), "date", "left")
        .join(compute_median_volumes(bars), "date", "left")
        .join(compute_validation_stats(quality_log, sla), "date", "left")
        .withColumn("tickers_expected", universe.agg(count_if("is_active")).scalar())
        .select(
            "date",
            expected,
            collected,
            (expected - collected).alias("tickers_missing"),
            coalesce(percent(collected, expected), lit(0.0)).alias("collection_rate"),
            "price_validity_rate",
            "ohlc_logic_rate",
            "volume_validity_rate",
            freshness_minutes.alias("data_freshness_minutes"),
            (freshness_minutes < sla.max_freshness_minutes).alias("sla_freshness_met"),
            _zero_if_null("avg_volume"),
            _zero_if_null("median_volume"),
            _zero_if_null("avg_price_change_pct"),
            _zero_if_null("max_price_change_pct"),
            _zero_if_null("large_movers_count"),
            "validation_pass_rate",
            col("total_warnings").alias("total_validation_warnings"),
        )
    )
    score_cols = (
        "collection_rate",
        "validation_pass_rate",
        "price_validity_rate",
        "ohlc_logic_rate",
    )
    sla_checks = (
        col("collection_rate") >= sla.min_collection_rate,
        col("validation_pass_rate") >= sla.min_validation_rate,
        col("sla_freshness_met"),
    )
    checks_passed = sum(when(check, 1).otherwise(0) for check in sla_checks)
    return metrics.withColumns(
        {
            "overall_health_score": sum(_zero_if_null(name) for name in score_cols)
            / len(score_cols),
            "sla_checks_passed": checks_passed,
            "sla_checks_total": lit(len(sla_checks)),
            "sla_compliance_rate": percent(checks_passed, lit(len(sla_checks))),
        }
    )


def unpivot_metrics(metrics: DataFrame) -> DataFrame:
    """Unpivot metrics to the long storage format: one row per date and non-null metric, with booleans as 0 or 1."""
    metric_cols = [name for name in metrics.columns if name != "date"]
    return (
        metrics.withColumns(
            {name: col(name).cast(METRIC_VALUE) for name in metric_cols}
        )
        .unpivot("date", metric_cols, "metric_name", "metric_value")
        .dropna(subset="metric_value")
        .withColumn("metadata", lit("{}"))
    )


def compute_health_summary(
    metrics: DataFrame, quality_log: DataFrame, period_days: int = SUMMARY_DAYS
) -> DataFrame:
    """Compute a rolling summary ending on each date in the range of the stored metrics.

    A period includes both endpoints, so it spans `period_days` + 1 dates, while `reliability_pct` divides the
    number of dates with data by `period_days` and can exceed 100. Both inputs are pre-aggregated by date
    before each date is exploded into the periods that contain it.
    """
    period_ends = explode(sequence("date", date_add("date", period_days))).alias(
        "end_date"
    )

    def average_metric(metric: str) -> Column:
        total, count = (
            F.sum(when(col("metric_name") == metric, col(name)))
            for name in ("total", "values")
        )
        return try_divide(total.cast("double"), count)

    averages = (
        metrics.groupBy("date", "metric_name")
        .agg(
            F.sum("metric_value").alias("total"),
            F.count("metric_value").alias("values"),
        )
        .select("*", period_ends)
        .groupBy("end_date")
        .agg(
            *[
                average_metric(metric).alias(name)
                for name, metric in SUMMARY_METRICS.items()
            ],
            size(collect_set("date")).cast("bigint").alias("days_with_data"),
        )
    )
    validations = (
        quality_log.groupBy(utc_date("validation_timestamp").alias("date"), "dag_id")
        .agg(count_if(~col("validation_success")).alias("failures"))
        .select("*", period_ends)
        .groupBy("end_date")
        .agg(
            F.sum("failures").alias("failed_validations"),
            count_distinct("dag_id").alias("active_dags"),
        )
    )
    return (
        build_date_spine(metrics)
        .withColumnRenamed("date", "end_date")
        .join(averages, "end_date", "left")
        .join(validations, "end_date", "left")
        .select(
            "end_date",
            date_sub("end_date", period_days).alias("start_date"),
            lit(period_days).alias("period_days"),
            *[_zero_if_null(name) for name in SUMMARY_METRICS],
            _zero_if_null("days_with_data"),
            percent(_zero_if_null("days_with_data"), lit(period_days)).alias(
                "reliability_pct"
            ),
            _zero_if_null("failed_validations"),
            _zero_if_null("active_dags"),
        )
    )
