"""Validation of incoming data, audits of stored data and pipeline health reports."""

from pyspark.sql import DataFrame, SparkSession

from tapehouse.jobs import validation
from tapehouse.operators import health, sketches, trading_calendar
from tapehouse.plans.defaults import create_scratch_store
from tapehouse.quality import bars, discrepancies, gaps, quotes, rules
from tapehouse.quality.indicators import check_series
from tapehouse.sources import bars_csv, bars_json, indicators
from tapehouse.sources.tables import (
    read_with_inferred_schema,
    read_payloads,
    read_table,
    read_tables,
)


def validate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate incoming bars and return the per-rule findings that determine each batch's result."""
    findings = validation.validate_arrivals(
        create_scratch_store(spark),
        read_with_inferred_schema(spark, data_dir, "bar_arrivals"),
    )
    return findings.drop("validated_at")


def log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate incoming bars and return each batch's result from the quality log."""
    store = create_scratch_store(spark)
    validation.validate_arrivals(
        store, read_with_inferred_schema(spark, data_dir, "bar_arrivals")
    )
    return store.verdicts(validation.ARRIVALS_JOB).drop("report")


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming bars eligible for loading: those from batches with no validation errors."""
    arrivals = read_with_inferred_schema(spark, data_dir, "bar_arrivals")
    return rules.apply_quality_gate(
        arrivals, rules.verdicts(bars.validate_bars(arrivals), bars.DATASET)
    )


def validate_option_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate option quotes and return the per-rule findings for each polled batch."""
    return quotes.validate_quotes(
        read_with_inferred_schema(spark, data_dir, "option_quotes")
    ).drop("validated_at")


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate polled quotes and return each batch's result and readable report from the quality log."""
    store = create_scratch_store(spark)
    validation.validate_polls(
        store, read_with_inferred_schema(spark, data_dir, "option_quotes")
    )
    return store.verdicts(validation.POLLS_JOB)


def validate_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing required series and stale series in each weekly fetch."""
    return check_series(
        indicators.parse_economic_series(read_payloads(spark, data_dir))
    ).dropna(subset="warning")


def check_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CSV price files with missing columns or values of the wrong type."""
    return bars_csv.find_column_problems(read_payloads(spark, data_dir))


def tag_trading_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each stored bar falls on a trading day."""
    bar_keys = read_table(spark, data_dir, "daily_bars").select("ticker", "date")
    return trading_calendar.tag_trading_day(
        bar_keys, read_table(spark, data_dir, "market_calendar")
    ).drop("close_minute")


def tag_market_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each quote falls within market hours."""
    quote_times = (
        read_table(spark, data_dir, "option_quotes")
        .select("quote_id", "ticker", "quoted_at")
        .distinct()
    )
    return trading_calendar.tag_market_open(
        quote_times, read_table(spark, data_dir, "market_calendar"), "quoted_at"
    )


def missing_bar_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps to backfill in each active ticker's price history."""
    return gaps.find_bar_gaps(
        *read_tables(spark, data_dir, "daily_bars", "stock_universe", "market_calendar")
    )


def missed_option_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observed and missed option polls per ticker and trading day."""
    return gaps.count_missed_polls(
        *read_tables(spark, data_dir, "option_quotes", "market_calendar")
    )


def unexplained_price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find day-over-day price jumps above 50% that no stored split explains."""
    return discrepancies.find_unexplained_jumps(
        *read_tables(spark, data_dir, "daily_bars", "stock_splits")
    )


def bar_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming bars that change an existing bar."""
    return discrepancies.find_bar_corrections(
        *read_tables(spark, data_dir, "bar_arrivals", "daily_bars")
    )


def indicator_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find revisions to economic observations that the load would hide by overwriting earlier values."""
    observations = indicators.explode_observations(
        indicators.parse_all_series(read_payloads(spark, data_dir))
    )
    return discrepancies.indicator_revisions(
        observations, read_table(spark, data_dir, "economic_indicators")
    )


def reconcile_bar_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the two price feeds, reporting matches, mismatches and bars present in only one feed."""
    payloads = read_payloads(spark, data_dir)
    return discrepancies.reconcile_feeds(
        bars_json.parse_bars(payloads), bars_csv.parse_lines(payloads)
    )


def health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven-day health summary for each day."""
    return health.compute_health_summary(
        *read_tables(spark, data_dir, "metric_history", "quality_log")
    )


def volume_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's exact mean, median, minimum and maximum traded volume."""
    return health.volume_stats(read_table(spark, data_dir, "daily_bars"))


def validation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily validation pass rates and error and warning counts over the full quality log."""
    return health.compute_validation_stats(read_table(spark, data_dir, "quality_log"))


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's median and upper volume quantiles."""
    return sketches.estimate_volume_quantiles(read_table(spark, data_dir, "daily_bars"))


def approx_low_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the low-volume warning over the full history, using an approximate median."""
    return sketches.check_low_volume(read_table(spark, data_dir, "daily_bars"))


def approx_option_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct tickers and options quoted each day, and the cumulative option count."""
    return sketches.estimate_option_coverage(
        read_table(spark, data_dir, "option_quotes")
    )
