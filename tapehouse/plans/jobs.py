"""Queries that run the batch jobs and loads over all available input data."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, count_distinct, lit

from tapehouse.jobs import (
    backfill,
    catch_up,
    corporate_actions,
    daily_bars,
    daily_metrics,
    economic_indicators,
    load_report,
    loads,
    momentum,
    option_chains,
    universe,
)
from tapehouse.plans.defaults import AS_OF, LAST_YEAR_START, create_scratch_store
from tapehouse.schemas import STRING_ARRAY, OPTION_KEY, QUOTE_VALUES
from tapehouse.session import new_scratch_path, run_concurrently
from tapehouse.sources import actions
from tapehouse.sources.tables import read_payloads, read_table, read_tables
from tapehouse.storage.catalog import BARS, DIVIDENDS, METRICS, QUOTES, SPLITS
from tapehouse.storage.export import export_bars, read_exported_bars
from tapehouse.storage.table import Table


def daily_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily price job and return the bar table."""
    return daily_bars.run(spark, data_dir, new_scratch_path(spark))


def option_chains_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the options job and return the quote table."""
    return option_chains.run(spark, data_dir, new_scratch_path(spark)).drop(
        "created_at"
    )


def corporate_actions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the corporate actions job and return the split-adjusted bars."""
    return corporate_actions.run(spark, data_dir, new_scratch_path(spark))


def economic_indicators_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the indicator job and return the indicator table."""
    return economic_indicators.run(spark, data_dir, new_scratch_path(spark))


def daily_metrics_job(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the metrics job and return the health metrics it stores for each date in the price history."""
    return daily_metrics.run(spark, data_dir, new_scratch_path(spark), as_of=as_of)


def append_metrics(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Update and return the metric table, with one row per date and metric."""
    store = create_scratch_store(spark, data_dir)
    daily_metrics.update_metrics(store, as_of)
    return store[METRICS].read()


def backfill_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing bars from the CSV feed and return the bar table."""
    return backfill.run(spark, data_dir, new_scratch_path(spark))


def build_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the universe table from the latest member lists and return it."""
    return universe.run(spark, data_dir, new_scratch_path(spark), allow_inactive=True)


def catch_up_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch up all four ingestion jobs against one store and return the outcome of each batch."""
    return catch_up.run(spark, data_dir, new_scratch_path(spark))


def load_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of processed, inserted and existing rows for the bar, backfill and indicator loads."""
    arrivals, payloads = read_tables(spark, data_dir, "bar_arrivals", "feed_payloads")
    return load_report.run(create_scratch_store(spark, data_dir), arrivals, payloads)


def momentum_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly returns and cumulative wealth for five portfolios sorted by six-month momentum."""
    return momentum.backtest(create_scratch_store(spark, data_dir))


def upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all incoming bars and corrections and return the bar table."""
    store = create_scratch_store(spark, data_dir)
    loads.upsert_bars(store, read_table(spark, data_dir, "bar_arrivals"))
    return store[BARS].read()


def upsert_option_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all polled quotes and return the quote table."""
    store = create_scratch_store(spark)
    loads.upsert_quotes(store, read_table(spark, data_dir, "option_quotes"))
    return store[QUOTES].read()


def _read_action_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return actions.parse_responses(read_payloads(spark, data_dir))


def upsert_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the last year of fetched dividends, regardless of batch, and return the dividend table."""
    store = create_scratch_store(spark, data_dir)
    store[DIVIDENDS].upsert(
        corporate_actions.dividend_updates(_read_action_responses(spark, data_dir))
    )
    return store[DIVIDENDS].read()


def upsert_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the last year of fetched splits, regardless of batch, and return the split table."""
    store = create_scratch_store(spark, data_dir)
    store[SPLITS].upsert(
        corporate_actions.split_updates(_read_action_responses(spark, data_dir))
    )
    return store[SPLITS].read()


def conform_option_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all polled quotes cast to the storage types, marked as accepted or quarantined with their bad columns."""
    store = create_scratch_store(spark)
    loads.conform_quotes(store, read_table(spark, data_dir, "option_quotes"))
    accepted_status = {"accepted": lit(True), "bad_columns": array().cast(STRING_ARRAY)}
    accepted = store[loads.CONFORMED_QUOTES].read().withColumns(accepted_status)
    quarantined = QUOTES.conform(store[loads.QUARANTINED_QUOTES].read())
    columns = ["quote_id", *OPTION_KEY, "quoted_at", *QUOTE_VALUES, *accepted_status]
    return accepted.select(columns).union(quarantined.select(columns))


def _compute_partition_totals(name: str, table: Table) -> DataFrame:
    return (
        table.read()
        .groupBy(
            lit(name).alias("table_name"), table.spec.partition().alias("period_start")
        )
        .agg(
            count("*").alias("row_count"),
            count_distinct("ticker").alias("ticker_count"),
            coalesce(F.sum("volume"), lit(0)).alias("volume_sum"),
        )
    )


def write_time_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bars partitioned by month and polled quotes by day, and return totals for each written partition."""
    store = create_scratch_store(spark)
    bars = store[BARS]
    quotes = store[loads.POLLED_QUOTES]
    run_concurrently(
        spark,
        lambda: bars.replace_partitions(read_table(spark, data_dir, "daily_bars")),
        lambda: quotes.replace_partitions(read_table(spark, data_dir, "option_quotes")),
    )
    return _compute_partition_totals("daily_bars", bars).unionByName(
        _compute_partition_totals("option_quotes", quotes)
    )


def export_bars_csv(
    spark: SparkSession, data_dir: str, first: date = LAST_YEAR_START
) -> DataFrame:
    """Export bars dated on or after `first` as CSV and read them back."""
    path = export_bars(
        read_table(spark, data_dir, "daily_bars"), new_scratch_path(spark), first
    )
    return read_exported_bars(spark, path)
