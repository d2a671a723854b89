"""Streaming queries, each run until all available input files are processed."""

from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tapehouse.plans.defaults import create_scratch_store
from tapehouse.sources.tables import stream_table
from tapehouse.streaming import (
    bar_upserts,
    latest_prices,
    option_snapshots,
    request_quota,
    validation_stats,
)


def _run_stream_and_read(
    stream: ModuleType, spark: SparkSession, data_dir: str
) -> DataFrame:
    store = create_scratch_store(spark, data_dir)
    stream.start(stream_table(spark, data_dir, stream.SOURCE), store).awaitTermination()
    return store[stream.TABLE].read()


def stream_option_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one quote per option and 15-minute window of market time."""
    return _run_stream_and_read(option_snapshots, spark, data_dir).drop("created_at")


def stream_bar_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each incoming batch that passes validation and return the bar table."""
    return _run_stream_and_read(bar_upserts, spark, data_dir)


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest received bar and its expiry time."""
    return _run_stream_and_read(latest_prices, spark, data_dir)


def stream_request_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's sessions with their allowed and rejected request counts."""
    return _run_stream_and_read(request_quota, spark, data_dir).drop("epoch")


def stream_validation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's validation pass rate with its target."""
    return _run_stream_and_read(validation_stats, spark, data_dir)
