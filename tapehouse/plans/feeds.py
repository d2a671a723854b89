"""Queries that parse and inspect raw vendor responses before loading."""

from pyspark.sql import DataFrame, SparkSession

from tapehouse.quality.discrepancies import combine_feeds
from tapehouse.schemas import BAR_KEY, BAR_VALUES
from tapehouse.sources import (
    actions,
    bars_csv,
    bars_json,
    indicators,
    members,
    option_chains,
)
from tapehouse.sources.tables import deduplicate_responses, read_payloads


def ingest_bars_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the JSON feed into one row per bar and response."""
    bars = bars_json.parse_bars(read_payloads(spark, data_dir))
    return bars.select("payload_id", "date", "batch_id", "ticker", *BAR_VALUES)


def classify_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each JSON price response by status to identify tickers to refetch."""
    return bars_json.classify_responses(read_payloads(spark, data_dir))


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each price fetch: tickers requested, succeeded and failed, and bars received."""
    return bars_json.summarise_batches(read_payloads(spark, data_dir))


def ingest_bars_tabular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the last year of bars from each file in the CSV feed."""
    return bars_csv.parse_bars(read_payloads(spark, data_dir))


def combine_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all bars received from both price feeds into one audit trail."""
    payloads = read_payloads(spark, data_dir)
    combined_bars = combine_feeds(
        bars_json.parse_bars(payloads), bars_csv.parse_lines(payloads)
    )
    return combined_bars.select(
        "feed", "payload_id", "batch_id", "run_at", *BAR_KEY, *BAR_VALUES
    )


def ingest_option_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quotes of the three nearest expirations of every landed chain."""
    return option_chains.parse_quotes(read_payloads(spark, data_dir))


def _read_recent_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    responses = deduplicate_responses(read_payloads(spark, data_dir), actions.FEED)
    return actions.get_recent_actions(actions.parse_responses(responses))


def ingest_corporate_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the last year of dividends and splits from each corporate actions response."""
    recent_actions = _read_recent_actions(spark, data_dir)
    return recent_actions.select(
        "payload_id", "ticker", "action_type", "ex_date", "amount", "split_ratio"
    )


def route_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last year of loadable actions: positive dividends and splits, cast to their storage types."""
    recent_actions = _read_recent_actions(spark, data_dir)
    return actions.filter_loadable(recent_actions).select(
        "payload_id", "ticker", "action_type", "ex_date", "amount", "split_ratio"
    )


def ingest_failure_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each corporate actions fetch has a low enough ticker failure rate to load."""
    return actions.compute_failure_rates(
        actions.parse_responses(read_payloads(spark, data_dir))
    ).drop("run_at")


def ingest_indicator_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the economic series feed into one row per observation and response."""
    return indicators.explode_observations(
        indicators.parse_economic_series(read_payloads(spark, data_dir))
    )


def ingest_volatility_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each close in the volatility index feed as an indicator observation."""
    return indicators.explode_observations(
        indicators.parse_volatility_series(read_payloads(spark, data_dir))
    )


def ingest_constituents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's index constituents, using the fallback list if the broad index fetch failed."""
    return members.get_constituents(read_payloads(spark, data_dir))
