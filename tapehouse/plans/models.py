"""Queries that fit the statistical models on the full stored history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tapehouse.models import (
    clusters,
    greeks,
    large_moves,
    market,
    outliers,
    peers,
    signals,
    volatility,
)
from tapehouse.plans.analytics import adjust_for_splits
from tapehouse.plans.defaults import THIS_YEAR_START
from tapehouse.sources.tables import read_table, read_tables


def approx_correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five peers per ticker with the most correlated daily moves."""
    return peers.find_correlated_peers(read_table(spark, data_dir, "daily_bars"))


def clipped_move_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's mean move and volatility, excluding outliers."""
    return outliers.compute_clipped_move_stats(
        read_table(spark, data_dir, "daily_bars")
    )


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's loading on the dominant common factor of daily moves."""
    return market.compute_factor_loadings(read_table(spark, data_dir, "daily_bars"))


def fit_market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ticker's beta to the market's daily move."""
    return market.market_beta(read_table(spark, data_dir, "daily_bars"))


def solve_implied_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute implied volatility from each option's last quote of the day, alongside the vendor's value."""
    return volatility.solve_implied_volatility(
        *read_tables(spark, data_dir, "option_quotes", "daily_bars")
    )


def fit_volatility_smile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an implied volatility smile across strikes for each daily chain and expiration."""
    return volatility.fit_smile(read_table(spark, data_dir, "option_quotes"))


def option_greeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each option's daily Greeks: sensitivities to the underlying price, volatility and time."""
    return greeks.compute_option_greeks(
        *read_tables(spark, data_dir, "option_quotes", "daily_bars")
    )


def technical_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages, MACD, relative strength and drawdown for each adjusted close."""
    return signals.chart_signals(adjust_for_splits(spark, data_dir))


def cluster_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers into eight clusters by volatility, liquidity and price level."""
    return clusters.cluster_tickers(read_table(spark, data_dir, "daily_bars"))


def predict_large_moves(
    spark: SparkSession, data_dir: str, train_before: date = THIS_YEAR_START
) -> DataFrame:
    """Return the predicted large-move probability and actual outcome for each bar on or after `train_before`."""
    return large_moves.predict_large_moves(
        read_table(spark, data_dir, "daily_bars"), train_before
    )
