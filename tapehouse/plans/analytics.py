"""Prices, returns, dividends and option summaries for analysts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tapehouse import sql_api
from tapehouse.operators import dividends, indicators, options, prices, returns, splits
from tapehouse.plans.defaults import LAST_YEAR_END, LAST_YEAR_START, TODAY
from tapehouse.sources.tables import read_table, read_tables

DATA_TABLES = (
    "daily_bars",
    "dividends",
    "stock_splits",
    "option_quotes",
    "economic_indicators",
)

UNIVERSE_RETURNS_SQL = """
SELECT u.ticker, p.date, p.close, p.volume, calculate_returns(u.ticker, :first, :last) AS return_pct
FROM (SELECT DISTINCT ticker FROM stock_universe WHERE ticker IS NOT NULL) u
LEFT JOIN LATERAL get_latest_price(u.ticker) p
"""

PRICE_BOARD_SQL = """
SELECT p.*, m.mover_rank IS NOT NULL AS is_top_mover, u.ticker IS NOT NULL AS is_active
FROM v_latest_prices p
LEFT JOIN v_top_movers m ON m.ticker = p.ticker
LEFT JOIN (SELECT DISTINCT ticker FROM stock_universe WHERE is_active) u ON u.ticker = p.ticker
"""


def _read_tables_by_name(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest price, volume and open-to-close change."""
    return prices.latest_prices(read_table(spark, data_dir, "daily_bars"))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 movers on the latest date."""
    return prices.get_top_movers(read_table(spark, data_dir, "daily_bars"))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 movers for each date."""
    return prices.daily_top_movers(read_table(spark, data_dir, "daily_bars"))


def recent_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's ten most recent bars."""
    return prices.recent_bars(read_table(spark, data_dir, "daily_bars"))


def data_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range and ticker count of the price history."""
    return prices.compute_coverage(read_table(spark, data_dir, "daily_bars"))


def distinct_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct tickers in the price history."""
    return prices.distinct_tickers(read_table(spark, data_dir, "daily_bars"))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the five data tables."""
    return prices.count_table_rows(_read_tables_by_name(spark, data_dir, *DATA_TABLES))


def adjust_for_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full price history, adjusted for all stored splits."""
    return splits.adjust_for_splits(
        *read_tables(spark, data_dir, "daily_bars", "stock_splits")
    )


def price_history(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return the last 30 days of split-adjusted prices."""
    return prices.price_history(adjust_for_splits(spark, data_dir), today)


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the split-adjusted history into monthly bars."""
    return prices.monthly_bars(adjust_for_splits(spark, data_dir))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the split-adjusted close-to-close return for each bar."""
    return returns.daily_returns(adjust_for_splits(spark, data_dir))


def return_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's mean daily return, volatility and Sharpe ratio."""
    return returns.return_stats(adjust_for_splits(spark, data_dir))


def rolling_return_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean return, volatility and Sharpe ratio over a trailing 20-bar window."""
    return returns.compute_rolling_return_stats(adjust_for_splits(spark, data_dir))


def recent_dividends(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return dividends from the last 30 days, plus announced upcoming dividends."""
    return dividends.get_recent_dividends(
        read_table(spark, data_dir, "dividends"), today
    )


def dividend_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's trailing one-year dividend yield."""
    return dividends.compute_dividend_yield(
        *read_tables(spark, data_dir, "daily_bars", "dividends", "stock_splits")
    )


def total_return_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's daily price index and total return index."""
    return dividends.total_return_index(
        *read_tables(spark, data_dir, "daily_bars", "dividends", "stock_splits")
    )


def bars_with_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each bar to the rate, spread, unemployment and volatility values known when it was stored."""
    return indicators.join_indicators_as_of(
        *read_tables(spark, data_dir, "daily_bars", "economic_indicators")
    )


def nearest_expirations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each polled chain cut down to its three nearest expirations."""
    return options.nearest_expirations(read_table(spark, data_dir, "option_quotes"))


def option_chain_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise volume, open interest, spread and volatility for each day's closing chains."""
    return options.summarise_chains(read_table(spark, data_dir, "option_quotes"))


def intraday_option_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute option volume and turnover per ticker and 15-minute interval."""
    return options.compute_intraday_flow(read_table(spark, data_dir, "option_quotes"))


def implied_vs_realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's at-the-money implied volatility with the stock's recent realized volatility."""
    quotes, bars, stored_splits = read_tables(
        spark, data_dir, "option_quotes", "daily_bars", "stock_splits"
    )
    return options.implied_vs_realized_volatility(quotes, bars, stored_splits)


def sql_functions(
    spark: SparkSession,
    data_dir: str,
    first: date = LAST_YEAR_START,
    last: date = LAST_YEAR_END,
) -> DataFrame:
    """Query the latest price and period return of every ticker in the universe using the SQL functions."""
    sql_api.register_tables(
        _read_tables_by_name(
            spark, data_dir, "daily_bars", "stock_splits", "stock_universe"
        )
    )
    sql_api.register_functions(spark)
    return spark.sql(UNIVERSE_RETURNS_SQL, {"first": first, "last": last})


def sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the SQL views for the latest prices, flagging top movers and active tickers."""
    sql_api.register_tables(
        _read_tables_by_name(spark, data_dir, "daily_bars", "stock_universe")
    )
    sql_api.register_views(spark)
    return spark.sql(PRICE_BOARD_SQL)
