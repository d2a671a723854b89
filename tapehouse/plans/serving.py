"""Queries that publish snapshots and serve client requests."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from tapehouse.functions.clock import market_date
from tapehouse.jobs import loads, lookups, publish
from tapehouse.operators import prices, quota, returns, snapshots, trading_calendar
from tapehouse.plans.analytics import adjust_for_splits
from tapehouse.plans.defaults import AS_OF, create_scratch_store
from tapehouse.schemas import BAR_VALUES
from tapehouse.sources.tables import read_table, read_tables
from tapehouse.storage.catalog import CHAIN_SNAPSHOTS, SNAPSHOTS
from tapehouse.storage.spec import TableSpec


def _publish_and_read(entries: DataFrame, spec: TableSpec = SNAPSHOTS) -> DataFrame:
    table = create_scratch_store(entries.sparkSession)[spec]
    table.replace(entries)
    return table.read()


def _read_requests(spark: SparkSession, data_dir: str, *columns) -> DataFrame:
    return (
        read_table(spark, data_dir, "price_requests")
        .select("request_id", *columns)
        .distinct()
    )


def _from_date() -> Column:
    return coalesce("start_date", market_date("ts")).alias("from_date")


def publish_price_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish each ticker's latest bar as JSON and return it with the decoded fields."""
    published = _publish_and_read(
        snapshots.build_price_snapshots(
            read_table(spark, data_dir, "daily_bars"), as_of
        )
    )
    decoded = published.select("*", snapshots.PRICES.content())
    return decoded.select(
        *published.columns, *[f"content.{name}" for name in ("date", *BAR_VALUES)]
    )


def publish_option_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each ticker's latest option chain as JSON and return the snapshots."""
    return _publish_and_read(
        snapshots.build_chain_snapshots(read_table(spark, data_dir, "option_quotes")),
        CHAIN_SNAPSHOTS,
    )


def publish_market_stats(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish the latest day's market-wide statistics as JSON and return them with the decoded fields."""
    published = _publish_and_read(
        snapshots.build_market_stats_snapshot(
            read_table(spark, data_dir, "daily_bars"), as_of
        )
    )
    return published.select("*", snapshots.MARKET_STATS.content()).select(
        *published.columns, "content.*"
    )


def read_validation_results(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish each run's latest validation result with a 24-hour TTL and read it back at `as_of`."""
    published = _publish_and_read(
        snapshots.build_validation_snapshots(
            read_table(spark, data_dir, "quality_log"), as_of
        )
    )
    return snapshots.read_validation_snapshots(published, as_of)


def read_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Look up the published price snapshot for each ticker in the universe, returning nulls on a cache miss."""
    published = _publish_and_read(
        snapshots.build_price_snapshots(
            read_table(spark, data_dir, "daily_bars"), as_of
        )
    )
    tickers = (
        read_table(spark, data_dir, "stock_universe")
        .select("ticker")
        .dropna()
        .distinct()
    )
    results = snapshots.look_up_snapshots(
        tickers.select("*", snapshots.PRICES.key("ticker")),
        published,
        snapshots.PRICES,
        as_of,
    )
    return results.select(
        "ticker", "cache_key", *[f"content.{name}" for name in ("date", *BAR_VALUES)]
    )


def serve_snapshots_job(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish all four snapshot types, then read them at `as_of` and when the market stats and price TTLs expire."""
    store = create_scratch_store(spark, data_dir)
    publish.publish(store, read_table(spark, data_dir, "option_quotes"), as_of)
    delays = 0, snapshots.MARKET_STATS.ttl_seconds, snapshots.PRICES.ttl_seconds
    return publish.read(store, *(as_of + timedelta(seconds=delay) for delay in delays))


def live_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming bars, then return 30 days of prices and dividends for each requested ticker and date."""
    store = create_scratch_store(spark, data_dir)
    loads.upsert_bars(store, read_table(spark, data_dir, "bar_arrivals"))
    requests = read_table(spark, data_dir, "price_requests")
    return lookups.get_recent_history(
        store, requests.withColumn("as_of", market_date("ts"))
    )


def read_price_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each logged request against the price snapshot as of the request time."""
    return snapshots.replay_price_lookups(
        *read_tables(spark, data_dir, "price_requests", "bar_arrivals")
    )


def latest_price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the latest stored close and volume for each request's ticker."""
    return prices.look_up_latest_prices(
        _read_requests(spark, data_dir, "ticker"),
        read_table(spark, data_dir, "daily_bars"),
    )


def period_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the split-adjusted return for each requested ticker and period."""
    return returns.compute_period_returns(
        read_table(spark, data_dir, "price_requests"),
        adjust_for_splits(spark, data_dir),
    )


def next_trading_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first trading day after each request's start date, which defaults to the request date."""
    requests = _read_requests(spark, data_dir, _from_date())
    return trading_calendar.with_next_trading_day(
        requests, read_table(spark, data_dir, "market_calendar"), "from_date"
    )


def trading_days_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trading days in each request's date range."""
    requests = _read_requests(spark, data_dir, "start_date", "end_date")
    with_trading_days = trading_calendar.with_trading_days_between(
        requests, read_table(spark, data_dir, "market_calendar")
    )
    return with_trading_days.drop("start_date", "end_date")


def listed_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's next trading day and the trading days in its range, using only days listed as open."""
    calendar = read_table(spark, data_dir, "market_calendar")
    requests = _read_requests(spark, data_dir, _from_date(), "start_date", "end_date")
    with_next_day = trading_calendar.with_next_trading_day(
        requests, calendar, "from_date", listed_only=True
    )
    return trading_calendar.with_trading_days_between(
        with_next_day, calendar, listed_only=True
    ).drop("start_date", "end_date")


def request_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the request log against the quota, numbering requests per session and flagging those allowed."""
    return quota.number_requests(read_table(spark, data_dir, "price_requests"))
