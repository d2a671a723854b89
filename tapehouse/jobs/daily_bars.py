"""Daily price job: load raw responses into the bar table, applying calendar, universe and quality checks."""

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, when

from tapehouse.functions.clock import instant
from tapehouse.jobs import daily_metrics
from tapehouse.jobs.gate import QualityGate, filter_batches_containing
from tapehouse.jobs.loads import build_bar_updates
from tapehouse.operators.prices import get_latest_bars
from tapehouse.operators.rows import join_skewed
from tapehouse.operators.snapshots import PRICES, build_price_entries
from tapehouse.operators.trading_calendar import filter_trading_days
from tapehouse.operators.universe import get_active_tickers
from tapehouse.quality.bars import judge_for_loading
from tapehouse.session import checkpoint, run_concurrently, staged
from tapehouse.sources import bars_json
from tapehouse.sources.tables import filter_feed, read_payloads
from tapehouse.storage.catalog import BARS, CALENDAR, SNAPSHOTS, UNIVERSE
from tapehouse.storage.store import Store

NAME = "daily_bars"
FEEDS = (bars_json.FEED,)
QUALITY_GATE = QualityGate(
    NAME,
    judge_for_loading,
    [(BARS, lambda bars: build_bar_updates(bars, "payload_id"))],
)


def run(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    first: date | None = None,
    last: date | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Load runs from `first` to `last` (New York dates), update their daily metrics, and return the bar table.

    `as_of` is the timestamp for published prices and metrics. It defaults to the latest run per ticker or day.
    """
    store = Store(spark, store_dir, data_dir)
    payloads = filter_feed(read_payloads(spark, data_dir, first, last), bars_json.FEED)
    load(
        store,
        payloads,
        as_of,
        lambda: daily_metrics.update_metrics_for_run_dates(store, payloads, as_of),
    )
    return store[BARS].read()


def load(
    store: Store,
    payloads: DataFrame,
    as_of: datetime | None = None,
    *callbacks: Callable[[], None],
) -> None:
    """Validate each batch, upsert those that pass, then publish their prices and run `callbacks` concurrently.

    Responses for non-trading days and inactive tickers are filtered out before parsing.
    """

    def parse(responses: DataFrame) -> DataFrame:
        active_tickers = get_active_tickers(store[UNIVERSE].read()).toDF("source_key")
        on_trading_days = filter_trading_days(
            responses, store[CALENDAR].read(), "run_at"
        )
        return bars_json.parse_bars(
            join_skewed(on_trading_days, active_tickers, ["source_key"], "left_semi"),
            keep_oversized=True,
        )

    def read_history(retracted: DataFrame) -> DataFrame:
        landed = filter_feed(store.with_landed(payloads), bars_json.FEED)
        return parse(
            filter_batches_containing(
                landed, retracted.select("ticker").toDF("source_key")
            )
        )

    def publish(accepted: DataFrame) -> None:
        run_concurrently(
            store.spark, lambda: _publish_prices(store, accepted, as_of), *callbacks
        )

    def republish(retracted: DataFrame, valid_history: DataFrame) -> None:
        tickers = retracted.select("ticker").distinct()
        store[SNAPSHOTS].substitute(
            tickers.select(PRICES.key("ticker")), store[SNAPSHOTS].read().limit(0)
        )
        _publish_prices(
            store, join_skewed(valid_history, tickers, ["ticker"], "left_semi"), as_of
        )

    with staged(parse(payloads)) as bars:
        QUALITY_GATE.load(
            store, bars, read_history, after_load=publish, after_retraction=republish
        )


def _publish_prices(store: Store, accepted: DataFrame, as_of: datetime | None) -> None:
    """Publish the latest price for each ticker in `accepted`.

    Prices are read from the bar table, so a historical correction never publishes a stale price. The later of
    the incoming and published timestamps is kept.

    A published price records the ticker's latest known date, so only that month or the loaded month is scanned.
    All later months are scanned only for tickers with no published price.
    """
    loaded = accepted.groupBy("ticker", PRICES.key("ticker")).agg(
        F.max("date").alias("date"),
        (instant(as_of) if as_of else F.max("run_at")).alias("timestamp"),
    )
    published = store[SNAPSHOTS].matching(loaded).select("cache_key", PRICES.content())
    latest_cols = [
        greatest(name, f"content.{name}").alias(name) for name in ("date", "timestamp")
    ]
    pending = loaded.join(published, "cache_key", "left").select(
        "ticker", *latest_cols, isnull("content").alias("is_new")
    )
    pending = checkpoint(pending)
    count, min_new_date = pending.agg(
        F.count("*"), F.min(when(col("is_new"), col("date")))
    ).first()
    if count:
        bars = store[BARS].matching(pending).select(BARS.schema.names)
        if min_new_date:
            bars = bars.union(
                store[BARS]
                .read(first=min_new_date)
                .join(pending.filter("is_new"), "ticker", "left_semi")
            )
        store[SNAPSHOTS].replace(
            build_price_entries(
                get_latest_bars(bars).join(
                    pending.select("ticker", "timestamp"), "ticker"
                )
            )
        )
