"""Maintain the latest bar for each ticker. The streaming state is one row per ticker."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct
from pyspark.sql.streaming import StreamingQuery

from tapehouse.functions.clock import add_seconds
from tapehouse.operators.snapshots import PRICES
from tapehouse.schemas import BAR_COLUMNS, BAR_VALUES, TIMESTAMP, schema_of
from tapehouse.storage.spec import SINGLE_PARTITION, TableSpec
from tapehouse.storage.store import Store
from tapehouse.streaming.sink import start_foreach_batch

SOURCE = "bar_arrivals"
TABLE = TableSpec(
    "latest_prices",
    schema_of(**BAR_COLUMNS, expires_at=TIMESTAMP),
    ("ticker",),
    SINGLE_PARTITION,
)


def latest_prices(
    arrivals_df: DataFrame, ttl_seconds: int = PRICES.ttl_seconds
) -> DataFrame:
    """Return each ticker's latest complete bar. Any write refreshes its TTL, even a correction to an earlier date."""
    latest_bar = max_by(
        struct("date", *BAR_VALUES), struct("date", "run_at", "arrival_id")
    )
    return (
        arrivals_df.dropna()
        .groupBy("ticker")
        .agg(
            latest_bar.alias("bar"),
            add_seconds(F.max("run_at"), ttl_seconds).alias("expires_at"),
        )
        .select("ticker", "bar.*", "expires_at")
    )


def start(
    arrivals_df: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Update the latest-price table for the tickers in each micro-batch of incoming bars."""
    return start_foreach_batch(
        latest_prices(arrivals_df),
        store,
        TABLE.name,
        lambda batch_df, _: store[TABLE].replace(batch_df),
        every,
    )
