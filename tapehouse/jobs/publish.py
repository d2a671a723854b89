"""Publishing job: write snapshots of the latest prices, option chains, market statistics and validation results."""

from datetime import datetime

from pyspark.sql import DataFrame

from tapehouse.functions.clock import instant, add_seconds
from tapehouse.operators import snapshots
from tapehouse.session import run_concurrently
from tapehouse.storage.catalog import BARS, CHAIN_SNAPSHOTS, SNAPSHOTS
from tapehouse.storage.store import Store


def publish(store: Store, quotes: DataFrame, as_of: datetime) -> None:
    """Publish snapshots of stored bars, validation results and polled `quotes` at `as_of`, overwriting by key."""
    bars = store[BARS].read()
    entries = snapshots.build_price_snapshots(bars, as_of).union(
        snapshots.build_market_stats_snapshot(bars, as_of)
    )
    entries = entries.union(
        snapshots.build_validation_snapshots(
            store.quality_log(), as_of, one_per_key=True
        )
    )
    expires_at = add_seconds(instant(as_of), snapshots.CHAINS.ttl_seconds)
    chains = snapshots.build_chain_snapshots(quotes).withColumn(
        "expires_at", expires_at
    )
    run_concurrently(
        store.spark,
        lambda: store[SNAPSHOTS].replace(entries),
        lambda: store[CHAIN_SNAPSHOTS].replace(chains),
    )


def read(store: Store, *as_of_times: datetime) -> DataFrame:
    """Read every published key as of each given time. Reads do not refresh the TTL."""
    published = (
        store[SNAPSHOTS]
        .read()
        .union(store[CHAIN_SNAPSHOTS].read().select(SNAPSHOTS.schema.names))
    )
    return snapshots.read_at(published, as_of_times)
