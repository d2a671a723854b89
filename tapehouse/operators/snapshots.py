"""JSON cache entries with a TTL for fast lookups, stored as rows of `cache_key`, `value` and `expires_at`.

These functions build and read the entries. The store persists them in its snapshot table, from which they
can be served or copied to any key-value cache.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    format_string,
    from_json,
    json_array_length,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType

from tapehouse import schemas
from tapehouse.functions.clock import instant, add_seconds
from tapehouse.operators.health import compute_bar_stats
from tapehouse.operators.options import newest_chains
from tapehouse.operators.prices import get_latest_bars, filter_latest_date
from tapehouse.operators.rows import get_last_per_key
from tapehouse.operators.timeline import join_max_as_of
from tapehouse.schemas import (
    BAR_VALUES,
    DATE,
    DOUBLE,
    TIMESTAMP,
    LONG,
    PRICE,
    STRING,
    schema_of,
)

_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "false",
}


@dataclass(frozen=True)
class SnapshotKind:
    """A type of snapshot, defined by its cache key format, TTL and payload schema."""

    key_format: str
    ttl_seconds: int
    schema: DataType

    def key(self, *parts: Column | str) -> Column:
        """Build the cache key by formatting `key_format` with the given columns."""
        return format_string(self.key_format, *parts).alias("cache_key")

    def owns_key(self) -> Column:
        """Check whether a row's `cache_key` has this kind's prefix."""
        return col("cache_key").startswith(self.key_format.partition("%s")[0])

    def entry(
        self, key_parts: list[str], payload: Column, published_at: Column | str
    ) -> list[Column]:
        """Build the `cache_key`, `value` and `expires_at` columns of a snapshot row."""
        expires_at = add_seconds(published_at, self.ttl_seconds)
        return [
            self.key(*key_parts),
            to_json(payload, _JSON_OPTIONS).alias("value"),
            expires_at.alias("expires_at"),
        ]

    def content(self) -> Column:
        """Parse a row's JSON `value` using this kind's schema."""
        return from_json("value", self.schema, _JSON_OPTIONS).alias("content")


# Snapshot consumers depend on these key formats and TTLs (in seconds).
PRICES = SnapshotKind(
    "price:latest:%s",
    900,
    schema_of(
        close=PRICE,
        open=PRICE,
        high=PRICE,
        low=PRICE,
        volume=LONG,
        date=DATE,
        timestamp=TIMESTAMP,
    ),
)
CHAINS = SnapshotKind(
    "Options:%s:snapshot",
    900,
    ArrayType(
        schema_of(
            expiration=DATE, strike=PRICE, option_type=STRING, **schemas.QUOTE_COLUMNS
        )
    ),
)
MARKET_STATS = SnapshotKind(
    "market:stats:latest",
    300,
    schema_of(
        date=DATE, tickers_collected=LONG, avg_volume=DOUBLE, large_movers_count=LONG
    ),
)
VERDICTS = SnapshotKind(
    "validation:%s:%s", 86_400, schemas.INPUT_SCHEMAS["quality_log"]
)


def build_price_snapshots(
    bars: DataFrame, published_at: datetime, kind: SnapshotKind = PRICES
) -> DataFrame:
    """Build one snapshot per ticker from its latest bar."""
    return build_price_entries(
        get_latest_bars(bars).withColumn("timestamp", instant(published_at)), kind
    )


def build_price_entries(
    latest_bars: DataFrame, kind: SnapshotKind = PRICES
) -> DataFrame:
    """Build snapshot rows from one bar per ticker, using each bar's `timestamp` as its publish time."""
    return latest_bars.select(
        kind.entry(["ticker"], struct(*kind.schema.names), "timestamp")
    )


def build_chain_snapshots(quotes: DataFrame, kind: SnapshotKind = CHAINS) -> DataFrame:
    """Build one snapshot per ticker from its latest chain, with the chain's `quoted_at` and number of `contracts`.

    The payload has one element per option in a single poll, so it does not grow with the number of polls.
    """
    chain = sort_array(collect_list(struct(*kind.schema.elementType.names)))
    chains = (
        newest_chains(quotes)
        .groupBy("ticker")
        .agg(
            chain.alias("chain"),
            count("*").alias("contracts"),
            F.max("quoted_at").alias("quoted_at"),
            F.max("received_at").alias("received_at"),
        )
    )
    return chains.select(
        *kind.entry(["ticker"], col("chain"), "received_at"), "quoted_at", "contracts"
    )


def build_market_stats_snapshot(
    bars: DataFrame, published_at: datetime, kind: SnapshotKind = MARKET_STATS
) -> DataFrame:
    """Build a single snapshot with the bar count, mean volume and number of large movers for the latest date."""
    metrics = [
        coalesce(F.max(name), lit(0)).alias(name)
        for name in kind.schema.names
        if name != "date"
    ]
    stats = compute_bar_stats(filter_latest_date(bars)).agg(
        F.max("date").alias("date"), *metrics
    )
    return stats.select(
        kind.entry([], struct(*kind.schema.names), instant(published_at))
    )


def build_validation_snapshots(
    quality_log: DataFrame,
    as_of: datetime,
    kind: SnapshotKind = VERDICTS,
    one_per_key: bool = False,
) -> DataFrame:
    """Build a snapshot of each job run's latest validation result up to `as_of`, preferring the most severe on ties.

    IDs containing colons can cause cache key collisions. With `one_per_key`, colliding runs are deduplicated.
    """
    keys = ["dag_id", "run_id"]
    results = quality_log.dropna(subset=keys).filter(
        col("validation_timestamp") <= instant(as_of)
    )
    order_by = (
        "validation_timestamp",
        ~col("validation_success"),
        "error_count",
        "warning_count",
        "dag_id",
    )
    latest = get_last_per_key(
        results.select("*", kind.key(*keys)),
        ["cache_key"] if one_per_key else keys,
        *order_by,
    )
    return latest.select(
        kind.entry(keys, struct(*kind.schema.names), "validation_timestamp")
    )


def is_expired(as_of: datetime) -> Column:
    """Check whether a snapshot row has expired at `as_of`."""
    return col("expires_at") <= instant(as_of)


def read_at(snapshots: DataFrame, read_times: Sequence[datetime]) -> DataFrame:
    """Read each snapshot at each of `read_times`, with the main metric for its `kind`. Expired values are null."""
    kinds = {
        "price": PRICES,
        "chain": CHAINS,
        "market": MARKET_STATS,
        "verdict": VERDICTS,
    }
    kind = coalesce(
        *(when(snapshot_kind.owns_key(), name) for name, snapshot_kind in kinds.items())
    )
    payload_cols = {
        "value": col("value"),
        "close": when(PRICES.owns_key(), PRICES.content()["close"]),
        "contracts": when(CHAINS.owns_key(), json_array_length("value").cast(LONG)),
        "tickers_collected": when(
            MARKET_STATS.owns_key(), MARKET_STATS.content()["tickers_collected"]
        ),
        "validation_success": when(
            VERDICTS.owns_key(), VERDICTS.content()["validation_success"]
        ),
    }
    reads = snapshots.withColumns(payload_cols).withColumn(
        "read_at", explode(array(*map(instant, read_times)))
    )
    expired = col("expires_at") <= col("read_at")
    value_cols = (when(~expired, col(name)).alias(name) for name in payload_cols)
    return reads.select(
        "cache_key",
        "read_at",
        kind.alias("kind"),
        "expires_at",
        expired.alias("expired"),
        *value_cols,
    )


def look_up_snapshots(
    lookups: DataFrame, snapshots: DataFrame, kind: SnapshotKind, as_of: datetime
) -> DataFrame:
    """Add the parsed `content` for each row's `cache_key`, or null if the snapshot is missing or expired."""
    unexpired = snapshots.filter(~is_expired(as_of)).select("cache_key", kind.content())
    return lookups.join(unexpired, "cache_key", "left")


def read_validation_snapshots(snapshots: DataFrame, as_of: datetime) -> DataFrame:
    """Read all published validation results at `as_of`. Outcome columns are null for expired results."""
    results = snapshots.filter(VERDICTS.owns_key())
    outcome_cols = ("validation_success", "error_count", "warning_count")
    return results.select("*", VERDICTS.content()).select(
        "content.dag_id",
        "content.run_id",
        "cache_key",
        "expires_at",
        is_expired(as_of).alias("expired"),
        *[
            when(~is_expired(as_of), col("content")[name]).alias(name)
            for name in outcome_cols
        ],
    )


def replay_price_lookups(
    requests: DataFrame, arrivals: DataFrame, ttl_seconds: int = PRICES.ttl_seconds
) -> DataFrame:
    """Replay logged requests against the price snapshot as of request time, marking each hit, expired or absent.

    Every arrival without nulls counts as a cache write. All writes refresh the TTL, but only writes for the
    latest date update the price.
    """
    writes = arrivals.dropna().select(
        "ticker",
        col("run_at").alias("ts"),
        col("run_at").alias("written_at"),
        struct("date", "run_at", "arrival_id", *BAR_VALUES).alias("bar"),
    )
    lookups = requests.select("request_id", "ticker", "ts").distinct()
    is_hit = col("ts") < add_seconds("written_at", ttl_seconds)
    return join_max_as_of(
        lookups, writes, "ticker", "ts", ["written_at", "bar"]
    ).select(
        "request_id",
        "ticker",
        when(is_hit, "hit")
        .when(~is_hit, "expired")
        .otherwise("absent")
        .alias("status"),
        *[when(is_hit, col("bar")[name]).alias(name) for name in ("date", *BAR_VALUES)],
    )
