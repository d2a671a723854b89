"""Load pre-parsed rows. There is no batch quality gate: invalid rows are quarantined individually, with reasons."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tapehouse.operators.merge import build_version
from tapehouse.schemas import INPUT_SCHEMAS, LONG, STRING_ARRAY, extend_schema
from tapehouse.session import run_concurrently
from tapehouse.storage.catalog import BARS, QUOTES
from tapehouse.storage.spec import PeriodPartitioning, TableSpec
from tapehouse.storage.store import Store

QUARANTINED_BARS = TableSpec(
    "refused_bars",
    extend_schema(INPUT_SCHEMAS["bar_arrivals"], bad_columns=STRING_ARRAY),
    keys=("arrival_id",),
    layout=PeriodPartitioning("month", "run_at"),
)
POLLED_QUOTES = TableSpec(
    "polled_quotes", INPUT_SCHEMAS["option_quotes"], ("quote_id",), QUOTES.layout
)
CONFORMED_QUOTES = TableSpec(
    "conformed_quotes",
    extend_schema(QUOTES.schema, quote_id=LONG),
    ("quote_id",),
    QUOTES.layout,
)
QUARANTINED_QUOTES = TableSpec(
    "refused_quotes",
    extend_schema(POLLED_QUOTES.schema, bad_columns=STRING_ARRAY),
    ("quote_id",),
    QUOTES.layout,
)


def build_bar_updates(bars: DataFrame, tiebreaker_col: str) -> DataFrame:
    """Build bar table updates, timestamped with `run_at` and versioned by `run_at`, then `tiebreaker_col`."""
    run_at = col("run_at")
    return bars.withColumns(
        {
            "created_at": run_at,
            "updated_at": run_at,
            "version": build_version(run_at, tiebreaker_col),
        }
    )


def _load_or_quarantine(
    store: Store,
    df: DataFrame,
    target: TableSpec,
    quarantine: TableSpec,
    load: Callable[[DataFrame], None],
) -> int:
    """Conform `df` to `target`, pass accepted rows to `load`, quarantine the rest, and return the accepted count."""
    conformed = target.conform(df.withColumn("given", struct("*")))
    rejected = (
        conformed.filter("NOT accepted").select("given.*", "bad_columns").distinct()
    )
    accepted = conformed.filter("accepted")
    writes = lambda: load(accepted), lambda: store[quarantine].replace(rejected)
    return run_concurrently(
        store.spark, accepted.select(*quarantine.keys).distinct().count, *writes
    )[0]


def upsert_bars(store: Store, arrivals: DataFrame) -> int:
    """Upsert incoming bars and corrections of any age into the bar table and return the accepted count."""

    def upsert(accepted: DataFrame) -> None:
        store[BARS].upsert(build_bar_updates(accepted, "arrival_id"))

    return _load_or_quarantine(store, arrivals, BARS, QUARANTINED_BARS, upsert)


def upsert_quotes(store: Store, quotes: DataFrame) -> int:
    """Upsert quotes that have a bid and an ask, keeping the latest received per key. Return the accepted count."""

    def upsert(accepted: DataFrame) -> None:
        version = build_version("received_at", "quote_id")
        store[QUOTES].upsert(
            accepted.withColumns({"created_at": col("received_at"), "version": version})
        )

    two_sided = replace(
        QUOTES.constraints, required=(*QUOTES.constraints.required, "bid", "ask")
    )
    return _load_or_quarantine(
        store,
        quotes,
        replace(QUOTES, constraints=two_sided),
        QUARANTINED_QUOTES,
        upsert,
    )


def conform_quotes(store: Store, quotes: DataFrame) -> None:
    """Cast quotes to the quote table schema and store distinct rows without merging. Quarantine invalid rows."""

    def write_conformed(accepted: DataFrame) -> None:
        timestamped = accepted.withColumn("created_at", col("received_at"))
        store[CONFORMED_QUOTES].replace(
            timestamped.select(CONFORMED_QUOTES.schema.names).distinct()
        )

    _load_or_quarantine(store, quotes, QUOTES, QUARANTINED_QUOTES, write_conformed)
