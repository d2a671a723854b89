"""Maintain one quote per option and 15-minute window, during market hours only."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tapehouse.operators.merge import build_version
from tapehouse.operators.options import filter_complete_quotes, with_quarter_hour
from tapehouse.operators.trading_calendar import filter_market_hours
from tapehouse.schemas import (
    TIMESTAMP,
    OPTION_COLUMNS,
    OPTION_KEY,
    QUOTE_COLUMNS,
    QUOTE_VALUES,
    schema_of,
)
from tapehouse.storage.catalog import CALENDAR
from tapehouse.storage.spec import PeriodPartitioning, TableSpec
from tapehouse.storage.store import Store
from tapehouse.streaming.sink import start_foreach_batch

SOURCE = "option_quotes"
TABLE = TableSpec(
    "option_snapshots",
    schema_of(
        **OPTION_COLUMNS,
        window_start=TIMESTAMP,
        quoted_at=TIMESTAMP,
        **QUOTE_COLUMNS,
        created_at=TIMESTAMP
    ),
    keys=(*OPTION_KEY, "window_start"),
    layout=PeriodPartitioning("day", "window_start"),
    replaced=("quoted_at", *QUOTE_VALUES),
)


def start(
    quotes_df: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream of polled quotes into the snapshot table, keeping the latest quote in each 15-minute window."""
    valid_df = filter_market_hours(
        filter_complete_quotes(quotes_df), store[CALENDAR].read(), "quoted_at"
    )
    metadata_columns = {
        "created_at": col("received_at"),
        "version": build_version("quoted_at", "quote_id"),
    }
    updates_df = with_quarter_hour(valid_df).withColumns(metadata_columns)
    return start_foreach_batch(
        updates_df,
        store,
        TABLE.name,
        lambda batch_df, _: store[TABLE].upsert(batch_df),
        every,
    )
