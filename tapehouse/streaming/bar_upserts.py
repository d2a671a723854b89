"""Validate incoming batches of bars and upsert those that pass into the bar table.

A batch is validated as a whole, but its files may span several micro-batches. Arrivals are therefore recorded in a
journal partitioned by run date, and each micro-batch sends all rows received so far for its batches through the same
quality gate as the batch jobs. It reads only the partitions for those batches' run dates.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set
from pyspark.sql.streaming import StreamingQuery

from tapehouse.functions.clock import utc_date
from tapehouse.jobs.gate import (
    QualityGate,
    filter_batches_containing,
    filter_by_batches,
)
from tapehouse.jobs.loads import build_bar_updates
from tapehouse.quality.bars import judge_for_loading
from tapehouse.schemas import BAR_KEY, DATE, INPUT_SCHEMAS, LONG, schema_of
from tapehouse.session import run_concurrently
from tapehouse.storage.catalog import BARS
from tapehouse.storage.spec import SINGLE_PARTITION, PeriodPartitioning, TableSpec
from tapehouse.storage.store import Store
from tapehouse.streaming.sink import start_foreach_batch

NAME = "bar_upserts"
SOURCE = "bar_arrivals"
TABLE = BARS

JOURNAL = TableSpec(
    "bar_journal",
    INPUT_SCHEMAS[SOURCE],
    ("batch_id", "arrival_id"),
    PeriodPartitioning("day", "run_at"),
)
BATCH_DAYS = TableSpec(
    "bar_batch_days",
    schema_of(batch_id=LONG, day=DATE),
    ("batch_id", "day"),
    SINGLE_PARTITION,
)
QUALITY_GATE = QualityGate(
    NAME,
    judge_for_loading,
    [(BARS, lambda bars_df: build_bar_updates(bars_df, "arrival_id"))],
)


def start(
    arrivals_df: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Load a stream of incoming bars. Corrections of any age apply, and a late batch never overwrites a newer one."""
    return start_foreach_batch(
        arrivals_df,
        store,
        NAME,
        lambda batch_df, _: load_micro_batch(store, batch_df),
        every,
    )


def load_micro_batch(store: Store, arrivals_df: DataFrame) -> None:
    """Record arrivals in the journal, then validate and load their batches. This is idempotent."""
    journal = store[JOURNAL]
    batch_days = store[BATCH_DAYS]
    run_concurrently(
        store.spark,
        lambda: journal.insert_if_absent(arrivals_df.distinct()),
        lambda: batch_days.insert_if_absent(
            arrivals_df.select("batch_id", utc_date("run_at").alias("day")).distinct()
        ),
    )
    run_dates = (
        filter_by_batches(batch_days.read(), arrivals_df)
        .agg(collect_set(col("day").cast("string")))
        .first()[0]
    )
    journaled_df = filter_by_batches(journal.rows_in(set(run_dates)), arrivals_df)
    QUALITY_GATE.load(
        store,
        journaled_df,
        history=lambda rejected_df: filter_batches_containing(
            journal.read(), rejected_df.select(*BAR_KEY)
        ),
    )
