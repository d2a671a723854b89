"""Daily corporate actions job: load a year of dividends and splits, then update the split-adjusted price history."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from tapehouse.jobs.gate import QualityGate, filter_batches_containing
from tapehouse.operators.merge import build_version
from tapehouse.operators.splits import adjust_for_splits
from tapehouse.quality.rules import ERROR, verdicts
from tapehouse.schemas import DATE, SPLIT_RATIO, STRING, schema_of
from tapehouse.session import staged
from tapehouse.sources import actions
from tapehouse.sources.tables import filter_feed, read_payloads
from tapehouse.storage.catalog import ADJUSTED_BARS, BARS, DIVIDENDS, SPLITS
from tapehouse.storage.spec import SINGLE_PARTITION, TableSpec
from tapehouse.storage.store import Store

NAME = "corporate_actions"
FEEDS = (actions.FEED,)

# Tracks the splits already applied to the adjusted bars.
APPLIED_SPLITS = TableSpec(
    "applied_splits",
    schema_of(ticker=STRING, ex_date=DATE, split_ratio=SPLIT_RATIO),
    SPLITS.keys,
    SINGLE_PARTITION,
)


def run(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Load runs from `data_dir` for New York dates `first` to `last` and return the adjusted bars."""
    store = Store(spark, store_dir, data_dir)
    load(store, read_payloads(spark, data_dir, first, last))
    restate_bars(store)
    return store[ADJUSTED_BARS].read()


def load(store: Store, payloads: DataFrame) -> None:
    """Validate each batch's failure rate, record the result and upsert recent actions from passing batches."""

    def read_history(invalidated_rows: DataFrame) -> DataFrame:
        landed_payloads = filter_feed(store.with_landed(payloads), actions.FEED)
        return actions.parse_responses(
            filter_batches_containing(
                landed_payloads, invalidated_rows.select("ticker").toDF("source_key")
            )
        )

    targets = [(DIVIDENDS, dividend_updates), (SPLITS, split_updates)]
    with staged(actions.parse_responses(payloads)) as responses:
        QualityGate(NAME, _validate_responses, targets).load(
            store, responses, read_history
        )


def dividend_updates(responses: DataFrame) -> DataFrame:
    """Extract recent dividends from parsed responses. The feed has no payment date, so updates clear the stored one."""
    return _build_updates(
        actions.extract_dividends(actions.get_recent_actions(responses))
    )


def split_updates(responses: DataFrame) -> DataFrame:
    """Extract recent splits from parsed responses."""
    return _build_updates(actions.extract_splits(actions.get_recent_actions(responses)))


def restate_bars(store: Store) -> None:
    """Recompute adjusted bars from the raw bars and all splits, so a rerun never applies a split twice.

    Only stale partitions are rewritten: months whose raw bars changed, and months that start before a changed
    split in that ticker's bucket.
    """
    adjusted_table = store[ADJUSTED_BARS]
    applied_table = store[APPLIED_SPLITS]
    splits = store[SPLITS].read().select(APPLIED_SPLITS.schema.names)
    with store.changes(ADJUSTED_BARS, BARS) as changed_months:
        if not adjusted_table.is_created():
            applied_table.replace_partitions(splits, applied_table.partitions().keys())
            adjusted_table.replace_partitions(
                adjust_for_splits(store[BARS].read(), splits)
            )
            return
        applied_table.recover()
        with staged(
            splits.exceptAll(applied_table.read()).union(
                applied_table.read().exceptAll(splits)
            )
        ) as changed_splits:
            cutoff_by_bucket = dict(
                changed_splits.groupBy(ADJUSTED_BARS.layout.bucket())
                .agg(F.max("ex_date").cast("string"))
                .collect()
            )
            if cutoff_by_bucket:
                # The applied ratio of these splits is unknown until the rewrite completes, so record it as null.
                applied_table.replace(changed_splits.drop("split_ratio").distinct())
        if stale_partitions := _find_stale_partitions(
            changed_months, cutoff_by_bucket, adjusted_table.partitions()
        ):
            raw_bars = store[BARS].rows_in(
                {name.split("_")[0] for name in stale_partitions}
            )
            adjusted_bars = adjust_for_splits(
                raw_bars.filter(ADJUSTED_BARS.partition().isin(stale_partitions)),
                splits,
            )
            adjusted_table.replace_partitions(adjusted_bars, stale_partitions)
        if cutoff_by_bucket:
            applied_table.replace_partitions(splits, applied_table.partitions().keys())


def _find_stale_partitions(
    changed_months: set[str],
    cutoff_by_bucket: dict[str, str],
    existing_partitions: Iterable[str],
) -> set[str]:
    """Return all partitions of `changed_months`, plus existing ones that start before their bucket's cutoff date."""
    stale_partitions = {
        f"{month}_{bucket}"
        for month in changed_months
        for bucket in range(ADJUSTED_BARS.layout.buckets)
    }
    partition_keys = (name.split("_") for name in existing_partitions)
    return stale_partitions | {
        f"{month}_{bucket}"
        for month, bucket in partition_keys
        if month < cutoff_by_bucket.get(bucket, "")
    }


def _validate_responses(responses: DataFrame) -> DataFrame:
    rule_results = actions.compute_failure_rates(responses).select(
        "batch_id",
        lit("failure_rate").alias("rule"),
        lit(ERROR).alias("severity"),
        col("failed").alias("violations"),
        col("requested").alias("total"),
        (~col("passed")).alias("triggered"),
        col("run_at").alias("validated_at"),
    )
    return verdicts(rule_results, "corporate actions")


def _build_updates(records: DataFrame) -> DataFrame:
    version = build_version("run_at", "payload_id", unix_micros("effective_at"))
    return records.withColumns({"created_at": col("run_at"), "version": version})
