"""Catch up after an outage by loading all pending runs of the four ingestion jobs into one store.

Jobs run in weekday schedule order, and each processes all of its pending runs in a single pass.
Merges rank rows by run time, so the result matches a run-by-run replay, while each affected
partition is rewritten once instead of once per run.

Each batch is recorded in a ledger once processed. A restart skips recorded batches unless more of their
responses have landed since. Adjusted bars and metrics are updated last, once the splits and validation
results of all jobs are available, and only where their inputs have changed.
"""

from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, when

from tapehouse.jobs import (
    corporate_actions,
    daily_bars,
    daily_metrics,
    economic_indicators,
    option_chains,
)
from tapehouse.jobs.gate import filter_by_batches
from tapehouse.operators.rows import join_skewed
from tapehouse.schemas import TIMESTAMP, LONG, STRING, schema_of
from tapehouse.session import run_concurrently, staged
from tapehouse.sources import indicators
from tapehouse.sources.tables import read_payloads
from tapehouse.storage.catalog import VERDICTS
from tapehouse.storage.spec import ExpressionPartitioning, TableSpec
from tapehouse.storage.store import Store

SCHEDULE = (option_chains, economic_indicators, daily_bars, corporate_actions)

RUN_LEDGER = TableSpec(
    "run_ledger",
    schema_of(
        job=STRING, batch_id=LONG, run_at=TIMESTAMP, responses=LONG, observations=LONG
    ),
    keys=("job", "batch_id"),
    layout=ExpressionPartitioning("of_job", "job"),
)


def run(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Load pending batches for New York dates `first` to `last` and return the outcomes of all recorded batches."""
    store = Store(spark, store_dir, data_dir)
    payloads = _with_job(read_payloads(spark, data_dir, first, last))
    landed_batches = payloads.groupBy("job", "batch_id").agg(
        F.max("run_at").alias("run_at"), count_distinct("payload_id").alias("responses")
    )
    with staged(
        landed_batches.join(
            store[RUN_LEDGER].read(), [*RUN_LEDGER.keys, "responses"], "left_anti"
        )
    ) as pending_batches:
        for job in SCHEDULE:
            batches = pending_batches.filter(col("job") == job.NAME)
            if not batches.isEmpty():
                _load_batches(
                    store, job, payloads.filter(col("job") == job.NAME), batches
                )
    run_concurrently(
        spark,
        lambda: corporate_actions.restate_bars(store),
        lambda: daily_metrics.update_metrics_for_run_dates(
            store, payloads.filter(col("job") == daily_bars.NAME)
        ),
    )
    return get_batch_outcomes(store)


def get_batch_outcomes(store: Store) -> DataFrame:
    """Return each ledger batch's outcome: `loaded`, `refused` (failed validation) or `skipped` (no usable data due)."""
    validation_results = (
        store[VERDICTS]
        .read()
        .withColumns({"job": col("dag_id"), "batch_id": col("run_id").cast("bigint")})
    )
    passed = col("validation_success")
    outcome = (
        when(passed | (col("observations") > 0), "loaded")
        .when(~passed, "refused")
        .otherwise("skipped")
    )
    ledger = (
        store[RUN_LEDGER].read().join(validation_results, list(RUN_LEDGER.keys), "left")
    )
    return ledger.select(
        *RUN_LEDGER.keys,
        "run_at",
        "responses",
        outcome.alias("outcome"),
        "errors",
        "warnings"
    )


def _load_batches(
    store: Store, job: ModuleType, payloads: DataFrame, batches: DataFrame
) -> None:
    """Load the given batches for a job and record them in the ledger."""
    pending_payloads = filter_by_batches(payloads, batches)
    if job is not economic_indicators:
        job.load(store, pending_payloads)
        store[RUN_LEDGER].replace(batches)
        return
    # Missing series are detected per run, so include the run's earlier batches. This job has no validation
    # result, so the observation count determines the outcome.
    run_payloads = join_skewed(
        payloads, pending_payloads.select("run_at").distinct(), ["run_at"], "left_semi"
    )
    with staged(indicators.parse_all_series(run_payloads)) as series:
        economic_indicators.load_series(store, series)
        counts = (
            indicators.explode_observations(series)
            .groupBy("batch_id")
            .agg(count("*").alias("observations"))
        )
        store[RUN_LEDGER].replace(batches.join(counts, "batch_id", "left"))


def _with_job(payloads: DataFrame) -> DataFrame:
    job_name = coalesce(
        *[when(col("feed").isin(*job.FEEDS), job.NAME) for job in SCHEDULE]
    )
    return payloads.withColumn("job", job_name).dropna(subset="job")
