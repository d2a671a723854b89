"""Standalone validation: run a quality suite on parsed rows and log the results without loading the data."""

from pyspark.sql import DataFrame

from tapehouse.functions.clock import get_utc_date_range
from tapehouse.quality import bars, quotes
from tapehouse.quality.rules import verdicts
from tapehouse.session import checkpoint
from tapehouse.storage.catalog import VERDICTS
from tapehouse.storage.store import Store

ARRIVALS_JOB = "bar_arrivals"
POLLS_JOB = "option_quotes"


def validate_arrivals(store: Store, arrivals: DataFrame) -> DataFrame:
    """Validate each batch of incoming bars, log the results under `ARRIVALS_JOB`, and return the findings."""
    return _record_validation_results(
        store,
        ARRIVALS_JOB,
        bars.validate_bars(arrivals),
        bars.DATASET,
        arrivals,
        "run_at",
    )


def validate_polls(store: Store, polled_quotes: DataFrame) -> DataFrame:
    """Validate each batch of polled quotes, log the results under `POLLS_JOB`, and return the findings."""
    return _record_validation_results(
        store,
        POLLS_JOB,
        quotes.validate_quotes(polled_quotes),
        quotes.DATASET,
        polled_quotes,
        "received_at",
    )


def _record_validation_results(
    store: Store,
    job: str,
    findings: DataFrame,
    dataset: str,
    df: DataFrame,
    time_col: str,
) -> DataFrame:
    findings = checkpoint(findings)
    dates = get_utc_date_range(df, time_col) if store[VERDICTS].is_created() else ()
    store.log_verdicts(job, verdicts(findings, dataset), *dates)
    return findings
