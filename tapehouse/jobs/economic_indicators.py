"""Weekly indicator job: upsert economic series and volatility closes. Revisions overwrite earlier values."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapehouse.operators.merge import build_version
from tapehouse.quality.indicators import check_series
from tapehouse.schemas import DATE, TIMESTAMP, INT, LONG, STRING, schema_of
from tapehouse.session import run_concurrently, staged
from tapehouse.sources import indicators
from tapehouse.sources.tables import read_payloads
from tapehouse.storage.catalog import INDICATORS
from tapehouse.storage.spec import PeriodPartitioning, TableSpec
from tapehouse.storage.store import Store

NAME = "economic_indicators"
FEEDS = (indicators.SERIES_FEED, indicators.VOLATILITY_FEED)

FAILED_SERIES = TableSpec(
    "failed_series",
    schema_of(
        payload_id=LONG,
        batch_id=LONG,
        run_at=TIMESTAMP,
        feed=STRING,
        source_key=STRING,
        indicator_code=STRING,
        problem=STRING,
    ),
    keys=("payload_id", "indicator_code"),
    layout=PeriodPartitioning("month", "run_at"),
)
SERIES_CHECKS = TableSpec(
    "series_checks",
    schema_of(
        run_at=TIMESTAMP,
        indicator_code=STRING,
        warning=STRING,
        latest_date=DATE,
        age_days=INT,
    ),
    keys=("run_at", "indicator_code"),
    layout=PeriodPartitioning("month", "run_at"),
)


def run(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Load the runs in `data_dir` from `first` to `last` (New York dates) and return the indicator table."""
    store = Store(spark, store_dir, data_dir)
    load(store, read_payloads(spark, data_dir, first, last))
    return store[INDICATORS].read()


def load(store: Store, payloads: DataFrame) -> int:
    """Load responses from complete runs and return the observation count."""
    with staged(indicators.parse_all_series(payloads)) as series:
        return load_series(store, series)


def load_series(store: Store, series: DataFrame) -> int:
    """Upsert all observations, including nulls. Record failed, missing and stale series without failing the load."""
    version = build_version("run_at", "payload_id")
    updates = indicators.explode_observations(series).withColumns(
        {"created_at": col("run_at"), "version": version}
    )
    checks = check_series(series.filter(col("feed") == indicators.SERIES_FEED))
    record_count, *_ = run_concurrently(
        store.spark,
        updates.count,
        lambda: store[INDICATORS].upsert(updates),
        lambda: store[FAILED_SERIES].replace(
            indicators.get_failed_series(series), by=["payload_id"]
        ),
        lambda: store[SERIES_CHECKS].replace(checks),
    )
    return record_count
