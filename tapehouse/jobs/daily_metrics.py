"""Metrics job: compute daily data health metrics and store one row per date and metric."""

from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, unix_micros, when

from tapehouse.functions.clock import instant, market_date
from tapehouse.operators import health
from tapehouse.operators.trading_calendar import build_date_spine
from tapehouse.session import checkpoint
from tapehouse.storage.catalog import BARS, METRICS, UNIVERSE, VERDICTS
from tapehouse.storage.store import Store


def run(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    first: date | None = None,
    last: date | None = None,
    *,
    as_of: datetime,
) -> DataFrame:
    """Update metrics from `first` to `last`, evaluated at `as_of`, and return one wide row per date."""
    return update_metrics(Store(spark, store_dir, data_dir), as_of, first, last)


def update_metrics(
    store: Store, as_of: datetime, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Compute and overwrite the metrics for every calendar date in the range.

    An omitted bound defaults to the first or last bar date. The returned values are not rounded.
    """
    bars = store[BARS].read(first, last)
    days = build_date_spine(bars, first=first, last=last).withColumn(
        "as_of", instant(as_of)
    )
    return _compute_and_store_metrics(store, days, bars, store.quality_log(first, last))


def update_metrics_for_run_dates(
    store: Store, payloads: DataFrame, as_of: datetime | None = None
) -> None:
    """Update metrics for the New York run dates in `payloads`, by default as of each date's latest run.

    Existing metrics are recomputed with their original as-of time if that month's bars or validation results
    have changed. Bars that arrived after that time are excluded from freshness, so run order has no effect.
    """

    def collect_max_time_by_date(
        df: DataFrame, date_col: Column, time_col: Column
    ) -> dict[date, int]:
        return dict(df.groupBy(date_col).agg(unix_micros(F.max(time_col))).collect())

    def get_month_partition(day: date) -> str:
        return str(day.replace(day=1))

    run_times = collect_max_time_by_date(
        payloads, market_date("run_at"), instant(as_of) if as_of else col("run_at")
    )
    with store.changes(METRICS, BARS, VERDICTS) as changed_months:
        stored_times = {}
        if store[METRICS].is_created():
            years = {
                f"{month[:4]}-01-01"
                for month in (*changed_months, *map(get_month_partition, run_times))
            }
            stored_times = collect_max_time_by_date(
                store[METRICS].rows_in(years), col("date"), col("created_at")
            )
        pending = {
            day: ts
            for day, ts in (stored_times | run_times).items()
            if get_month_partition(day) in changed_months or stored_times.get(day) != ts
        }
        if pending:
            as_of_times = pa.table(
                {
                    "date": list(pending),
                    "as_of": pa.array(pending.values(), pa.timestamp("us", "UTC")),
                }
            )
            days = store.spark.createDataFrame(as_of_times)
            bars = (
                store[BARS]
                .rows_in(set(map(get_month_partition, pending)))
                .join(broadcast(days), "date")
            )
            masked_bars = bars.withColumn(
                "created_at", when(col("created_at") <= col("as_of"), col("created_at"))
            )
            _compute_and_store_metrics(
                store, days, masked_bars, store.quality_log(min(pending), max(pending))
            )


def _compute_and_store_metrics(
    store: Store, days: DataFrame, bars: DataFrame, quality_log: DataFrame
) -> DataFrame:
    metrics = checkpoint(
        health.compute_daily_metrics(days, bars, store[UNIVERSE].read(), quality_log)
    )
    store[METRICS].replace(
        health.unpivot_metrics(metrics).join(days.toDF("date", "created_at"), "date"),
        by=["date"],
    )
    return metrics
