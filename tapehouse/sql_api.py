"""Tables, views and functions for analysts using Spark SQL. All are temporary and session-scoped."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapehouse.operators import prices
from tapehouse.operators.health import compute_health_summary
from tapehouse.operators.splits import adjust_for_splits
from tapehouse.storage import catalog
from tapehouse.storage.spec import PeriodPartitioning
from tapehouse.storage.store import Store
from tapehouse.storage.table import Table

_LATEST_PRICE_DDL = """
CREATE OR REPLACE TEMPORARY FUNCTION get_latest_price(symbol STRING)
RETURNS TABLE (ticker STRING, date DATE, close DECIMAL(12, 4), volume BIGINT)
RETURN SELECT ticker, date, price, volume FROM v_latest_prices WHERE ticker = symbol
"""

_RETURN_BETWEEN_DDL = """
CREATE OR REPLACE TEMPORARY FUNCTION return_between(
    history ARRAY<STRUCT<date DATE, close DOUBLE>>, first_day DATE, last_day DATE
)
RETURNS DOUBLE
RETURN 100 * try_divide(
    array_max(filter(history, bar -> bar.date <= last_day)).close,
    array_min(filter(history, bar -> bar.date >= first_day)).close
) - 100
"""

# Collect each ticker's closes into one array, bounded by the calendar, so a call is an equi-join with a single match.
# Filtering by date inside the subquery would make Spark join every bar with every requested date.
_PERIOD_RETURN_DDL = """
CREATE OR REPLACE TEMPORARY FUNCTION calculate_returns(symbol STRING, first_day DATE, last_day DATE)
RETURNS DOUBLE
RETURN return_between(
    (SELECT collect_list(struct(date, double(close) AS close)) FROM v_adjusted_bars WHERE ticker = symbol),
    first_day,
    last_day
)
"""


def register_tables(tables: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def register_views(spark: SparkSession) -> None:
    """Register `v_latest_prices` and `v_top_movers` on top of the registered `daily_bars` table."""
    bars = spark.table("daily_bars")
    register_tables(
        {
            "v_latest_prices": prices.latest_prices(bars),
            "v_top_movers": prices.get_top_movers(bars),
        }
    )


def register_functions(spark: SparkSession) -> None:
    """Register two SQL lookup functions and their views. Requires `daily_bars` and `stock_splits` to be registered.

    `get_latest_price(ticker)` returns a table with the ticker's latest bar, or no rows if it has none.
    `calculate_returns(ticker, start, end)` returns the split-adjusted percentage return for a period, or null.
    """
    register_views(spark)
    register_tables(
        {
            "v_adjusted_bars": adjust_for_splits(
                spark.table("daily_bars"), spark.table("stock_splits")
            )
        }
    )
    for ddl in (_LATEST_PRICE_DDL, _RETURN_BETWEEN_DDL, _PERIOD_RETURN_DDL):
        spark.sql(ddl)


def open_store(store: Store) -> None:
    """Register the current state of a store's tables, along with all views, functions and `v_health_summary`.

    Each table also exposes its partition column, such as `month` or `day`. Filtering on that column, or on a
    single date or timestamp, enables partition pruning.
    """
    specs = (
        *catalog.SEEDED_TABLES,
        catalog.QUOTES,
        catalog.SNAPSHOTS,
        catalog.CHAIN_SNAPSHOTS,
    )
    register_tables(
        {spec.name: _read_with_partition_filter(store[spec]) for spec in specs}
    )
    log = store.quality_log()
    metrics = store.metric_history()
    register_tables(
        {
            "quality_log": log,
            "metric_history": metrics,
            "v_health_summary": compute_health_summary(metrics, log),
        }
    )
    register_functions(store.spark)
    register_tables(
        {"v_top_movers": prices.get_top_movers(_read_latest_month(store[catalog.BARS]))}
    )


def _read_with_partition_filter(table: Table) -> DataFrame:
    """Read a table with an always-true filter that lets Spark prune partitions on `date = ...` by constant propagation."""
    df = table.read(with_partition=True)
    layout = table.spec.layout
    partition_filter = col(layout.name).eqNullSafe(layout.value(table.spec.schema))
    return df.filter(partition_filter) if isinstance(layout, PeriodPartitioning) else df


def _read_latest_month(bars: Table) -> DataFrame:
    monthly_bars = (
        bars.rows_in({month}) for month in sorted(bars.partitions(), reverse=True)
    )
    return next((df for df in monthly_bars if not df.isEmpty()), bars.read())
