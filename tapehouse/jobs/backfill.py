"""Backfill gaps in the price history from landed CSV files without overwriting existing bars."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapehouse.operators.rows import get_first_per_key
from tapehouse.schemas import BAR_KEY
from tapehouse.session import staged
from tapehouse.sources import bars_csv
from tapehouse.sources.tables import read_payloads
from tapehouse.storage.catalog import BARS
from tapehouse.storage.store import Store


def run(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Load runs from `data_dir` for New York dates `first` to `last` and return the bars table."""
    store = Store(spark, store_dir, data_dir)
    load(store, read_payloads(spark, data_dir, first, last))
    return store[BARS].read()


def load(store: Store, payloads: DataFrame) -> int:
    """Insert missing bars from the past year and return the number of valid CSV lines."""
    with staged(bars_csv.parse_recent_lines(payloads)) as parsed_lines:
        load_lines(store, parsed_lines)
        return parsed_lines.count()


def load_lines(store: Store, parsed_lines: DataFrame) -> None:
    """Insert missing bars, using the earliest delivered record for each key."""
    earliest_bars = get_first_per_key(
        parsed_lines, BAR_KEY, "run_at", "payload_id", "line_number"
    )
    store[BARS].insert_if_absent(
        earliest_bars.withColumns(
            {"created_at": col("run_at"), "updated_at": col("run_at")}
        )
    )
