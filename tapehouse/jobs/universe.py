"""Universe job: refresh the set of tickers to ingest from the latest member lists."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tapehouse.operators.universe import refresh_universe
from tapehouse.sources import members
from tapehouse.sources.tables import filter_feed, read_payloads, read_table
from tapehouse.storage.catalog import UNIVERSE
from tapehouse.storage.store import Store


def run(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    first: date | None = None,
    last: date | None = None,
    allow_inactive: bool = False,
) -> DataFrame:
    """Rebuild and return the universe table using the latest member lists received from `first` to `last`.

    `was_active` is always derived from the universe in `data_dir`, so reruns are idempotent. Missing or empty
    lists would deactivate every ticker, so they raise `LookupError` unless `allow_inactive` is set.
    """
    member_lists = filter_feed(
        read_payloads(spark, data_dir, first, last), members.FEED
    )
    universe = refresh_universe(
        member_lists, read_table(spark, data_dir, "stock_universe")
    )
    if not allow_inactive and universe.filter("is_active").isEmpty():
        raise LookupError(
            "No member list with an active ticker has landed on the dates given."
        )
    table = Store(spark, store_dir)[UNIVERSE]
    table.replace_partitions(universe)
    return table.read()
