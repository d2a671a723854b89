"""Lookups by ticker and date against the current state of a store."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, explode, expr, sequence, trunc

from tapehouse.operators.prices import RECENT_DAYS
from tapehouse.operators.rows import join_skewed
from tapehouse.operators.splits import adjust_for_splits
from tapehouse.schemas import BAR_VALUES
from tapehouse.session import checkpoint
from tapehouse.storage.catalog import BARS, DIVIDENDS, SPLITS
from tapehouse.storage.store import Store


def get_recent_history(
    store: Store, requests: DataFrame, days: int = RECENT_DAYS
) -> DataFrame:
    """For each distinct (ticker, as_of) request, return one row per date with a split-adjusted bar or a `dividend`.

    Bars range from `days` before `as_of` to `as_of`, inclusive. Dividends have the same start but no upper bound,
    so announced dividends are included. Only the requested month range is scanned, and the month is part of the
    join key so that each request matches only bars in its own months.
    """
    lookup_keys = checkpoint(requests.select("ticker", "as_of").dropna().distinct())
    first, last = lookup_keys.agg(F.min("as_of"), F.max("as_of")).first()
    first = first and first - timedelta(days=days)
    start = date_sub("as_of", days)
    output_keys = ["ticker", "as_of", "date"]

    months = explode(sequence(trunc(start, "month"), "as_of", expr("INTERVAL 1 MONTH")))
    adjusted = adjust_for_splits(store[BARS].read(first, last), store[SPLITS].read())
    join_inputs = lookup_keys.withColumn("month", months), adjusted.withColumn(
        "month", trunc("date", "month")
    )
    bars = join_skewed(*join_inputs, ["ticker", "month"]).filter(
        col("date").between(start, col("as_of"))
    )

    stored_dividends = (
        store[DIVIDENDS]
        .read(first)
        .selectExpr("ticker", "ex_date AS date", "amount AS dividend")
    )
    dividends = join_skewed(lookup_keys, stored_dividends, ["ticker"]).filter(
        col("date") >= start
    )
    return bars.select(*output_keys, *BAR_VALUES).join(
        dividends, output_keys, "full_outer"
    )
