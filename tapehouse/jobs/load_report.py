"""Run the bar, backfill and indicator loads against one store and report daily row counts."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from tapehouse.functions.clock import market_date
from tapehouse.jobs import backfill, economic_indicators, loads
from tapehouse.schemas import BAR_KEY
from tapehouse.session import checkpoint, run_concurrently, staged
from tapehouse.sources import bars_csv, indicators
from tapehouse.sources.tables import filter_feed
from tapehouse.storage.catalog import BARS, INDICATORS
from tapehouse.storage.store import Store

# Target table for each load, in daily execution order.
LOADS = {
    "upsert_bars": BARS,
    "backfill_bars_job": BARS,
    "economic_indicators_job": INDICATORS,
}
_KEY_COLUMNS = ["table", "name", "date"]


def run(store: Store, arrivals: DataFrame, payloads: DataFrame) -> DataFrame:
    """Run all loads and return one row per `job` and New York `run_date` that had input.

    `records` is the number of valid rows. `keys_added` and `keys_matched` count their new and existing distinct
    keys, and `table_rows` is the table's row count after the load. Each new key is attributed to the first load
    that contains it, so a single pass produces the same counts and tables as running the loads day by day.
    """
    with staged(bars_csv.parse_recent_lines(payloads)) as lines, staged(
        indicators.parse_all_series(payloads)
    ) as series:
        accepted = (
            BARS.conform(arrivals)
            .filter("accepted")
            .select("arrival_id", "run_at", *BAR_KEY)
            .distinct()
        )
        records = _union_load_inputs(
            [accepted, lines, indicators.explode_observations(series)], with_keys=True
        )
        key_counts = checkpoint(
            records.groupBy(*_KEY_COLUMNS, "load").agg(count("*").alias("records"))
        )
        existing_keys = _union_all(
            store[spec].read().select(lit(spec.name), *spec.keys).toDF(*_KEY_COLUMNS)
            for spec in (BARS, INDICATORS)
        )
        new_keys = checkpoint(
            key_counts.groupBy(_KEY_COLUMNS)
            .agg(F.min("load").alias("load"))
            .join(existing_keys, _KEY_COLUMNS, "left_anti")
        )
        indicator_payloads = payloads.filter(
            col("feed").isin(*economic_indicators.FEEDS)
        )
        runs = _union_load_inputs(
            [arrivals, filter_feed(payloads, bars_csv.FEED), indicator_payloads]
        ).distinct()
        report = checkpoint(_build_report(runs, key_counts, new_keys, existing_keys))

        def load_bars() -> None:
            backfill_keys = (
                new_keys.filter("load.job = 'backfill_bars_job'")
                .select("name", "date")
                .toDF(*BAR_KEY)
            )
            backfill.load_lines(
                store, lines.join(backfill_keys, list(BAR_KEY), "left_semi")
            )
            loads.upsert_bars(store, arrivals)

        run_concurrently(
            store.spark,
            load_bars,
            lambda: economic_indicators.load_series(store, series),
        )
    return report


def _union_all(dfs) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _union_load_inputs(inputs: list[DataFrame], with_keys: bool = False) -> DataFrame:
    """Union the inputs to `LOADS`, tagged with their `table` and a `load` struct that sorts in execution order."""

    def tag_input(step: int, job: str, df: DataFrame) -> DataFrame:
        load = struct(
            market_date("run_at").alias("run_date"),
            lit(step).alias("step"),
            lit(job).alias("job"),
        )
        keys = [col(LOADS[job].keys[0]).alias("name"), "date"] if with_keys else []
        return df.select(lit(LOADS[job].name).alias("table"), load.alias("load"), *keys)

    return _union_all(
        tag_input(step, job, df) for step, (job, df) in enumerate(zip(LOADS, inputs))
    )


def _build_report(
    runs: DataFrame,
    key_counts: DataFrame,
    new_keys: DataFrame,
    existing_keys: DataFrame,
) -> DataFrame:
    input_counts = key_counts.groupBy("load").agg(
        F.sum("records").alias("records"), count("*").alias("keys")
    )
    run_counts = (
        runs.join(input_counts, "load", "left")
        .join(
            new_keys.groupBy("load").agg(count("*").alias("keys_added")), "load", "left"
        )
        .join(
            existing_keys.groupBy("table").agg(count("*").alias("rows_before")),
            "table",
            "left",
        )
        .fillna(0)
    )
    cumulative_added = F.sum("keys_added").over(
        Window.partitionBy("table").orderBy("load")
    )
    return run_counts.select(
        "load.job",
        "load.run_date",
        "records",
        "keys_added",
        (col("keys") - col("keys_added")).alias("keys_matched"),
        (col("rows_before") + cumulative_added).alias("table_rows"),
    )
