"""Data quality checks for daily bars."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tapehouse.functions.clock import market_date
from tapehouse.functions.prices import change_exceeds_pct
from tapehouse.operators.median import compute_exact_median
from tapehouse.operators.rows import join_skewed
from tapehouse.quality.rules import (
    Rule,
    check_columns,
    error_rule,
    evaluate_rules,
    ticker_length_rule,
    verdicts,
    warning_rule,
)
from tapehouse.schemas import BAR_COLUMNS, BAR_KEY, BAR_PRICES

DATASET = "daily bars"

# Validation thresholds and the expected ticker format.
MIN_PRICE = 0.01
MAX_PRICE = 100_000
EXTREME_MOVE_PCT = 50
LOW_VOLUME_PCT_OF_MEDIAN = 1
LOW_VOLUME_TOLERANCE_PCT = 10
TICKER_PATTERN = r"\A[A-Z]{1,5}\z"


def is_low_volume(median: Column) -> Column:
    """Return whether a bar's volume is below `LOW_VOLUME_PCT_OF_MEDIAN` percent of the given median."""
    return col("volume").cast("double") * 100 < median * LOW_VOLUME_PCT_OF_MEDIAN


def _build_row_rules(input_columns: Sequence[str]) -> list[Rule]:
    return [
        *[
            error_rule(f"null_{name}", f"{name} IS NULL")
            for name in BAR_COLUMNS
            if name in input_columns
        ],
        *[
            error_rule(f"range_{name}", f"{name} < {MIN_PRICE} OR {name} > {MAX_PRICE}")
            for name in BAR_PRICES
        ],
        *[
            error_rule(f"high_below_{name}", f"high < {name}")
            for name in ("open", "close", "low")
        ],
        *[
            error_rule(f"low_above_{name}", f"low > {name}")
            for name in ("open", "close")
        ],
        error_rule("negative_volume", "volume < 0"),
        error_rule("future_date", col("date") > market_date("run_at")),
        warning_rule(
            "extreme_move", change_exceeds_pct("open", "close", EXTREME_MOVE_PCT)
        ),
        warning_rule("ticker_format", ~col("ticker").rlike(TICKER_PATTERN)),
    ]


def _check_low_volume(bars: DataFrame) -> DataFrame:
    with_median = join_skewed(
        bars, compute_exact_median(bars, "batch_id", "volume"), ["batch_id"], "left"
    )
    rule = warning_rule(
        "low_volume", is_low_volume(col("median")), LOW_VOLUME_TOLERANCE_PCT
    )
    return evaluate_rules(with_median, [rule], "run_at")


def _check_duplicates(bars: DataFrame, keys: Sequence[str]) -> DataFrame:
    key_counts = bars.groupBy("batch_id", *keys).agg(
        count("*").alias("occurrences"), F.max("run_at").alias("run_at")
    )
    rule = warning_rule(
        "duplicate_key",
        " AND ".join(["occurrences > 1", *[f"{name} IS NOT NULL" for name in keys]]),
    )
    return evaluate_rules(key_counts, [rule], "run_at", total=F.sum("occurrences"))


def validate_bars(
    arrivals: DataFrame, extra_rules: Sequence[Rule] = (), keys: Sequence[str] = BAR_KEY
) -> DataFrame:
    """Return one validation result per batch and rule. `arrivals` are bars with `batch_id` and `run_at` columns.

    All row-level rules run in a single aggregation. Only the two cross-row checks, low volume and
    duplicate `keys`, need separate passes, and each reads just a few columns.
    """
    bars, schema_rules = check_columns(arrivals, BAR_COLUMNS)
    row_results = evaluate_rules(
        bars,
        [*schema_rules, *_build_row_rules(arrivals.columns), *extra_rules],
        "run_at",
    )
    return row_results.union(_check_low_volume(bars)).union(
        _check_duplicates(bars, keys)
    )


def judge_for_loading(arrivals: DataFrame) -> DataFrame:
    """Return a pass/fail result per batch before loading the bar table. An overlong ticker is also an error."""
    return verdicts(validate_bars(arrivals, [ticker_length_rule()]), DATASET)
