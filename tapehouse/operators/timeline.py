"""Skew-resistant ordered window operations.

A window partitioned by key sends all of the key's rows to one task. These operations split each key into
time slices, process the slices in parallel, and exchange only one or two rows per slice.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit, struct, when

from tapehouse.functions.clock import floor_time

# A key has at most 525,600 slices a year, and even a very busy minute is a small share of its rows.
SLICE_SECONDS = 60


def with_previous(
    df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    tiebreak_col: str,
    value_cols: Sequence[str],
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Add `previous`, a struct of `value_cols` from the preceding row with the same key.

    Rows are ordered by (`time_col`, `tiebreak_col`), nulls first. `previous` is null for a key's first row.
    """
    value_struct = struct(*value_cols)
    slice_window = Window.partitionBy(*key_cols, "slice").orderBy(
        time_col, tiebreak_col
    )
    sliced = df.withColumn("slice", floor_time(time_col, slice_seconds)).withColumns(
        {
            "previous": lag(value_struct).over(slice_window),
            "has_next": lead(lit(True), 1, False).over(slice_window),
        }
    )
    # The first and last rows of a key's slices share one partition; interior rows stay partitioned by slice.
    is_interior = col("previous").isNotNull() & col("has_next")
    boundary_window = Window.partitionBy(
        *key_cols, when(is_interior, col("slice"))
    ).orderBy(time_col, tiebreak_col)
    return sliced.select(
        *df.columns,
        coalesce("previous", lag(value_struct).over(boundary_window)).alias("previous")
    )


def join_max_as_of(
    probes: DataFrame,
    events: DataFrame,
    key_col: str,
    time_col: str,
    value_cols: Sequence[str],
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """As-of join each probe row to the maximum of each of `value_cols` over its key's events at or before its time.

    Both sides must have `key_col` and `time_col`. The values are null if no event matches.
    """
    time_slice = floor_time(time_col, slice_seconds).alias("slice")
    max_exprs = [F.max(name).alias(name) for name in value_cols]
    events = (
        events.filter(col(key_col).isNotNull())
        .groupBy(key_col, time_slice, time_col)
        .agg(*max_exprs)
    )

    prior_slices_window = (
        Window.partitionBy(key_col)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_maxima = (
        events.unionByName(probes.select(key_col, time_slice), allowMissingColumns=True)
        .groupBy(key_col, "slice")
        .agg(*max_exprs)
        .withColumns(
            {
                time_col: col("slice"),
                **{name: F.max(name).over(prior_slices_window) for name in value_cols},
            }
        )
    )

    running_window = (
        Window.partitionBy(key_col, "slice")
        .orderBy(time_col, "is_probe")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        probes.select("*", time_slice, lit(True).alias("is_probe"))
        .unionByName(
            events.unionByName(prior_maxima).withColumn("is_probe", lit(False)),
            allowMissingColumns=True,
        )
        .withColumns({name: F.max(name).over(running_window) for name in value_cols})
        .filter("is_probe")
        .select(*probes.columns, *value_cols)
    )
