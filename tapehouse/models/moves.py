"""Open-to-close returns (moves), the shared input of the price models. They are unaffected by splits."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    size,
    sort_array,
    struct,
    unix_date,
)

from tapehouse.functions.prices import change

MIN_PROFILE_MOVES = 60


def with_moves(bars: DataFrame) -> DataFrame:
    """Filter to bars with a positive open and close, and add the fractional open-to-close return as `move`."""
    return bars.filter((col("open") > 0) & (col("close") > 0)).withColumn(
        "move", change("open", "close")
    )


def collect_move_histories(bars: DataFrame) -> DataFrame:
    """Aggregate each ticker's `moves` and epoch `days` into arrays, oldest first, with at most one entry per date."""
    history = sort_array(collect_list(struct(unix_date("date").alias("day"), "move")))
    histories = with_moves(bars).groupBy("ticker").agg(history.alias("history"))
    return histories.select(
        "ticker", col("history.day").alias("days"), col("history.move").alias("moves")
    )


def get_comparable_histories(
    bars: DataFrame, min_moves: int = MIN_PROFILE_MOVES
) -> DataFrame:
    """Return the histories with at least `min_moves` moves and non-zero variance."""
    return collect_move_histories(bars).filter(
        (size("moves") >= min_moves) & (array_min("moves") < array_max("moves"))
    )
