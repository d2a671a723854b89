"""Fast, exact price arithmetic using integer ticks.

Prices have four decimal places and at most twelve digits, so their tick values are integers that a double
represents exactly. Threshold comparisons in ticks have no rounding error and equal ratios produce equal
doubles, at a fraction of the cost of decimal division.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, try_divide

TICKS_PER_UNIT = 10_000


def to_ticks(price: Column | str) -> Column:
    """Convert a price to an integer number of ticks (0.0001), stored as a double."""
    return rint(
        (col(price) if isinstance(price, str) else price).cast("double")
        * TICKS_PER_UNIT
    )


def change(start: Column | str, end: Column | str) -> Column:
    """Return the relative change (end - start) / start, or null if `start` is 0."""
    return try_divide(to_ticks(end) - to_ticks(start), to_ticks(start))


def change_pct(start: Column | str, end: Column | str) -> Column:
    """Return the percentage change from `start` to `end`, or null if `start` is 0."""
    return try_divide((to_ticks(end) - to_ticks(start)) * 100, to_ticks(start))


def change_exceeds_pct(
    start: Column | str, end: Column | str, threshold_pct: float
) -> Column:
    """Check whether `end` differs from a non-negative `start` by strictly more than `threshold_pct` percent."""
    return (to_ticks(start) >= 0) & (
        F.abs(to_ticks(end) - to_ticks(start)) * 100 > to_ticks(start) * threshold_pct
    )


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is 0."""
    return try_divide(part * 100.0, total)
