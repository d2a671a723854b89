"""Completeness and freshness warnings for economic series. They never block a load."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    datediff,
    inline,
    lit,
    struct,
    when,
)

from tapehouse.functions.clock import utc_date

# The series required in every run, and the staleness threshold for all series.
REQUIRED_CODES = ("DFF", "T10Y2Y", "UNRATE")
MAX_AGE_DAYS = 90


def check_series(
    series: DataFrame,
    required_codes: Sequence[str] = REQUIRED_CODES,
    max_age_days: int = MAX_AGE_DAYS,
) -> DataFrame:
    """Return the latest date per run and indicator, with a `warning` if it is stale, or required but missing."""
    code = col("indicator_code")
    latest_date = col("latest_date")
    # Add null-dated placeholders to every row, so that each run has a group for every required code.
    placeholders = [
        struct(lit(name).alias("indicator_code"), lit(None).alias("latest_date"))
        for name in required_codes
    ]
    entries = array(
        struct(code, array_max("observations.date").alias("latest_date")), *placeholders
    )
    age_days = datediff(utc_date("run_at"), latest_date)
    warning = when(latest_date.isNull() & code.isin(*required_codes), "missing").when(
        age_days > max_age_days, "stale"
    )
    return (
        series.select("run_at", inline(entries))
        .groupBy("run_at", code)
        .agg(F.max(latest_date).alias("latest_date"))
        .select(
            "run_at",
            code,
            warning.alias("warning"),
            latest_date,
            age_days.alias("age_days"),
        )
        .dropna(how="all", subset=["warning", "latest_date"])
    )
