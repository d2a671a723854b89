"""Per-caller request quotas.

Every request, even a rejected one, extends the life of the caller's counter, so the count resets only after
an idle gap: it applies to sessions, not fixed windows. Requests can be heavily skewed towards one caller.
They are therefore pre-aggregated into time slices shorter than the gap, which cannot contain a session
boundary, and the per-caller sort handles only one row per slice.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, row_number, when

from tapehouse.functions.clock import floor_time, add_seconds
from tapehouse.operators.timeline import SLICE_SECONDS

REQUEST_LIMIT = 1000
IDLE_SECONDS = 3600


def get_countable_requests(
    requests: DataFrame, idle_seconds: int = IDLE_SECONDS
) -> DataFrame:
    """Drop requests with a null identifier, deduplicate the rest and assign each to a time `slice`."""
    identified = requests.filter(col("identifier").isNotNull()).select(
        "request_id", "identifier", "ts"
    )
    return identified.distinct().withColumn(
        "slice", floor_time("ts", min(SLICE_SECONDS, idle_seconds))
    )


def aggregate_slice_activity(countable_requests: DataFrame) -> DataFrame:
    """Compute `first_request`, `last_request` and the number of `requests` per caller and slice."""
    return countable_requests.groupBy("identifier", "slice").agg(
        F.min("ts").alias("first_request"),
        F.max("ts").alias("last_request"),
        count("*").alias("requests"),
    )


def _with_sessions(activity: DataFrame, idle_seconds: int) -> DataFrame:
    """Add `session_start` and the count of `earlier_requests` in the session to each activity interval."""
    caller_window = Window.partitionBy("identifier").orderBy("first_request")
    running = caller_window.rowsBetween(Window.unboundedPreceding, 0)
    last_seen = F.max("last_request").over(
        caller_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    in_session = col("first_request") <= add_seconds(last_seen, idle_seconds)
    flagged = activity.withColumns(
        {
            "starts_session": ~in_session.eqNullSafe(True),
            "before": F.sum("requests").over(running) - col("requests"),
        }
    )

    def value_at_session_start(name: str) -> Column:
        return F.max(when(col("starts_session"), col(name))).over(caller_window)

    return flagged.withColumns(
        {
            "session_start": value_at_session_start("first_request"),
            "earlier_requests": col("before") - value_at_session_start("before"),
        }
    )


def number_requests(
    requests: DataFrame, limit: int = REQUEST_LIMIT, idle_seconds: int = IDLE_SECONDS
) -> DataFrame:
    """Number each request within its caller's session and flag whether the quota `allowed` it."""
    countable_requests = get_countable_requests(requests, idle_seconds)
    slices = _with_sessions(aggregate_slice_activity(countable_requests), idle_seconds)
    rank_in_slice = row_number().over(
        Window.partitionBy("identifier", "slice").orderBy("ts", "request_id")
    )
    return (
        countable_requests.join(slices, ["identifier", "slice"])
        .withColumn("request_number", col("earlier_requests") + rank_in_slice)
        .select("request_id", "identifier", "ts", "session_start", "request_number")
        .withColumn("allowed", col("request_number") <= limit)
    )


def sessionise(
    activity: DataFrame, limit: int = REQUEST_LIMIT, idle_seconds: int = IDLE_SECONDS
) -> DataFrame:
    """Merge activity intervals into sessions, including open ones, with counts of allowed and refused requests.

    An interval is a slice or a previously computed session. Intervals may overlap if no request is double-counted.
    """
    allowed_count = least(F.sum("requests"), lit(limit))
    return (
        _with_sessions(activity, idle_seconds)
        .groupBy("identifier", "session_start")
        .agg(
            F.max("last_request").alias("last_request"),
            add_seconds(F.max("last_request"), idle_seconds).alias("resets_at"),
            F.sum("requests").alias("requests"),
            allowed_count.alias("allowed"),
            (F.sum("requests") - allowed_count).alias("refused"),
        )
    )
