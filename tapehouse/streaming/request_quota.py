"""Track each caller's request quota usage.

Duplicate requests, and late requests that merge two sessions, can arrive after any delay. Spark's session
windows would have to keep every request ID and session in the state store forever. That state is stored in two
tables instead, seen requests and sessions, and each micro-batch reads only the partitions it can affect.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tapehouse.functions.clock import utc_date
from tapehouse.operators import quota
from tapehouse.schemas import TIMESTAMP, LONG, STRING, schema_of
from tapehouse.session import staged
from tapehouse.storage.spec import PeriodPartitioning, TableSpec
from tapehouse.storage.store import Store
from tapehouse.streaming.sink import start_foreach_batch

SOURCE = "price_requests"

# In both tables, `epoch` is the ID of the micro-batch that wrote the row.
SEEN_REQUESTS = TableSpec(
    "quota_requests",
    schema_of(request_id=LONG, ts=TIMESTAMP, epoch=LONG),
    ("request_id",),
    PeriodPartitioning("day", "ts"),
)
TABLE = TableSpec(
    "quota_sessions",
    schema_of(
        identifier=STRING,
        session_start=TIMESTAMP,
        last_request=TIMESTAMP,
        resets_at=TIMESTAMP,
        requests=LONG,
        allowed=LONG,
        refused=LONG,
        epoch=LONG,
    ),
    keys=("identifier", "session_start"),
    layout=PeriodPartitioning("month", "resets_at"),
)


def start(
    requests: DataFrame,
    store: Store,
    every: str | None = None,
    limit: int = quota.REQUEST_LIMIT,
    idle_seconds: int = quota.IDLE_SECONDS,
) -> StreamingQuery:
    """Maintain the session table from a stream of requests."""

    def write_batch(batch_df: DataFrame, epoch: int) -> None:
        load_micro_batch(store, batch_df, epoch, limit, idle_seconds)

    return start_foreach_batch(
        requests.select("request_id", "identifier", "ts"),
        store,
        TABLE.name,
        write_batch,
        every,
    )


def load_micro_batch(
    store: Store,
    batch_df: DataFrame,
    epoch: int,
    limit: int = quota.REQUEST_LIMIT,
    idle_seconds: int = quota.IDLE_SECONDS,
) -> None:
    """Merge the requests first seen in micro-batch `epoch` into the sessions they can extend.

    When a micro-batch is replayed, callers that already have a session written in that epoch are skipped.
    """
    seen_requests = store[SEEN_REQUESTS]
    sessions = store[TABLE]
    with staged(
        quota.get_countable_requests(batch_df, idle_seconds).withColumn(
            "epoch", lit(epoch)
        )
    ) as countable_df:
        earliest_day = countable_df.agg(F.min(utc_date("ts"))).first()[0]
        if earliest_day is None:
            return
        sessions.recover()
        candidate_sessions_df = sessions.read(first=earliest_day)
        duplicates_df = seen_requests.matching(countable_df).filter(
            col("epoch") != epoch
        )
        processed_callers_df = (
            candidate_sessions_df.filter(col("epoch") == epoch)
            .select("identifier")
            .distinct()
        )
        new_requests_df = countable_df.join(duplicates_df, "request_id", "left_anti")
        slices_df = quota.aggregate_slice_activity(new_requests_df).join(
            processed_callers_df, "identifier", "left_anti"
        )
        old_sessions_df = candidate_sessions_df.join(
            slices_df.select("identifier").distinct(), "identifier", "left_semi"
        )
        intervals_df = slices_df.unionByName(
            old_sessions_df.withColumnRenamed("session_start", "first_request"),
            allowMissingColumns=True,
        )
        sessions.substitute(
            old_sessions_df,
            quota.sessionise(intervals_df, limit, idle_seconds).withColumn(
                "epoch", lit(epoch)
            ),
        )
        seen_requests.insert_if_absent(countable_df)
