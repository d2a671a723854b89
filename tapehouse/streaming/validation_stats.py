"""Monitor the daily validation pass rate against its SLA. The streaming state is one row per date."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tapehouse.operators.health import compute_validation_stats
from tapehouse.schemas import DATE, DOUBLE, BOOLEAN, LONG, schema_of
from tapehouse.storage.spec import PeriodPartitioning, TableSpec
from tapehouse.storage.store import Store
from tapehouse.streaming.sink import start_foreach_batch

SOURCE = "quality_log"
TABLE = TableSpec(
    "validation_stats",
    schema_of(
        date=DATE,
        validations=LONG,
        passed=LONG,
        validation_pass_rate=DOUBLE,
        sla_met=BOOLEAN,
        total_errors=LONG,
        total_warnings=LONG,
    ),
    keys=("date",),
    layout=PeriodPartitioning("year", "date"),
)


def start(
    quality_log: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Write the running totals for the dates in each micro-batch of validation results."""
    stats_df = compute_validation_stats(quality_log)
    return start_foreach_batch(
        stats_df,
        store,
        TABLE.name,
        lambda batch_df, _: store[TABLE].replace(batch_df),
        every,
    )
