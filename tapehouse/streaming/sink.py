"""A `foreachBatch` sink that writes a stream's micro-batches to a store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tapehouse.storage.store import Store


def start_foreach_batch(
    stream_df: DataFrame,
    store: Store,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new and updated rows, and its ID, to `write_batch`.

    With a trigger `interval` such as "1 minute", the query keeps running; without one, it stops after
    processing all available data. Its checkpoint is kept in the store under `name`, alongside the tables
    it tracks, and the next run resumes from it.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.root}/checkpoints/{name}")
        .trigger(**trigger)
        .foreachBatch(write_batch)
        .start()
    )
