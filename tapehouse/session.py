"""Spark session setup, and helpers for storing intermediate results in the shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tapehouse.storage.folders import resolve_hadoop_path

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this encoding has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Delete checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Responses are small once compressed but expensive to parse, so small shuffles should still use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # One job generates more classes than the default cache size of 100, so a stream would recompile every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. They affect performance only, not results."""
    builder = SparkSession.builder.appName("tapehouse").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tapehouse-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/tapehouse-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to the shared directory, so that it survives executor loss."""
    sc = frame.sparkSession.sparkContext
    checkpoint_dir = get_checkpoint_dir(frame.sparkSession)
    if urlsplit(checkpoint_dir).path.rstrip("/") not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(checkpoint_dir)
    return frame.checkpoint()


def broadcast_if_small(frame: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Eagerly checkpoint and count a narrow lookup table. Hint a broadcast join up to `max_rows`, else sort-merge."""
    frame = checkpoint(frame)
    return frame.hint("broadcast" if frame.count() <= max_rows else "merge")


@contextmanager
def staged(frame: DataFrame, spark: SparkSession | None = None) -> Iterator[DataFrame]:
    """Stage `frame` as Parquet under the checkpoint directory for the duration of a `with` block.

    This avoids recomputing an expensive DataFrame that is read many times. Readers benefit from column
    pruning, and Spark plans joins using the actual data size. The staging directory is deleted on exit.
    The data is read back with `spark`, which defaults to the DataFrame's own session.
    """
    spark = spark or frame.sparkSession
    path = new_scratch_path(spark)
    frame.write.parquet(path, mode="errorifexists")
    try:
        yield spark.read.schema(frame.schema).parquet(path)
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)


def run_concurrently(spark: SparkSession, *writes: Callable[[], object]) -> list:
    """Run independent writes concurrently and return their results. All finish before any exception is raised."""
    with ThreadPoolExecutor(len(writes)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
    return [future.result() for future in futures]
