"""Repartitioning that scales the partition count with input size to keep the data per task bounded."""

import math

from pyspark.sql import DataFrame

# A narrow row takes about ten bytes in Parquet, but hundreds in memory during a sort or aggregation.
TASK_BYTES = 4 << 20


def get_input_size_bytes(rows: DataFrame) -> int:
    """Return the total size of the input files of `rows` without reading them."""
    spark = rows.sparkSession
    path_cls, uri_cls = (
        getattr(spark._jvm, name)
        for name in ("org.apache.hadoop.fs.Path", "java.net.URI")
    )
    hadoop_conf = spark._jsc.hadoopConfiguration()
    paths = (path_cls(uri_cls(name)) for name in rows.inputFiles())
    return sum(
        path.getFileSystem(hadoop_conf).getFileStatus(path).getLen() for path in paths
    )


def repartition_by_size(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition `rows` by `keys` into one partition per `TASK_BYTES` of input. The keys must not be skewed.

    Windows and aggregations that include the keys reuse this partitioning. Spark never exceeds the session's
    shuffle partition count on its own, so it only picks the count when the input is too small to use every core.
    """
    num_partitions = math.ceil(get_input_size_bytes(rows) / TASK_BYTES)
    if num_partitions <= rows.sparkSession.sparkContext.defaultParallelism:
        return rows.repartition(*keys)
    return rows.repartition(num_partitions, *keys)
