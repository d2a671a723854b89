"""Distributed row numbering for groups that are too large for a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, shiftright, struct, xxhash64


def assign_row_numbers(df: DataFrame, group: Column, key: Column) -> DataFrame:
    """Return each row as a `row` struct with a contiguous, zero-based `number` within its group.

    Rows are ordered by a hash of `key`, then by `key`; rows with equal keys get consecutive numbers. Each group
    is split into hash ranges, at least one per shuffle partition. Each range is numbered independently and
    offset by the row count of the preceding ranges, so the numbers do not depend on the partitioning. `df` is
    read twice and `group` must not be null.
    """
    range_bits = int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ).bit_length()
    keyed_df = df.select(
        struct("*").alias("row"),
        group.alias("group"),
        key.alias("key"),
        shiftright(xxhash64(key), 64 - range_bits).alias("range"),
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("group").orderBy("range")
    ) - col("count")
    range_offsets = (
        keyed_df.groupBy("group", "range")
        .count()
        .select("group", "range", preceding_count.alias("earlier"))
    )
    local_row_number = row_number().over(
        Window.partitionBy("group", "range").orderBy(xxhash64("key"), "key")
    )
    numbered_df = keyed_df.withColumn("place", local_row_number).join(
        range_offsets, ["group", "range"]
    )
    return numbered_df.select(
        "row", (col("earlier") + col("place") - 1).alias("number")
    )
