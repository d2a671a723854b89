"""Exact median computation for groups of any size.

Spark's `median` holds all distinct values of a group in a single task's memory. This module first builds a
histogram to locate each group's median bucket, then ranks only the distinct values in that bucket.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, log1p, signum

# Buckets are about 1% wide, so at most 8,000 cover the full bigint range.
_BUCKETS_PER_LOG_UNIT = 90


def compute_exact_median(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Compute the interpolated `median` of `value_col` per `key`, ignoring null keys and values."""
    number = col("number")
    bucket = floor(signum(number) * log1p(F.abs(number)) * _BUCKETS_PER_LOG_UNIT)
    bucketed = (
        df.select(key, col(value_col).cast("double").alias("number"))
        .dropna()
        .withColumn("bucket", bucket)
    )

    def running_count(order_by: str):
        return F.sum("count").over(
            Window.partitionBy(key)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )

    # A run of `count` values ending at rank `upto` contains a middle value if upto - count <= total / 2 <= upto.
    end_rank = col("upto")
    count = col("count")
    total = col("total")
    contains_median = (2 * (end_rank - count) <= total) & (2 * end_rank >= total)
    median_buckets = (
        bucketed.groupBy(key, "bucket")
        .count()
        .withColumns(
            {
                "upto": running_count("bucket"),
                "total": F.sum("count").over(Window.partitionBy(key)),
            }
        )
        .filter(contains_median)
        .select(
            key,
            "bucket",
            "total",
            F.min(end_rank - count).over(Window.partitionBy(key)).alias("below"),
        )
    )
    return (
        bucketed.join(median_buckets, [key, "bucket"])
        .groupBy(key, "total", "below", "number")
        .count()
        .withColumn("upto", col("below") + running_count("number"))
        .filter(contains_median)
        .groupBy(key)
        .agg(avg("number").alias("median"))
    )
