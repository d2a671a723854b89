"""Shard assignment by weighted rendezvous hashing.

Each (key, shard) pair is hashed to a score, and the record goes to the highest-scoring shard. The assignment
therefore depends only on the key and the weighted shards. Adding a shard takes records from all other shards
but moves none between them, and removing a shard moves only its own records.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    col,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from tapehouse.llm.numbering import assign_row_numbers


def equal_shard_weights(num_shards: int) -> dict[int, float]:
    """Return equal weights for shards 0 to `num_shards` - 1."""
    return dict.fromkeys(range(num_shards), 1.0)


def shard_for_key(key: Column, weights: Mapping[int, float]) -> Column:
    """Return the shard for each key. Shards receive keys in proportion to their weights.

    Keys are hashed as strings, so widening an id column's type moves no records. Null is a valid key.
    """
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "There must be a shard, and every weight must be positive and finite."
        )
    candidates = arrays_zip(
        lit(list(weights)).alias("shard"),
        lit([float(weight) for weight in weights.values()]).alias("weight"),
    )

    def score_shard(candidate: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(key.cast("string"), candidate["shard"]), 12)
            + 0.5
        ) / (1 << 52)
        return struct(
            (log(uniform) / candidate["weight"]).alias("score"),
            candidate["shard"].alias("shard"),
        )

    return array_max(transform(candidates, score_shard))["shard"]


def assign_shards(
    df: DataFrame, key_col: str, weights: Mapping[int, float]
) -> DataFrame:
    """Add a `shard` column and a `slot` column, the contiguous zero-based row number within the shard.

    Slots are ordered by a hash of the key, so each shard is deterministically shuffled. Numbering a shard is
    spread across tasks. Rows with the same key, including null, share a shard and get consecutive slots. Other
    columns pass through, but existing `shard` and `slot` columns are overwritten.
    """
    numbered_df = assign_row_numbers(
        df.withColumn("shard", shard_for_key(col(key_col), weights)),
        col("shard"),
        col(key_col),
    )
    return numbered_df.select(
        col("row").withField("slot", col("number")).alias("row")
    ).select("row.*")


def find_shard_moves(
    df: DataFrame,
    key_col: str,
    old_weights: Mapping[int, float],
    new_weights: Mapping[int, float],
) -> DataFrame:
    """Return the records that move during resharding, with `from_shard` and `to_shard`. Requires no shuffle."""
    shard_cols = {
        "from_shard": shard_for_key(col(key_col), old_weights),
        "to_shard": shard_for_key(col(key_col), new_weights),
    }
    return df.withColumns(shard_cols).filter(col("from_shard") != col("to_shard"))


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir, mode="errorifexists")
