"""Shared DataFrame helpers for deduplication, skewed joins and blocking predicate pushdown."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, desc, inline, row_number, struct, xxhash64


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row in the given order.

    Spark also applies the rank limit before the shuffle, so each task emits one row per key even for hot
    keys. Putting a hash of the key first lets the sorts compare a single number per row.
    """
    rank = row_number().over(
        Window.partitionBy(xxhash64(*keys), *keys).orderBy(*order_by)
    )
    return (
        df.withColumn("rank_in_key", rank).filter("rank_in_key = 1").drop("rank_in_key")
    )


def get_last_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the highest `order_by` values. Nulls rank lowest."""
    return get_first_per_key(df, keys, *map(desc, order_by))


def join_skewed(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to a `lookup` table of any size with one or a few rows per key.

    Spark broadcasts the lookup if it is small at runtime, and otherwise splits a hot key across tasks.
    It cannot do the split if the join shares its shuffle with an upstream or downstream aggregation on the
    same key. Adding a hash of the key to the join keys gives the join its own shuffle.
    """
    key_hash = xxhash64(*keys).alias("key_hash")
    return (
        df.select("*", key_hash)
        .join(lookup.select("*", key_hash), ["key_hash", *keys], how)
        .drop("key_hash")
    )


def with_pushdown_barrier(df: DataFrame, *expensive_cols: str) -> DataFrame:
    """Block predicate pushdown on `expensive_cols` without changing the data.

    Spark pushes a filter below a projection by inlining the referenced column expressions regardless of
    cost, which repeats the parsing of parsed columns. Filters on a generator's output cannot be pushed down.
    """
    other_cols = [name for name in df.columns if name not in expensive_cols]
    return df.select(*other_cols, inline(array(struct(*expensive_cols)))).selectExpr(
        *df.columns
    )
