"""Connected components of an edge list, using only DataFrame operations.

Each component is identified by its smallest node ID. A component table has one (id, component) row for every
other node, so a node without a row is the root of its own component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    struct,
    when,
)

from tapehouse.llm.workspace import Workspace


def connected_components(
    edge_list: DataFrame,
    workspace: Workspace,
    max_single_partition_edges: int = 100_000,
) -> DataFrame:
    """Compute the components of a materialized two-column undirected edge list. A component table is also valid input.

    Alternates large-star and small-star steps (Kiveris et al., 2014), so a chain of n nodes takes about log n
    iterations. A node's neighbours are only combined by a minimum, which is partially aggregated before the
    shuffle. Graphs with at most `max_single_partition_edges` edges run in one partition to avoid shuffles.
    """
    src_col, dst_col = edge_list.columns
    is_small = edge_list.count() <= max_single_partition_edges

    def coalesce_if_small(edges: DataFrame) -> DataFrame:
        return edges.coalesce(1) if is_small else edges

    # Spark only splits a skewed join if it shuffles both sides, so discard the aggregate's partitioning.
    hint = "broadcast" if is_small else "rebalance"
    edges = coalesce_if_small(edge_list).select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    edges = edges.filter(col("high") != col("low"))
    while True:
        materialized = workspace.keep(
            _small_star(_large_star(edges, hint), hint).distinct()
        )
        if _is_star_forest(edges := coalesce_if_small(materialized)):
            return materialized.toDF("id", "component")


def with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add a `component` column to `nodes`, defaulting to the node's own `id`."""
    return nodes.join(components, "id", "left").withColumn(
        "component", coalesce("component", "id")
    )


def find_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return the members (bucket, component, weight, ...) of buckets that contain more than one component.

    `stray` flags members outside their bucket's highest-weight component. Any edge that merges components must
    have a flagged endpoint, so comparisons within that already connected component can be skipped.
    `stray_weight` and `bucket_weight` are per-bucket totals.
    """
    component_weights = members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight")
    )
    buckets = component_weights.groupBy("bucket").agg(
        F.max(struct("weight", "component"))["component"].alias("heaviest"),
        (F.sum("weight") - F.max("weight")).alias("stray_weight"),
        F.sum("weight").alias("bucket_weight"),
    )
    candidates = members.join(
        buckets.filter(col("stray_weight") > 0).hint("rebalance"), "bucket"
    )
    return candidates.withColumn("stray", col("component") != col("heaviest")).drop(
        "heaviest"
    )


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("high").alias(join_key)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame, hint: str) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(_min_neighbours(edges, "low").hint(hint), "low", "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame, hint: str) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_min_neighbours(edges, "high").hint(hint), "high")
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("least").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return nodes.filter((col("is_high") == 1) & (col("degree") > 1)).isEmpty()
