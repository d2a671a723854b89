"""Approximate nearest neighbour search by inner product, using one HNSW graph per shard.

Vectors are hash-partitioned by id into shards of bounded size, so duplicate vectors do not cause skew. The
index is a table with one row per shard that stores the graph as flat arrays; it can be saved as Parquet and
reused. Each query block is searched against every shard, and the per-shard top-k results are merged.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    exists,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
)

from tapehouse.llm.arrays import to_list_array, counts_to_offsets, concat_ranges
from tapehouse.llm.hnsw import NO_NODE, HnswGraph, insertion_order
from tapehouse.session import checkpoint

INDEX_SCHEMA = """
    dimensions int, shard int, shards int, vectors array<double>, vec_ids array<long>, id_offsets array<long>,
    layer_sizes array<long>, layer_offsets array<long>, neighbours array<int>
"""
_QUERY_BATCH_SIZE = 256
# Per-node memory overhead on top of the vector, measured in vector components.
_NODE_OVERHEAD = 64


@dataclass(frozen=True)
class HnswConfig:
    """HNSW build and search parameters. Wider beams improve recall but take longer.

    Each shard and each query block holds at most about `task_values` values, which bounds per-task memory.
    """

    degree: int = 16
    build_beam: int = 80
    search_beam: int = 160
    min_shards: int = 8
    task_values: int = 4_000_000


def build_index(embeddings: DataFrame, config: HnswConfig = HnswConfig()) -> DataFrame:
    """Build a sharded HNSW index, in `INDEX_SCHEMA`, from the valid rows of `embeddings` (vec_id, embedding).

    A row is dropped if its id is null, or if its vector is null, all zero, or contains a null or non-finite
    component. Vectors of different dimensions are indexed separately. Identical vectors in a shard share one node
    that stores all their ids, and duplicate rows are indexed once. Other columns are ignored.
    """
    valid_df = _filter_valid_embeddings(embeddings)
    num_shards = greatest(_task_count(config), lit(config.min_shards)).alias("shards")
    sharded_df = valid_df.join(
        _aggregate_by_dimensions(valid_df, num_shards), "dimensions"
    ).withColumn("shard", _hash_partition_id("vec_id", "shards"))

    def build(shard: pa.Table) -> pa.Table:
        return _build_shard(shard, config)

    return checkpoint(
        _group_by_task(sharded_df, col("shard")).applyInArrow(build, INDEX_SCHEMA)
    )


def search_index(
    index: DataFrame, queries: DataFrame, k: int, config: HnswConfig = HnswConfig()
) -> DataFrame:
    """Return the approximate `k` nearest neighbours of each valid query: query_id, rank (1-based), vec_id, score.

    A query (vec_id, embedding) is compared with vectors of the same dimension, excluding its own id. The score is
    the inner product of the original vectors in double precision, with ties broken by ascending vec_id. `queries`
    is deduplicated by id.
    """
    queries = checkpoint(_filter_valid_embeddings(queries).dropDuplicates(["vec_id"]))
    block_counts = _aggregate_by_dimensions(
        queries, _task_count(config).alias("blocks")
    )
    graphs = index.join(block_counts, "dimensions").withColumn(
        "block", _explode_partition_ids("blocks")
    )
    shard_queries = queries.join(block_counts, "dimensions").join(
        _aggregate_by_dimensions(index, F.max("shards").alias("shards")), "dimensions"
    )
    shard_queries = shard_queries.withColumn(
        "block", _hash_partition_id("vec_id", "blocks")
    ).withColumn("shard", _explode_partition_ids("shards"))

    def search(graph: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_shard(graph, query_block, k, max(config.search_beam, k + 1))

    task_id = col("shard") * col("blocks") + col("block")
    cogrouped = _group_by_task(graphs.toDF(*graphs.columns), task_id).cogroup(
        _group_by_task(shard_queries.toDF(*shard_queries.columns), task_id)
    )
    candidates = cogrouped.applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = col("embedding")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    return embeddings.filter(is_valid).select(
        col("vec_id").cast("long"), vector, F.size(vector).alias("dimensions")
    )


def _task_count(config: HnswConfig) -> Column:
    """Return an aggregate expression for the number of tasks needed to hold a group of vectors."""
    return ceil(F.sum(col("dimensions") + _NODE_OVERHEAD) / config.task_values).cast(
        "int"
    )


def _aggregate_by_dimensions(df: DataFrame, agg_expr: Column) -> DataFrame:
    """Aggregate into a broadcast lookup with one narrow row per dimension, so the largest dimension bounds its size."""
    return broadcast(df.groupBy("dimensions").agg(agg_expr))


def _hash_partition_id(key_col: str, num_partitions_col: str) -> Column:
    return pmod(F.hash(key_col), col(num_partitions_col))


def _explode_partition_ids(num_partitions_col: str) -> Column:
    return explode(sequence(lit(0), col(num_partitions_col) - 1))


def _group_by_task(df: DataFrame, task_id: Column):
    """Group by dimension and task. Tasks are few and long-running, so they are partitioned round-robin, not by hash."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.withColumn("task", task_id)
        .repartitionById(num_partitions, "task")
        .groupBy("dimensions", "task")
    )


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        pc.list_flatten(table["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )


def _build_shard(table: pa.Table, config: HnswConfig) -> pa.Table:
    vectors, row_to_vector = np.unique(
        _to_embedding_matrix(table), axis=0, return_inverse=True
    )
    order = insertion_order(len(vectors))
    nodes, vec_ids = np.unique(
        [np.argsort(order)[row_to_vector], table["vec_id"].to_numpy()], axis=1
    )
    layers = HnswGraph.build(vectors[order], config.degree, config.build_beam).layers
    arrays = {
        "vectors": vectors[order].ravel(),
        "vec_ids": vec_ids,
        "id_offsets": counts_to_offsets(np.bincount(nodes)),
        "layer_sizes": np.array([len(layer) for layer in layers]),
        "layer_offsets": counts_to_offsets([layer.size for layer in layers]),
        "neighbours": np.concatenate(layers, axis=None),
    }
    keys = {name: table[name][:1] for name in ("dimensions", "shard", "shards")}
    return pa.table(
        keys
        | {
            name: to_list_array(values, [0, len(values)])
            for name, values in arrays.items()
        }
    )


def _search_shard(
    index: pa.Table, query_block: pa.Table, k: int, beam_width: int
) -> pa.Table:
    """Return the top `k` vectors in one shard for each query in a block."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(index) and len(query_block):
        shard = _Shard(index)
        query_ids = query_block["vec_id"].to_numpy()
        queries = _to_embedding_matrix(query_block)
        for start in range(0, len(query_block), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            results.append(
                shard.nearest(query_ids[batch], queries[batch], k, beam_width)
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), names=["query_id", "vec_id", "score"]
    )


class _Shard:
    """A searchable shard, deserialized from one row of the index."""

    def __init__(self, row: pa.Table):
        def read_array(name: str) -> np.ndarray:
            return row[name][0].values.to_numpy()

        sizes = read_array("layer_sizes")
        layers = np.split(read_array("neighbours"), read_array("layer_offsets")[1:-1])
        self.vectors = read_array("vectors").reshape(sizes[0], -1)
        self.vec_ids = read_array("vec_ids")
        self.id_offsets = read_array("id_offsets")
        self.graph = HnswGraph(
            self.vectors,
            [layer.reshape(size, -1) for layer, size in zip(layers, sizes)],
        )

    def nearest(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, beam_width: int
    ) -> tuple[np.ndarray, ...]:
        candidates = self.graph.search(queries, beam_width)
        query_idx, node_idx = (
            np.nonzero(candidates != NO_NODE)[0],
            candidates[candidates != NO_NODE],
        )
        # Sum in component order so that identical vectors get exactly the same score in every shard.
        scores = sum(
            query_component[query_idx] * node_component[node_idx]
            for query_component, node_component in zip(queries.T, self.vectors.T)
        )
        # A node's ids share a score and are sorted, so only its first k + 1 are needed (one may be the query's own).
        id_counts = np.diff(self.id_offsets)[node_idx].clip(max=k + 1)
        vec_ids = self.vec_ids[concat_ranges(self.id_offsets[node_idx], id_counts)]
        query_idx, scores = query_idx.repeat(id_counts), scores.repeat(id_counts)
        order = np.lexsort((vec_ids, -scores, query_idx))
        order = order[vec_ids[order] != query_ids[query_idx[order]]]
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
            < k
        ]
        return query_ids[query_idx[top_k]], vec_ids[top_k], scores[top_k]
