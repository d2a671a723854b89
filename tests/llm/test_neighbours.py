"""Tests for HNSW nearest-neighbour search, using brute-force search as the reference."""

import numpy as np
import pytest

from tapehouse.llm import queries
from tapehouse.llm.hnsw import NO_NODE, HnswGraph
from tapehouse.llm.neighbours import HnswConfig, build_index, search_index
from tests.builders import make_df, rows
from tests.compare import run_sql

SCHEMA = "vec_id long, embedding array<float>, shard string"


def brute_force_neighbours(
    vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        candidate_ids = [
            i
            for i in vectors
            if i != query_id and len(vectors[i]) == len(vectors[query_id])
        ]
        scored = sorted(
            (-np.cumsum(np.multiply(vectors[query_id], vectors[i]))[-1], i)
            for i in candidate_ids
        )
        neighbours += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)
        ]
    return sorted(neighbours)


@pytest.mark.parametrize(
    "shape", ["even", "uneven norms", "one giant", "tight clusters"]
)
def test_hnsw_has_high_recall_with_small_beam_width(shape):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3100, 24))
    if shape == "uneven norms":
        vectors *= rng.lognormal(size=(3100, 1))
    if shape == "one giant":
        vectors[7] *= 1e30
    if shape == "tight clusters":
        vectors = vectors[rng.integers(0, 12, 3100)] + 0.02 * vectors
    graph = HnswGraph.build(vectors[:3000], 16, 80)
    exact_ids = np.argsort(-vectors[3000:] @ vectors[:3000].T, axis=1)[:, :10]
    approx_ids = graph.search(vectors[3000:], 64)
    assert (
        np.mean(
            [
                np.isin(expected, actual).mean()
                for expected, actual in zip(exact_ids, approx_ids)
            ]
        )
        >= 0.9
    )
    assert [layer.shape for layer in graph.layers] == [(3000, 32), (187, 16), (11, 16)]
    assert all(
        NO_NODE <= layer.min() and layer.max() < len(layer) for layer in graph.layers
    )


def test_handles_ties_invalid_rows_and_mixed_dimensions(spark):
    valid_vectors = {
        1: [1.0, 0.0],
        2: [2.0, 1.0],
        3: [-1.0, 0.5],
        4: [2.0**100, -(2.0**100)],
        50: [1.0, 2.0, 3.0],
    }
    valid_vectors |= {51: [0.0, 0.0, 1.0], 60: [5.0]} | {
        i: [2.0, 1.0] for i in range(100, 160)
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    records = [
        *valid_vectors.items(),
        (2, valid_vectors[2]),
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = make_df(spark, SCHEMA, records)
    assert rows(
        search_index(build_index(vectors_df), vectors_df, 5)
    ) == brute_force_neighbours(valid_vectors, list(valid_vectors), 5)


def test_searches_saved_index_in_blocks(spark, tmp_path):
    vectors = dict(
        enumerate(
            np.random.default_rng(1).integers(-9, 10, (300, 6)).astype(float).tolist()
        )
    )
    vectors_df = make_df(spark, SCHEMA, list(vectors.items()))
    config = HnswConfig(min_shards=1, task_values=6000)
    build_index(vectors_df, config).write.parquet(str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    assert index_df.count() == 4
    assert rows(
        search_index(index_df, vectors_df, 3, config)
    ) == brute_force_neighbours(vectors, list(vectors), 3)


@pytest.mark.parametrize("records", [[], [(0, [1.0])]])
def test_returns_no_neighbours_for_fewer_than_two_vectors(spark, records):
    vectors_df = make_df(spark, SCHEMA, records)
    assert rows(search_index(build_index(vectors_df), vectors_df, 5)) == []


def test_query_has_high_recall_and_exact_scores(spark, sample_dir):
    vectors = dict(
        zip(
            *run_sql(sample_dir, "SELECT vec_id, embedding FROM embeddings")
            .to_pydict()
            .values()
        )
    )
    query_ids = [i for i in vectors if i % 20 == 0]
    expected = {
        (query_id, i, score)
        for query_id, _, i, score in brute_force_neighbours(vectors, query_ids, 20)
    }
    actual = rows(
        queries.nearest_embeddings(spark, sample_dir), "query_id", "vec_id", "score"
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.95 * len(expected)
