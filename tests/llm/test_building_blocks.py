"""Tests for tokenisation, shingling, text slicing, connected components and row numbering."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, least, lit

from tapehouse.llm.arrays import HashLookup, splitmix64
from tapehouse.llm.components import connected_components
from tapehouse.llm.numbering import assign_row_numbers
from tapehouse.llm.tasks import iter_text_slices
from tapehouse.llm.words import NOT_SPACE, Words, shingles
from tapehouse.llm.workspace import Workspace
from tapehouse.storage import folders
from tests.builders import make_df, rows
from tests.llm.corpus import find_connected_components

PARTS = st.sampled_from(
    ["a", "A", "é", "É", " ", "\n", "\x0b", "\x00", "\xa0", "abcdefgh", "😀"]
)
TEXTS = st.lists(st.none() | st.lists(PARTS, max_size=25).map("".join), max_size=6)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_shingle_hashes_match_iff_words_match(texts, width):
    expected = []
    for text in texts:
        tokens = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        expected.append(
            [
                tuple(tokens[i : i + width])
                for i in range(max(len(tokens) - width + 1, bool(tokens)))
            ]
        )
    words = Words(pa.array(texts, pa.string()), NOT_SPACE)
    hashes, offsets = shingles(words.hashes(), words.offsets, width)
    all_shingles = [shingle for text_shingles in expected for shingle in text_shingles]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    assert (
        len(set(all_shingles))
        == len(set(hashes.tolist()))
        == len(set(zip(all_shingles, hashes.tolist())))
    )


def test_slicing_does_not_split_or_drop_texts():
    texts = ["a" * 3, None, "b" * 50, "", "c" * 4, "d" * 4]
    slices = [
        text_slice.to_pylist() for text_slice in iter_text_slices(pa.array(texts), 10)
    ]
    assert sum(slices, []) == texts
    assert all(
        sum(len(text or "") for text in text_slice[:-1]) <= 10 for text_slice in slices
    )


def test_hash_lookup_finds_exactly_the_indexed_hashes():
    hashes = splitmix64(np.arange(200_000))
    table = np.sort(hashes[::7])
    query_indices, table_indices = HashLookup(table).find(hashes)
    assert (
        query_indices.tolist() == list(range(0, 200_000, 7))
        and (table[table_indices] == hashes[query_indices]).all()
    )
    assert len(HashLookup(table[:0]).find(hashes)[0]) == 0


@pytest.mark.parametrize("task_links", [0, 1000])
def test_connected_components_handles_shuffled_chain_high_degree_node_and_self_loops(
    spark, task_links
):
    chain = random.Random(1).sample(range(-30, 30), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(100, 400)] * 2,
        (7000, 7000),
    ]
    expected_roots = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with Workspace() as workspace:
        components_df = connected_components(
            make_df(spark, "one long, other long", edges), workspace, task_links
        )
        assert rows(components_df) == sorted(
            (node, root) for node, root in expected_roots.items() if node != root
        )
        [path, *_] = components_df.inputFiles()
    assert not folders.exists(spark, path)


def test_row_numbers_are_contiguous_and_independent_of_partitioning(spark):
    def collect_row_numbers(num_partitions: int) -> list[tuple]:
        df = spark.range(0, 900, 1, num_partitions).withColumn(
            "group", least(col("id") % 10, lit(1))
        )
        return rows(
            assign_row_numbers(df, col("group"), col("id")),
            "row.group",
            "number",
            "row.id",
        )

    actual = collect_row_numbers(1)
    assert [row[:2] for row in actual] == [(0, n) for n in range(90)] + [
        (1, n) for n in range(810)
    ]
    assert collect_row_numbers(7) == actual
