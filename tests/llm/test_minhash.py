"""Tests for MinHash near-duplicate grouping, using brute-force pairwise comparison as the reference."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import create_map, lit

from tapehouse.llm import queries, statements
from tapehouse.llm.minhash import (
    MinHashConfig,
    densification_order,
    drop_near_duplicates,
    find_near_duplicate_groups,
    compute_shingle_sets,
    compute_signatures,
)
from tests.builders import make_df, rows
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    find_connected_components,
    generate_text,
    generate_words,
)


def brute_force_dedup(texts: list[str | None]) -> list[tuple]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in tokenized
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and 4 * len(a & b) >= 3 * len(a | b)
    ]
    component_ids = find_connected_components(range(len(shingle_sets)), edges)
    return [
        (i, len(shingles), component_ids[i], component_ids[i] == i)
        for i, shingles in enumerate(shingle_sets)
    ]


def test_clusters_chains_shared_passages_and_edge_cases_match_brute_force(spark):
    base = generate_text("base", 120)
    passage = generate_text("passage", 60)
    chain_words = generate_words("run", 300)
    boundary_words = generate_words("edge", 44)
    long_text = generate_text("long", 60_000)
    texts = [
        *[replace_words(base, seed, 1 + seed % 6) for seed in range(150)],
        *[f"{passage} {generate_text(seed, 8 + seed % 30)}" for seed in range(100)],
        *[" ".join(chain_words[start : start + 100]) for start in range(0, 200, 12)],
        *[" ".join(boundary_words[:count]) for count in (44, 34, 26)],
        *[long_text, replace_words(long_text, 0, 30)],
        *[None, None, "", " \t\n", "Two Words", "two\x0bwords ", "two words more"],
        *["É", "é", "a a a a a a", "a a a a a"],
    ]
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, texts).repartition(5),
        MinHashConfig(tile_shingles=1500),
    )
    assert rows(groups_df) == brute_force_dedup(texts)


def test_groups_near_duplicates_that_do_not_match_bucket_representative(spark):
    passage = generate_text("shared", 100)
    texts = [f"{passage} {generate_text(seed, 25)}" for seed in range(30)]
    texts += [f"{text} end" for text in texts]
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, texts),
        MinHashConfig(bands=2, band_rows=1, tile_shingles=500),
    )
    assert rows(groups_df, "doc_id", "component_id") == [(i, i % 30) for i in range(60)]


@pytest.mark.parametrize("size", [8, 64, 2000])
def test_densified_signatures_estimate_jaccard_similarity(size):
    word_lists = [generate_words((size, seed), size + 4) for seed in range(60)]
    texts = [
        " ".join(words[:count])
        for words in word_lists
        for count in (size + 4, size * 3 // 4 + 4)
    ]
    signatures = compute_signatures(
        *compute_shingle_sets(pa.array(texts), 5), densification_order(200)
    )
    assert np.mean(signatures[0::2] == signatures[1::2]) == pytest.approx(
        0.75, abs=0.02
    )


def test_drops_duplicates_and_preserves_null_ids_and_colliding_columns(spark):
    text = generate_text(1, 30)
    other_text = generate_text(2, 30)
    records = [(2, text, "b"), (1, text, "a"), (None, text, "c"), (3, None, None)] * 2
    records += [(4, text, "d"), (4, other_text, "e")]
    input_df = make_df(spark, "doc_id long, text string, kept string", records)
    input_df = input_df.withColumns(
        {"id": lit(0), "text_hash": create_map(lit(1), lit(2))}
    )
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.dtypes == input_df.dtypes
    assert rows(deduped_df, "doc_id", "kept", "id") == [
        (1, "a", 0),
        (3, None, 0),
        (4, "e", 0),
        *[(None, "c", 0)] * 2,
    ]


def test_empty_input_returns_no_groups(spark):
    assert rows(find_near_duplicate_groups(make_documents_df(spark, []))) == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.near_duplicates(spark, sample_dir),
        run_sql(sample_dir, statements.NEAR_DUPLICATES),
    )
