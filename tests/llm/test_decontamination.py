"""Tests for benchmark leak detection, checked against a brute-force search of every window."""

import numpy as np
import pyarrow as pa
import pytest

from tapehouse.llm import queries
from tapehouse.llm.decontamination import (
    BenchmarkIndex,
    HammingIndex,
    SimHashConfig,
    drop_contaminated,
    find_leaks,
)
from tests.builders import column, make_df, rows
from tests.compare import run_sql
from tests.llm.corpus import make_documents_df, replace_words, generate_text

ITEMS = [
    generate_text(("item", item_id), 12 + 3 * (item_id % 15)) for item_id in range(30)
]


def make_benchmark_df(spark, texts):
    return make_df(spark, "item_id long, text string", list(enumerate(texts)))


def best_windows(text: str) -> list[tuple]:
    """Return (item ID, word offset, similarity) for each item's best window with at least 75% of its shingle weight."""

    def build_shingles(words: list[str]) -> set[str]:
        return {" ".join(words[i : i + 5]) for i in range(len(words) - 4)}

    def sum_weights(shingles: set[str]) -> int:
        return sum(len(shingle) - 4 for shingle in shingles)

    words, matches = text.split(), []
    for item_id, item in enumerate(map(str.split, ITEMS)):
        starts = range(max(len(words) - len(item), 0) + 1)
        scores = [
            sum_weights(build_shingles(item) & build_shingles(words[i : i + len(item)]))
            / sum_weights(build_shingles(item))
            for i in starts
        ]
        matches += [(item_id, scores.index(max(scores)), max(scores))] * (
            max(scores) >= 0.75
        )
    return matches


def make_contaminated_texts() -> list[str]:
    """Embed each item in filler text: verbatim, edited, truncated, halved, interleaved and next to another item."""
    passages = []
    for item_id, item in enumerate(ITEMS):
        words = item.split()
        passages += [
            item,
            replace_words(item, item_id, 1),
            " ".join(words[:-2]),
            " ".join(words[: len(words) // 2] * 2),
        ]
        passages += [" and ".join(words), f"{item} {ITEMS[item_id - 1]} {item}"]
    return [
        f"{generate_text(i, i % 4 * 5)} {passage} {generate_text(-i, i % 5 * 3)}".strip()
        for i, passage in enumerate(passages)
    ]


def detect_leaks(texts: list[str], config: SimHashConfig) -> list[list[tuple]]:
    index = BenchmarkIndex(
        pa.table({"item_id": range(len(ITEMS)), "text": ITEMS}), config
    )
    leaks_per_text = index.leaks(pa.array(texts)).to_pylist()
    return [
        sorted(
            (leak["item_id"], leak["first_word"], leak["similarity"]) for leak in leaks
        )
        for leaks in leaks_per_text
    ]


def test_window_pruning_is_lossless_and_smaller_radius_keeps_high_recall():
    texts = make_contaminated_texts()
    expected = list(map(best_windows, texts))
    assert detect_leaks(texts, SimHashConfig(radius=31)) == expected
    assert detect_leaks(texts, SimHashConfig()) == expected
    expected_pairs, actual_pairs = (
        {(i, leak[0]) for i, leaks in enumerate(result) for leak in leaks}
        for result in (expected, detect_leaks(texts, SimHashConfig(radius=19)))
    )
    assert (
        actual_pairs <= expected_pairs
        and len(actual_pairs) >= 0.98 * len(expected_pairs) > 100
    )


def test_similar_window_is_flagged_regardless_of_hamming_distance():
    texts = []
    for item_id, item in enumerate(map(str.split, ITEMS)):
        num_replaced = (len(item) - 4) // 5
        long_words = [
            word * 20
            for word in generate_text(("heavy", item_id), num_replaced).split()
        ]
        texts.append(" ".join(item[:-num_replaced] + long_words))
    expected = list(map(best_windows, texts))
    assert (
        detect_leaks(texts, SimHashConfig())
        == expected
        != detect_leaks(texts, SimHashConfig(radius=31))
    )


@pytest.mark.parametrize("radius", [0, 3, 10, 19])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = (
        np.packbits(rng.random((500, 64)) < rng.random((500, 1)) * 0.3, axis=1)
        .view(np.uint64)
        .ravel()
    )
    indexed_fingerprints = fingerprints[:450]
    query_fingerprints = fingerprints[440:]
    groups = np.arange(450) % 2
    distances = np.bitwise_count(query_fingerprints[:, None] ^ indexed_fingerprints)
    query_indices, match_indices, _ = HammingIndex(
        indexed_fingerprints, groups, radius
    ).near(query_fingerprints, 1)
    assert (
        sorted(zip(query_indices, match_indices))
        == list(zip(*np.nonzero((distances <= radius) & (groups == 1))))
        != []
    )


def test_find_leaks_handles_benchmark_blocks_and_edge_case_texts(spark):
    benchmark_df = make_benchmark_df(
        spark,
        [
            *ITEMS[:3],
            ITEMS[0],
            None,
            "",
            "too short to count",
            "Ünder the Öld Ärch we go",
        ],
    )
    reformatted_item = "“" + ITEMS[1].upper().replace(" ", ",\n") + "”"
    texts = [
        None,
        "",
        "too short to count",
        reformatted_item,
        f"{generate_text(0, 200_000)} {ITEMS[0]}",
        "ünder the öld ärch — we go",
    ]
    for config in (SimHashConfig(), SimHashConfig(block_bytes=150)):
        actual = rows(
            find_leaks(make_documents_df(spark, texts), benchmark_df, config),
            "doc_id",
            "leaks.item_id",
            "leaks.first_word",
        )
        assert [row[1:] for row in actual] == [([], [])] * 3 + [
            ([1], [0]),
            ([0, 3], [200_000] * 2),
            ([7], [0]),
        ]


def test_long_item_line_is_flagged_unless_shared_with_other_items(spark):
    instruction = generate_text("instruction", 14)
    question = generate_text("question", 12)
    answer = generate_text("answer", 9)
    item = f"{instruction}\n{question}\n{answer}"
    texts = [
        f"{generate_text(0, 20)} {part}"
        for part in (instruction, answer, question, item)
    ]
    leaks_df = find_leaks(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, [item, f"{instruction}\n{ITEMS[5]}"]),
    )
    assert rows(leaks_df, "doc_id", "leaks.n_words") == [
        (0, []),
        (1, []),
        (2, [12]),
        (3, [35]),
    ]


def test_drop_contaminated_handles_column_name_collisions_duplicates_and_empty_inputs(
    spark,
):
    records = [
        (1, "clean", "a"),
        (1, "clean", "a"),
        (None, ITEMS[0], "b"),
        (None, None, None),
    ]
    input_df = make_df(spark, "doc_id long, text string, leaks string", records)
    assert rows(drop_contaminated(input_df, make_benchmark_df(spark, ITEMS))) == [
        *records[:2],
        records[3],
    ]
    assert len(rows(drop_contaminated(input_df, make_benchmark_df(spark, [])))) == 4
    assert (
        len(rows(drop_contaminated(input_df, make_benchmark_df(spark, ["clean"])))) == 4
    )
    assert (
        rows(drop_contaminated(input_df.limit(0), make_benchmark_df(spark, ITEMS)))
        == []
    )


def test_benchmark_leaks_flags_all_verbatim_matches_and_few_other_documents(
    spark, sample_dir
):
    sql_result = run_sql(
        sample_dir,
        "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)",
    )
    verbatim_ids = set(sql_result["doc_id"].to_pylist())
    flagged_ids = set(
        column(
            queries.benchmark_leaks(spark, sample_dir).filter("contaminated"), "doc_id"
        )
    )
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.1 * len(verbatim_ids)
    )
