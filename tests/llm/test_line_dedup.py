"""Tests for fuzzy line deduplication, using brute-force pairwise comparison as the reference."""

import random
from collections import defaultdict
from itertools import combinations, product

import pytest

from tapehouse.llm import line_dedup, line_pieces
from tapehouse.llm.line_dedup import (
    LineDedupConfig,
    get_distinct_lines,
    drop_duplicate_lines,
    line_buckets,
)
from tapehouse.llm.workspace import Workspace
from tests.builders import column, make_df, rows
from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    find_connected_components,
    generate_text,
)


def tokenize_line(line: str) -> tuple[str, ...]:
    return tuple(
        "".join(char if char.isalnum() else " " for char in line.lower()).split()
    )


def edit_distance(left: tuple, right: tuple) -> int:
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def is_near_duplicate(left: tuple, right: tuple, config: LineDedupConfig) -> bool:
    max_edits = max(len(left), len(right)) * (100 - config.min_percent) // 100
    return (
        len(set(left) - set(right)) <= max_edits
        and edit_distance(left, right) <= max_edits
    )


def brute_force_line_dedup(texts: list[str], config: LineDedupConfig) -> list[tuple]:
    lines = {
        (i, j): tokenize_line(line)
        for i, text in enumerate(texts)
        for j, line in enumerate(text.split("\n"))
    }
    pairs = combinations(filter(lines.get, lines), 2)
    component_ids = find_connected_components(
        lines,
        [
            (left, right)
            for left, right in pairs
            if is_near_duplicate(lines[left], lines[right], config)
        ],
    )
    deduped_lines = [
        [
            line
            for j, line in enumerate(text.split("\n"))
            if component_ids[i, j] == (i, j)
        ]
        for i, text in enumerate(texts)
    ]
    return [
        (i, "\n".join(deduped_lines[i]), text.count("\n") + 1 - len(deduped_lines[i]))
        for i, text in enumerate(texts)
    ]


def test_large_near_duplicate_cluster_matches_brute_force(spark):
    footer = generate_text("footer", 70)
    long_line = generate_text("long", 600)
    reversed_footer = " ".join(reversed(footer.split()))
    texts = [
        f"Home | About\n{generate_text(seed, 12)}\n\n{replace_words(footer, seed, 1 + seed % 3)}"
        for seed in range(130)
    ]
    texts += [
        reversed_footer,
        replace_words(reversed_footer, 0, 1),
        footer,
        long_line,
        replace_words(long_line, 1, 2),
        f"new {long_line}\n---\nHOME, about!",
    ]
    expected = brute_force_line_dedup(texts, LineDedupConfig())
    assert sum(removed for _, _, removed in expected) > 170
    assert (
        rows(drop_duplicate_lines(make_documents_df(spark, texts).repartition(4)))
        == expected
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_line = generate_text("huge", 100_000)
    records = [
        (5, "Größe  eins\r\nsame\n\n***\nSAME.\n***", "a"),
        (6, "größe, EINS\nown", "b"),
        (6, "größe, EINS\nown", "b"),
        (7, "own", "c"),
        (None, "first", "d"),
        (8, None, None),
        (9, "", "e"),
        (10, "first\n" * 30_000 + "last", "f"),
        (11, long_line, "g"),
        (12, replace_words(long_line, 0, 3), "h"),
    ]
    deduped_df = drop_duplicate_lines(
        make_df(spark, "doc_id long, text string, document string", records)
    )
    assert deduped_df.columns == ["doc_id", "text", "document", "lines_removed"]
    assert rows(deduped_df) == [
        (5, "Größe  eins\r\nsame\n\n***\n***", "a", 1),
        *[(6, "own", "b", 1)] * 2,
        (7, "", "c", 1),
        (8, None, None, 0),
        (9, "", "e", 0),
        (10, "last", "f", 30_000),
        (11, long_line, "g", 0),
        (12, "", "h", 1),
        (None, "first", "d", 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(drop_duplicate_lines(make_documents_df(spark, []))) == []


def test_drops_lines_only_within_edit_distance_threshold(spark):
    texts = []
    for size, extra_edits, operation in product(
        (4, 5, 9, 10, 12, 25, 57), (0, 1), ("replace", "insert", "delete")
    ):
        line = generate_text((size, extra_edits, operation), size)
        edited_words, num_edits = (
            line.split(),
            size // (4 if operation == "insert" else 5) + extra_edits,
        )
        for pos in (i * size // num_edits for i in reversed(range(num_edits))):
            edited_words[pos : pos + (operation != "insert")] = [f"new{pos}"] * (
                operation != "delete"
            )
        texts += [line, " ".join(edited_words)]
    expected = brute_force_line_dedup(texts, LineDedupConfig())
    assert sum(removed for _, _, removed in expected) == len(texts) // 4
    assert rows(drop_duplicate_lines(make_documents_df(spark, texts))) == expected


@pytest.mark.parametrize("min_percent", [40, 50, 80, 90])
def test_near_duplicate_lines_always_share_a_bucket(spark, min_percent):
    rng = random.Random(0)
    config = LineDedupConfig(min_percent=min_percent)
    texts = [
        " ".join(rng.choices("abcdef", (16, 8, 2, 1, 1, 1), k=rng.randint(1, 14)))
        for _ in range(200)
    ]
    lines_df = get_distinct_lines(make_documents_df(spark, texts))
    codes = dict(lines_df.collect())
    buckets = defaultdict(set)
    for row in line_buckets(lines_df, config).collect():
        buckets[row.id].add(row.bucket)
    pairs = [
        (left, right)
        for left, right in combinations(codes, 2)
        if is_near_duplicate(codes[left], codes[right], config)
    ]
    assert pairs and all(buckets[left] & buckets[right] for left, right in pairs)


def test_high_frequency_words_do_not_determine_buckets(spark):
    padded_df = make_documents_df(
        spark, [generate_text(seed, 30) + " buy now" * 20 for seed in range(20)]
    )
    assert (
        column(line_buckets(get_distinct_lines(padded_df), LineDedupConfig()), "bucket")
        == []
    )


def test_bucketing_plan_has_no_python_udfs(spark, capsys):
    line_buckets(
        get_distinct_lines(make_documents_df(spark, ["One two, three"])),
        LineDedupConfig(),
    ).explain()
    assert "Python" not in capsys.readouterr().out


def test_treats_duplicate_rows_as_one_document(spark):
    line = generate_text("repeated", 50)
    input_df = make_df(
        spark, "doc_id long, text string", [(1, line)] * 5000 + [(2, f"{line}\nown")]
    )
    assert rows(drop_duplicate_lines(input_df)) == [(1, line, 0)] * 5000 + [
        (2, "own", 1)
    ]


def test_outliers_are_not_compared_with_entire_cluster_in_every_bucket(
    spark, monkeypatch
):
    footer = generate_text("footer", 30)
    rotated_lines = [
        " ".join(footer.split()[shift:] + footer.split()[:shift])
        for shift in range(10, 20)
    ]
    texts = [replace_words(footer, seed, 1) for seed in range(100)] + rotated_lines
    texts += [replace_words(f"{footer} {footer}", seed, 1) for seed in range(30)]
    texts += [replace_words(texts[seed], ("far", seed), 6) for seed in range(3)]
    original_near_pairs = line_dedup._near_pairs
    pair_counts = []

    def spy_near_pairs(pairs_df, *args):
        pair_counts.append(pairs_df.filter("member.bucket_weight > 64").count())
        return original_near_pairs(pairs_df, *args)

    monkeypatch.setattr(line_dedup, "_near_pairs", spy_near_pairs)
    assert rows(
        drop_duplicate_lines(make_documents_df(spark, texts))
    ) == brute_force_line_dedup(texts, LineDedupConfig())
    # Rotated lines share the cluster's words, so each must be compared with every member once.
    # Lines with the doubled footer need no comparisons with the cluster.
    assert 10 * 100 <= sum(pair_counts[1:]) < 2 * 13 * 100


def test_lines_without_frequent_ngrams_are_matched_without_bucketing(
    spark, monkeypatch
):
    lines = [generate_text(seed, 40) for seed in range(30)]
    texts = lines + [
        replace_words(line, seed, 1 + seed % 10) for seed, line in enumerate(lines)
    ]
    texts += [f"new {line.upper()}!" for line in lines]
    bucketed_counts = []

    def spy_line_buckets(lines_df, config):
        bucketed_counts.append(lines_df.count())
        return line_buckets(lines_df, config)

    monkeypatch.setattr(line_dedup, "line_buckets", spy_line_buckets)
    assert rows(
        drop_duplicate_lines(make_documents_df(spark, texts))
    ) == brute_force_line_dedup(texts, LineDedupConfig())
    assert bucketed_counts == [0]


@pytest.mark.parametrize("min_percent", [40, 60, 75, 80, 90])
def test_near_duplicates_are_paired_or_pass_prefilter_with_frequent_ngrams(
    spark, min_percent
):
    rng = random.Random(min_percent)
    config = LineDedupConfig(min_percent)
    texts = []
    for seed in range(120):
        rare_word_rate = rng.choice((0.05, 0.3, 1))
        words = [
            word if rng.random() < rare_word_rate else rng.choice("aaab")
            for word in generate_text(seed, 1 + seed % 30).split()
        ]
        for _ in range(5):
            texts.append(" ".join(words))
            pos = rng.randint(0, len(words))
            words[pos : pos + rng.randint(0, 1)] = rng.choices(
                "abc", k=rng.randint(0, 1)
            )
    with Workspace() as workspace:
        lines_df = line_pieces.tag_lines(
            get_distinct_lines(make_documents_df(spark, texts)), workspace
        )
        pairs_df, candidates_df = line_pieces.match_pieces(
            lines_df, min_percent, workspace
        )
        prefiltered_tags = set(
            column(
                line_pieces.prefilter_lines(
                    candidates_df.filter("crowded"), min_percent, workspace
                ),
                "tag",
            )
        )
        candidate_pairs = set(map(frozenset, pairs_df.collect()))
        codes = dict(lines_df.select("tag", "codes").collect())
    expected_pairs = {
        frozenset(pair)
        for pair in combinations(codes, 2)
        if is_near_duplicate(*map(codes.get, pair), config)
    }
    assert expected_pairs - candidate_pairs and any(
        not pair <= prefiltered_tags for pair in expected_pairs
    )
    assert all(
        pair in candidate_pairs or pair <= prefiltered_tags for pair in expected_pairs
    )


def test_lines_exceeding_tag_length_limit_are_paired_in_either_order(spark):
    texts = []
    for seed in range(8):
        words = generate_text(seed, 1200).split()
        texts += [
            " ".join(words),
            " ".join(
                f"{word} new" if i % 4 == 1 else word for i, word in enumerate(words)
            ),
        ]
    with Workspace() as workspace:
        lines_df = line_pieces.tag_lines(
            get_distinct_lines(make_documents_df(spark, texts)), workspace
        )
        candidate_pairs = set(
            map(
                frozenset,
                line_pieces.match_pieces(lines_df, 80, workspace)[0].collect(),
            )
        )
        expected_pairs = [
            {a.tag, b.tag}
            for a, b in combinations(lines_df.collect(), 2)
            if a.codes[:2] == b.codes[:2]
        ]
    assert len(expected_pairs) == 8 and all(
        pair in candidate_pairs for pair in expected_pairs
    )


def test_skewed_ngram_is_split_into_few_balanced_arrays(spark, monkeypatch):
    monkeypatch.setattr(line_pieces, "_ARRAY_ENTRIES", 4096)
    lines_df = spark.range(50_000).selectExpr(
        "xxhash64(id) AS id", "array(1, 2, 3, 4, int(id), int(id)) AS codes"
    )
    original_conf = spark.conf.getAll
    with Workspace() as workspace:
        lines_df = line_pieces.tag_lines(lines_df, workspace)
        sizes = column(
            line_pieces.build_ngram_arrays(lines_df, 4).selectExpr(
                "size(entries) AS size"
            ),
            "size",
        )
        assert (
            line_pieces.match_pieces(lines_df, 80, workspace)[1]
            .filter("crowded")
            .count()
            == 50_000
        )
    assert sum(sizes) == 5 * 50_000 and len(sizes) < 100 and max(sizes) < 5000
    assert spark.conf.getAll == original_conf
