"""Tests for token chunking and sequence packing invariants, using the base tokenizer and best fit as references."""

import random
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate, groupby
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tapehouse.llm import queries
from tapehouse.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_pieces,
    plan_sequences,
)
from tapehouse.llm.tokens import (
    TokenEncoder,
    pack_ids,
    tokenize_into_pieces,
    vocabulary_path,
)
from tests.builders import make_df, rows
from tests.compare import run_sql
from tests.llm.corpus import make_documents_df, generate_text

# Synthetic tokenization edge cases: contractions, special tokens, accents and unusual whitespace.
FRAGMENTS = [
    *[
        "word",
        "Word",
        "ÉTÉ",
        "ßÿ",
        "J̌",
        "İ",
        "ΟΣ",
        "'s",
        "'LL",
        "'",
        ".",
        ",!",
        "$",
        "≠",
        "42",
        "_",
        "×",
    ],
    *[
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        " ",
        " ",
        "\n",
        "\x0b",
        "\x1c",
        "\x85",
        "\xa0",
        "́",
        "\x00",
        "漢",
        "😀",
    ],
]
TEXTS = st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text()


@cache
def encoders(name: str) -> tuple[TokenEncoder, Tokenizer]:
    return TokenEncoder(Path(vocabulary_path(name)).read_text()), Tokenizer.from_file(
        vocabulary_path(name)
    )


def reference_chunks(doc_id: int | None, text: str | None, size: int) -> list[tuple]:
    ids = [
        *encoders(queries.VOCABULARY)[1]
        .encode(text or "", add_special_tokens=False)
        .ids,
        1,
    ]
    starts = enumerate(range(0, len(ids), size))
    return [
        (doc_id, n, i, len(ids[i : i + size]), pack_ids(ids[i : i + size]))
        for n, i in starts
    ]


def reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        remaining = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=capacity,
        )
        if remaining < capacity:
            remaining_capacities.remove(remaining)
        remaining_capacities.append(remaining - length)
    return sorted(remaining_capacities)


def get_remaining_capacities(layouts, capacity: int) -> list[int]:
    return sorted(
        capacity - sum(pieces.elements())
        for pieces, num_sequences in layouts
        for _ in range(num_sequences)
    )


@pytest.mark.parametrize(
    "name, wordwise", [(queries.VOCABULARY, True), ("byte_bpe_50k.json", False)]
)
@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_cached_word_encoding_matches_full_text_tokenization(name, wordwise, texts):
    encoder, tokenizer = encoders(name)
    expected = [
        pack_ids(tokenizer.encode(text or "", add_special_tokens=False).ids)
        for text in texts
    ]
    assert (
        encoder.wordwise == wordwise
        and encoder.encode(pa.array(texts, pa.string())) == expected
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 30), max_size=40))
def test_plan_assigns_each_piece_once_within_capacity(lengths):
    layouts = plan_sequences(Counter(lengths), 30)
    assert sorted(
        n
        for pieces, num_sequences in layouts
        for n in [*pieces.elements()] * num_sequences
    ) == sorted(lengths)
    assert all(
        0 <= remaining < 30 for remaining in get_remaining_capacities(layouts, 30)
    )
    assert get_remaining_capacities(
        best_fit_decreasing(Counter(lengths), 30), 30
    ) == reference_best_fit(lengths, 30)
    assert len(get_remaining_capacities(layouts, 30)) <= len(
        reference_best_fit(lengths, 30)
    )


def test_exact_fit_respects_piece_counts_and_outperforms_best_fit():
    assert get_remaining_capacities(plan_sequences({6: 1, 2: 1}, 10), 10) == [2]
    assert (
        get_remaining_capacities(plan_sequences({4: 2, 3: 4}, 10), 10)
        == [0, 0]
        != reference_best_fit([4, 4, 3, 3, 3, 3], 10)
    )
    assert get_remaining_capacities(plan_sequences({13: 4, 5: 4}, 20), 20) == [2] * 4
    assert plan_sequences({7: 10**12, 1: 3 * 10**12}, 10) == [
        (Counter({7: 1, 1: 3}), 10**12)
    ]


@pytest.mark.parametrize("median", [4.0, 5.5, 6.5, 7.3])
def test_planned_sequence_count_is_near_optimal(median):
    rng = random.Random(median)
    lengths = [int(rng.lognormvariate(median, 1)) % 4096 + 1 for _ in range(3000)]
    num_sequences = sum(
        layout.sequences for layout in plan_sequences(Counter(lengths), 4096)
    )
    assert (
        num_sequences
        <= min(len(reference_best_fit(lengths, 4096)), 1.002 * sum(lengths) / 4096) + 1
    )


def test_sequences_round_trip_with_edge_case_rows(spark):
    records = [
        (1, generate_text(1, 700), 0),
        (2, None, 0),
        (3, "", 0),
        (None, "no id", 0),
    ]
    records += [(4, "a " * 15, 0), (5, "a " * 16, 0), *[(6, "twice", None)] * 2]
    input_df = make_df(spark, "doc_id long, text string, length int", records)
    packed_df = pack_pieces(
        tokenize_into_pieces(input_df, vocabulary_path(queries.VOCABULARY), 1, 16), 16
    )
    actual = Counter()
    for sequence in assemble_sequences(packed_df).collect():
        assert len(sequence.token_ids) == 4 * sequence.length <= 64
        for piece in sequence.pieces:
            actual[
                piece.doc_id,
                piece.piece,
                bytes(sequence.token_ids[4 * piece.offset :][: 4 * piece.length]),
            ] += 1
    expected = [
        piece
        for doc_id, text, _ in records
        for piece in reference_chunks(doc_id, text, 16)
    ]
    assert actual == Counter(
        (doc_id, piece_index, ids) for doc_id, piece_index, _, _, ids in expected
    )


def test_accepts_empty_input_and_rejects_invalid_lengths(spark):
    assert rows(queries.packing_manifest(make_documents_df(spark, []))) == []
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            make_df(
                spark,
                "doc_id long, piece int, length long",
                [(1, 0, n) for n in (None, 0, 5, 11)],
            ),
            10,
        )


def test_query_packs_every_piece_without_gaps(spark, sample_dir):
    documents = zip(
        *run_sql(sample_dir, "SELECT doc_id, text FROM documents").to_pydict().values()
    )
    expected = sorted(
        (*piece[:4], zlib.crc32(piece[4]))
        for row in documents
        for piece in reference_chunks(*row, 4096)
    )
    packed_df = queries.packed_pieces(spark, sample_dir)
    assert (
        rows(packed_df, "doc_id", "piece", "start", "length", "ids_crc32") == expected
    )
    placements = rows(packed_df, "sequence_id", "offset", "length")
    sequences = [list(pieces) for _, pieces in groupby(placements, lambda row: row[0])]
    for pieces in sequences:
        *offsets, total = accumulate((length for _, _, length in pieces), initial=0)
        assert [offset for _, offset, _ in pieces] == offsets and total <= 4096
    assert len(sequences) <= sum(piece[3] for piece in expected) / 4096 + 2
