"""Bin packing of document pieces into as few fixed-size sequences as possible, without splitting them further.

Pieces of equal length are interchangeable, so the plan is computed from a length histogram: at most `capacity`
counts, regardless of corpus size. The planner fills sequences exactly wherever one, two or three pieces
complete them, and packs the rest with best-fit decreasing. Spark then numbers the pieces of each length and
joins them to their placements. The plan is global, so no space is wasted at partition boundaries.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from tapehouse.llm.numbering import assign_row_numbers
from tapehouse.session import checkpoint

_MAX_COMPLEMENT = 3
_PLACEMENT_COLUMNS = (
    "length",
    "first_number",
    "end_number",
    "copies",
    "first_sequence",
    "first_offset",
)


class Layout(NamedTuple):
    """A packing pattern repeated `sequences` times. `pieces` maps each length to its count in one sequence."""

    pieces: Counter
    sequences: int


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row of `pieces` (doc_id, piece, length) a `sequence_id` and an `offset`, contiguous from 0.

    Sequences are numbered from 0 and hold at most `capacity` tokens. Pieces of equal length are ordered by a
    hash of doc_id and piece, so the result does not depend on the partitioning. Every row is packed, including
    duplicates. Raises ValueError if a length is null or outside 1 to `capacity`. Other columns pass through,
    but existing `sequence_id` and `offset` columns are overwritten.
    """
    pieces = checkpoint(pieces)
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}.")
    # Safe to broadcast at any scale: a layout nearly always exhausts a length, so there are few placements per length.
    columns = (
        np.array(list(_iter_placements(plan_sequences(counts, capacity))), np.int64)
        .reshape(-1, len(_PLACEMENT_COLUMNS))
        .T
    )
    placements = broadcast(
        pieces.sparkSession.createDataFrame(
            pa.table(dict(zip(_PLACEMENT_COLUMNS, columns)))
        )
    )

    row_number = col("number")
    local_idx = col("number") - col("first_number")
    join_condition = (
        (col("row.length") == col("length"))
        & (local_idx >= 0)
        & (row_number < col("end_number"))
    )
    joined_df = assign_row_numbers(
        pieces, col("length"), struct("doc_id", "piece")
    ).join(placements, join_condition)
    row = col("row").withField(
        "sequence_id",
        col("first_sequence") + call_function("div", local_idx, col("copies")),
    )
    row = row.withField(
        "offset", col("first_offset") + local_idx % col("copies") * col("length")
    )
    return joined_df.select(row.alias("row")).select("row.*")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces with `token_ids` into one row per sequence: length, token ids and piece positions."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "token_ids"))
    )
    sequences = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("parts")
    )
    return sequences.select(
        "sequence_id",
        "length",
        aggregate("parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "token_ids"
        ),
        transform("parts", lambda piece: piece.dropFields("token_ids")).alias("pieces"),
    )


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[Layout]:
    """Return layouts that together pack `counts[length]` pieces of each length.

    Short pieces used in exact fills could instead fill the gaps left by longer residual pieces. When that needs
    fewer sequences, those exact fills are undone and repacked with best-fit decreasing too.
    """
    pool = _PiecePool(counts, capacity)
    exact_layouts = []
    residuals = Counter()
    undo_points = [0]
    while longest := pool.longest(capacity):
        if pieces := _find_exact_fill(pool, capacity):
            num_sequences = min(
                int(pool.counts[length]) // copies for length, copies in pieces.items()
            )
            exact_layouts.append(Layout(pieces, num_sequences))
            for length, copies in pieces.items():
                pool.change(length, -copies * num_sequences)
        else:
            undo_points += [] if residuals else [len(exact_layouts)]
            residuals[longest] = int(pool.counts[longest])
            pool.change(longest, -residuals[longest])

    def build_plan(num_exact: int) -> list[Layout]:
        remaining = residuals.copy()
        for pieces, num_sequences in exact_layouts[num_exact:]:
            remaining.update(
                {length: copies * num_sequences for length, copies in pieces.items()}
            )
        return exact_layouts[:num_exact] + best_fit_decreasing(remaining, capacity)

    plans = map(build_plan, sorted({len(exact_layouts), *undo_points}, reverse=True))
    return min(plans, key=lambda plan: sum(layout.sequences for layout in plan))


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[Layout]:
    """Pack each piece, longest first, into the fullest sequence it fits. Identical sequences are filled in bulk."""

    def get_free_space(entry: tuple[int, Layout]) -> int:
        return entry[0]

    bins = [(capacity, Layout(Counter(), sum(counts.values())))]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            free_space, layout = bins.pop(bisect_left(bins, length, key=get_free_space))
            copies = min(free_space // length, remaining)
            num_filled = min(layout.sequences, remaining // copies)
            remaining -= num_filled * copies
            new_layout = Layout(layout.pieces + Counter({length: copies}), num_filled)
            insort(bins, (free_space - copies * length, new_layout), key=get_free_space)
            if num_filled < layout.sequences:
                insort(
                    bins,
                    (free_space, Layout(layout.pieces, layout.sequences - num_filled)),
                    key=get_free_space,
                )
    return [layout for _, layout in bins if layout.pieces]


class _PiecePool:
    """The pieces still to be packed, with a subset-sum index over their lengths.

    `ways[k, total]` counts the combinations of k available pieces whose lengths sum to `total`, for k up to three.
    It is a direct-address table keyed by the sum, and is updated incrementally as lengths are exhausted.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self.ways = np.zeros((_MAX_COMPLEMENT + 1, capacity + 1), np.int64)
        self.ways[0, 0] = 1
        for length, count in counts.items():
            self.change(length, count)

    def change(self, length: int, delta: int) -> None:
        """Add or remove pieces of one length. Copies beyond the third make no new sums reachable."""
        old_count = min(self.counts[length], _MAX_COMPLEMENT)
        self.counts[length] += delta
        new_count = min(self.counts[length], _MAX_COMPLEMENT)
        for _ in range(old_count, new_count):
            for size in range(_MAX_COMPLEMENT, 0, -1):
                self.ways[size, length:] += self.ways[size - 1, :-length]
        for _ in range(new_count, old_count):
            for size in range(1, _MAX_COMPLEMENT + 1):
                self.ways[size, length:] -= self.ways[size - 1, :-length]

    def longest(self, limit: int) -> int:
        """Return the largest available length up to `limit`, or 0 if there is none."""
        return int(np.flatnonzero(self.counts[: limit + 1]).max(initial=0))

    def complement(self, gap: int) -> list[int] | None:
        """Return the lengths of the fewest available pieces (at most three) that fill `gap` exactly, or None."""
        sizes = np.flatnonzero(self.ways[:, gap])
        return self._choose(int(sizes[0]), gap) if len(sizes) else None

    def _choose(self, size: int, total: int) -> list[int]:
        """Select `size` lengths that sum to `total`. Prefer similar lengths, saving short pieces for the last small gaps."""
        if size <= 1:
            return [total] * size
        lengths = np.flatnonzero(
            (self.counts[: total + 1] > 0) & (self.ways[size - 1, total::-1] > 0)
        )
        for length in lengths[
            np.argsort(abs(lengths * size - total), kind="stable")
        ].tolist():
            self.change(length, -1)
            other_lengths = (
                self._choose(size - 1, total - length)
                if self.ways[size - 1, total - length]
                else None
            )
            self.change(length, 1)
            if other_lengths:
                return [length, *other_lengths]
        raise AssertionError(
            "The index of sums lists a choice that the stock does not hold."
        )


def _find_exact_fill(pool: _PiecePool, capacity: int) -> Counter | None:
    """Return the piece counts of a full sequence containing the longest piece, or None. Leaves `pool` unchanged.

    While the gap cannot be filled by up to three pieces, add the longest piece that takes at most half of it.
    """
    selected, complement, limit = [], None, capacity
    while complement is None and (length := pool.longest(limit)):
        pool.change(length, -1)
        selected.append(length)
        capacity -= length
        complement = pool.complement(capacity)
        limit = capacity // 2
    for length, copies in Counter(selected).items():
        pool.change(length, copies)
    return None if complement is None else Counter(selected + complement)


def _iter_placements(layouts: list[Layout]) -> Iterator[tuple[int, ...]]:
    """Yield a `_PLACEMENT_COLUMNS` row per layout and length, mapping a row number range to sequences and offsets."""
    assigned_counts, first_sequence = Counter(), 0
    for pieces, num_sequences in layouts:
        offset = 0
        for length, copies in sorted(pieces.items(), reverse=True):
            yield length, assigned_counts[length], assigned_counts[
                length
            ] + copies * num_sequences, copies, first_sequence, offset
            assigned_counts[length] += copies * num_sequences
            offset += copies * length
        first_sequence += num_sequences
