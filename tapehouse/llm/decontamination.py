"""Finding benchmark items inside documents, in windows of each item's size.

A window is a leak if it holds enough of the item's shingles, by weight. Windows that hold too few benchmark
shingles are not tried, nor are items of which the whole document holds too few. Both bounds are exact, so they
save time and change no result. The corpus is read once per block of the benchmark and never shuffled.

A leak also reports the Hamming distance between the 64-bit SimHashes of the window and the item, which a caller
may limit to a radius. Multi-index hashing (Norouzi et al., 2012) then finds every such pair: one of four 16-bit
blocks must differ in at most a quarter of the radius, so only those neighbours of each block are looked up.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_count,
    sort_array,
    split,
    struct,
    xxhash64,
)

from tapehouse.llm.arrays import (
    HashLookup,
    distinct_per_run,
    list_array,
    offsets_of,
    owners,
    ranges,
)
from tapehouse.llm.tasks import map_texts, share
from tapehouse.llm.words import ALPHANUMERIC, Words, folded, shingles
from tapehouse.session import checkpointed

_BLOCKS, _BLOCK_BITS = 4, 16
_WINDOWS_AT_ONCE = 256
_LEAKS = "array<struct<item_id long, first_word long, n_words long, distance int, similarity double>>"
_LEAK = pa.struct(
    dict(
        item_id=pa.int64(),
        first_word=pa.int64(),
        n_words=pa.int64(),
        distance=pa.int32(),
        similarity=pa.float64(),
    )
)


class _Leak(NamedTuple):
    item_id: int | None
    first_word: int
    n_words: int
    distance: int
    similarity: float


@dataclass(frozen=True)
class WindowSimHash:
    """What counts as a leak.

    In a fingerprint each word weighs its length. Similarity is the weight of the item's distinct shingles that
    the window holds, over the weight of them all. A shingle weighs the length of its words too, so a run of short,
    common words counts least. A line of `line_words` or more that only one item has is looked for on its own too,
    since a question leaks without its answer, and removing repeated lines breaks a copied item up. `block_bytes`
    bounds the benchmark text in one index and has no effect on the result.

    By default similarity alone decides. A `radius` also discards windows whose fingerprint is further from the
    item's, however similar they are.
    """

    shingle_words: int = 5
    min_percent: int = 75
    radius: int | None = None
    line_words: int = 10
    block_bytes: int = 8 << 20


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, method: WindowSimHash = WindowSimHash()
) -> DataFrame:
    """`documents` with `leaks`: the items of `benchmark` (item_id, text) that each `text` holds, by item_id.

    A leak is the longest window that matches an item or one of its lines, then the most similar, then the first:
    item_id, first_word (from 0), n_words, the Hamming distance and the similarity. Words are runs of letters and
    digits, whatever their case. Items shorter than a shingle prove nothing and are ignored. A document shorter than
    an item is one window, and a null or empty one has no leaks. Each row is judged alone. Other columns pass
    through, but one that is called `leaks` is replaced.
    """
    documents = documents.withColumn("leaks", array().cast(_LEAKS))
    for number, items in enumerate(_benchmark_blocks(benchmark, method)):
        # Each block has a pass of its own, so that a worker holds one index at a time.
        documents = checkpointed(documents) if number else documents
        found = _leaks(share(documents.sparkSession, BenchmarkIndex(items, method)))
        documents = documents.withColumn("leaks", sort_array(concat("leaks", found)))
    return documents


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, method: WindowSimHash = WindowSimHash()
) -> DataFrame:
    """The rows of `documents` in which `find_leaks` finds nothing, with all their columns."""
    judged = find_leaks(
        documents.select(struct("*").alias("row"), "text"), benchmark, method
    )
    return judged.filter(F.size("leaks") == 0).select("row.*")


def _benchmark_blocks(
    benchmark: DataFrame, method: WindowSimHash
) -> Iterator[pa.Table]:
    """The distinct items and their telling lines, dealt by item into blocks of about `block_bytes`."""
    items = benchmark.select(
        col("item_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    lines = items.withColumn("text", explode(split("text", "\n"))).distinct()
    lines = lines.filter(
        regexp_count("text", lit(r"[\p{L}\p{M}\p{N}]+")) >= method.line_words
    )
    telling = lines.groupBy("text").agg(
        F.min("item_id").alias("item_id"), count("*").alias("items")
    )
    sought = items.unionByName(telling.filter(col("items") == 1).drop("items")).filter(
        col("text") != ""
    )
    sought = checkpointed(sought.distinct())
    blocks = -(
        -(sought.select(F.sum(octet_length("text"))).first()[0] or 0)
        // method.block_bytes
    )
    for block in range(blocks):
        yield sought.filter(
            pmod(xxhash64("item_id"), lit(blocks)) == block
        ).toArrow().sort_by("text")


def _leaks(index: Broadcast) -> Column:
    return map_texts(
        lambda texts: index.value.leaks(texts), make_valid_utf8("text"), _LEAKS
    )


def simhashes(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, size: int
) -> np.ndarray:
    """The fingerprints of the windows of `size` words at ascending `starts`, from running sums of the words' votes."""
    span = slice(starts[0], starts[-1] + size)
    bits = np.unpackbits(hashes[span].view(np.uint8)).reshape(-1, 64)
    running = np.zeros((len(bits) + 1, 64), np.int64)
    np.cumsum(
        (2 * bits.view(np.int8) - 1) * weights[span, None], axis=0, out=running[1:]
    )
    first = starts - starts[0]
    return (
        np.packbits(
            running[np.minimum(first + size, len(bits))] > running[first], axis=1
        )
        .view(np.uint64)
        .ravel()
    )


class HammingIndex:
    """Finds all fingerprints of a group that are within a radius of a query."""

    def __init__(self, fingerprints: np.ndarray, groups: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        values = np.arange(1 << _BLOCK_BITS)
        self.flips = values[np.bitwise_count(values) <= radius // _BLOCKS]
        blocks = self._blocks(fingerprints)
        self.in_use = np.zeros(_BLOCKS << _BLOCK_BITS, bool)
        self.in_use[blocks] = True
        keys = (groups[:, None] * len(self.in_use) + blocks).ravel()
        order = np.argsort(keys)
        self.keys = keys[order]
        self.rows = order // _BLOCKS

    @staticmethod
    def _blocks(fingerprints: np.ndarray) -> np.ndarray:
        return fingerprints.view(np.uint16).reshape(-1, _BLOCKS) + (
            np.arange(_BLOCKS) << _BLOCK_BITS
        )

    def near(
        self, queries: np.ndarray, group: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The query, row and distance of every pair within the radius, ordered by row and query."""
        probes = (self._blocks(queries)[:, :, None] ^ self.flips).ravel()
        hits = np.flatnonzero(self.in_use[probes])
        keys = group * len(self.in_use) + probes[hits]
        firsts = np.searchsorted(self.keys, keys)
        counts = np.searchsorted(self.keys, keys, side="right") - firsts
        asking = np.repeat(hits // (_BLOCKS * len(self.flips)), counts)
        row, query = np.divmod(
            np.unique(self.rows[ranges(firsts, counts)] * len(queries) + asking),
            len(queries),
        )
        distance = np.bitwise_count(queries[query] ^ self.fingerprints[row])
        within = distance <= self.radius
        return query[within], row[within], distance[within]


class _Passages:
    """The words and shingles of some texts. Shingle `s` of a text begins at its word `s`."""

    def __init__(self, texts: pa.Array, shingle_words: int):
        words = Words(folded(texts), ALPHANUMERIC)
        self.hashes = words.hashes()
        self.lengths = words.ends - words.starts
        self.offsets = words.offsets
        self.shingles, self.shingle_offsets = shingles(
            self.hashes, self.offsets, shingle_words
        )

    def fingerprints(self, text: int, starts: np.ndarray, size: int) -> np.ndarray:
        words = slice(self.offsets[text], self.offsets[text + 1])
        return simhashes(self.hashes[words], self.lengths[words], starts, size)


class BenchmarkIndex:
    """The fingerprints and weighted shingles of a block of items. A shingle's code is its row in `known`."""

    def __init__(self, items: pa.Table, method: WindowSimHash):
        width = method.shingle_words
        items = items.filter(np.diff(_Passages(items["text"], width).offsets) >= width)
        passages = _Passages(items["text"], width)
        self.method = method
        self.item_ids = items["item_id"].to_pylist()
        self.sizes = np.diff(passages.offsets)
        whole = [
            passages.fingerprints(item, np.zeros(1, int), size)[0]
            for item, size in enumerate(self.sizes)
        ]
        self.fingerprints = np.array(whole, np.uint64)
        self.hamming = (
            None
            if method.radius is None
            else HammingIndex(self.fingerprints, self.sizes, method.radius)
        )

        table, codes = np.unique(passages.shingles, return_inverse=True)
        first_words = ranges(passages.offsets[:-1], self.sizes - width + 1)
        running = offsets_of(passages.lengths)
        self.known = HashLookup(table)
        self.weights = np.zeros(len(table), np.int64)
        self.weights[codes] = running[first_words + width] - running[first_words]
        self.codes, self.code_offsets = distinct_per_run(
            codes, passages.shingle_offsets
        )
        self.item_weights = np.diff(
            offsets_of(self.weights[self.codes])[self.code_offsets]
        )
        self.holders = owners(self.code_offsets)[np.argsort(self.codes)]
        self.holder_offsets = offsets_of(np.bincount(self.codes, minlength=len(table)))

        # For the bound: the sizes of the items that hold each shingle, and the least item weight of each size.
        uses = np.unique(self.codes << 32 | self.sizes[owners(self.code_offsets)])
        self.use_sizes = uses & 0xFFFFFFFF
        self.use_offsets = np.searchsorted(uses >> 32, np.arange(len(table) + 1))
        self.least_weights = np.full(
            self.sizes.max(initial=0) + 1, self.item_weights.max(initial=0)
        )
        np.minimum.at(self.least_weights, self.sizes, self.item_weights)

    def leaks(self, texts: pa.Array) -> pa.Array:
        """The list of leaks in each text."""
        passages = _Passages(texts, self.method.shingle_words)
        places, codes = self.known.find(passages.shingles)
        bounds = np.searchsorted(places, passages.shingle_offsets)
        leaks, counts = [], np.zeros(len(texts), np.int64)
        for text in np.flatnonzero(np.diff(bounds)):
            own = slice(bounds[text], bounds[text + 1])
            matches = self._matches(
                passages, text, places[own] - passages.shingle_offsets[text], codes[own]
            )
            ranked = sorted(
                matches,
                key=lambda leak: (leak.n_words, leak.similarity, -leak.first_word),
            )
            best = {leak.item_id: leak for leak in ranked}
            leaks += best.values()
            counts[text] = len(best)
        return list_array(pa.array(leaks, _LEAK), offsets_of(counts))

    def _matches(
        self, passages: _Passages, text: int, places: np.ndarray, codes: np.ndarray
    ) -> Iterator[_Leak]:
        """The verified windows of a text that has the known shingles `codes` at `places`."""
        possible = self._possible_items(codes)
        for size, starts in self._windows(
            places, codes, passages.offsets[text + 1] - passages.offsets[text]
        ):
            for item, windows, distances in self._candidates(
                passages.fingerprints(text, starts, size), size, possible
            ):
                held = self._held_weights(item, starts[windows], places, codes)
                best = held.argmax()
                whole = self.item_weights[item]
                if 100 * held.max() >= self.method.min_percent * whole:
                    yield _Leak(
                        self.item_ids[item],
                        starts[windows[best]],
                        size,
                        distances[best],
                        held.max() / whole,
                    )

    def _possible_items(self, codes: np.ndarray) -> np.ndarray:
        """The items of which a whole text with the known shingles `codes` holds enough."""
        codes = np.unique(codes)
        counts = self.holder_offsets[codes + 1] - self.holder_offsets[codes]
        items, rows = np.unique(
            self.holders[ranges(self.holder_offsets[codes], counts)],
            return_inverse=True,
        )
        held = np.bincount(rows, np.repeat(self.weights[codes], counts))
        return items[100 * held >= self.method.min_percent * self.item_weights[items]]

    def _candidates(
        self, prints: np.ndarray, size: int, possible: np.ndarray
    ) -> Iterator[tuple]:
        """Items of `size` words, each with the windows to try, as places in `prints`, and their Hamming distances."""
        if self.hamming is None:
            for item in possible[self.sizes[possible] == size]:
                yield item, np.arange(len(prints)), np.bitwise_count(
                    prints ^ self.fingerprints[item]
                )
            return
        windows, items, distances = self.hamming.near(prints, size)
        for item in np.intersect1d(items, possible):
            yield item, windows[items == item], distances[items == item]

    def _windows(
        self, places: np.ndarray, codes: np.ndarray, word_count: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Sizes, and the starts of those windows that hold enough shingles of items of that size to match one."""
        counts = self.use_offsets[codes + 1] - self.use_offsets[codes]
        sizes = self.use_sizes[ranges(self.use_offsets[codes], counts)]
        places = np.repeat(places, counts)
        weights = np.repeat(self.weights[codes], counts)
        for size in np.unique(sizes):
            at = places[sizes == size]
            running = 100 * offsets_of(weights[sizes == size])
            needed = self.method.min_percent * self.least_weights[size]
            reach = size - self.method.shingle_words
            if running[-1] < needed:
                continue
            starts = np.arange(
                max(at[0] - reach, 0), min(at[-1], max(word_count - size, 0)) + 1
            )
            held = (
                running[np.searchsorted(at, starts + reach, side="right")]
                - running[np.searchsorted(at, starts)]
            )
            starts = starts[held >= needed]
            for close in np.split(
                starts, np.flatnonzero(np.diff(starts // _WINDOWS_AT_ONCE)) + 1
            ):
                if len(close):
                    yield size, close

    def _held_weights(
        self, item: int, starts: np.ndarray, places: np.ndarray, codes: np.ndarray
    ) -> np.ndarray:
        """For each window, the weight of the item's distinct shingles that it holds."""
        wanted = self.codes[self.code_offsets[item] : self.code_offsets[item + 1]]
        firsts = np.searchsorted(places, starts)
        counts = (
            np.searchsorted(
                places,
                starts + self.sizes[item] - self.method.shingle_words,
                side="right",
            )
            - firsts
        )
        inside = codes[ranges(firsts, counts)]
        column = np.searchsorted(wanted, inside).clip(max=len(wanted) - 1)
        is_wanted = wanted[column] == inside
        held = np.zeros((len(starts), len(wanted)), bool)
        held[owners(offsets_of(counts))[is_wanted], column[is_wanted]] = True
        return held @ self.weights[wanted]
