"""Vectorised word tokenisation and shingling using UTF-8 byte offsets and 64-bit hashes."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapehouse.llm.arrays import (
    splitmix64,
    counts_to_offsets,
    segment_ids,
    concat_ranges,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SHINGLE_BASE = np.uint64(0x9FB21C651E98DF25)


def byte_class(pattern: bytes) -> bytes:
    """Build a `bytes.translate` table that maps bytes matching `pattern` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0d]")
ALPHANUMERIC = byte_class(rb"[0-9a-z\x80-\xff]")


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Apply Unicode lowercasing and replace non-ASCII characters other than letters, marks and numbers with spaces."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )


class Words:
    """A tokenised batch of texts. Words are runs of bytes in `word_bytes` after ASCII lowercasing; nulls have no words.

    `data` concatenates all texts, delimited and padded by newlines; text `t` begins at `text_starts[t]`. Word `w` is
    `data[starts[w]:ends[w]]`, and text `t` contains the words from `offsets[t]` up to `offsets[t + 1]` (exclusive).
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes):
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        self.data = b"\n".join([b"", *encoded, b"\n" * 8]).lower()
        self.text_starts = counts_to_offsets([len(text) + 1 for text in encoded]) + 1
        is_word_byte = self.marks(word_bytes)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.offsets = np.searchsorted(self.starts, self.text_starts)

    def marks(self, table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in `data` that match a `byte_class` table."""
        return np.frombuffer(self.data.translate(table), bool)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or its first `max_bytes` bytes if given. Words are read in 8-byte chunks."""
        lengths = (self.ends - self.starts).clip(0, max_bytes)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = splitmix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[lengths.clip(0, 8)]
        ) + lengths.view(np.uint64)
        long_word_idx = np.flatnonzero(lengths > 8)
        num_extra_chunks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, num_extra_chunks)
        chunk_offsets = 8 * concat_ranges(1, num_extra_chunks)
        chunks = (
            uint64_view[self.starts[word_idx] + chunk_offsets]
            & _LOW_BYTE_MASKS[(lengths[word_idx] - chunk_offsets).clip(0, 8)]
        )
        hashes[long_word_idx] += np.add.reduceat(
            splitmix64(splitmix64(chunks) + chunk_offsets.view(np.uint64)),
            counts_to_offsets(num_extra_chunks)[:-1],
        )
        return splitmix64(hashes)


def shingles(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles of `width` consecutive words, in order, with per-text offsets.

    A text with fewer than `width` words produces a single shingle, and a text with no words produces none.
    """
    word_counts, padding = np.diff(offsets), width - 1
    padded = np.zeros(len(hashes) + padding * len(offsets), np.uint64)
    padded[np.arange(len(hashes)) + padding * segment_ids(offsets)] = hashes
    window_hashes = padded[: len(padded) - padding].copy()
    for shift in range(1, width):
        window_hashes *= _SHINGLE_BASE
        window_hashes += padded[shift : shift + len(window_hashes)]
    counts = np.maximum(word_counts - padding, word_counts > 0)
    return splitmix64(
        window_hashes[
            concat_ranges(offsets[:-1] + padding * np.arange(len(counts)), counts)
        ]
    ), counts_to_offsets(counts)
