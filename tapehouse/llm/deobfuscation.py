"""Deobfuscation of leetspeak, spaced-out letters and repeated letters using a noisy-channel model.

The input is modelled as an obfuscated form of plain text. Each character in a suspect span has a few candidate
replacements, each with a cost. Viterbi decoding finds the path through this lattice that minimizes the combined
replacement and character language model cost. The model is trained on all non-suspect words in the corpus, so it
covers the corpus's languages.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import make_valid_utf8

from tapehouse.llm.arrays import counts_to_offsets, concat_ranges
from tapehouse.llm.tasks import map_text_partitions, map_texts, broadcast_model
from tapehouse.llm.words import Words, byte_class, normalize_texts

# Common leetspeak substitutions: each digit or symbol maps to the letters it can represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "tl",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}
# Costs in nats: decoding a lookalike as a letter, keeping it as is, dropping a separator, and dropping a repeat.
_AS_LETTER = 1.0
_AS_ITSELF = 4.0
_NO_SEPARATOR = 1.0
_NO_REPEAT = 1.0

_WORD_OR_SYMBOL_TABLE = byte_class(rb"[0-9a-z\x80-\xff@$!|+*]")
_LETTER_TABLE = byte_class(rb"[a-z\x80-\xff]")
_SIGN = byte_class(rb"[0-9@$]")
_OPENING_SIGN = byte_class(rb"[0-9@$!|+*]")
_SEPARATORS = b" .-_*~/|+"
_SEPARATOR_TABLE = bytes(byte in _SEPARATORS for byte in range(256))

# Model alphabet: 0 for word boundaries, 1 to 26 for a-z, and five buckets for non-ASCII bytes.
_BYTE_TO_SYMBOL = bytes(
    byte - 96 if 97 <= byte <= 122 else 27 + byte % 5 if byte > 127 else 0
    for byte in range(256)
)
_ALPHABET, _ORDER = 32, 4
# A doubled letter is suspect if its model cost exceeds this threshold, in nats.
_RARE_DOUBLE_LETTER_COST = 7.0
_CACHED_SPANS, _CACHED_SPAN_BYTES = 100_000, 64


def _readings(byte: int) -> list[tuple[bytes, float]]:
    """Return the candidate (replacement, cost) pairs for a byte."""
    is_separator = byte in _SEPARATORS
    unchanged = [
        (bytes([byte]), 0.0 if is_separator or _BYTE_TO_SYMBOL[byte] else _AS_ITSELF)
    ]
    substitutions = [
        (letter.encode(), _AS_LETTER) for letter in LOOKALIKES.get(chr(byte), "")
    ]
    return unchanged + substitutions + [(b"", _NO_SEPARATOR)] * is_separator


_BYTE_CANDIDATES = [_readings(byte) for byte in range(256)]


class CharacterModel:
    """Within-word character 4-gram language model with interpolated Witten-Bell smoothing."""

    def __init__(self, counts: np.ndarray):
        probs = np.full(_ALPHABET, 1 / _ALPHABET)
        for order in range(1, _ORDER + 1):
            ngram_counts = counts.reshape(-1, *[_ALPHABET] * order).sum(axis=0)
            n_distinct = np.count_nonzero(ngram_counts, axis=-1, keepdims=True).clip(1)
            probs = (ngram_counts + n_distinct * probs) / (
                ngram_counts.sum(axis=-1, keepdims=True) + n_distinct
            )
        self.costs = -np.log(probs).astype(np.float32).ravel()
        self.costs[0] = 0
        self._readings: dict[bytes, bytes] = {}

    def restore(self, texts: pa.Array) -> pa.Array:
        """Lowercase texts and replace each suspect span with its most likely decoding. Nulls become empty strings."""
        words = _tokenize(texts)
        starts, ends = _find_suspect_spans(words, self.costs)
        split_points = [
            0,
            *np.column_stack([starts, ends]).ravel().tolist(),
            len(words.data),
        ]
        parts = [
            words.data[start:end] for start, end in zip(split_points, split_points[1:])
        ]
        parts[1::2] = decoded_spans = list(map(self._remembered, parts[1::2]))
        offset_shifts = counts_to_offsets(
            np.array(list(map(len, decoded_spans)), np.int64) - (ends - starts)
        )
        offsets = (
            words.text_starts
            + offset_shifts[np.searchsorted(starts, words.text_starts)]
        ).tolist()
        data = b"".join(parts)
        return pa.array(
            [data[start : end - 1] for start, end in pairwise(offsets)], pa.binary()
        ).cast(pa.string())

    def decode(self, span: bytes) -> bytes:
        """Viterbi-decode a span, keeping the lowest-cost path and its backpointer for each three-symbol context."""
        costs = memoryview(self.costs)
        paths = {0: (0.0, None)}
        for candidates in _build_lattice(span):
            next_paths = {}
            for context, (cost, backpointer) in paths.items():
                for candidate, penalty in candidates:
                    total_cost, state = cost + penalty, context
                    if candidate:
                        symbol = _BYTE_TO_SYMBOL[candidate[0]]
                        ngram = context * _ALPHABET + symbol
                        total_cost = total_cost + costs[ngram]
                        state = ngram % _ALPHABET ** (_ORDER - 1) if symbol else 0
                    if state not in next_paths or total_cost < next_paths[state][0]:
                        next_paths[state] = total_cost, (candidate, backpointer)
            paths = next_paths
        backtrace, step = [], paths[0][1]
        while step := step[1]:
            backtrace.append(step[0])
        return b"".join(reversed(backtrace))

    def _remembered(self, span: bytes) -> bytes:
        if len(span) > _CACHED_SPAN_BYTES:
            return self.decode(span)
        if span not in self._readings:
            if len(self._readings) >= _CACHED_SPANS:
                self._readings.clear()
            self._readings[span] = self.decode(span)
        return self._readings[span]


def fit_character_model(documents_df: DataFrame) -> CharacterModel:
    """Fit a model on the non-suspect words in `text` by summing fixed-size, per-partition n-gram count tables."""

    def count_ngrams(batches: Iterator[pa.Array]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_ALPHABET**_ORDER, np.int64)
        for words in map(_tokenize, batches):
            symbols = np.frombuffer(
                words.data.translate(_BYTE_TO_SYMBOL), np.uint8
            ).copy()
            starts, ends = _find_suspect_spans(words)
            symbols[concat_ranges(starts, ends - starts)] = 0
            np.add.at(
                counts,
                _ngram_indices(*(np.roll(symbols, lag) for lag in range(_ORDER))),
                1,
            )
        ngrams = np.flatnonzero(counts[1:]) + 1
        yield pa.record_batch({"gram": ngrams, "count": counts[ngrams]})

    partial_counts_df = map_text_partitions(
        count_ngrams,
        documents_df.select(make_valid_utf8("text")),
        "gram long, count long",
    )
    totals = (
        partial_counts_df.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(_ALPHABET**_ORDER, np.int64)
    counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
    return CharacterModel(counts)


def deobfuscate_text(
    spark: SparkSession, model: CharacterModel, text_col: Column
) -> Column:
    """Apply `CharacterModel.restore` to a text column."""
    model_broadcast = broadcast_model(spark, model)
    return map_texts(
        lambda texts: model_broadcast.value.restore(texts),
        make_valid_utf8(text_col),
        "string",
    )


def _tokenize(texts: pa.Array) -> Words:
    """Tokenize texts, keeping lookalike symbols. Invisible characters only obscure words, so strip them first."""
    return Words(
        normalize_texts(pc.replace_substring_regex(texts, r"\p{Cf}", "")),
        _WORD_OR_SYMBOL_TABLE,
    )


def _ngram_indices(symbols: np.ndarray, *lagged_symbols: np.ndarray) -> np.ndarray:
    """Return each symbol's n-gram index, given the symbols at lags 1 to 3. Context stops at word boundaries."""
    ngrams, in_word = symbols.astype(np.int32), True
    for lag, context in enumerate(lagged_symbols, 1):
        in_word = in_word & (context != 0)
        ngrams += (context * in_word) * np.int32(_ALPHABET**lag)
    return ngrams


def _find_suspect_spans(
    words: Words, costs: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of potentially obfuscated spans.

    Flags words with a lookalike next to a letter, a tripled letter or (if model `costs` are given) an unlikely
    doubled letter; words joined by single separators; and runs of three or more single-character tokens.
    """
    data = np.frombuffer(words.data, np.uint8)
    is_letter = words.marks(_LETTER_TABLE)
    lookalike_idx = np.flatnonzero(
        is_letter[:-1] & words.marks(_SIGN)[1:]
        | words.marks(_OPENING_SIGN)[:-1] & is_letter[1:]
    )
    repeat_idx = np.flatnonzero((data[1:] == data[:-1]) & is_letter[1:]) + 1
    is_rare_repeat = data[repeat_idx] == data[repeat_idx + 1]
    if costs is not None:
        symbols = np.frombuffer(_BYTE_TO_SYMBOL, np.uint8)
        is_rare_repeat |= (
            costs[
                _ngram_indices(
                    *(symbols[data[repeat_idx - lag]] for lag in range(_ORDER))
                )
            ]
            > _RARE_DOUBLE_LETTER_COST
        )

    starts, ends = words.starts, words.ends
    is_adjacent = (starts[1:] - ends[:-1] == 1) & words.marks(_SEPARATOR_TABLE)[
        ends[:-1]
    ]
    is_single_char = ends - starts == 1 + (data[starts] > 127)
    is_spaced = np.concatenate(
        ([False], is_adjacent & is_single_char[1:] & is_single_char[:-1], [False])
    )
    is_joined = np.zeros(len(starts) + 1, bool)
    is_joined[1:-1] = is_adjacent & (data[ends[:-1]] != ord(" ")) | is_spaced[1:-1] & (
        is_spaced[2:] | is_spaced[:-2]
    )
    is_suspect = is_joined[1:] | is_joined[:-1]
    is_suspect[
        np.searchsorted(
            ends,
            np.concatenate([lookalike_idx, repeat_idx[is_rare_repeat]]),
            side="right",
        )
    ] = True
    return starts[is_suspect & ~is_joined[:-1]], ends[is_suspect & ~is_joined[1:]]


def _build_lattice(span: bytes) -> Iterator[list[tuple[bytes, float]]]:
    """Yield the candidates for each step, then an end-of-word marker. ASCII character runs are capped at three."""
    for byte, run in groupby(span):
        yield _BYTE_CANDIDATES[byte]
        n_repeats = len(list(run)) - 1
        if byte > 127:
            yield from [_BYTE_CANDIDATES[byte]] * n_repeats
        else:
            yield from [[*_BYTE_CANDIDATES[byte], (b"", _NO_REPEAT)]] * min(
                n_repeats, 2
            )
    yield [(b" ", 0.0)]
