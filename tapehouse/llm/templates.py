"""Text templates with optional and variable regions, compiled into word-level NFAs.

Templates use the SPDX license template markup:

    <<beginOptional>> words that may be absent <<endOptional>>      (regions can nest)
    <<var;name="holder">>                                           (zero or more words)
    <<var;name="work";match="software|materials">>                  (one of these alternatives)

A `match` that lists literal alternatives accepts only those. Any other variable region matches the word count
range in an attribute like `words="1,4"`, or else up to `DEFAULT_VARIABLE_WORDS` more words than its `original`.
All other text is mandatory and must match word for word, ignoring ASCII case, punctuation and line breaks.
"""

import re
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tapehouse.llm.words import ALPHANUMERIC, Words

DEFAULT_VARIABLE_WORDS = 20
_TAG = re.compile(r'<<(\w+)((?:"[^"]*"|[^">])*)>>')
_ATTRIBUTE = re.compile(r';\s*(\w+)="(.*?)"(?=\s*(?:;|$))', re.DOTALL)
_ALTERNATIVES = re.compile(r"\(?([\w ,/'|-]+)\)?")


class _NfaState(NamedTuple):
    """A state that, unless it `stops`, advances on `word`, on any word if `wild`, or else by an epsilon transition.

    `skip_to` adds an epsilon transition to a later state.
    """

    word: np.uint64 | None = None
    wild: bool = False
    skip_to: int | None = None
    stops: bool = False


class Template:
    """A template compiled to a list of NFA states. All transitions go forward, and the end of the list accepts."""

    def __init__(self, name: str, label: str, markup: str):
        self.name, self.label = name, label
        self._states: list[_NfaState] = []
        open_regions, mandatory = [], []
        parts = [*_TAG.split(markup), None, None]
        for text, tag, attributes in zip(parts[0::3], parts[1::3], parts[2::3]):
            words = _hash_words(text)
            self._states += map(_NfaState, words)
            mandatory += [] if open_regions else list(words)
            if tag == "var":
                self._add_variable(dict(_ATTRIBUTE.findall(attributes)))
            elif tag == "beginOptional":
                open_regions.append(len(self._states))
                self._states.append(_NfaState())
            elif tag == "endOptional" and open_regions:
                self._states[open_regions.pop()] = _NfaState(skip_to=len(self._states))
            elif tag:
                raise ValueError(f"Template {name} has an unexpected <<{tag}>>.")
        if open_regions or not mandatory:
            raise ValueError(
                f"Template {name} needs mandatory wording, and an end to each optional region."
            )
        self.mandatory_words = np.unique(mandatory)

    def _add_variable(self, attributes: dict[str, str]) -> None:
        if alternatives := _ALTERNATIVES.fullmatch(attributes.get("match", "")):
            self._add_choice(alternatives[1].split("|"))
        elif "words" in attributes:
            self._add_gap(*map(int, attributes["words"].partition(",")[::2]))
        else:
            self._add_gap(
                0,
                len(_hash_words(attributes.get("original", "")))
                + DEFAULT_VARIABLE_WORDS,
            )

    def _add_choice(self, alternatives: list[str]) -> None:
        """Add an alternation. Each branch either matches and jumps to the end, or is skipped. Skipping all rejects."""
        branches = list(map(_hash_words, alternatives))
        end = len(self._states) + sum(len(words) + 2 for words in branches) + 1
        for words in branches:
            next_branch = len(self._states) + len(words) + 2
            self._states += [
                _NfaState(skip_to=next_branch),
                *map(_NfaState, words),
                _NfaState(skip_to=end, stops=True),
            ]
        self._states.append(_NfaState(stops=True))

    def _add_gap(self, min_words: int, max_words: int) -> None:
        if not 0 <= min_words <= max_words:
            raise ValueError(
                f"Template {self.name} has a region of {min_words} to {max_words} words."
            )
        end = len(self._states) + max_words
        self._states += [
            _NfaState(wild=True, skip_to=end if consumed >= min_words else None)
            for consumed in range(max_words)
        ]

    def find(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word index where a match starts and the longest match length there. No match spans two texts.

        An NFA run is a (start index, current position) pair. All runs advance through the states in one vectorized pass.
        """
        all_positions = np.arange(len(hashes), dtype=np.int32)
        hashes = np.append(hashes, np.zeros(len(self._states), np.uint64))
        runs_by_state = defaultdict(list, {0: [(all_positions, all_positions)]})
        for state_idx, state in enumerate(self._states):
            if state_idx not in runs_by_state:
                continue
            starts, positions = _merge_runs(runs_by_state.pop(state_idx))
            if state.skip_to is not None:
                runs_by_state[state.skip_to].append((starts, positions))
            if state.word is not None:
                matched = np.flatnonzero(hashes[positions] == state.word)
                starts = starts[matched]
                positions = positions[matched] + 1
            if len(positions) and not state.stops:
                runs_by_state[state_idx + 1].append(
                    (starts, positions + 1 if state.wild else positions)
                )
        starts, ends = _merge_runs(
            runs_by_state.get(
                len(self._states), [(all_positions[:0], all_positions[:0])]
            )
        )
        in_bounds = ends <= offsets[np.searchsorted(offsets, starts, side="right")]
        starts, ends = starts[in_bounds], ends[in_bounds]
        is_longest = np.diff(starts, append=-1) != 0
        return starts[is_longest], (ends - starts)[is_longest]


def _hash_words(text: str) -> np.ndarray:
    return Words(pa.array([text]), ALPHANUMERIC).hashes()


def _merge_runs(
    runs: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge, sort and deduplicate the runs that reach a state through different transitions."""
    if len(runs) == 1:
        return runs[0]
    packed = np.sort(
        np.concatenate(
            [starts.astype(np.int64) << 32 | positions for starts, positions in runs]
        ),
        kind="stable",
    )
    packed = packed[np.diff(packed, prepend=-1) != 0]
    return packed >> 32, packed & 0xFFFFFFFF
