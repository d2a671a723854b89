"""Document tokenization and splitting into pieces that fit in a sequence."""

import json
import os
import re
import struct
from collections.abc import Callable
from functools import cached_property
from itertools import islice
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, make_valid_utf8, posexplode_outer
from tokenizers import Tokenizer

from tapehouse.llm.tasks import map_texts, broadcast_model

ID_BYTES = 4
_SLICE_BYTES = 1 << 20
_CACHED_WORDS, _CACHED_WORD_LENGTH = 300_000, 40
_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_PUNCTUATION = "[!-&(-/:;?]*"

# Preprocessing steps of vocabularies with end-of-word markers. They drop whitespace and never look across it.
_WORDWISE_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def pack_ids(ids: list[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class TokenEncoder:
    """Encodes text to ids in `pack_ids` format using a `tokenizers` definition, without adding special tokens.

    If the definition tokenizes each word independently, words are encoded once and cached, which is several
    times faster. Otherwise whole texts are encoded.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        steps = (config["normalizer"] or {}).get("normalizers", [])
        steps += (config["pre_tokenizer"] or {}).get("pretokenizers", [])
        added_tokens_bracketed = all(
            re.fullmatch(r"<\S+>", token["content"]) for token in config["added_tokens"]
        )
        self.wordwise = steps == _WORDWISE_STEPS and added_tokens_bracketed
        self._definition = definition
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text. Nulls are treated as empty strings."""
        texts = texts.fill_null("")
        if not self.wordwise:
            return [self._encode_whole(text) for text in texts.to_pylist()]
        words = pc.ascii_split_whitespace(texts)
        ids = _map_distinct(self._encode_words, words.values)
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids), b""
        ).to_pylist()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _model_letters(self) -> list[str]:
        """A `str.translate` table that maps each Latin-1 character to its normalized, pre-tokenized form."""
        normalize = self._tokenizer.normalizer.normalize_str
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        return [
            "".join(part for part, _ in pre_tokenize(normalize(chr(code))))
            for code in range(256)
        ]

    def _encode_whole(self, text: str) -> bytes:
        return pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode Latin letters and trailing punctuation separately, so `Word,` and `word` share a cache entry."""
        parts = pc.extract_regex(
            words, f"^(?P<letters>{_LETTERS.pattern})(?P<punctuation>{_PUNCTUATION})$"
        ).flatten()
        base_words = pc.coalesce(pc.utf8_lower(parts[0]), words)
        punctuation = parts[1].fill_null("")
        return pc.binary_join_element_wise(
            _map_distinct(self._recall, base_words),
            _map_distinct(self._recall, punctuation),
            b"",
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Encode distinct words through the cache. A full cache evicts its newer half, as common words appear early."""
        if len(self._known) > _CACHED_WORDS:
            self._known = dict(islice(self._known.items(), _CACHED_WORDS // 2))
        words = words.to_numpy(zero_copy_only=False).tolist()
        cache_lookups = zip(words, list(map(self._known.get, words)))
        return pa.array(
            [self._learn(word) if ids is None else ids for word, ids in cache_lookups],
            pa.binary(),
        )

    def _learn(self, word: str) -> bytes:
        """Encode a word and cache it if short enough. All-Latin words need no splitting and go straight to the model."""
        if _LETTERS.fullmatch(word):
            ids = pack_ids(
                [
                    token.id
                    for token in self._tokenizer.model.tokenize(
                        word.translate(self._model_letters)
                    )
                ]
            )
        else:
            ids = self._encode_whole(word)
        if len(word) <= _CACHED_WORD_LENGTH:
            self._known[word] = ids
        return ids


def _map_distinct(func: Callable[[pa.Array], pa.Array], values: pa.Array) -> pa.Array:
    """Apply an element-wise function, evaluating it once per distinct value."""
    encoded = values.dictionary_encode()
    return func(encoded.dictionary).take(encoded.indices)


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, eos_token_id: int, max_length: int
) -> DataFrame:
    """Tokenize `documents` (doc_id, text) into rows of doc_id, piece, start, length and token_ids.

    `eos_token_id` is appended to each document, so a null or empty text yields one token. Only documents longer
    than `max_length` are split, into full-length pieces and a remainder. `start` is the piece's token offset in
    the document, and `token_ids` holds little-endian unsigned 32-bit integers. Every row is tokenized, including
    duplicates and rows with a null doc_id. Other columns are ignored. The vocabulary is read on the driver and
    broadcast to the executors.
    """
    encoder = broadcast_model(
        documents.sparkSession,
        TokenEncoder(Path(tokenizer_path).read_text(encoding="utf-8")),
    )
    packed_eos = pack_ids([eos_token_id])
    max_piece_bytes = max_length * ID_BYTES

    def tokenize_and_split(texts: pa.Array) -> pa.Array:
        encoded_docs = (ids + packed_eos for ids in encoder.value.encode(texts))
        pieces = [
            [
                ids[start : start + max_piece_bytes]
                for start in range(0, len(ids), max_piece_bytes)
            ]
            for ids in encoded_docs
        ]
        return pa.array(pieces, pa.list_(pa.binary()))

    pieces = map_texts(
        tokenize_and_split, make_valid_utf8("text"), "array<binary>", _SLICE_BYTES
    )
    return documents.select(
        "doc_id", posexplode_outer(pieces).alias("piece", "token_ids")
    ).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * max_length).alias("start"),
        (length("token_ids") / ID_BYTES).cast("long").alias("length"),
        "token_ids",
    )
