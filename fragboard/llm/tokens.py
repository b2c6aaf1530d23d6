"""Encode texts as token IDs using a tokenizer file from the ``tokenizers`` library."""

import json
import os
import re
from array import array
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from fragboard.llm.columns import sanitize_text
from fragboard.llm.tasks import prepare_python_tasks
from fragboard.llm.texts import iter_text_chunks, concat_ranges, cut, to_utf8_buffer

MAX_FILE_BYTES = 64 << 20

_MAX_CACHED_WORDS = 200_000
_MAX_CACHED_WORD_BYTES = 24

# Tokenizer pipeline steps known not to depend on context across the `_word_cuts` boundaries.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT_CONFIG = {
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_LEVEL_CONFIG = {"type": "ByteLevel", "add_prefix_space": False}
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

# Latin and Cyrillic letters, whose normalized form does not depend on adjacent letters.
_PLAIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x130), *range(0x400, 0x460)]))
)
_PLAIN_WORD = re.compile(f" ?[{_PLAIN_LETTERS}]+")

_BYTES = np.arange(256)
_IS_SEPARATOR = np.isin(_BYTES, list(b" \n"))
_IS_LETTER = np.isin(_BYTES, list(ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(_BYTES, list(b".,"))
_MAY_START_WHITESPACE = (_BYTES <= 0x20) | np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])


@dataclass(frozen=True)
class SharedTokenizer:
    """A broadcast tokenizer that executors can use without access to its file."""

    version: str
    nb_ids: int
    definition: Broadcast

    @classmethod
    def load(
        cls, spark: SparkSession, filename: str, directory: str | None = None
    ) -> "SharedTokenizer":
        """Load and broadcast ``filename`` from ``directory``, which defaults to ``$TOKENIZER_DIR``.

        `version` combines the file name with a content hash, so editing the file changes it.
        """
        path = Path(directory or os.environ["TOKENIZER_DIR"], filename)
        if path.stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large to broadcast")
        prepare_python_tasks(spark)
        definition = path.read_text(encoding="utf-8")
        version = f"{path.stem}@{sha256(definition.encode()).hexdigest()[:8]}"
        vocab_size = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        return cls(version, vocab_size, spark.sparkContext.broadcast(definition))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all token IDs and their offsets: text i has ``ids[offsets[i]:offsets[i + 1]]``.

        No special tokens are added, and nothing is truncated or padded.
        """
        return _get_encoder(self.definition.value).encode(texts)

    def count(self, text: Column | str) -> Column:
        """Return the token count of the full text, or 0 if it is null."""

        @arrow_udf("bigint")
        def nb_tokens(texts: pa.Array) -> pa.Array:
            counts = [
                np.diff(self.encode(texts[chunk])[1])
                for chunk in iter_text_chunks(texts)
            ]
            return pa.array(np.concatenate(counts))

        return nb_tokens(sanitize_text(text))


class _Encoder:
    """Encodes each distinct word once if that yields the same IDs; otherwise encodes whole texts."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._by_word = _supports_per_word_encoding(config)
        added_token_first_bytes = [
            token["content"].encode()[0] for token in config["added_tokens"]
        ]
        self._starts_word = ~_MAY_START_WHITESPACE & ~np.isin(
            _BYTES, added_token_first_bytes
        )
        self._known: dict[bytes, bytes] = {}
        self._model = self._tokenizer.model
        self._plain_spelling = self._learn_plain_spelling() if self._by_word else None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = to_utf8_buffer(texts)
        words, word_starts = cut(
            data, text_offsets, self._by_word and self._word_cuts(data, text_offsets)
        )
        words = words.dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        encoded = [self._known.get(word) or self._ids(word) for word in distinct_words]
        encoded, byte_offsets = to_utf8_buffer(pa.array(encoded, pa.binary()))
        word_indices = words.indices.to_numpy()
        token_counts = (np.diff(byte_offsets) // 4)[word_indices]
        ids = encoded.view(np.uint32)[
            concat_ranges(byte_offsets[word_indices] // 4, token_counts)
        ]
        token_offsets = np.cumulative_sum(token_counts, include_initial=True)
        return ids, token_offsets[np.searchsorted(word_starts, text_offsets)]

    def _word_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mark splits before a word's leading space or newline, and between a letter and . or ,"""
        starts_word = self._starts_word[data]
        starts_word[offsets[offsets < len(data)]] = False
        split_mask = _IS_LETTER[data[:-1]] & _IS_PUNCTUATION[data[1:]]
        split_mask[:-1] |= _IS_SEPARATOR[data[1:-1]] & starts_word[2:]
        return split_mask

    def _ids(self, word: bytes) -> bytes:
        text = word.decode()
        if self._plain_spelling and _PLAIN_WORD.fullmatch(text):
            ids = [
                token.id
                for token in self._model.tokenize(text.translate(self._plain_spelling))
            ]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        packed_ids = array("I", ids).tobytes()
        if len(self._known) < _MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_WORD_BYTES:
            self._known[word] = packed_ids
        return packed_ids

    def _learn_plain_spelling(self) -> dict[int, str]:
        """Build a translation table from a leading space and each plain letter to its model input.

        Words made only of these characters can skip normalization and pre-tokenization, which cost
        more than the model itself.
        """
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def preprocess(word: str) -> str:
            normalized = normalizer.normalize_str(word) if normalizer else word
            return pre_tokenizer.pre_tokenize_str(normalized)[0][0]

        letter_map = {letter: preprocess(letter) for letter in _PLAIN_LETTERS}
        return str.maketrans(letter_map | {" ": preprocess(" a").removesuffix("a")})


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    # Spark already runs one task per core, so extra threads would only contend for CPU.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _Encoder(definition)


def _supports_per_word_encoding(definition: dict) -> bool:
    """Return whether the tokenizer itself splits text at every `_word_cuts` boundary."""

    def get_steps(component: str, sequence_key: str) -> list[dict]:
        return (
            definition[component].get(sequence_key, [definition[component]])
            if definition[component]
            else []
        )

    def matches_config(step: dict, expected: dict) -> bool:
        return all(step.get(key) == value for key, value in expected.items())

    added_tokens = definition["added_tokens"]
    if any(
        t["lstrip"] or t["rstrip"] or re.search(r"[\s.,]", t["content"])
        for t in added_tokens
    ):
        return False
    normalizers = get_steps("normalizer", "normalizers")
    match get_steps("pre_tokenizer", "pretokenizers"):
        case [only_step]:
            return (
                matches_config(only_step, _BYTE_LEVEL_CONFIG)
                and only_step.get("use_regex", True)
                and not normalizers
            )
        case [first, second] if matches_config(
            first, _WORD_SPLIT_CONFIG
        ) and matches_config(second, _BYTE_LEVEL_CONFIG):
            return all(step in _LOCAL_NORMALIZERS for step in normalizers)
    return False
