"""Token encoding with the ``tokenizers`` library, cached so each Python worker encodes a distinct word only once."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from viatica.llm.ragged import (
    split_rows,
    from_binary,
    lengths_to_offsets,
    row_sums,
    find_runs,
    to_binary,
)
from viatica.llm.words import Words, map_bytes, word_hashes

# A worker stops caching new words at this size. Frequent words tend to appear first, so they are already cached.
_CACHE_BYTES = 2**26
_BYTES_PER_CALL = 2**14
# A word made of these letters, with an optional leading space, is one pre-token and can be normalized per character.
_LATIN_1_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_IS_LETTER = bytes(bytes([byte]).isalpha() for byte in range(256))
_IS_PUNCTUATION = bytes(byte in b",.;:!?" for byte in range(256))

# Tokenizer steps that process the text on each side of a word boundary independently.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_NEUTRAL_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)


class Encoder(NamedTuple):
    """A batch text encoder. ``encode`` returns the flattened token ids, as ``dtype``, and the token count per text."""

    encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    vocabulary_size: int
    dtype: np.dtype


def tokenizer_file(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the TOKENIZER_DIR environment variable."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def load_encoder(spark: SparkSession, tokenizer_path: str, end_id: int) -> Encoder:
    """Load an encoder that appends ``end_id`` to each text and adds no other special tokens.

    Texts are not truncated, and nulls are treated as empty. The tokenizer file is read on the driver and broadcast,
    so executors need no local copy. If tokens could span word boundaries, texts are encoded whole rather than word
    by word, which is slower but produces the same ids.
    """
    definition = Path(tokenizer_path).read_text("utf-8")
    vocab_size = max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
    dtype = np.dtype("<u2" if vocab_size <= 2**16 else "<u4")
    by_word = _preserves_word_boundaries(json.loads(definition))
    # Workers reuse broadcast values across tasks, so a cache stored in this dict persists too.
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        worker_state, (data, lengths) = broadcast_state.value, from_binary(texts)
        if "memory" not in worker_state:
            worker_state["memory"] = _CachedTokenizer(
                worker_state["definition"], dtype, by_word
            )
        words, words_per_text = split_rows(
            data, lengths, _word_boundaries(data) & by_word
        )
        ids, ids_per_word = from_binary(
            worker_state["memory"].encode(words.dictionary).take(words.indices), dtype
        )
        token_counts = row_sums(ids_per_word, words_per_text)
        return np.insert(ids, np.cumsum(token_counts), end_id), token_counts + 1

    return Encoder(encode, vocab_size, dtype)


def _preserves_word_boundaries(definition: dict) -> bool:
    def get_steps(name: str, sequence_key: str) -> list[dict]:
        return (
            definition[name].get(sequence_key, [definition[name]])
            if definition.get(name)
            else []
        )

    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(name) == value for name, value in spec.items())
            for spec in specs
        )

    def is_split_safe(token: dict) -> bool:
        content = np.frombuffer(token["content"].encode(), np.uint8)
        spans_words = (
            token["rstrip"]
            or token["single_word"]
            or (content <= 0x20).any()
            or _word_boundaries(content).any()
        )
        return not spans_words and not token["content"].isalpha()

    steps = get_steps("normalizer", "normalizers") + get_steps(
        "pre_tokenizer", "pretokenizers"
    )
    return (
        any(matches_any(step, _SPLITTING_STEPS) for step in steps)
        and all(matches_any(step, _SPLITTING_STEPS + _NEUTRAL_STEPS) for step in steps)
        and all(map(is_split_safe, definition.get("added_tokens", [])))
    )


def _word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are guaranteed to start a new pre-token in any context.

    These are a space or line feed after a non-whitespace character, a letter after such a line feed, and punctuation
    after a letter.
    """
    padded = np.pad(data, (3, 0))
    # In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    may_follow_space = (
        (padded[2:-1] <= 0x20)
        | (padded[1:-2] == 0xC2)
        | ((padded[:-3] >= 0xE1) & (padded[:-3] <= 0xE3))
    )
    ends_line = (data == ord("\n")) & ~may_follow_space
    is_letter = map_bytes(data, _IS_LETTER).view(bool)
    mask = ends_line | ((data == ord(" ")) & ~may_follow_space)
    mask[1:] |= (ends_line[:-1] & is_letter[1:]) | (
        is_letter[:-1] & map_bytes(data[1:], _IS_PUNCTUATION).view(bool)
    )
    return mask


class _CachedTokenizer:
    """A tokenizer with an array-backed cache of encoded words, looked up by binary search on their hashes."""

    def __init__(self, definition: str, dtype: np.dtype, by_word: bool):
        self._tokenizer = Tokenizer.from_str(definition)
        self._dtype = dtype
        self._by_word = by_word
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Store the empty word under the maximum hash as a sentinel, so every lookup stays in bounds.
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._rows = np.zeros(1, np.int32)
        self._words = self._ids = pa.array([b""])
        self._spellings: dict[int, str] = {}

    def encode(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word as bytes. ``words`` must be distinct."""
        data, lengths = from_binary(words)
        offsets = lengths_to_offsets(lengths)
        hashes = word_hashes(
            Words(data, offsets[:-1], offsets[1:], np.ones_like(lengths))
        )
        order = np.argsort(hashes)
        rows = np.empty(len(words), np.int32)
        positions = np.searchsorted(self._hashes, hashes[order])
        rows[order] = self._rows[positions]
        is_miss = pc.not_equal(self._words.take(rows), words).to_numpy(
            zero_copy_only=False
        )[order]

        miss_indices = order[is_miss]
        new_words = words.take(order[is_miss])
        rows[miss_indices] = len(self._words) + np.arange(len(miss_indices))
        ids = pa.concat_arrays(
            [self._ids, self._ask_library(new_words.cast(pa.string()))]
        )
        if (
            sum(
                array.nbytes
                for array in (ids, self._words, new_words, self._hashes, self._rows)
            )
            < _CACHE_BYTES
        ):
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
            self._hashes = np.insert(
                self._hashes, positions[is_miss], hashes[miss_indices]
            )
            self._rows = np.insert(self._rows, positions[is_miss], rows[miss_indices])
        return ids.take(rows)

    def _ask_library(self, words: pa.Array) -> pa.Array:
        is_latin_word = pc.and_(
            pc.match_substring_regex(words, f"^ ?[{_LATIN_1_LETTERS}]+$"), self._by_word
        )
        encoded = [pa.array([], pa.binary())]
        for encode, mask in (
            (self._encode_texts, pc.invert(is_latin_word)),
            (self._encode_pre_tokens, is_latin_word),
        ):
            texts = words.filter(mask)
            for start, count in zip(
                *find_runs(
                    lengths_to_offsets(from_binary(texts)[1])[:-1] // _BYTES_PER_CALL
                )
            ):
                ids, ids_per_word = encode(
                    texts.slice(start, count).to_numpy(zero_copy_only=False).tolist()
                )
                encoded.append(to_binary(np.array(ids, self._dtype), ids_per_word))
        return pa.concat_arrays(encoded).take(
            np.argsort(pc.sort_indices(is_latin_word), kind="stable")
        )

    def _encode_texts(self, texts: list[str]) -> tuple[list[int], np.ndarray]:
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        return encoding.ids, np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(texts)
        )

    def _encode_pre_tokens(self, words: list[str]) -> tuple[list[int], np.ndarray]:
        """Encode Latin-1 words directly with the tokenizer's model, skipping earlier steps that cost twice as much."""
        if not self._spellings:
            self._spellings = {
                ord(char): self._spelled(f"{char}a")[:-1]
                for char in f" {_LATIN_1_LETTERS}"
            }
        tokenized = list(
            map(
                self._tokenizer.model.tokenize,
                "\n".join(words).translate(self._spellings).split("\n"),
            )
        )
        return [token.id for tokens in tokenized for token in tokens], np.fromiter(
            map(len, tokenized), np.int64
        )

    def _spelled(self, word: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        [(pre_token, _)] = pre_tokenizer.pre_tokenize_str(
            normalizer.normalize_str(word) if normalizer else word
        )
        return pre_token
