"""Split batches of text into word byte spans and compute 64-bit word and n-gram hashes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from viatica.llm.ragged import from_binary, lengths_to_offsets, concat_ranges, mix64

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


class Words(NamedTuple):
    """The concatenated UTF-8 ``data`` of all texts, the byte span of each word, and the word count per text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


def map_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    """Translate each byte using a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Split texts into words, defined as maximal runs of bytes not in ``separators``. Null texts have no words."""
    data, lengths = from_binary(texts)
    offsets = lengths_to_offsets(lengths)
    in_word = map_bytes(
        data, bytes(byte not in separators for byte in range(256))
    ).view(bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Words(data, starts, ends, np.diff(np.searchsorted(starts, offsets)))


def word_hashes(words: Words) -> np.ndarray:
    """Hash each full word, processing it in eight-byte blocks."""
    lengths = words.ends - words.starts
    block_counts = (lengths + 7) // 8
    block_starts = np.repeat(words.starts, block_counts) + 8 * concat_ranges(
        0, block_counts
    )
    remaining_bytes = (np.repeat(words.ends, block_counts) - block_starts).astype(
        np.uint64
    )
    uint64_windows = np.ndarray(
        len(words.data), "<u8", np.pad(words.data, (0, 8)), strides=(1,)
    )
    blocks = uint64_windows[block_starts] << (8 * (8 - np.minimum(remaining_bytes, 8)))
    return np.add.reduceat(
        mix64(blocks + remaining_bytes * _HASH_MULTIPLIER),
        lengths_to_offsets(block_counts)[:-1],
    )


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the ``n`` words starting at each position, ignoring text boundaries."""
    ngrams = hashes.copy()
    for offset in range(1, n):
        ngrams *= _HASH_MULTIPLIER
        ngrams[:-offset] += hashes[offset:]
    return mix64(ngrams).view(np.int64)
