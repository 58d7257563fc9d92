"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    tokens = words(ascii_lower(text))
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def links(sets: Sequence[set], threshold: str = "0.8") -> list[tuple[int, int]]:
    min_similarity = Fraction(threshold)
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if (overlap := len(a & b))
        and overlap >= min_similarity * (len(a) + len(b) - overlap)
    ]


def component_roots(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    roots = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        if low != high:
            roots = [low if root == high else root for root in roots]
    return roots


def remove_repeated_windows(
    texts: Iterable[str | None], width: int = 20
) -> list[list[str]]:
    seen, deduplicated = set(), []
    for doc_words in map(words, texts):
        removed = set()
        for start in range(len(doc_words) - width + 1):
            if (window := tuple(doc_words[start : start + width])) in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        deduplicated.append(
            [word for position, word in enumerate(doc_words) if position not in removed]
        )
    return deduplicated


def expected_contamination(
    text: str | None, items: Sequence[tuple]
) -> tuple[int, list[int], list[int]]:
    """Return the word count, the 1-based positions of contaminated words and the matching benchmark item IDs."""

    def split_words(value: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(value))

    doc_words = split_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        width = min(len(item_words), 10)
        windows = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
        } - {()}
        for start in range(len(doc_words) - width + 1):
            if tuple(doc_words[start : start + width]) in windows:
                matched_positions.update(range(start + 1, start + width + 1))
                matched_item_ids.add(item_id)
    return len(doc_words), sorted(matched_positions), sorted(matched_item_ids - {None})


def reference_token_ids(
    path: str, texts: Iterable[str | None], end_id: int
) -> list[list[int]]:
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


def as_bytes(ids: Sequence[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()
