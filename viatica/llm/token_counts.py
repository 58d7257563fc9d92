"""Compute exact token counts for a SentencePiece BPE model without materializing token lists.

The distinct pre-tokens in a chunk of texts are concatenated into one symbol array. Each vectorized step merges the
lowest-ranked pair in every pre-token. When no merges remain, the resulting symbols are counted.
"""

from __future__ import annotations

import heapq
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length
from sentencepiece import SentencePieceProcessor

from viatica.llm.chunks import make_text_udf
from viatica.llm.ragged import (
    split_rows,
    from_binary,
    lengths_to_offsets,
    row_sums,
    find_runs,
)
from viatica.llm.words import map_bytes

_WORD_MARK = "▁"
_NO_MERGE_RANK = 2**30
# Each vectorized merge scans the whole pre-token, so pre-tokens longer than this use a priority queue instead.
_MAX_VECTORIZED_LENGTH = 256
_SYMBOLS_PER_BATCH = 2**17
# The first code points that take two, three and four bytes in UTF-8.
_UTF8_LIMITS = (0x80, 0x800, 0x10000)
_PROBE_TEXT = "Unquestionably,  12,345 naïve tokenizers\tmisunderstand <s> \U0010fffd\U0010fffd disestablishment.\n"


class MergeTable(NamedTuple):
    """Lookup arrays for a BPE model. Symbols 0 to 3 represent unknown characters of 1 to 4 bytes and never merge."""

    symbol_of_character: np.ndarray
    tokens_per_symbol: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    is_lone_byte: bytes


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` (matching ``sentencepiece``) for each input row.

    No BOS or EOS token is added, and nothing is truncated. Both counts are 0 for null or empty text. Raises
    ``ValueError`` unless the model is BPE with byte fallback and has no pieces that cross word boundaries.
    """
    model = Path(model_path).read_bytes()
    # Safe to broadcast: the model and merge table take a few megabytes regardless of corpus size.
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"model": model, "table": tuple(build_merge_table(model))}
    )

    def count_bpe_tokens(texts: pa.Array) -> dict:
        worker_state = model_broadcast.value
        if "processor" not in worker_state:
            worker_state["processor"] = SentencePieceProcessor(
                model_proto=worker_state["model"]
            )
        return {
            "n_tokens": count_chunk_tokens(
                texts, worker_state["processor"], MergeTable(*worker_state["table"])
            )
        }

    return docs.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        make_text_udf(count_bpe_tokens, "n_tokens bigint")("text")["n_tokens"].alias(
            "n_tokens"
        ),
    )


def build_merge_table(model: bytes) -> MergeTable:
    """Build the table of symbol pairs that concatenate to a vocabulary piece. Higher scores get lower ranks."""
    processor = SentencePieceProcessor(model_proto=model)
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    regular_ids = (
        piece_id
        for piece_id in range(processor.vocab_size())
        if not any(check(piece_id) for check in special_checks)
    )
    scores = {
        processor.id_to_piece(piece_id): processor.get_score(piece_id)
        for piece_id in regular_ids
    }
    if any(_WORD_MARK in piece.lstrip(_WORD_MARK) for piece in scores):
        raise ValueError("the model has pieces that span words")

    characters = sorted(set("".join(scores)))
    symbols = {
        text: symbol_id
        for symbol_id, text in enumerate(dict.fromkeys([*characters, *scores]), 4)
    }
    char_to_symbol = np.searchsorted(_UTF8_LIMITS, np.arange(0x110000), "right").astype(
        np.int32
    )
    char_to_symbol[list(map(ord, characters))] = [
        symbols[character] for character in characters
    ]
    tokens_per_symbol = [
        1,
        2,
        3,
        4,
        *(1 if text in scores else len(text.encode()) for text in symbols),
    ]
    score_to_rank = {
        score: rank
        for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
    }
    merges = sorted(
        (
            symbols[piece[:split]] << 32 | symbols[piece[split:]],
            score_to_rank[score],
            symbols[piece],
        )
        for piece, score in scores.items()
        for split in range(1, len(piece))
        if piece[:split] in symbols and piece[split:] in symbols
    )
    pairs, ranks, merged = np.array([*merges, (2**62, _NO_MERGE_RANK, 0)]).T.copy()
    mergeable_chars = set("".join(piece for piece in scores if len(piece) > 1))
    is_unmergeable_byte = bytes(
        byte < 128 and chr(byte) not in mergeable_chars for byte in range(256)
    )

    table = MergeTable(
        char_to_symbol,
        np.array(tokens_per_symbol),
        pairs,
        ranks,
        merged,
        is_unmergeable_byte,
    )
    if count_chunk_tokens(pa.array([_PROBE_TEXT]), processor, table)[0] != len(
        processor.encode(_PROBE_TEXT)
    ):
        raise ValueError("only BPE models with byte fallback are supported")
    return table


def count_chunk_tokens(
    texts: pa.Array, processor: SentencePieceProcessor, table: MergeTable
) -> np.ndarray:
    """Count the tokens in each text. ``processor`` is used only for normalization."""
    normalized = [processor.normalize(text or "") for text in texts.to_pylist()]
    data, lengths = from_binary(pa.array(normalized, pa.large_string()))
    pre_tokens, pre_tokens_per_text = split_rows(
        data, lengths, _pre_token_starts(data, table)
    )

    distinct = pre_tokens.dictionary.cast(pa.string())
    code_points = np.frombuffer(
        from_binary(distinct)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    symbols = table.symbol_of_character[code_points]
    sizes = pc.utf8_length(distinct).to_numpy().astype(np.int64)
    offsets = lengths_to_offsets(sizes)
    counts = np.empty(len(sizes), np.int64)
    is_long = sizes > _MAX_VECTORIZED_LENGTH
    for row in np.flatnonzero(is_long):
        counts[row] = _merge_with_heap(symbols[offsets[row] : offsets[row + 1]], table)
    for start, num_rows in zip(*find_runs(offsets[:-1] // _SYMBOLS_PER_BATCH)):
        batch_slice = slice(start, start + num_rows)
        is_short = ~is_long[start : start + num_rows]
        batch = symbols[offsets[start] : offsets[start + num_rows]][
            np.repeat(is_short, sizes[batch_slice])
        ]
        counts[batch_slice][is_short] = _merge_vectorized(
            batch, sizes[batch_slice][is_short], table
        )
    return row_sums(counts[pre_tokens.indices.to_numpy()], pre_tokens_per_text)


def _pre_token_starts(data: np.ndarray, table: MergeTable) -> np.ndarray:
    """Flag boundaries no piece can cross: before a run of word markers, and on both sides of an unmergeable byte."""
    padded = np.pad(data, (0, 2))
    is_marker = np.logical_and.reduce(
        [
            padded[i : i + len(data)] == byte
            for i, byte in enumerate(_WORD_MARK.encode())
        ]
    )
    is_unmergeable = map_bytes(data, table.is_lone_byte).view(bool)
    return (
        (is_marker & ~np.pad(is_marker, (3, 0))[:-3])
        | is_unmergeable
        | np.pad(is_unmergeable, (1, 0))[:-1]
    )


def _lookup_merges(
    left: np.ndarray, right: np.ndarray, table: MergeTable
) -> np.ndarray:
    """Return the merge table row for each symbol pair, or the final sentinel row if the pair cannot merge."""
    pairs = left.astype(np.int64) << 32 | right
    rows = np.searchsorted(table.pairs, pairs)
    return np.where(table.pairs[rows] == pairs, rows, len(table.pairs) - 1)


def _merge_vectorized(
    symbols: np.ndarray, sizes: np.ndarray, table: MergeTable
) -> np.ndarray:
    """Apply BPE merges and return the token count of each sequence. On rank ties, the leftmost pair merges first."""
    counts = np.zeros(len(sizes), np.int64)
    active_rows = np.arange(len(sizes))
    # Terminate each sequence with an unmergeable one-token sentinel so that no merge spans two sequences.
    symbols = np.insert(symbols, np.cumsum(sizes), 0)
    sizes = sizes + 1
    merges = _lookup_merges(symbols, np.roll(symbols, -1), table)
    while len(active_rows):
        best = np.minimum.reduceat(
            table.ranks[merges] << 32 | np.arange(len(symbols)),
            lengths_to_offsets(sizes)[:-1],
        )
        can_merge = best >> 32 < _NO_MERGE_RANK
        keep = np.repeat(can_merge, sizes)
        counts[active_rows[~can_merge]] = (
            row_sums(table.tokens_per_symbol[symbols[~keep]], sizes[~can_merge]) - 1
        )

        positions = best[can_merge] & (2**32 - 1)
        symbols[positions] = table.merged[merges[positions]]
        merges[positions - 1] = _lookup_merges(
            symbols[positions - 1], symbols[positions], table
        )
        merges[positions] = _lookup_merges(
            symbols[positions], symbols[positions + 2], table
        )
        keep[positions + 1] = False
        symbols, merges = symbols[keep], merges[keep]
        active_rows = active_rows[can_merge]
        sizes = sizes[can_merge] - 1
    return counts


def _merge_with_heap(sequence: np.ndarray, table: MergeTable) -> int:
    """Apply BPE merges to one long sequence in O(n log n) time using a heap, and return its token count."""
    padded = np.pad(sequence, 1)
    merges = _lookup_merges(padded[:-1], padded[1:], table)
    symbols = padded.tolist()
    pending = [*merges.tolist(), None]
    heap = sorted(zip(table.ranks[merges].tolist(), range(len(merges)), pending))
    prev_pos = list(range(-1, len(symbols) - 1))
    next_pos = list(range(1, len(symbols) + 1))
    while heap[0][0] < _NO_MERGE_RANK:
        _, pos, merge = heapq.heappop(heap)
        if pending[pos] != merge:
            continue
        right = next_pos[pos]
        symbols[pos], symbols[right], pending[right] = (
            int(table.merged[merge]),
            None,
            None,
        )
        next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
        for left in (prev_pos[pos], pos):
            pair = symbols[left] << 32 | symbols[next_pos[left]]
            row = int(table.pairs.searchsorted(pair))
            pending[left] = row if table.pairs[row] == pair else None
            if pending[left] is not None:
                heapq.heappush(heap, (int(table.ranks[row]), left, row))
    return int(
        table.tokens_per_symbol[
            [symbol for symbol in symbols[1:-1] if symbol is not None]
        ].sum()
    )
