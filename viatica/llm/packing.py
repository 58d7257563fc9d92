"""Pack documents into training sequences, grouping similar documents together.

Each document's hashed token counts are projected to a few dimensions. Documents are sorted along a Hilbert curve
through that space, concatenated, and split into fixed-length sequences. Only the last sequence can be partial.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from viatica.llm.chunks import map_chunks, make_text_udf
from viatica.llm.encoding import load_encoder
from viatica.llm.ragged import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_ids,
    find_runs,
    mix64,
    to_binary,
)
from viatica.llm.training import logistic
from viatica.operators.windows import with_window_columns, running_sum
from viatica.runtime import materialize

_KEY_BITS = 60
_PIECE_SCHEMA = "start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, token_ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    dimensions: int = 4,
) -> DataFrame:
    """Tokenize and pack documents into sequences, returning one row per document piece.

    Each document is encoded as its token IDs followed by ``end_id``, ``doc_tokens`` in total; null or empty text
    encodes to just ``end_id``. A piece holds ``length`` tokens from position ``start`` of the document, stored in
    ``token_ids`` as little-endian 32-bit integers, and is placed at ``offset`` in sequence ``sequence_id``. Positions
    and sequence IDs are zero-based and contiguous. Long documents span multiple sequences. All rows are packed,
    including duplicates. Ties on the Hilbert key are broken by ``doc_id``, nulls last. Empty input returns no rows.

    Texts are tokenized once. Only keys and lengths are sorted, in partitions that stay balanced under key skew.
    """
    if sequence_length < 1 or not 2 <= dimensions <= _KEY_BITS:
        raise ValueError(
            f"packing needs a positive sequence length and 2 to {_KEY_BITS} dimensions"
        )
    encoder = load_encoder(docs.sparkSession, tokenizer_path, end_id)

    def encode_with_curve_key(texts: pa.Array) -> dict:
        ids, counts = encoder.encode(texts)
        bits = _KEY_BITS // dimensions
        # The projections are approximately standard normal, so this maps them almost uniformly onto the grid.
        quantiles = logistic(
            1.7 * _project(ids, counts, encoder.vocabulary_size, dimensions)
        )
        curve_key = hilbert_keys((quantiles * (2**bits - 1)).astype(np.int64), bits)
        return {
            "ids": to_binary(ids, counts),
            "doc_tokens": counts,
            "curve_key": curve_key,
        }

    def split_into_pieces(chunk: pa.RecordBatch) -> dict:
        ids, counts = from_binary(chunk["ids"], encoder.dtype)
        doc_ends = chunk["end"].to_numpy()
        doc_starts = doc_ends - counts
        piece_counts = (
            (doc_ends - 1) // sequence_length - doc_starts // sequence_length + 1
        )
        row_ids = lengths_to_row_ids(piece_counts)
        sequence_ids = concat_ranges(doc_starts // sequence_length, piece_counts)
        piece_starts = np.maximum(doc_starts[row_ids], sequence_ids * sequence_length)
        lengths = (
            np.minimum(doc_ends[row_ids], (sequence_ids + 1) * sequence_length)
            - piece_starts
        )
        return {
            "doc_id": chunk["doc_id"].take(row_ids),
            "start": piece_starts - doc_starts[row_ids],
            "length": lengths,
            "doc_tokens": counts[row_ids],
            "sequence_id": sequence_ids,
            "offset": piece_starts % sequence_length,
            "token_ids": to_binary(ids.astype("<u4"), lengths),
        }

    encoded_col = make_text_udf(
        encode_with_curve_key, "ids binary, doc_tokens bigint, curve_key bigint"
    )("text")
    encoded = docs.select("doc_id", encoded_col.alias("placed")).select(
        "doc_id", "placed.*"
    )
    # Materialize the nondeterministic row IDs before use so that task retries cannot change them.
    encoded = materialize(
        encoded.withColumn("row", monotonically_increasing_id()),
        "tokens",
        compression="zstd",
    )
    sort_keys = ["curve_key", asc_nulls_last("doc_id"), "row"]
    end_offsets = with_window_columns(
        encoded.drop("ids"), [], sort_keys, end=running_sum("doc_tokens")
    ).select("row", "end")
    schema = StructType([encoded.schema["doc_id"], *StructType.fromDDL(_PIECE_SCHEMA)])
    return map_chunks(
        encoded.join(end_offsets, "row").select("doc_id", "ids", "end"),
        split_into_pieces,
        schema,
        "ids",
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Concatenate pieces into one row per sequence.

    Returns ``sequence_id``, ``n_tokens`` (excluding padding), the piece ``offsets`` and ``token_ids``.
    Each sequence is padded to ``sequence_length`` unless its length is already a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "token_ids")))
    concatenated = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        sequence_length
    )
    padded = rpad(
        concatenated, (4 * padded_length).cast("int"), lit(pad_id.to_bytes(4, "little"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            col("pieces.offset").alias("offsets"),
            padded.alias("token_ids"),
        )
    )


def _project(
    ids: np.ndarray, counts: np.ndarray, vocabulary_size: int, dimensions: int
) -> np.ndarray:
    """Project each document's L2-normalized square-root token counts onto hash-derived axes, one row per axis."""
    doc_token_keys = np.sort(lengths_to_row_ids(counts) * vocabulary_size + ids)
    run_starts, frequencies = find_runs(doc_token_keys)
    tokens = doc_token_keys[run_starts] % vocabulary_size
    weights = np.sqrt(frequencies)
    doc_starts = np.searchsorted(run_starts, lengths_to_offsets(counts)[:-1])
    uniform = (
        mix64(np.arange(dimensions * vocabulary_size)).reshape(dimensions, -1) / 2.0**64
    )
    directions = (uniform - 0.5) * np.sqrt(12)
    return np.array(
        [
            np.add.reduceat(direction[tokens] * weights, doc_starts)
            for direction in directions
        ]
    ) / np.sqrt(counts)


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert curve index of grid points, given as one row per axis (Skilling, 2004)."""
    axes = coordinates.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            upper_half = (axis >> level) & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - upper_half)
            axes[0] ^= swap_mask | low_mask * upper_half
            axis ^= swap_mask
    keys = np.zeros(axes.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits form a Gray code, so XOR each bit with the previously decoded bit.
            keys = (keys << 1) | ((keys ^ (axis >> level)) & 1)
    return keys
