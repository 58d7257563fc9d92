"""Read and write token ids in a compact binary format optimized for fast decoding.

Token ids are mapped to their frequency rank in the corpus, so the most frequent take one byte. Ranks are encoded as
1 to 4 little-endian bytes, with the widths stored separately, four per control byte (Stream VByte: Lemire, Kurz
and Rupp, 2018).

A folder contains ``part-*.tokens`` files and ``manifest.json``, which is written last and holds the rank-to-id
mapping and the ordered file list. Each file is a sequence of frames with these little-endian sections:

    header    "VTOK", document count (uint32), token count (uint64), data bytes (uint64), CRC-32 of the body (uint32)
    index     per document: doc_id (int64), token count (uint32), 1 if doc_id is null (uint8)
    control   per token: byte width minus one (2 bits), packed from the least significant bits of each byte
    data      the encoded ranks
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby
from operator import itemgetter
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from viatica.filesystem import Folder
from viatica.llm.chunks import iter_chunks, make_text_udf
from viatica.llm.documents import document_order
from viatica.llm.encoding import Encoder, load_encoder
from viatica.llm.ragged import from_binary, lengths_to_offsets, find_runs, to_binary
from viatica.operators.numbering import (
    ROW_INDEX_COLUMN,
    PARTITION_ID_COLUMN,
    materialize_with_positions,
)
from viatica.runtime import freeing_shuffles, create_local_df
from viatica.sources.files import create_file, map_files

MANIFEST = "manifest.json"

_MAGIC = b"VTOK"
_HEADER_FORMAT = "<4sIQQI"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_INDEX_ENTRY = np.dtype([("doc_id", "<i8"), ("ids", "<u4"), ("is_null", "?")])
_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)

# Lookup tables indexed by control byte: the widths, offsets and masks of its four values, and their total size.
_WIDTHS = ((np.arange(256)[:, None] >> _SHIFTS) & 3) + 1
_STARTS = np.cumsum(_WIDTHS, axis=1) - _WIDTHS
_MASKS = (256**_WIDTHS - 1).astype(np.uint32)
_GROUP_BYTES = _WIDTHS.sum(axis=1)


def encode_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned 32-bit integers with Stream VByte and return the control bytes and data bytes."""
    values = values.astype("<u4")
    byte_mask = np.ones((len(values), 4), bool)
    extra_bytes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    for byte_index in range(1, 4):
        byte_mask[:, byte_index] = needs_byte = values >= 256**byte_index
        extra_bytes[: len(values)] += needs_byte
    control = np.bitwise_or.reduce(
        [extra_bytes[slot::4] << shift for slot, shift in enumerate(_SHIFTS)]
    )
    return control, values.view(np.uint8)[byte_mask.ravel()]


def decode_values(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode the first ``count`` Stream VByte integers using the offset and mask lookup tables."""
    starts = lengths_to_offsets(_GROUP_BYTES[control])[:-1, None] + _STARTS[control]
    uint32_windows = np.ndarray(len(data), "<u4", np.pad(data, (0, 4)), strides=(1,))
    return uint32_windows[starts.ravel()[:count]] & _MASKS[control].ravel()[:count]


def write_token_files(
    docs: DataFrame, target: str, tokenizer_path: str, end_id: int
) -> dict:
    """Write each row's token ids, followed by ``end_id``, to the new folder ``target`` and return the manifest.

    Documents are sorted by integer ``doc_id``, ascending with nulls last. Rows with duplicate ids are all written,
    ordered by a hash of their text. Null or empty text is encoded as ``end_id`` alone, and text is never truncated.
    Empty input produces a manifest with no files. Raises ``ValueError`` if ``target`` is not empty.

    Texts are sorted and tokenized once. The sorted result is materialized in scratch space because token frequencies
    must be counted before any file is written.
    """
    spark = docs.sparkSession
    folder = Folder(docs.sparkSession, target)
    if folder.names():
        raise ValueError(f"{target} is not empty")
    encoder = load_encoder(spark, tokenizer_path, end_id)
    target_uri = folder.uri
    encoded_df = _encode_sorted(docs, encoder)
    dtype = encoder.dtype
    rank_to_id = _ids_by_frequency(encoded_df, encoder.vocabulary_size, dtype)
    id_to_rank = np.zeros(encoder.vocabulary_size, np.uint32)
    id_to_rank[rank_to_id] = np.arange(len(rank_to_id))

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_name, chunks in groupby(
            _with_file_names(iter_chunks(batches, "ids")), itemgetter(0)
        ):
            tokens_written = 0
            with create_file(f"{target_uri}/{file_name}") as stream:
                for _, chunk in chunks:
                    token_ids, token_counts = from_binary(chunk["ids"], dtype)
                    stream.write(
                        _encode_frame(
                            chunk["doc_id"], token_counts, id_to_rank[token_ids]
                        )
                    )
                    tokens_written += len(token_ids)
            yield pa.record_batch({"name": [file_name], "ids": [tokens_written]})

    files = sorted(
        encoded_df.mapInArrow(write_partition, "name string, ids bigint").collect()
    )
    manifest = {
        "end_id": end_id,
        "id_of_rank": rank_to_id,
        "files": [file.asDict() for file in files],
    }
    if not folder.create_text(MANIFEST, json.dumps(manifest)):
        raise ValueError(f"another job has written to {target}")
    return manifest


def read_token_files(spark: SparkSession, source: str) -> DataFrame:
    """Read a folder of token files into one row per document. A corrupt or truncated file fails the job.

    The columns are ``doc_id``, ``start`` (the total token count of all preceding documents), ``n_tokens`` and
    ``token_ids`` (the original tokenizer ids as little-endian 32-bit integers).
    """
    folder = Folder(spark, source)
    manifest = json.loads(folder.read_text(MANIFEST))
    rank_to_id = np.array(manifest["id_of_rank"], "<u4")
    file_offsets = list(
        accumulate((file["ids"] for file in manifest["files"]), initial=0)
    )
    files = zip(
        (folder.child(file["name"]) for file in manifest["files"]),
        file_offsets,
        file_offsets[1:],
    )

    def read_file(stream: BinaryIO, file: dict) -> Iterator[tuple]:
        offset = file["first"]
        for index, ranks in _read_frames(stream, file["path"]):
            doc_ids = pa.array(
                index["doc_id"], mask=index["is_null"].copy()
            ).to_pylist()
            starts = offset + lengths_to_offsets(index["ids"])
            token_ids = to_binary(rank_to_id[ranks], index["ids"])
            yield from zip(
                doc_ids, starts.tolist(), index["ids"].tolist(), token_ids.to_pylist()
            )
            offset += len(ranks)
        if offset != file["end"]:
            raise ValueError(
                f"{file['path']} does not hold the ids that the manifest lists"
            )

    files_df = create_local_df(spark, files, "path string, first bigint, end bigint")
    schema = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
    return map_files(files_df, files_df.columns, read_file, schema).drop(
        *files_df.columns
    )


def _encode_sorted(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Sort and tokenize documents, then materialize ``doc_id`` and ``ids`` with row positions in document order."""

    def encode_texts(texts: pa.Array) -> dict:
        return {"ids": to_binary(*encoder.encode(texts))}

    # Use the source partition id as the last sort key so that even identical rows spread across partitions.
    texts_df = docs.select(
        col("doc_id").cast("bigint"), "text", spark_partition_id().alias("origin")
    )
    ids = make_text_udf(encode_texts, "ids binary")("text")["ids"].alias("ids")
    with freeing_shuffles(docs.sparkSession):
        return materialize_with_positions(
            texts_df.orderBy(*document_order("doc_id", "text"), "origin").select(
                "doc_id", ids
            )
        )


def _with_file_names(
    chunks: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield (file name, chunk) pairs, starting a new file, named by its first position, at each gap in positions."""
    file_name, expected_position = "", None
    for chunk in chunks:
        partition_ids = chunk[PARTITION_ID_COLUMN].to_numpy()
        row_indexes = chunk[ROW_INDEX_COLUMN].to_numpy()
        for start, length in zip(
            *find_runs(partition_ids, row_indexes - np.arange(len(chunk)))
        ):
            if (partition_ids[start], row_indexes[start]) != expected_position:
                file_name = (
                    f"part-{partition_ids[start]:07d}-{row_indexes[start]:010d}.tokens"
                )
            expected_position = partition_ids[start], row_indexes[start] + length
            yield file_name, chunk.slice(start, length)


def _ids_by_frequency(
    encoded_df: DataFrame, vocabulary_size: int, dtype: np.dtype
) -> list[int]:
    """Collect observed token ids by descending frequency, then ascending id. The vocabulary size bounds the result."""

    def count_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary_size, np.int64)
        for chunk in iter_chunks(batches, "ids"):
            counts += np.bincount(
                from_binary(chunk["ids"], dtype)[0], minlength=len(counts)
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    freqs = (
        encoded_df.select("ids")
        .mapInArrow(count_ids, "id bigint, uses bigint")
        .groupBy("id")
        .sum("uses")
        .collect()
    )
    return [
        token_id for token_id, _ in sorted(freqs, key=lambda row: (-row[1], row[0]))
    ]


def _encode_frame(
    doc_ids: pa.Array, token_counts: np.ndarray, ranks: np.ndarray
) -> bytes:
    index = np.empty(len(token_counts), _INDEX_ENTRY)
    index["doc_id"], index["ids"] = pc.fill_null(doc_ids, 0).to_numpy(), token_counts
    index["is_null"] = doc_ids.is_null().to_numpy(zero_copy_only=False)
    control, data = encode_values(ranks)
    body = index.tobytes() + control.tobytes() + data.tobytes()
    return (
        struct.pack(
            _HEADER_FORMAT, _MAGIC, len(index), len(ranks), len(data), zlib.crc32(body)
        )
        + body
    )


def _read_frames(
    stream: BinaryIO, path: str
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Validate each frame and yield its document index and decoded ranks."""
    while header := stream.read(_HEADER_BYTES):
        if len(header) < _HEADER_BYTES or not header.startswith(_MAGIC):
            raise ValueError(f"{path} has a damaged frame header")
        _, num_docs, num_tokens, data_bytes, checksum = struct.unpack(
            _HEADER_FORMAT, header
        )
        section_ends = np.cumsum(
            [num_docs * _INDEX_ENTRY.itemsize, -(-num_tokens // 4), data_bytes]
        )
        body = stream.read(section_ends[-1])
        if zlib.crc32(body) != checksum:
            raise ValueError(f"{path} has a frame that fails its checksum")
        index, control, data = np.split(
            np.frombuffer(body, np.uint8), section_ends[:-1]
        )
        yield index.view(_INDEX_ENTRY), decode_values(control, data, num_tokens)
