import json
import random
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.by_hand import as_bytes, reference_token_ids
from tests.llm.corpora import (
    BYTE_BPE,
    EDGE_CASE_TEXTS,
    PIECES,
    WORD_BPE,
    documents,
    sort_by_id,
    make_edge_case_rows,
)
from tests.support.comparing import assert_same_rows, read_rows
from viatica.llm.encoding import load_encoder
from viatica.llm.queries import token_counts, token_file_round_trip
from viatica.llm.token_counts import count_chunk_tokens, count_tokens, build_merge_table
from viatica.llm.token_files import (
    decode_values,
    encode_values,
    read_token_files,
    write_token_files,
)

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0   　́▁'sé1Σ.;-",
    "  ",
    "the",
    "ing",
    "<|endoftext|>",
    "😀",
]
PATTERNS = st.builds(
    str.__mul__,
    st.lists(st.sampled_from(FRAGMENTS)).map("".join),
    st.sampled_from([1, 1, 130]),
)
TEXTS = st.lists(st.text() | PATTERNS, min_size=1, max_size=6)


@pytest.fixture(scope="module", params=[BYTE_BPE, WORD_BPE], ids=["byte", "word"])
def encoders(request, spark):
    return load_encoder(spark, request.param, 7), Tokenizer.from_file(request.param)


@pytest.fixture(scope="module")
def pieces():
    return SentencePieceProcessor(model_file=PIECES), build_merge_table(
        Path(PIECES).read_bytes()
    )


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    ids, counts = encoder.encode(pa.array(texts))
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_latin_character_encoding_matches_reference_tokenizer(encoders):
    encoder, tokenizer = encoders
    text = " ".join(
        f"{character}, a{character}b {character}"
        for character in map(chr, range(0x180))
    )
    assert encoder.encode(pa.array([text]))[0].tolist() == [
        *tokenizer.encode(text, add_special_tokens=False).ids,
        7,
    ]


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    tokenizer_config = json.loads(Path(BYTE_BPE).read_text("utf-8"))
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "tokenizer.json").write_text(json.dumps(tokenizer_config))
    ids, _ = load_encoder(spark, str(path), 70_000).encode(pa.array(EDGE_CASE_TEXTS))
    assert ids.tolist() == sum(
        reference_token_ids(str(path), EDGE_CASE_TEXTS, 70_000), []
    )


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_vectorized_token_counts_match_sentencepiece(pieces, texts):
    assert count_chunk_tokens(pa.array(texts), *pieces).tolist() == list(
        map(len, pieces[0].encode(texts))
    )


def test_token_counts_on_edge_case_rows(spark, pieces):
    rows = make_edge_case_rows(random.Random(1)) + [
        (1, "ab" * 100_000),
        (2, " " * 50_000),
    ]
    expected = [
        (doc_id, len((text or "").encode()), len(pieces[0].encode(text or "")))
        for doc_id, text in rows
    ]
    assert_same_rows(count_tokens(documents(spark, rows), PIECES), expected)
    assert count_tokens(documents(spark, []), PIECES).collect() == []


def test_token_counts_on_sample_documents(spark, pieces, medium_data):
    rows_with_counts = [
        (row, len(pieces[0].encode(row["text"])))
        for row in read_rows(medium_data, "documents")
    ]
    expected = [
        (row["doc_id"], len(row["text"].encode()), count, count > 4096)
        for row, count in rows_with_counts
    ]
    assert_same_rows(token_counts(spark, medium_data), expected)


@given(
    st.lists(
        st.integers(0, 32).flatmap(
            lambda bits: st.integers(max(0, 2**bits - 2), min(2**bits, 2**32 - 1))
        )
    )
)
def test_variable_length_encoding_round_trip(values):
    assert (
        decode_values(*encode_values(np.array(values, np.uint32)), len(values)).tolist()
        == values
    )


def test_control_and_data_byte_layout():
    control, data = encode_values(np.array([1, 0x0203, 0x040506, 0x0708090A, 0x100]))
    assert (control.tolist(), data.tobytes().hex()) == (
        [0b11100100, 0b01],
        "0103020605040a0908070001",
    )


def test_token_files_store_edge_case_rows_in_id_order(spark, at_scale, tmp_path):
    rows = make_edge_case_rows(random.Random(2))
    manifest = write_token_files(
        documents(spark, rows[::-1]), str(tmp_path), BYTE_BPE, end_id=0
    )
    doc_ids, texts = zip(*sort_by_id(rows))
    ids = reference_token_ids(BYTE_BPE, texts, 0)
    expected = zip(
        doc_ids, accumulate(map(len, ids), initial=0), map(len, ids), map(as_bytes, ids)
    )
    assert_same_rows(read_token_files(spark, str(tmp_path)), expected)
    frequencies = Counter(sum(ids, []))
    assert manifest["id_of_rank"] == sorted(
        frequencies, key=lambda token: (-frequencies[token], token)
    )
    assert len(manifest["files"]) > 1
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("*.tokens"))
        < 1.6 * frequencies.total()
    )
    with pytest.raises(ValueError, match="not empty"):
        write_token_files(documents(spark, rows), str(tmp_path), BYTE_BPE, end_id=0)


@pytest.mark.parametrize(
    ("kept_bytes", "reason"), [(-1, "checksum"), (5, "header"), (0, "manifest")]
)
def test_truncated_token_file_raises(spark, tmp_path, kept_bytes, reason):
    write_token_files(
        documents(spark, [(1, "some words")]), str(tmp_path), BYTE_BPE, end_id=0
    )
    # Truncate the file to simulate corruption.
    (file,) = tmp_path.glob("*.tokens")
    file.write_bytes(file.read_bytes()[:kept_bytes])
    with pytest.raises(PythonException, match=reason):
        read_token_files(spark, str(tmp_path)).collect()


def test_token_file_round_trip_on_empty_table(spark, tmp_path):
    assert (
        write_token_files(documents(spark, []), str(tmp_path), BYTE_BPE, end_id=0)[
            "files"
        ]
        == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_token_file_round_trip_on_sample_documents(spark, medium_data):
    doc_ids, texts = zip(
        *sorted(
            (row["doc_id"], row["text"]) for row in read_rows(medium_data, "documents")
        )
    )
    ids = reference_token_ids(BYTE_BPE, texts, 0)
    checksums = (zlib.crc32(as_bytes(token_ids)) for token_ids in ids)
    expected = zip(
        doc_ids, accumulate(map(len, ids), initial=0), map(len, ids), checksums
    )
    assert_same_rows(token_file_round_trip(spark, medium_data), expected)
