import random
import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.by_hand import as_bytes, reference_token_ids
from tests.llm.corpora import WORD_BPE, documents, make_edge_case_rows
from tests.support.comparing import assert_same_rows, read_rows
from viatica.llm.packing import assemble_sequences, hilbert_keys, pack_documents
from viatica.llm.queries import packed_pieces


def sort_and_check_pieces(pieces_df, sequence_length):
    """Return the pieces sorted by sequence and offset, asserting that they fill the sequences without gaps."""
    sorted_pieces = sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    position = 0
    for piece in sorted_pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_length)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length
    return sorted_pieces


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 1), (2, 5), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells.T, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packs_every_token_of_edge_case_rows_exactly_once(spark, at_scale):
    rows = make_edge_case_rows(random.Random(1))
    pieces_df = pack_documents(
        documents(spark, rows), WORD_BPE, end_id=1, sequence_length=100
    )
    rebuilt_docs = []
    for piece in (sorted_pieces := sort_and_check_pieces(pieces_df, 100)):
        if piece.start == 0:
            rebuilt_docs.append([piece.doc_id, piece.doc_tokens, b""])
        assert (piece.doc_id, 4 * piece.start) == (
            rebuilt_docs[-1][0],
            len(rebuilt_docs[-1][2]),
        )
        rebuilt_docs[-1][2] += piece.token_ids
    doc_ids, texts = zip(*rows)
    token_ids = reference_token_ids(WORD_BPE, texts, 1)
    assert_same_rows(
        rebuilt_docs, zip(doc_ids, map(len, token_ids), map(as_bytes, token_ids))
    )
    token_stream = b"".join(
        row.token_ids for row in sorted(assemble_sequences(pieces_df, 0, 100).collect())
    )
    assert token_stream.startswith(b"".join(piece.token_ids for piece in sorted_pieces))


@pytest.mark.parametrize(
    ("empty_texts", "expected"), [(3, [1, 1, 1, 9, 9, 9, 9, 9]), (4, [1, 1, 1, 1])]
)
def test_sequence_is_padded_unless_length_is_power_of_two(spark, empty_texts, expected):
    pieces_df = pack_documents(
        documents(spark, [(5, None)] * empty_texts),
        WORD_BPE,
        end_id=1,
        sequence_length=8,
    )
    sequences_df = assemble_sequences(pieces_df, pad_id=9, sequence_length=8)
    assert_same_rows(
        sequences_df, [(0, empty_texts, list(range(empty_texts)), as_bytes(expected))]
    )


def test_documents_on_same_topic_are_packed_together(spark):
    rng = random.Random(2)
    topics = [
        "cat dog fox owl hen cow",
        "red blue green pink grey gold",
        "run walk swim fly jump sit",
        "a b c d e f",
    ]
    rows = [(n, " ".join(rng.choices(topics[n % 4].split(), k=80))) for n in range(200)]
    sorted_pieces = sort_and_check_pieces(
        pack_documents(documents(spark, rows), WORD_BPE, end_id=1), 2048
    )
    assert (
        sum(
            previous.doc_id % 4 != current.doc_id % 4
            for previous, current in pairwise(sorted_pieces)
        )
        < 15
    )


def test_sample_documents_match_reference_tokenizer(spark, medium_data):
    doc_ids, texts = zip(
        *((row["doc_id"], row["text"]) for row in read_rows(medium_data, "documents"))
    )
    token_ids = dict(zip(doc_ids, reference_token_ids(WORD_BPE, texts, 1)))
    doc_offsets = dict.fromkeys(doc_ids, 0)
    for piece in sort_and_check_pieces(packed_pieces(spark, medium_data), 2048):
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids[piece.doc_id]),
        )
        doc_offsets[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            as_bytes(token_ids[piece.doc_id][piece.start : doc_offsets[piece.doc_id]])
        )
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in token_ids.items()}


def test_empty_input(spark):
    assert pack_documents(documents(spark, []), WORD_BPE, end_id=1).collect() == []
