"""Tests for harmonic sequence packing: token coverage, padding overhead and determinism."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from riskmesh.llm.packing import (
    Piece,
    pack_sequences,
    list_pieces,
    pack_documents,
    iter_piece_lengths,
)
from riskmesh.llm.queries import END_ID, WORD_VOCABULARY
from riskmesh.llm.tokenizer import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    generate_text,
)

CAPACITY, PAD_ID = 512, 1
TEXTS = dict(
    enumerate(
        [
            *EDGE_CASE_TEXTS,
            *(generate_text(5 + seed * 7 % 300, seed) for seed in range(300)),
        ]
    )
)


def pack(docs_df, lane_documents=100):
    tokenizer_path = resolve_tokenizer_path(WORD_VOCABULARY)
    return pack_documents(
        docs_df, tokenizer_path, END_ID, CAPACITY, 8, PAD_ID, lane_documents
    )


def unpack(sequences) -> dict[tuple, list[int]]:
    """Validate each sequence's layout and reassemble the token IDs for each (doc_id, copy)."""
    segments = defaultdict(list)
    for _, n_tokens, token_bytes, pieces in sequences:
        ids, offset = np.frombuffer(token_bytes, "<u4").tolist(), 0
        for piece in pieces:
            assert piece.offset == offset and piece.length > 0
            offset += piece.length
            segments[piece.doc_id, piece.copy].append(
                (piece.start, ids[piece.offset : offset])
            )
        assert offset == n_tokens <= CAPACITY
        assert ids[offset:] == [PAD_ID] * (
            0 if offset.bit_count() == 1 else CAPACITY - offset
        )
    return {
        key: [i for _, ids in sorted(parts) for i in ids]
        for key, parts in segments.items()
    }


@pytest.fixture(scope="module")
def packed(spark):
    return sorted(pack(documents(spark, TEXTS.items())).collect())


def test_packing_preserves_all_tokens_with_low_padding(packed):
    assert unpack(packed) == {
        (doc_id, 0): [*reference_token_ids(WORD_VOCABULARY, text), END_ID]
        for doc_id, text in TEXTS.items()
    }
    assert len({row.sequence_id for row in packed}) == len(packed)
    multi_piece_lengths = [row.n_tokens for row in packed if len(row.pieces) > 1]
    assert sum(multi_piece_lengths) > 0.93 * CAPACITY * len(multi_piece_lengths)


def test_packing_is_independent_of_input_order_and_partitioning(spark, packed):
    shuffled_df = documents(spark, reversed(TEXTS.items())).repartition(7)
    assert sorted(pack(shuffled_df).collect()) == packed


def test_list_pieces_includes_token_id_checksums(spark):
    pieces = list_pieces(
        pack(documents(spark, [(1, generate_text(900, 1)), (2, None)]))
    ).collect()
    expected_ids = {
        1: [*reference_token_ids(WORD_VOCABULARY, generate_text(900, 1)), END_ID],
        2: [END_ID],
    }
    assert sum(piece.length for piece in pieces) == sum(map(len, expected_ids.values()))
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        assert doc_tokens == len(expected_ids[doc_id])
        assert checksum == zlib.crc32(
            np.array(expected_ids[doc_id][start : start + length], "<u4")
        )


def test_piece_lengths_respect_slack_without_unnecessary_splits():
    for n_tokens in range(1, 3 * CAPACITY):
        lengths = list(iter_piece_lengths(n_tokens, CAPACITY, slack=8))
        assert sum(lengths) == n_tokens
        assert all(CAPACITY // (CAPACITY // length) - length <= 8 for length in lengths)
    assert list(iter_piece_lengths(1300, CAPACITY, slack=CAPACITY)) == [512, 512, 276]


def test_closed_sequence_piece_count_matches_size_class():
    lengths = [300] * 3 + [200] * 8 + [171] * 2 + [170] * 6 + [60] * 16
    random.Random(1).shuffle(lengths)
    sequences = pack_sequences(
        (Piece(0, 0, 0, length, 0, b"") for length in lengths), CAPACITY
    )
    size_class_counts = Counter(
        tuple(CAPACITY // piece.length for piece in pieces) for pieces in sequences
    )
    assert size_class_counts == {(1,): 3, (2, 2): 5, (3, 3, 3): 2, (8,) * 8: 2}


def test_duplicate_rows_are_all_packed_and_evenly_distributed(spark):
    rows = [(None, "no id"), *[(1, "a hot copy")] * 59]
    sequences = pack(documents(spark, rows), lane_documents=10).collect()
    assert set(unpack(sequences)) == {
        (None, 0),
        *((1, copy_index) for copy_index in range(59)),
    }
    assert len(sequences) == 6 and max(len(row.pieces) for row in sequences) <= 11


def test_empty_input_returns_no_sequences(spark):
    assert pack(documents(spark, [])).collect() == []
