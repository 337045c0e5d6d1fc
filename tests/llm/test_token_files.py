"""Round-trip tests for bit-packed token files."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from riskmesh.llm.bit_packing import required_bit_width, pack_ids, unpack_ids
from riskmesh.llm.queries import WORD_VOCABULARY
from riskmesh.llm.token_files import TokenFiles, write_token_files
from riskmesh.llm.tokenizer import ids_to_bytes, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    PIECE_VOCABULARY,
    documents,
    reference_token_ids,
    generate_text,
)
from tests.support import setting

# Outside the vocabulary range, so token IDs need 17 bits and are not byte-aligned.
END_ID = 70_000
TEXTS = {
    i * 37 % 101 - 20: text
    for i, text in enumerate(
        [*EDGE_CASE_TEXTS, *(generate_text(60, seed) for seed in range(60))]
    )
}


def encode_with_eos(text: str | None) -> list[int]:
    return [*reference_token_ids(WORD_VOCABULARY, text), END_ID]


def write(table, folder) -> TokenFiles:
    return write_token_files(
        table, str(folder), resolve_tokenizer_path(WORD_VOCABULARY), END_ID, 300
    )


@pytest.fixture(scope="module")
def files(spark, tmp_path_factory) -> TokenFiles:
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        return write(documents(spark, TEXTS.items()), tmp_path_factory.mktemp("tokens"))


def test_bit_width_is_minimal_for_vocabulary_size():
    assert [required_bit_width(size) for size in (1, 2, 3, 49_408, 65_536, 65_537)] == [
        1,
        1,
        2,
        16,
        16,
        17,
    ]
    with pytest.raises(ValueError, match="does not fit"):
        pack_ids(np.array([8], "<u4"), 3)


@pytest.mark.parametrize("bits", [1, 3, 8, 15, 16, 17, 31, 32])
def test_unpacks_any_slice_of_packed_ids(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 21).astype("<u4")
    packed = pack_ids(ids, bits)
    packed_int = sum(int(token_id) << i * bits for i, token_id in enumerate(ids))
    assert packed == packed_int.to_bytes((21 * bits + 7) // 8, "little")
    for start in range(22):
        for stop in range(start, 22):
            assert (
                unpack_ids(packed, bits, start, stop).tolist()
                == ids[start:stop].tolist()
            )


def test_documents_round_trip_in_id_order_across_shards(files, either_join):
    tokens_by_doc = {doc_id: encode_with_eos(TEXTS[doc_id]) for doc_id in sorted(TEXTS)}
    start_offsets = accumulate(map(len, tokens_by_doc.values()), initial=0)
    assert files.bits == 17 and 1 < files.shards.count() < files.blocks.count()
    assert sorted(files.documents().collect()) == [
        (doc_id, start, len(token_ids), ids_to_bytes(*token_ids))
        for (doc_id, token_ids), start in zip(tokens_by_doc.items(), start_offsets)
    ]


def test_random_access_by_document_and_by_position(files):
    stream = [
        token for doc_id in sorted(TEXTS) for token in encode_with_eos(TEXTS[doc_id])
    ]
    for start, stop in [
        (0, 1),
        (299, 3000),
        (len(stream) - 5, len(stream) + 5),
        (7, 7),
    ]:
        assert files.ids_between(start, stop).tolist() == stream[start:stop]
    assert [row.ids for row in files.document(54).collect()] == [
        ids_to_bytes(*encode_with_eos(TEXTS[54]))
    ]
    assert files.document(5000).collect() == []


def test_sentencepiece_vocabulary_uses_fifteen_bits(spark, tmp_path):
    docs_df = documents(spark, TEXTS.items())
    tokenizer_path = resolve_tokenizer_path(PIECE_VOCABULARY)
    token_files = write_token_files(docs_df, str(tmp_path), tokenizer_path, end_id=2)
    assert token_files.bits == 15
    assert dict(token_files.documents().select("doc_id", "ids").collect()) == {
        doc_id: ids_to_bytes(*reference_token_ids(PIECE_VOCABULARY, text), 2)
        for doc_id, text in TEXTS.items()
    }


def test_writes_all_rows_with_null_or_duplicate_ids(spark, tmp_path):
    token_files = write(documents(spark, [(1, "a"), (None, "b"), (1, "a")]), tmp_path)
    doc_offsets = token_files.documents().select("start", "doc_id").collect()
    assert sorted(doc_offsets) == [(0, None), (2, 1), (4, 1)]
    assert token_files.document(1).count() == 2


def test_empty_input_writes_readable_files_that_are_not_overwritten(spark, tmp_path):
    assert write(documents(spark, []), tmp_path).documents().collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write(documents(spark, [(1, "a")]), tmp_path)
