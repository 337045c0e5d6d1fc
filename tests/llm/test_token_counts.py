"""Test token counts derived from pre-token frequencies against full tokenization of each text."""

from __future__ import annotations

import pytest

from riskmesh.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from riskmesh.llm.token_counts import count_tokens
from riskmesh.llm.tokenizer import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    PIECE_VOCABULARY,
    documents,
    reference_token_ids,
    generate_text,
)

ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, *(generate_text(100, seed) for seed in range(20))]),
    *[(None, "no id"), (99, "twice"), (99, "twice"), (99, "and another text")],
]


@pytest.mark.parametrize(
    "name, common",
    [
        (BYTE_VOCABULARY, 0),
        (BYTE_VOCABULARY, 400_000),
        (WORD_VOCABULARY, 50),
        (PIECE_VOCABULARY, 50),
    ],
)
def test_counts_are_exact_for_any_common_pre_token_limit(
    spark, no_broadcast, name, common
):
    counts_df = count_tokens(
        documents(spark, ROWS),
        resolve_tokenizer_path(name),
        common,
        sampled_documents=20,
    )
    expected = [
        (doc_id, len((text or "").encode()), len(reference_token_ids(name, text)))
        for doc_id, text in ROWS
    ]
    assert sorted(map(tuple, counts_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_empty_input_returns_no_counts(spark):
    assert (
        count_tokens(
            documents(spark, []), resolve_tokenizer_path(BYTE_VOCABULARY)
        ).collect()
        == []
    )
