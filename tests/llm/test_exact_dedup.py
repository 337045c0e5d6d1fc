"""Tests for polynomial fingerprinting and exact deduplication."""

from __future__ import annotations

import re

import pytest

from riskmesh.llm import exact_dedup
from riskmesh.llm.corpus import select_texts
from riskmesh.llm.exact_dedup import find_exact_duplicates, polynomial_fingerprints
from tests.llm.support import LONG_TEXT, EDGE_CASE_TEXTS, documents, generate_text


def normalised(text: str | None) -> bytes:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()


def brute_force_dedup(texts: list[str | None]) -> list[tuple]:
    normalised_texts = list(map(normalised, texts))
    return [
        (
            doc_id,
            normalised_texts.index(text),
            normalised_texts.count(text),
            doc_id == normalised_texts.index(text),
        )
        for doc_id, text in enumerate(normalised_texts)
    ]


@pytest.mark.parametrize("chunk_bytes", [7, 1 << 16])
def test_combined_chunk_hashes_match_full_text_hash(spark, chunk_bytes):
    texts = EDGE_CASE_TEXTS[:-1]
    fingerprints_df = polynomial_fingerprints(
        select_texts(documents(spark, enumerate(texts))), chunk_bytes
    )
    for doc_id, n_bytes, *hashes in fingerprints_df.collect():
        data = normalised(texts[doc_id])
        assert n_bytes == len(data)
        assert hashes == [
            sum(
                byte * pow(exact_dedup.HASH_BASE, i, prime)
                for i, byte in enumerate(data)
            )
            % prime
            for prime in exact_dedup.PRIMES
        ]


def test_duplicate_groups_match_brute_force(spark, either_join):
    # Synthetic data: whitespace variants, and long texts that differ only at the start or end.
    texts = [
        *EDGE_CASE_TEXTS,
        " ",
        "Two\t\n Words",
        "Two Words ",
        "two words",
        *["hot copy"] * 200,
    ]
    texts += [LONG_TEXT.replace(" ", "  "), LONG_TEXT[:-1] + "?", "?" + LONG_TEXT[1:]]
    texts += ["hot" + " " * 70_000 + "copy"]
    result_df = find_exact_duplicates(documents(spark, enumerate(texts)))
    assert sorted(result_df.collect()) == brute_force_dedup(texts)


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    texts = [a + b + c for a in ("ab", "ba", "ad") for b in ("cc", "ee") for c in "xzx"]
    texts += [generate_text(20, 1), generate_text(20, 1), None]
    result_df = find_exact_duplicates(
        documents(spark, enumerate(texts)), chunk_bytes=2, primes=[2]
    )
    assert sorted(result_df.collect()) == brute_force_dedup(texts)


def test_handles_empty_input_and_null_or_duplicate_ids(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
    docs_df = documents(spark, [(None, "a"), (5, "a"), (5, "a"), (7, "a"), (7, "b")])
    assert sorted(find_exact_duplicates(docs_df).collect()) == [
        (5, 5, 2, True),
        (7, 5, 2, False),
    ]
