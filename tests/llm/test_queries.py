"""Test corpus queries on sample tables against reference SQL, tokenizers and held-out labels."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from itertools import accumulate

import pytest

from riskmesh.llm import queries, queries_sql
from riskmesh.llm.corpus import read_corpus_table
from riskmesh.llm.tokenizer import ids_to_bytes
from tests.llm.support import reference_token_ids
from tests.llm.test_chat import compute_digests
from tests.llm.test_simhash import reference_simhash
from tests.support import assert_same_rows, read_rows, run_sql

STATEMENTS = {
    queries.exact_duplicates: queries_sql.EXACT_DUPLICATES_SQL,
    queries.quality_rules: queries_sql.QUALITY_RULES_SQL,
}


@pytest.fixture(scope="module")
def texts(small_dir) -> dict[int, str]:
    return dict(
        sorted(
            (row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")
        )
    )


@pytest.fixture(scope="module")
def token_ids(texts) -> dict[int, list[int]]:
    return {
        doc_id: [*reference_token_ids("word_bpe_49k.json", text), 2]
        for doc_id, text in texts.items()
    }


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, medium_dir, query):
    assert_same_rows(query(spark, medium_dir), run_sql(STATEMENTS[query], medium_dir))


def test_fingerprints_are_sixteen_hexadecimal_digits(spark, small_dir, texts):
    actual = (
        queries.near_duplicates(spark, small_dir)
        .select("doc_id", "fingerprint")
        .collect()
    )
    assert dict(actual) == {
        doc_id: f"{reference_simhash(text):016x}" for doc_id, text in texts.items()
    }


def test_chat_digests_match_reference(spark, small_dir):
    conversations = {}
    for row in sorted(
        read_rows(small_dir, "conversations"), key=lambda row: row["turn"]
    ):
        conversations.setdefault(row["conv_id"], []).append((row["role"], row["text"]))
    actual = {
        row.conv_id: row[1:5]
        for row in queries.chat_digests(spark, small_dir).collect()
    }
    assert actual == {
        conv_id: compute_digests(turns) for conv_id, turns in conversations.items()
    }


def test_token_counts_match_reference_tokenizer(spark, small_dir, texts):
    counts = {
        doc_id: len(reference_token_ids("byte_bpe_50k.json", text))
        for doc_id, text in texts.items()
    }
    assert sorted(queries.token_counts(spark, small_dir).collect()) == [
        (doc_id, len(texts[doc_id].encode()), count, count > 1024)
        for doc_id, count in counts.items()
    ]


def test_packed_pieces_cover_all_tokens_with_low_padding(spark, small_dir, token_ids):
    pieces = queries.packed_pieces(spark, small_dir).collect()
    sequence_lengths = Counter()
    for piece in pieces:
        expected_ids = token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(ids_to_bytes(*expected_ids))
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= 4096
    assert (
        0.94 * 4096 * len(sequence_lengths)
        < sequence_lengths.total()
        == sum(map(len, token_ids.values()))
    )


def test_stored_tokens_are_contiguous(spark, small_dir, token_ids):
    start_offsets = accumulate(map(len, token_ids.values()), initial=0)
    assert sorted(queries.stored_tokens(spark, small_dir).collect()) == [
        (doc_id, start, len(ids), zlib.crc32(ids_to_bytes(*ids)))
        for (doc_id, ids), start in zip(token_ids.items(), start_offsets)
    ]


def test_each_source_is_within_half_a_document_of_its_target(spark, medium_dir):
    by_source = queries.source_mix(spark, medium_dir).toPandas().groupby("source")
    targets = by_source.target.first()
    assert list(targets / targets.iloc[0])[:4] == pytest.approx([1, 2, 3, 1])
    assert targets.sum() == pytest.approx(by_source["size"].sum().sum())
    assert (
        (by_source.taken.sum() - targets).abs() <= by_source["size"].max() / 2
    ).all()


def test_secret_digests_match_rule_based_spans(spark, medium_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(medium_dir, "documents")}
    results = queries.secret_spans(spark, medium_dir).collect()
    assert len(results) == len(texts) and any(row.n_assign for row in results)
    for row in results:
        rule_spans = [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("format")
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(rule_spans).encode()).hexdigest()
        )
        assert row.n_assign + row.n_access + row.n_hex == len(rule_spans)
        assert [span for span in rule_spans if span.startswith("hex")] == [
            f"hex:{match.start()}:{match.end()}"
            for match in re.finditer("[0-9a-f]+", texts[row.doc_id])
            if len(match[0]) >= 32
        ]


def test_predicts_held_out_labels_without_leakage(spark, medium_dir):
    scores = sorted(queries.quality_scores(spark, medium_dir).collect())
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(medium_dir, "labels")
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scores
    )
    held_out = [row for row in scores if row.held_out]
    for label in (0, 1):
        predictions = [
            row.predicted for row in held_out if true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0

    docs_df, labels_df = (
        read_corpus_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    flipped_df = labels_df.selectExpr(
        "doc_id", "quality ^ int(crc32(string(doc_id)) % 5 = 0) AS quality"
    )
    rescored_df = queries.train_quality_model(docs_df, flipped_df).score(docs_df)
    assert dict(rescored_df.collect()) == {row.doc_id: row.score for row in scores}
