"""Tests for the five corpus pipeline stages, in isolation and end to end."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from riskmesh.llm import queries
from riskmesh.operators.frames import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    generate_text,
)
from tests.support import read_rows

# Synthetic data: clean and low-quality documents, an exact duplicate of doc 0 and a near-duplicate of doc 1.
CLEAN_DOCUMENTS = [
    (doc_id, generate_text(200 + 3 * doc_id, doc_id), "abc"[doc_id % 3])
    for doc_id in range(150)
]
LOW_QUALITY_DOCUMENTS = [
    (200 + i, generate_text(300, i).replace(" ", "$$$ "), "a") for i in range(30)
]
EXACT_COPY = (300, CLEAN_DOCUMENTS[0][1].replace(" ", "\t"), None)
NEAR_COPY = (301, CLEAN_DOCUMENTS[1][1].title(), "b")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("tables")
    labels = [(doc_id, 1) for doc_id in range(0, len(CLEAN_DOCUMENTS), 2)]
    labels += [(1, None), (None, 1), (2, 1), (200, 0)]
    create_small_dataframe(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


@pytest.mark.parametrize(
    "stage, planted",
    [
        (corpus_pipeline.drop_low_quality, LOW_QUALITY_DOCUMENTS),
        (corpus_pipeline.drop_exact_copies, [EXACT_COPY]),
        (corpus_pipeline.drop_near_copies, [EXACT_COPY, NEAR_COPY]),
    ],
)
def test_filter_stage_drops_only_injected_rows(spark, folder, stage, planted):
    docs_df = documents(
        spark,
        [
            *CLEAN_DOCUMENTS,
            *planted,
            CLEAN_DOCUMENTS[5],
            (None, generate_text(300, 999), "a"),
        ],
    )
    filtered_df = stage(spark, docs_df, folder)
    assert sorted(filtered_df.collect()) == sorted(
        documents(spark, CLEAN_DOCUMENTS).collect()
    )


def test_mixed_source_sizes_match_weights(spark, folder):
    word_counts = Counter()
    for row in corpus_pipeline.mix_to_weights(
        spark, documents(spark, CLEAN_DOCUMENTS), folder
    ).collect():
        word_counts[row.source] += len(row.text.split())
    unit_size = sum(len(text.split()) for _, text, _ in CLEAN_DOCUMENTS) / 6
    assert word_counts == pytest.approx(
        {"a": unit_size, "b": 2 * unit_size, "c": 3 * unit_size}, abs=325
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, folder, name, stage):
    docs_df = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, None), (3, "One"), (3, "Other")]
    )
    result_df = stage(spark, docs_df, folder)
    if name == "packing":
        assert {row.doc_id for row in result_df.collect()} == {
            None,
            *range(len(EDGE_CASE_TEXTS)),
        }
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert set() < set(result_df.collect()) < set(docs_df.collect())
    assert stage(spark, documents(spark, []), folder).collect() == []


def test_pipeline_packs_all_tokens_of_each_retained_copy(spark, small_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(small_dir, "documents")}
    packed_lengths = Counter()
    for piece in corpus_pipeline.run(spark, small_dir).collect():
        packed_lengths[piece.doc_id, piece.copy] += piece.length
    for (doc_id, _), length in packed_lengths.items():
        assert (
            length
            == len(reference_token_ids(queries.WORD_VOCABULARY, texts[doc_id])) + 1
        )
    retained_ids = {doc_id for doc_id, _ in packed_lengths}
    rejected_rows = (
        queries.quality_scores(spark, small_dir).filter("predicted = 0").collect()
    )
    assert rejected_rows and retained_ids.isdisjoint(
        row.doc_id for row in rejected_rows
    )
    assert len({texts[doc_id] for doc_id in retained_ids}) == len(retained_ids)
    assert 0 < max(copy_index for _, copy_index in packed_lengths) < queries.MAX_EPOCHS
