"""Tests for per-source size targets and weighted sampling."""

from __future__ import annotations

import math
from itertools import accumulate

import pytest
from pyspark.sql.functions import lit, xxhash64

from riskmesh.llm import mixing
from riskmesh.operators.frames import create_small_dataframe
from tests.llm.support import LONG_TEXT, EDGE_CASE_TEXTS, documents
from tests.support import setting

DOCUMENT_STATS_SCHEMA = "doc_id bigint, source string, size bigint, quality double"
WEIGHTS_SCHEMA = "source string, weight double"


def test_size_is_word_count_and_repetition_lowers_quality(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "One")]
    stats = sorted(mixing.compute_document_stats(documents(spark, rows)).collect())
    expected_sizes = [len((text or "").encode().split()) for text in EDGE_CASE_TEXTS]
    assert [row.size for row in stats] == expected_sizes
    qualities = {text: row.quality for text, row in zip(EDGE_CASE_TEXTS, stats)}
    assert (
        0
        == qualities[None]
        < qualities["again " * 400]
        < 0.2
        < qualities[LONG_TEXT]
        < 1
    )


def test_weights_cycle_by_code_point_with_null_last(spark):
    sources = ["b", None, "\N{GRINNING FACE}", "B", "\N{FULLWIDTH TILDE}", "", "b"]
    docs_df = documents(
        spark, ((doc_id, "", source) for doc_id, source in enumerate(sources))
    )
    assert dict(mixing.assign_cyclic_weights(docs_df, [1, 2, 3]).collect()) == {
        "": 1,
        "B": 2,
        "b": 3,
        "\N{FULLWIDTH TILDE}": 1,
        "\N{GRINNING FACE}": 2,
        None: 3,
    }


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(spark):
    sizes = {
        "tiny": 10,
        "small": 100,
        "large": 800,
        None: 80,
        "empty": None,
        "unweighted": 10,
    }
    stats_df = create_small_dataframe(
        spark, ((0, *item, 1.0) for item in sizes.items()), DOCUMENT_STATS_SCHEMA
    )
    weights = {"tiny": 5, "small": 2, "large": 2, None: 1, "empty": 1, "absent": 9}
    weights = create_small_dataframe(spark, weights.items(), WEIGHTS_SCHEMA)

    def collect_targets(share: float) -> dict:
        targets_df = mixing.compute_source_targets(stats_df, weights, share, 3)
        return dict(targets_df.select("source", "target").collect())

    zero_targets = {"empty": 0, "unweighted": 0}
    assert collect_targets(1) == pytest.approx(
        {"tiny": 30, "small": 300, "large": 670 * 2 / 3, None: 670 / 3, **zero_targets}
    )
    assert collect_targets(9) == {
        "tiny": 30,
        "small": 300,
        "large": 2400,
        None: 240,
        **zero_targets,
    }


def test_samples_full_epochs_then_lowest_sampling_keys(spark, either_join):
    stats_df = spark.range(3000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 10 = 0 THEN NULL WHEN id % 10 < 3 THEN 'rare' ELSE 'hot' END AS source",
        "id * 7 % 90 AS size",
        "if(id % 20 < 10, 1D, 0.1D) AS quality",
    )
    weights_df = create_small_dataframe(
        spark, [("hot", 1), ("rare", 2), (None, 1)], WEIGHTS_SCHEMA
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        mix_by_id = {
            row.doc_id: row
            for row in mixing.mix_sources(stats_df, weights_df).collect()
        }
    repartitioned_mix_df = mixing.mix_sources(stats_df.repartition(5), weights_df)
    assert sorted(repartitioned_mix_df.collect()) == sorted(mix_by_id.values())

    ranked_rows = stats_df.withColumn("hash", xxhash64("doc_id", lit(42))).collect()
    ranked_rows.sort(
        key=lambda row: -math.log((row.hash % 2**64 + 1) / 2**64) / row.quality
    )
    for source, epochs in [("hot", 0), ("rare", 2), (None, 2)]:
        source_rows = [
            mix_by_id[row.doc_id]
            for row in ranked_rows
            if row.source == source and row.size
        ]
        remainder = source_rows[0].target - epochs * source_rows[0].source_size
        errors = [
            abs(total - remainder)
            for total in accumulate((row.size for row in source_rows), initial=0)
        ]
        cutoff = errors.index(min(errors))
        assert [row.repeats for row in source_rows] == [epochs + 1] * cutoff + [
            epochs
        ] * (len(source_rows) - cutoff)
    sampled_qualities = [
        row.quality
        for row in ranked_rows
        if row.source == "hot" and mix_by_id[row.doc_id].repeats
    ]
    assert sampled_qualities.count(1) > 4 * sampled_qualities.count(0.1) > 0


def test_null_or_zero_quality_documents_are_sampled_last_in_id_order(spark):
    rows = [
        (1, "s", 10, None),
        (2, "s", 10, 0.0),
        (3, "s", 10, 0.01),
        (4, "s", None, 1.0),
    ]
    weights_df = create_small_dataframe(spark, [("s", 1)], WEIGHTS_SCHEMA)
    mix_df = mixing.mix_sources(
        create_small_dataframe(spark, rows, DOCUMENT_STATS_SCHEMA),
        weights_df,
        share=0.7,
    )
    assert dict(mix_df.select("doc_id", "taken").collect()) == {
        1: 10,
        2: 0,
        3: 10,
        4: 0,
    }


def test_repeat_documents_replicates_full_rows(spark):
    docs_df = documents(spark, [(1, "a", "s"), (2, "b", None), (3, None, "s")])
    mix_df = create_small_dataframe(
        spark, [(1, 0), (2, 3), (3, 1)], "doc_id bigint, repeats bigint"
    )
    rows = sorted(docs_df.collect())
    assert sorted(mixing.repeat_documents(docs_df, mix_df).collect()) == [
        rows[1]
    ] * 3 + [rows[2]]


@pytest.mark.parametrize("rows", [[], [(1, None, "s"), (2, " ", None)]])
def test_corpus_without_words_has_zero_target_and_sample_size(spark, rows):
    stats_df = mixing.compute_document_stats(documents(spark, rows))
    mix_df = mixing.mix_sources(
        stats_df, mixing.assign_cyclic_weights(stats_df, [1, 2])
    )
    assert mix_df.select("target", "taken").collect() == [(0, 0)] * len(rows)
