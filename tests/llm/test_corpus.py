"""Tests for ID handling, segmentation, prefix sums, components and the cached tokenizer."""

from __future__ import annotations

import json
import random
from itertools import accumulate
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from riskmesh.llm import corpus, id_filter, prefix_sums
from riskmesh.llm.components import connected_components
from riskmesh.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from riskmesh.llm.tokenizer import SharedTokenizer, ids_to_bytes, resolve_tokenizer_path
from riskmesh.operators.frames import create_small_dataframe
from riskmesh.sources.scratch import materialize
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    PIECE_VOCABULARY,
    documents,
    reference_token_ids,
)
from tests.support import setting


def test_deduplicate_by_id_drops_null_ids_and_keeps_min_text(spark):
    docs_df = documents(
        spark, [(None, "a"), (1, "c"), (1, "b"), (1, "b"), (2, None), (2, "a")]
    )
    deduplicated_df = corpus.deduplicate_by_id(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(deduplicated_df.select("doc_id", "text").collect()) == [
        (1, "b"),
        (2, None),
    ]


def test_invalid_bytes_become_the_replacement_character(spark):
    invalid_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert corpus.select_texts(invalid_df).first().text == "a\N{REPLACEMENT CHARACTER}b"


def test_segments_split_on_word_boundaries():
    segments = list(corpus.iter_text_segments(LONG_TEXT))
    assert len(segments) > 1 and "".join(segments) == LONG_TEXT
    assert [
        word for segment in segments for word in segment.split()
    ] == LONG_TEXT.split()


@pytest.mark.parametrize(
    "bits, doubted", [(id_filter.FILTER_BITS, 100), (251, 400), (7, 1004)]
)
def test_exclude_ids_is_exact_at_any_filter_saturation(
    spark, no_broadcast, monkeypatch, bits, doubted
):
    monkeypatch.setattr(id_filter, "FILTER_BITS", bits)
    docs_df = documents(spark, ((number << 33, "text") for number in range(-502, 502)))
    excluded_ids = spark.range(-50, 50).selectExpr("shiftleft(id, 33) AS doc_id")
    filtered_df = id_filter.exclude_ids(docs_df, excluded_ids.union(excluded_ids))
    assert sorted(filtered_df.collect()) == sorted(
        docs_df.join(excluded_ids, "doc_id", "left_anti").collect()
    )
    assert (
        id_filter.split_by_ids(docs_df.select("doc_id"), excluded_ids)[0].count()
        == doubted
    )


def test_prefix_sum_splits_skewed_key_across_partitions(spark, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(prefix_sums, "materialize", materialize_spy)
    skewed_df = spark.range(3000).selectExpr(
        "id", "if(id % 10 = 0, id % 7, 3) key", "id % 5 amount"
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        result = prefix_sums.with_exclusive_prefix_sum(
            skewed_df, col("key"), ["id"], col("amount"), "before"
        )
        result = sorted(result.collect())
    for key in range(7):
        key_rows = [row for row in result if row.key == key]
        assert [row.before for row in key_rows] == [
            0,
            *accumulate(row.amount for row in key_rows),
        ][:-1]
    assert (
        max(
            count
            for _, count in materialized_dfs[0].groupBy("_range").count().collect()
        )
        < 3000 / 4
    )


@pytest.mark.parametrize("links_at_once", [1, 50])
def test_connected_components_of_chains_stars_and_cycles(
    spark, no_broadcast, links_at_once
):
    chain = random.Random(1).sample(range(-20, 60), 80)
    groups = [chain, list(range(100, 130)), [203, 201, 202, 203]]
    edges = [pair for group in groups for pair in zip(group, group[1:])]
    edges += [(999, leaf) for leaf in range(300, 700)]
    edges_df = create_small_dataframe(
        spark, ((max(pair), min(pair)) for pair in edges), "node long, lower long"
    )
    expected = {
        (node, min(group))
        for group in (*groups, [999, *range(300, 700)])
        for node in group
        if node != min(group)
    }
    assert sorted(connected_components(edges_df, links_at_once).collect()) == sorted(
        expected
    )


def encode_texts(tokenizer: SharedTokenizer, texts: list[str]) -> list[bytes]:
    return [ids for _, ids in tokenizer.with_ids(zip(texts))]


def build_modified_tokenizer(
    spark, folder: Path, pre_tokenizer: dict
) -> SharedTokenizer:
    config = json.loads(
        Path(resolve_tokenizer_path(BYTE_VOCABULARY)).read_text("utf-8")
    )
    steps = [pre_tokenizer, config["pre_tokenizer"]]
    config["pre_tokenizer"] = {"type": "Sequence", "pretokenizers": steps}
    (folder / "altered.json").write_text(json.dumps(config))
    return SharedTokenizer(spark, str(folder / "altered.json"))


@pytest.mark.parametrize("name", [BYTE_VOCABULARY, WORD_VOCABULARY, PIECE_VOCABULARY])
def test_per_word_encoding_matches_full_text_encoding(spark, name):
    tokenizer = SharedTokenizer(spark, resolve_tokenizer_path(name))
    edge_cases = [
        *" \n\t\xa0\x1c\x85'saA1!.ΣİK",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "</s>",
    ]
    edge_cases += "\N{COMBINING ACUTE ACCENT}\N{EN QUAD}\N{LOWER ONE EIGHTH BLOCK}"
    edge_cases += "\N{HANGUL CHOSEONG KIYEOK}\N{HANGUL JUNGSEONG A}"
    fragments = st.sampled_from(edge_cases) | st.characters(codec="utf-8")

    def assert_matches_reference(texts: list[str]) -> None:
        assert encode_texts(tokenizer, texts) == [
            ids_to_bytes(*reference_token_ids(name, text)) for text in texts
        ]

    property_test = given(st.lists(st.lists(fragments).map("".join)))(
        assert_matches_reference
    )
    settings(max_examples=300, deadline=None, database=None)(property_test)()
    assert_matches_reference(EDGE_CASE_TEXTS[1:])
    assert_matches_reference(
        [
            f"{letter} X{letter}."
            for letter in map(chr, range(0x20000))
            if letter.isalpha()
        ]
    )


def test_case_splitting_tokenizer_matches_library_encoding(spark, tmp_path):
    case_splitter = {
        "type": "Split",
        "pattern": {"Regex": "(?<=[b-z])[A-Z]"},
        "invert": False,
    }
    tokenizer = build_modified_tokenizer(
        spark, tmp_path, case_splitter | {"behavior": "Isolated"}
    )
    expected_ids = tokenizer.library.encode("someWords").ids
    assert encode_texts(tokenizer, ["someWords"]) == [ids_to_bytes(*expected_ids)]


def test_rejects_tokenizer_incompatible_with_per_word_encoding(spark, tmp_path):
    with pytest.raises(ValueError, match="neighbouring words"):
        build_modified_tokenizer(spark, tmp_path, {"type": "FixedLength", "length": 7})
