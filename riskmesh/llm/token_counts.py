"""Token counting without full encoding: each distinct pre-token's piece count times its frequency."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    monotonically_increasing_id,
    octet_length,
)

from riskmesh.llm.corpus import map_rows, map_texts, select_texts
from riskmesh.llm.tokenizer import SharedTokenizer
from riskmesh.operators.joins import lookup_join
from riskmesh.sources.scratch import materialize

MAX_COMMON_PRE_TOKEN_LENGTH = 64


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    max_common_pre_tokens: int = 400_000,
    sampled_documents: int = 25_000,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and the exact `n_tokens` for each row.

    Per-document pre-token frequencies are joined to the piece count of each distinct pre-token.
    Up to `max_common_pre_tokens` short, frequent pre-tokens are broadcast for a map-side join,
    which keeps the shuffle join for the rest small and free of hot keys. The common pre-tokens
    come from a sample of about `sampled_documents` rows. Sampling affects speed, never the counts.

    Null text is treated as empty and has no tokens. A special token in the text counts as one token,
    except with SentencePiece, which treats it as plain text. Rows with a null or duplicate id are
    processed normally, and extra columns are ignored.
    """
    spark = documents.sparkSession
    tokenizer = SharedTokenizer(spark, tokenizer_path)
    texts = select_texts(documents)
    fraction = min(1.0, sampled_documents / max(texts.count(), 1))
    common_lookup = _count_common_pieces(
        texts.sample(fraction=fraction, seed=1), tokenizer, max_common_pre_tokens
    )
    common_lookup = spark.sparkContext.broadcast(common_lookup)

    def join_common_pre_tokens(batch: pa.Array) -> list:
        row_indices, pre_tokens, frequencies = _count_pre_tokens(batch, tokenizer)
        lookup_indices = pc.index_in(
            pre_tokens.dictionary, common_lookup.value["pre_token"]
        )
        piece_counts = (
            common_lookup.value["pieces"]
            .take(lookup_indices)
            .fill_null(0)
            .to_numpy()[pre_tokens.indices]
        )
        common_token_counts = np.bincount(
            row_indices, piece_counts * frequencies, len(batch)
        ).astype(np.int64)
        unmatched = np.flatnonzero(piece_counts == 0)
        offsets = _list_offsets(row_indices[unmatched], len(batch))
        keys = pre_tokens.take(unmatched).dictionary_decode()
        return [
            common_token_counts,
            pa.MapArray.from_arrays(offsets, keys, frequencies[unmatched]),
        ]

    texts_with_size = texts.withColumn("n_bytes", octet_length("text").cast("bigint"))
    partial_counts = map_texts(
        texts_with_size,
        join_common_pre_tokens,
        "common_tokens bigint, rare map<string,bigint>",
    )
    partial_counts = materialize(
        partial_counts.withColumn("row", monotonically_increasing_id())
    )
    rare_pre_tokens = partial_counts.select(
        "row", explode("rare").alias("pre_token", "frequency")
    )
    rare_lookup = materialize(
        _count_pieces(rare_pre_tokens.select("pre_token").distinct(), tokenizer)
    )
    rare_token_counts = (
        lookup_join(rare_pre_tokens, rare_lookup, ["pre_token"], "inner")
        .groupBy("row")
        .agg(F.sum(col("frequency") * col("pieces")).alias("rare_tokens"))
    )
    return partial_counts.join(rare_token_counts, "row", "left").selectExpr(
        "doc_id", "n_bytes", "common_tokens + coalesce(rare_tokens, 0) AS n_tokens"
    )


def _count_pre_tokens(texts: pa.Array, tokenizer: SharedTokenizer) -> tuple:
    """Count pre-tokens per text. Return row indices, pre-tokens and frequencies, ordered by row."""
    row_indices, pre_tokens = tokenizer.pre_tokens(texts)
    packed_keys, frequencies = np.unique(
        row_indices << 32 | pre_tokens.indices.to_numpy(), return_counts=True
    )
    distinct_pre_tokens = pa.DictionaryArray.from_arrays(
        packed_keys.astype(np.int32), pre_tokens.dictionary
    )
    return packed_keys >> 32, distinct_pre_tokens, frequencies


def _list_offsets(row_indices: np.ndarray, num_rows: int) -> np.ndarray:
    """Convert sorted per-element row indices to Arrow list offsets for `num_rows` rows."""
    return np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32)


def _count_pieces(pre_tokens: DataFrame, tokenizer: SharedTokenizer) -> DataFrame:
    def add_piece_counts(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((pre_token, tokenizer.count_pieces(pre_token)) for (pre_token,) in rows)

    return map_rows(pre_tokens, add_piece_counts, "pre_token string, pieces bigint")


def _count_common_pieces(
    sample: DataFrame, tokenizer: SharedTokenizer, limit: int
) -> pa.Table:
    """Return piece counts for up to `limit` short pre-tokens with the highest document frequency."""

    def list_pre_tokens(batch: pa.Array) -> list[pa.Array]:
        row_indices, pre_tokens, _ = _count_pre_tokens(batch, tokenizer)
        return [
            pa.ListArray.from_arrays(
                _list_offsets(row_indices, len(batch)), pre_tokens.dictionary_decode()
            )
        ]

    doc_frequencies = materialize(
        map_texts(sample, list_pre_tokens, "pre_tokens array<string>")
        .select(explode("pre_tokens").alias("pre_token"))
        .filter(octet_length("pre_token") <= MAX_COMMON_PRE_TOKEN_LENGTH)
        .groupBy("pre_token")
        .agg(count("*").alias("documents"))
    )
    frequency_cutoff, cumulative_count = 0, 0
    for doc_frequency, num_pre_tokens in sorted(
        doc_frequencies.groupBy("documents").count().collect(), reverse=True
    ):
        cumulative_count += num_pre_tokens
        if cumulative_count > limit:
            frequency_cutoff = doc_frequency
            break
    common_pre_tokens = doc_frequencies.filter(
        col("documents") > frequency_cutoff
    ).select("pre_token")
    return _count_pieces(common_pre_tokens, tokenizer).toArrow().combine_chunks()
