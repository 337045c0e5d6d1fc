"""Exact deduplication using composable polynomial fingerprints, verified chunk by chunk.

A text's fingerprint is the sum of byte[i] * HASH_BASE ** i, modulo each of a few primes. Each chunk
contributes its own hash times HASH_BASE ** (its byte offset), so the chunks of a large text can be
hashed by different tasks and then summed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, octet_length

from riskmesh.llm.corpus import (
    map_texts,
    deduplicate_by_id,
    collapse_white_space,
    select_texts,
)
from riskmesh.llm.id_filter import split_by_ids
from riskmesh.operators.joins import lookup_join
from riskmesh.sources.scratch import materialize, materialize_observed

HASH_BASE = 1_000_000_007
# The three largest primes below 2 ** 31.
PRIMES = (2_147_483_647, 2_147_483_629, 2_147_483_587)

# Beyond this, a chunk's sum could overflow 64 bits.
_MAX_CHUNK_BYTES = 1 << 24


def find_exact_duplicates(
    documents: DataFrame, chunk_bytes: int = 1 << 16, primes: Sequence[int] = PRIMES
) -> DataFrame:
    """Return each `doc_id` with `keep_id` (smallest id with equal text), `group_size` and `kept`.

    Texts are equal if they are identical after collapsing ASCII whitespace. Only texts that share a
    fingerprint are compared, so a hash collision costs time but never drops a distinct document.

    Null texts are treated as empty. Null ids are dropped, and duplicate ids keep the text that
    sorts first. Extra columns are ignored.
    """
    texts = select_texts(deduplicate_by_id(documents))
    hashes = materialize(polynomial_fingerprints(texts, chunk_bytes, primes))
    join_keys = hashes.drop("doc_id").columns
    shared_hashes = materialize(
        hashes.groupBy(*join_keys)
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("documents"))
        .filter("documents > 1")
    )
    candidates = lookup_join(hashes, shared_hashes, join_keys, "inner").select(
        "doc_id", "keep_id"
    )
    duplicates = _verify_duplicates(texts, materialize(candidates), chunk_bytes)
    sizes = materialize(
        duplicates.groupBy("keep_id").agg(F.count("*").alias("group_size"))
    )
    return hashes.join(
        lookup_join(duplicates, sizes, ["keep_id"]), "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(keep_id = doc_id, true) AS kept",
    )


def polynomial_fingerprints(
    texts: DataFrame, chunk_bytes: int, primes: Sequence[int] = PRIMES
) -> DataFrame:
    """Compute `n_bytes` and one hash per prime for each `doc_id`, independent of `chunk_bytes`."""
    if not 0 < chunk_bytes <= _MAX_CHUNK_BYTES:
        raise ValueError(f"chunk_bytes must be from 1 to {_MAX_CHUNK_BYTES}")

    def hash_chunks(chunks: pa.Array) -> list:
        chunks = [np.frombuffer(chunk, np.uint8) for chunk in chunks.to_pylist()]
        lengths = list(map(len, chunks))
        powers = _modular_powers(max(lengths), primes)
        sums = np.array([powers[:, : len(chunk)] @ chunk for chunk in chunks])
        return [lengths, *(sums % primes).T]

    hash_cols = [f"hash_{i}" for i in range(len(primes))]
    schema = ", ".join(f"{name} bigint" for name in ["n_bytes", *hash_cols])
    is_large = octet_length("text") > chunk_bytes
    small_hashes = map_texts(
        _split_into_chunks(texts.filter(~is_large), chunk_bytes), hash_chunks, schema
    )
    shuffled = _split_into_chunks(texts.filter(is_large), chunk_bytes).repartition(
        "doc_id", "chunk_no"
    )
    hash_aggs = [
        expr(
            f"sum({name} * {_chunk_multiplier_sql(chunk_bytes, prime)} % {prime}) % {prime} AS {name}"
        )
        for name, prime in zip(hash_cols, primes)
    ]
    large_hashes = (
        map_texts(shuffled, hash_chunks, schema)
        .groupBy("doc_id")
        .agg(F.sum("n_bytes"), *hash_aggs)
    )
    return small_hashes.drop("chunk_no").union(large_hashes)


def _split_into_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split normalised texts into one binary row per `chunk_no`; empty text has one empty chunk."""
    indices = f"sequence(0, int(greatest(length(text) - 1, 0) div {chunk_bytes}))"
    chunk = expr(f"substring(text, chunk_no * {chunk_bytes} + 1, {chunk_bytes})")
    normalised = texts.withColumn(
        "text", collapse_white_space(col("text")).cast("binary")
    )
    # Slicing inside a lambda would copy the whole text once for every chunk.
    return normalised.selectExpr("*", f"explode({indices}) AS chunk_no").withColumn(
        "text", chunk
    )


def _modular_powers(count: int, primes: Sequence[int]) -> np.ndarray:
    """Return at least `count` powers of `HASH_BASE` modulo each prime, one row per prime."""
    moduli = np.array(primes)[:, None]
    powers = np.ones((len(primes), 1), np.int64)
    while powers.shape[1] < count:
        powers = np.hstack(
            [powers, powers * (powers[:, -1:] * HASH_BASE % moduli) % moduli]
        )
    return powers


def _chunk_multiplier_sql(chunk_bytes: int, prime: int) -> str:
    """Build SQL for HASH_BASE ** (chunk_no * chunk_bytes) % prime, using binary exponentiation."""
    factors = ", ".join(
        f"{pow(HASH_BASE, chunk_bytes << bit, prime)}L" for bit in range(31)
    )
    step = (
        f"if(getbit(chunk_no, bit) = 1, power * array({factors})[bit] % {prime}, power)"
    )
    return f"aggregate(sequence(0, 30), 1L, (power, bit) -> {step})"


def _verify_duplicates(
    texts: DataFrame, candidates: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Compare each candidate group byte for byte, splitting it at its first mismatched chunk.

    Partial aggregation deduplicates equal chunks before the shuffle, so no task holds a whole
    group of duplicates, however large it is.
    """
    verified = []
    while True:
        candidate_texts, _ = split_by_ids(texts, candidates)
        chunks = _split_into_chunks(
            candidate_texts.join(candidates, "doc_id"), chunk_bytes
        )
        mismatches, metrics = materialize_observed(
            chunks.groupBy("keep_id", "chunk_no")
            .agg(count_distinct("text").alias("variants"))
            .filter("variants > 1")
            .groupBy("keep_id")
            .agg(F.min("chunk_no").alias("chunk_no")),
            "count(*) AS groups",
        )
        if not metrics["groups"]:
            return reduce(DataFrame.unionByName, verified, candidates)
        verified.append(lookup_join(candidates, mismatches, ["keep_id"], "left_anti"))
        diff_chunks = materialize(
            lookup_join(chunks, mismatches, mismatches.columns, "left_semi")
        )
        variants = diff_chunks.groupBy("keep_id", "text").agg(
            F.min("doc_id").alias("least")
        )
        regrouped = lookup_join(diff_chunks, materialize(variants), ["keep_id", "text"])
        candidates = materialize(regrouped.selectExpr("doc_id", "least AS keep_id"))
