"""Mix sources to target weights using whole epochs and a weighted sample of the remainder.

Sampling follows Efraimidis and Spirakis (2006): each document draws an exponential key whose rate
is its quality, and the lowest keys are selected. This is equivalent to sampling documents one by
one, without replacement, with probability proportional to quality.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    ln,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from riskmesh.llm.corpus import (
    map_texts,
    deduplicate_by_id,
    iter_text_segments,
    select_texts,
)
from riskmesh.llm.prefix_sums import with_exclusive_prefix_sum
from riskmesh.operators.joins import lookup_join
from riskmesh.operators.ordering import with_global_row_number
from riskmesh.sources.scratch import materialize, materialize_observed


def compute_document_stats(documents: DataFrame) -> DataFrame:
    """Materialize `doc_id`, `source`, `size` in words, and a fallback `quality` score.

    Quality is lexical diversity, log(1 + distinct words) / log(1 + total words): near 1 for prose
    and low for repetitive text. A null or blank text has size and quality 0. Null ids are dropped,
    and duplicate ids keep the text that sorts first. Extra columns are ignored.
    """

    def compute_batch_stats(texts: pa.Array) -> list[np.ndarray]:
        sizes, n_distinct = np.array(
            [_count_words(text) for text in texts.to_pylist()]
        ).T
        return [sizes, np.log1p(n_distinct) / np.log1p(np.maximum(sizes, 1))]

    texts = select_texts(deduplicate_by_id(documents), col("source").cast("string"))
    return materialize(
        map_texts(texts, compute_batch_stats, "size bigint, quality double")
    )


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, in code point order, nulls last."""
    sources = materialize(documents.select("source").distinct())
    ranked = with_global_row_number(
        sources, [col("source").asc_nulls_last()], "position"
    )
    weight = lit(list(map(float, cycle)))[
        ((col("position") - 1) % len(cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def mix_sources(
    stats: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Compute each document's number of `repeats` in the mix and its resulting `taken` size.

    `stats` has the schema of `compute_document_stats`, though sizes may be in any unit and
    qualities from any scorer. `weights` has a `weight` per `source`; see `compute_source_targets`.
    A source's target is filled with complete epochs, then with the lowest-key documents whose total
    size is closest to the remainder, so the error is at most half a document. Results are
    deterministic across runs and clusters.

    A null source forms its own group. A null size is treated as 0, documents without a positive
    quality are sampled last, and ties are broken by id. Extra columns are ignored.
    """
    uniform = (shiftrightunsigned(xxhash64("doc_id", lit(seed)), 11) + 0.5) / 2.0**53
    keyed = stats.select(
        "doc_id",
        struct("source").alias("group"),
        coalesce("size", lit(0)).cast("bigint").alias("size"),
        when(col("quality") > 0, -ln(uniform) / col("quality")).alias("key"),
    )
    order = col("key").asc_nulls_last(), col("doc_id")
    with_offsets = with_exclusive_prefix_sum(
        keyed, col("group"), order, col("size"), "before"
    )
    targets = compute_source_targets(stats, weights, share, max_epochs).selectExpr(
        "struct(source) AS group",
        "source_size",
        "target",
        "coalesce(floor(try_divide(target, source_size)), 0) AS epochs",
    )
    is_sampled = "size > 0 AND before + size / 2 <= target - epochs * source_size"
    return (
        lookup_join(with_offsets, targets, ["group"], keys_like=keyed)
        .withColumn("repeats", expr(f"epochs + int({is_sampled})"))
        .selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * repeats AS taken",
            "repeats",
            "group.source",
        )
    )


def compute_source_targets(
    stats: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Return `source_size` and `target` per `source`, allocating `share` of the total by weight.

    A target is capped at `max_epochs` times the source's size, and the excess is redistributed by
    weight until no target exceeds its cap. A source without a positive weight gets a target of 0.
    """
    sources, metrics = materialize_observed(
        stats.selectExpr("source", "size", "0D AS weight", "true AS present")
        .union(weights.selectExpr("source", "0L", "double(weight)", "false"))
        .groupBy("source")
        .agg(
            expr("bigint(coalesce(sum(size), 0)) AS source_size"),
            expr("greatest(max(weight), 0) AS weight"),
            expr("any(present) AS present"),
        )
        .filter("present"),
        "coalesce(sum(source_size), 0) AS size",
    )
    cap = col("source_size") * max_epochs
    weight = col("weight")
    # Size allocated per unit of weight. Each iteration either caps more sources or converges.
    scale = 0.0
    while True:
        is_capped = cap <= weight * scale
        capped_size, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap).otherwise(0)), F.sum(when(~is_capped, weight))
        ).first()
        next_scale = (
            (share * metrics["size"] - capped_size) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            target = least(cap.cast("double"), weight * scale).alias("target")
            return sources.select("source", "source_size", target)
        scale = next_scale


def repeat_documents(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """Build the mixed corpus by replicating each full document row by its `repeats` in `mix`."""
    rows = deduplicate_by_id(documents).select("doc_id", struct("*").alias("row"))
    selected = rows.join(
        mix.filter("repeats > 0").select("doc_id", "repeats"), "doc_id"
    )
    return selected.select("row", explode(sequence(lit(1), "repeats"))).select("row.*")


def _count_words(text: str) -> tuple[int, int]:
    """Return the total and distinct word counts, splitting on ASCII whitespace."""
    n_words, distinct_words = 0, set()
    for segment in iter_text_segments(text):
        words = segment.encode().split()
        n_words += len(words)
        distinct_words.update(words)
    return n_words, len(distinct_words)
