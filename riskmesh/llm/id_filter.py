"""Filter documents by a list of ids while shuffling as little of their text as possible."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, coalesce, expr, lit, struct

from riskmesh.sources.scratch import materialize

# A prime, so ids with regular bit patterns also spread evenly. The bitmap has 2 ** 21 64-bit words.
FILTER_BITS = 134_217_689


def split_by_ids(rows: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose `doc_id` may be in `ids` and those where it definitely is not.

    `ids` should be materialized. A fixed-size bitmap is broadcast regardless of the number of ids.
    If they would saturate it, a second scan is not worthwhile and every row is a candidate.
    """
    if ids.count() > FILTER_BITS:
        return rows, rows.limit(0)
    slot = f"pmod(coalesce(bigint(doc_id), 0), {FILTER_BITS})"
    word = expr(f"{slot} div 64")
    bit = expr(f"shiftleft(1L, int({slot} % 64))")
    bitmap = ids.groupBy(word.alias("_word")).agg(bit_or(bit).alias("_bits"))
    joined = rows.withColumn("_word", word).join(broadcast(bitmap), "_word", "left")
    hit = coalesce("_bits", lit(0)).bitwiseAND(bit) != 0
    return joined.filter(hit).select(*rows.columns), joined.filter(~hit).select(
        *rows.columns
    )


def exclude_ids(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of `documents` whose `doc_id` is not in `rejected`, with all columns."""
    rejected = materialize(rejected.select("doc_id", lit(True).alias("rejected")))
    candidates, unmatched = split_by_ids(
        documents.select("doc_id", struct("*").alias("row")), rejected
    )
    # An anti join would be pushed below the bitmap filter and shuffle every row.
    false_positives = candidates.join(rejected, "doc_id", "left").filter(
        "rejected IS NULL"
    )
    return unmatched.select("row.*").union(false_positives.select("row.*"))
