"""Shared helpers for corpus operators: document keys, text normalisation and batch processing."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    min_by,
    regexp_replace,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskmesh.operators.frames import repartition_small_scan
from riskmesh.sources.tables import table_path

# The characters with Unicode's White_Space property, for use inside a regex character class.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

BATCH_BYTES = 4 << 20
SEGMENT_CHARS = 1 << 18

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_WORD_END = re.compile(rf"(?<=[^{WHITE_SPACE}])[\t-\r ]")

_deduplicated_frames: WeakSet[DataFrame] = WeakSet()


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`, repartitioning it across all cores if it is small."""
    return repartition_small_scan(spark.read.parquet(table_path(folder, name)))


def text_or_empty(column: str) -> Column:
    """Cast the column to a valid UTF-8 string, replacing null with the empty string."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias(column)


def select_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only `doc_id`, `text` and `extra_cols`, to avoid name clashes with derived columns."""
    return documents.select(
        col("doc_id").cast("bigint"), text_or_empty("text"), *extra_cols
    )


def collapse_white_space(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    return regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Drop null ids and deduplicate by `doc_id`, keeping the row whose text sorts first.

    Only the ids are shuffled, unless there are duplicates.
    """
    if documents in _deduplicated_frames:
        return documents
    keyed = documents.where(col("doc_id").isNotNull())
    if not keyed.groupBy("doc_id").count().where("count > 1").isEmpty():
        rows = keyed.select("doc_id", text_or_empty("text"), struct("*").alias("row"))
        first_row = min_by("row", struct("text", to_json("row"))).alias("row")
        keyed = rows.groupBy("doc_id").agg(first_row).select("row.*")
    _deduplicated_frames.add(keyed)
    return keyed


def iter_text_segments(text: str) -> Iterator[str]:
    """Split a long text at word boundaries, so a task need not hold all its words in memory."""
    start = 0
    while boundary := _WORD_END.search(text, start + SEGMENT_CHARS):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], Sequence], added_schema: str
) -> DataFrame:
    """Replace `text` with the `added_schema` columns, which `func` computes per batch of texts."""
    passthrough = df.drop("text").schema
    schema = StructType([*passthrough, *StructType.fromDDL(added_schema)])
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [
                *(batch[name] for name in passthrough.names),
                *func(batch["text"]),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    return limit_arrow_batch_size(df).mapInArrow(map_batches, schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through `func` in order, using Arrow for input and output."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for results in batch_rows(func(rows)):
            yield pa.RecordBatch.from_arrays(
                list(map(list, zip(*results))), schema=arrow_schema
            )

    return limit_arrow_batch_size(df).mapInArrow(map_batches, spark_schema)


def batch_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Group rows into batches of about `BATCH_BYTES`."""
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += sum(
            64 + len(value) if hasattr(value, "__len__") else 64 for value in row
        )
        if size >= BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Lower the session's Arrow batch size, unless it is already configured.

    Text uses many times more memory once split into words, which the default does not allow for.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    return df
