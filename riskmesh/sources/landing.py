"""Distributed, format-agnostic decoding of files in the landing zone.

A landing DataFrame has `file_path`, relative to the landing folder, and `content` columns. Python
only decodes bytes into rows of raw values; selection, casting and filtering are left to Spark.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, regexp_replace, struct, unix_millis
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskmesh.operators.frames import (
    estimate_size_bytes,
    first_per_key,
    create_small_dataframe,
)
from riskmesh.operators.joins import lookup_join
from riskmesh.sources import filesystem
from riskmesh.sources.scratch import (
    materialize,
    materialize_observed,
    create_scratch_folder,
)

# Maximum number of tasks a file is split across. Each task gets its own copy of the bytes.
MAX_TASKS_PER_FILE = 16

_BYTES_PER_TASK = 32 << 20
_BYTES_PER_SHARE = 512 << 10
_MAX_TASKS = 200_000
_CHUNK_ROWS = 10_000
_SKIP_SCHEMA = "file_path string, part string, reason string"
_HIDDEN_PATH_PATTERN = r"(^|/)[_.]|\._COPYING_(/|$)"


class FilePart(NamedTuple):
    """A section of a file that is read atomically. An unnamed part represents the file itself.

    `read` returns the part's rows in chunks, each a sequence of columns. Parts with the same name
    may be read by different tasks, but succeed or fail as a unit.
    """

    name: str | None
    read: Callable[[], Iterable[Sequence]]

    @classmethod
    def of_rows(
        cls, name: str | None, rows: Callable[..., Iterable[tuple]], *args: object
    ) -> FilePart:
        """Create a part that lazily reads its rows from `rows(*args)`."""
        return cls(
            name,
            lambda: (list(zip(*chunk)) for chunk in batched(rows(*args), _CHUNK_ROWS)),
        )


@dataclass(frozen=True)
class FileFormat:
    """An input format: how to select its files and how to split each one into parts.

    `select` maps a landing DataFrame to `file_path` and `contents`, the arguments for `open`.
    """

    kind: str
    schema: str
    select: Callable[[DataFrame], DataFrame]
    open: Callable[..., list[FilePart]]


class DecodeResult(NamedTuple):
    """The decoded `rows`, plus the `file_path`, `part` and `reason` of each skipped input."""

    rows: DataFrame
    skipped: DataFrame


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under a folder into a landing DataFrame with a `landed_at` timestamp.

    Spark's reader ignores empty files and names that start with `_` or `.`. These are found by
    listing the folder, and hidden files are read from renamed copies in scratch space.
    """
    folder = filesystem.qualify_path(spark, folder).rstrip("/")
    visible_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True).select(
        regexp_replace("path", f"^{re.escape(folder)}/", "").alias("file_path"),
        "content",
        unix_millis("modificationTime").alias("modified"),
    )
    files = visible_df.where(~col("file_path").rlike(_HIDDEN_PATH_PATTERN))
    listing = filesystem.list_files(spark, folder)
    if ignored_files := [
        file
        for file in listing
        if not file.size or re.search(_HIDDEN_PATH_PATTERN, file.path)
    ]:
        files = files.unionByName(_read_copies(spark, folder, ignored_files))
    utc_timestamp_expr = (
        "timestampadd(MILLISECOND, modified, TIMESTAMP_NTZ '1970-01-01')"
    )
    return files.selectExpr(
        "file_path", "content", f"{utc_timestamp_expr} AS landed_at"
    )


def _read_copies(
    spark: SparkSession, folder: str, files: list[filesystem.FileInfo]
) -> DataFrame:
    temp_dir = create_scratch_folder(spark)
    for index, file in enumerate(files):
        if file.size:
            filesystem.copy_file(spark, f"{folder}/{file.path}", f"{temp_dir}/{index}")
    metadata = (
        (str(index), file.path, file.modified) for index, file in enumerate(files)
    )
    contents_df = spark.read.load(temp_dir, "binaryFile").select(
        "_metadata.file_name", "content"
    )
    return (
        create_small_dataframe(
            spark, metadata, "file_name string, file_path string, modified bigint"
        )
        .join(contents_df, "file_name", "left")
        .selectExpr("file_path", "coalesce(content, X'') AS content", "modified")
        .transform(materialize)
    )


def named(folder: str, rest: str) -> Column:
    """Build a predicate for files under `folder` whose remaining path matches the regex `rest`."""
    path = col("file_path")
    return path.startswith(f"{folder}/") & path.rlike(rf"(?s)^{folder}/{rest}\z")


def single_files(files: DataFrame, folder: str, rest: str) -> DataFrame:
    """Select the matching files. Used as `FileFormat.select` for single-file formats."""
    return files.where(named(folder, rest)).selectExpr(
        "file_path", "array(content) AS contents"
    )


def decode_lazily(
    files: DataFrame, file_format: FileFormat, share: bool = False
) -> DataFrame:
    """Lazily decode landed files into rows, adding a row with a `reason` for each skipped input.

    Splitting large files across tasks is opt-in via `share`, because the caller must then drop
    a part's rows whenever a part with the same name fails in another task.
    """
    spark_schema = StructType.fromDDL(
        f"{_SKIP_SCHEMA}, shared boolean, {file_format.schema}"
    )
    arrow_schema = to_arrow_schema(spark_schema)
    open_file = file_format.open

    def to_batches(
        file: dict, part: str | None, chunks: Iterable
    ) -> list[pa.RecordBatch]:
        batches = []
        for columns in chunks:
            metadata = (
                [value] * len(columns[0])
                for value in (file["file_path"], part, None, None)
            )
            batches.append(pa.record_batch([*metadata, *columns], schema=arrow_schema))
        return batches

    def decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in _iter_files(batches):
            for part, reason, decoded in _read_parts(
                file, open_file, partial(to_batches, file)
            ):
                error_row = file | {
                    "part": part,
                    "reason": reason,
                    "shared": file["shares"] > 1,
                }
                yield from (
                    [pa.RecordBatch.from_pylist([error_row], arrow_schema)]
                    if reason
                    else decoded
                )

    return _repartition_files(files, [file_format], share).mapInArrow(
        decode_files, spark_schema
    )


def decode(files: DataFrame, file_format: FileFormat) -> DecodeResult:
    """Decode and materialize all files of one format.

    Malformed input is skipped and reported without affecting other rows.
    """
    decoded_df, metrics = materialize_observed(
        decode_lazily(files, file_format, share=True),
        "bool_or(shared) AS shared_file_failed",
    )
    valid_df = decoded_df.where("reason IS NULL")
    skipped_df = decoded_df.where("reason IS NOT NULL").select(
        "file_path", "part", "reason"
    )
    if metrics["shared_file_failed"]:
        skipped_df = materialize(
            first_per_key(skipped_df, ["file_path", "part"], ["reason"])
        )
        join_key = struct("file_path", "part").alias("origin")
        valid_df = lookup_join(
            valid_df.select("*", join_key),
            skipped_df.select(join_key),
            ["origin"],
            "left_anti",
        )
    return DecodeResult(valid_df.drop("part", "reason", "shared", "origin"), skipped_df)


def count_records(files: DataFrame, formats: Sequence[FileFormat]) -> DataFrame:
    """Count the `records` in each file part, with its `file_kind` and any failure `reason`."""
    spark_schema = StructType.fromDDL(
        f"file_kind string, {_SKIP_SCHEMA}, records bigint"
    )
    row_type = pa.struct(to_arrow_schema(spark_schema))
    openers = {file_format.kind: file_format.open for file_format in formats}

    def count_rows(_: str | None, chunks: Iterable[Sequence]) -> int:
        return sum(len(columns[0]) for columns in chunks)

    def count_file_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for file in _iter_files(batches):
            # The placeholder entry keeps files with no parts in the output.
            parts = [
                (None, None, 0),
                *_read_parts(file, openers[file["kind"]], count_rows),
            ]
            rows = [(file["kind"], file["file_path"], *part) for part in parts]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return (
        _repartition_files(files, formats, share=True)
        .mapInArrow(count_file_records, spark_schema)
        .groupBy("file_kind", "file_path", "part")
        .agg(
            expr("min(reason) reason"),
            expr("if(count(reason) = 0, sum(records), 0) records"),
        )
    )


def _repartition_files(
    files: DataFrame, formats: Sequence[FileFormat], share: bool
) -> DataFrame:
    """Balance files across partitions, splitting large files across tasks if `share` is set.

    Decoding costs far more than moving the compressed bytes, so the shuffle is worthwhile.
    """
    selected_df = reduce(
        DataFrame.union,
        (fmt.select(files).withColumn("kind", lit(fmt.kind)) for fmt in formats),
    )
    num_tasks = estimate_size_bytes(files) // _BYTES_PER_TASK
    num_tasks = min(
        max(num_tasks, files.sparkSession.sparkContext.defaultParallelism), _MAX_TASKS
    )
    num_splits_expr = f"least(coalesce(length(contents[0]), 0) DIV {_BYTES_PER_SHARE} + 1, {MAX_TASKS_PER_FILE})"
    return (
        selected_df.selectExpr("*", f"{num_splits_expr if share else 1} AS shares")
        .selectExpr("*", "explode(sequence(0, shares - 1)) AS share")
        .repartition(num_tasks, "file_path", "share")
    )


def _iter_files(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for index in range(batch.num_rows):
            yield batch.slice(index, 1).to_pylist()[0]


def _read_parts(file: dict, open_file: Callable, consume: Callable) -> Iterator[tuple]:
    """Yield `(part name, skip reason, result of consume)` for the parts assigned to this task."""
    reason, parts = _try_read(lambda: open_file(*file["contents"]))
    if reason and file["share"] == 0:
        yield None, reason, None
    assigned_parts = (parts or [])[file["share"] :: file["shares"]]
    for name, group in groupby(assigned_parts, key=lambda part: part.name):
        chunks = (chunk for part in group for chunk in part.read())
        yield name, *_try_read(partial(consume, name, chunks))


def _try_read(action: Callable) -> tuple:
    """Run `action` and return `(failure reason, result)`.

    The bytes are already in memory, so any error except `MemoryError` indicates a malformed file.
    """
    try:
        return None, action()
    except MemoryError:
        raise
    except Exception as error:
        return f"{type(error).__name__}: {error}", None
