"""Data lake storage for the output tables and audits shared between jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote, urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col
from pyspark.sql.types import StructType

from riskmesh.operators.frames import create_small_dataframe
from riskmesh.sources import filesystem
from riskmesh.sources.scratch import create_scratch_folder


@dataclass(frozen=True)
class Lake:
    """Named zstd Parquet tables and JSON audits under one root folder."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in shared scratch space for temporary results."""
        return cls(spark, create_scratch_folder(spark))

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root.rstrip('/')}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the table has a committed write."""
        return filesystem.is_committed(self.spark, self.path(name))

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table. An explicit schema allows reading one that has no data files yet."""
        if schema is None:
            return self.spark.read.parquet(self.path(name))
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .select(*(f"`{column}`" for column in schema.names))
        )

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        zstd_level: int = 3,
    ) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads it back."""
        writer = df.write.option("parquet.compression.codec.zstd.level", zstd_level)
        writer.parquet(
            self.path(name), "overwrite", list(partition_by), compression="zstd"
        )
        return self.read(name, df.schema)

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: list[str],
        values: Iterable[int] | None = None,
    ) -> DataFrame:
        """Dynamically overwrite the partitions present in `df` and return the full table.

        Other partitions are untouched. If `values` is given, exactly those values of the first
        partition column are overwritten, and any with no rows in `df` are truncated. New files
        are staged until the job commits, so an interrupted write is safe to retry.
        """
        path = self.path(name)
        if values is not None:
            values = set(map(int, values))
            df = df.filter(col(partition_by[0]).isin(*values))
        folders = [f"{path}/{partition_by[0]}={value}" for value in values or ()]
        old_listings = [filesystem.list_dir(self.spark, folder) for folder in folders]
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(
            path, mode="overwrite", partitionBy=partition_by, compression="zstd"
        )
        for folder, old_files in zip(folders, old_listings):
            if old_files and old_files == filesystem.list_dir(self.spark, folder):
                df.drop(*partition_by).limit(0).write.parquet(folder, mode="overwrite")
        return self.read(name, df.schema)

    def salvage(self, name: str, schema: str) -> tuple[DataFrame, DataFrame]:
        """Read a table by column name, skipping corrupt files. Return `(rows, skipped files)`.

        One job validates all files; a second runs only on failure, to identify the corrupt ones.
        A file is skipped entirely if it has no footer or yields fewer rows than its footer
        declares. The returned rows are a plain scan of the remaining files.
        """
        spark, path = self.spark, self.path(name)
        probe_df = (
            spark.read.schema(schema).option("ignoreCorruptFiles", False).parquet(path)
        )
        # Selecting no data columns reads only the footer; hashing all columns reads every page.
        try:
            missing_counts = _sum_missing_rows(
                probe_df.selectExpr("_metadata.file_path", "0", "hash(*)")
            )
        except Py4JJavaError as error:
            if "FAILED_READ_FILE" not in str(error):
                raise
            probe_df = (
                spark.read.schema(schema)
                .option("ignoreCorruptFiles", True)
                .parquet(path)
            )
            expected_df = probe_df.selectExpr("_metadata.file_path", "1", "0")
            readable_df = probe_df.selectExpr("_metadata.file_path", "-1", "hash(*)")
            missing_counts = _sum_missing_rows(expected_df.union(readable_df))
        valid_files, skipped_files = [], []
        for uri in probe_df.inputFiles():
            rows = missing_counts.get(urlparse(uri).path)
            if rows == 0 or rows is None and filesystem.is_empty_parquet(spark, uri):
                valid_files.append(unquote(uri))
            else:
                reason = f"{rows} rows cannot be read" if rows else "no readable footer"
                skipped_files.append(
                    (filesystem.qualify_path(spark, unquote(uri)), reason)
                )
        reader = spark.read.schema(schema).option("basePath", path)
        rows = reader.parquet(*(valid_files if skipped_files else [path]))
        return rows, create_small_dataframe(
            spark, skipped_files, "file_path string, reason string"
        )

    def write_audit(self, name: str, metrics_df: DataFrame) -> DataFrame:
        """Overwrite an audit as JSON Lines and return a DataFrame that reads it back."""
        path = self.path(audit(name))
        metrics_df.write.json(path, mode="overwrite", ignoreNullFields=False)
        return self.spark.read.schema(metrics_df.schema).json(path)

    def write_figures(self, name: str, metrics: Iterable[Row]) -> None:
        """Overwrite a JSON audit with a small set of rows already on the driver."""
        document = [row.asDict(recursive=True) for row in metrics]
        filesystem.write_json(
            self.spark, self.path(f"{audit(name)}/figures.json"), document
        )

    def read_audit(self, name: str) -> DataFrame:
        """Read a stored audit."""
        return self.spark.read.json(self.path(audit(name)))


def _sum_missing_rows(df: DataFrame) -> dict[str, int]:
    """Sum `missing` per file from `(file, missing, digest)` rows.

    The digest is aggregated only to force a full read.
    """
    by_file = df.toDF("file_path", "missing", "digest").groupBy("file_path")
    totals_df = by_file.agg(F.sum("missing"), bit_xor("digest"))
    return {
        urlparse(uri).path: missing_count
        for uri, missing_count, _ in totals_df.collect()
    }


def audit(name: str) -> str:
    """Return an audit's path relative to the lake root."""
    return f"audits/{name}"
