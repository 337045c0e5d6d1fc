"""Helpers for registering external tables and views in the Spark catalog."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from riskmesh.sources.filesystem import qualify_path


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _location_literal(spark: SparkSession, path: str) -> str:
    return (
        "'" + qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the database if it does not exist."""
    location_sql = _location_literal(spark, location)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {location_sql}"
    )


def replace_table(
    spark: SparkSession, database: str, name: str, path: str, partitions: str = ""
) -> str:
    """Register a Parquet folder as an external table and return its qualified name.

    `partitions` is the DDL for the partition columns. An unpartitioned table with an unchanged
    schema has its location updated atomically; any other table is dropped and recreated.
    """
    table = _quote_identifier(database, name)
    table_exists = _is_external(spark, table)
    df = spark.read.parquet(path)
    if table_exists and not partitions and spark.table(table).dtypes == df.dtypes:
        spark.sql(f"ALTER TABLE {table} SET LOCATION {_location_literal(spark, path)}")
        return table
    drop_table(spark, database, name)
    partition_schema = StructType.fromDDL(partitions) if partitions else StructType()
    schema = StructType([*df.drop(*partition_schema.names).schema, *partition_schema])
    partition_sql = (
        f"PARTITIONED BY ({', '.join(partition_schema.names)})" if partitions else ""
    )
    location_sql = f"LOCATION {_location_literal(spark, path)}"
    spark.sql(
        f"CREATE TABLE {table} ({schema.toDDL()}) USING parquet {partition_sql} {location_sql}"
    )
    if partitions:
        spark.catalog.recoverPartitions(table)
    return table


def drop_table(spark: SparkSession, database: str, name: str) -> None:
    """Drop an external table if it exists, leaving its data files in place."""
    if _is_external(spark, table := _quote_identifier(database, name)):
        spark.sql(f"DROP TABLE {table}")


def exists(spark: SparkSession, database: str, name: str) -> bool:
    """Return whether a table or view with this name exists."""
    return spark.catalog.tableExists(_quote_identifier(database, name))


def replace_view(spark: SparkSession, database: str, name: str, query: str) -> str:
    """Create or atomically redefine a view and return its qualified name."""
    view = _quote_identifier(database, name)
    spark.sql(
        f"{'ALTER' if exists(spark, database, name) else 'CREATE'} VIEW {view} AS {query}"
    )
    return view


def _is_external(spark: SparkSession, table: str) -> bool:
    """Return whether the table exists, raising if it is not external.

    Managed tables are rejected because dropping one deletes its data files.
    """
    if not spark.catalog.tableExists(table):
        return False
    if spark.catalog.getTable(table).tableType != "EXTERNAL":
        raise ValueError(f"{table} exists and is not an external table")
    return True
