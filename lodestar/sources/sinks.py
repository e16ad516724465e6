"""Writers for result tables (segment tables, lookups, predictions)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestar.sources.versions import version_paths, write_version


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Write a result table for :func:`read_written`, replacing that of the previous run.

    The new table takes effect when all of it is written: a run that fails midway leaves
    the old one readable.
    """
    write_version(df, path, fmt, partition_by, {"header": "true"} if fmt == "csv" else {})


def read_written(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Read back a table written by :func:`write_table`."""
    folders = version_paths(spark, path)
    if not folders:
        raise FileNotFoundError(f"no table was completed in {path}")
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
        if schema is None:
            reader = reader.option("inferSchema", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(folders)
