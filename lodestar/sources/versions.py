"""Tables whose readers never see half of a run.

A run writes its files to a new folder below ``<path>/data`` and then, in one small file below
``<path>/commits``, says which folders make up the table from now on. Until then, and for good
if the run fails, readers get the version before. A table may consist of parts, such as
buckets of a key; then a run writes only the parts that changed. Folders of old versions stay
until somebody deletes them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT = "part string, folder string, version long"


def committed(spark: SparkSession, path: str, before: int | None = None) -> tuple[int, dict[str, str]]:
    """The newest version, or the newest below ``before``, and the folder of each of its parts.
    Without one, -1 and no parts."""
    try:
        log = spark.read.schema(_COMMIT).parquet(os.path.join(path, "commits"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return -1, {}
    if before is not None:
        log = log.filter(log["version"] < before)
    newest = log.groupBy("version").agg(F.map_from_entries(F.collect_list(F.struct("part", "folder"))).alias("parts")) \
        .orderBy(F.desc("version")).first()
    return (newest["version"], newest["parts"]) if newest else (-1, {})


def write_version(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                  options: dict | None = None) -> None:
    """Replace the whole table by ``df``."""
    version, _ = committed(df.sparkSession, path)
    folder = _write(df, path, fmt, partition_by or [], options or {})
    _commit(df.sparkSession, path, version + 1, {"": folder})


def write_parts(df: DataFrame, path: str, part: str, changed: list, version: int) -> None:
    """Replace the parts ``changed``, values of the column ``part``, by the rows of ``df``. The
    other parts stay as they were before ``version``, so a run may be repeated."""
    _, parts = committed(df.sparkSession, path, before=version)
    # One file for each part, but several for one that is far larger than the others.
    folder = _write(df.hint("rebalance", F.col(part)), path, "parquet", [part], {})
    _commit(df.sparkSession, path, version, parts | {f"{part}={value}": os.path.join(folder, f"{part}={value}") for value in changed})


def _write(df: DataFrame, path: str, fmt: str, partition_by: list[str], options: dict) -> str:
    folder = uuid.uuid4().hex
    df.write.format(fmt).options(**options).partitionBy(*partition_by).save(os.path.join(path, "data", folder))
    return folder


def _commit(spark: SparkSession, path: str, version: int, parts: dict[str, str]) -> None:
    rows = spark.createDataFrame(list(parts.items()), "part string, folder string")
    rows.coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "commits", f"version={version}"))


def version_paths(spark: SparkSession, path: str, before: int | None = None, parts: list[str] | None = None) -> list[str]:
    """Folders of the newest version, or of those ``parts`` of it that exist."""
    _, folders = committed(spark, path, before)
    return [os.path.join(path, "data", folder) for part, folder in folders.items() if parts is None or part in parts]


def read_parts(spark: SparkSession, path: str, schema: T.StructType | str, before: int | None = None,
               parts: list[str] | None = None) -> DataFrame:
    """The table, or some ``parts`` of it, at its newest version below ``before``."""
    folders = version_paths(spark, path, before, parts)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
