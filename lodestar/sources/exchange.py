"""CSV data sets for exchange with other tools, from which every value comes back unchanged.

Plain CSV settings lose nulls or empty text, spaces at the ends, backslashes, line breaks and
microseconds. These settings keep them, and still write what other tools read as CSV: fields
in quotes where needed, with quotes inside doubled, and nothing at all for a null.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FORMAT = {
    "header": True, "escape": '"', "lineSep": "\n", "nullValue": "",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
#: A file with line breaks inside fields is read by one task, so files end here.
ROWS_A_FILE = 1_000_000
#: Spark's name for the folder of rows without a value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def write_csv_sets(df: DataFrame, path: str, name: str, part: Column) -> None:
    """Write ``df`` as one CSV data set per value of ``part``, to the folders ``<path>/<name>=<value>``.
    All data sets of an earlier run are replaced."""
    sets = df.withColumn(name, part)
    values = [r[name] for r in sets.select(name).distinct().collect()]
    sets.limit(0).write.mode("overwrite").partitionBy(name).options(**_FORMAT).csv(path)
    for value in values:
        # Written together, every task would first have to sort its rows by data set, all of them in memory.
        folder = f"{name}={NO_VALUE if value is None else value}"
        sets.filter(F.col(name).eqNullSafe(F.lit(value))).drop(name).write.options(**_FORMAT) \
            .option("maxRecordsPerFile", ROWS_A_FILE).csv(os.path.join(path, folder))


def read_csv_set(spark: SparkSession, path: str, name: str, value: object, schema: T.StructType) -> DataFrame:
    """Load the data set of one ``value``, and no other, as it was before :func:`write_csv_sets`."""
    # The parser gives the same for an empty field with and without quotes unless the first is named.
    # No text of the data can equal a name that is drawn at random now.
    empty = uuid.uuid4().hex
    found = spark.read.schema(schema).options(**_FORMAT, multiLine=True, emptyValue=empty, mode="FAILFAST") \
        .csv(os.path.join(path, f"{name}={value}"))
    text = {f.name for f in schema if isinstance(f.dataType, T.StringType)}
    return found.select([F.when(F.col(c) == empty, "").otherwise(F.col(c)).alias(c) if c in text else c for c in schema.names])
