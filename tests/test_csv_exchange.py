"""CSV data sets: what comes back is what was written."""

from __future__ import annotations

from datetime import datetime
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.sources.exchange import read_csv_set, write_csv_sets

SCHEMA = T.StructType([T.StructField("first", T.StringType()), T.StructField("n", T.LongType()), T.StructField("x", T.DoubleType()),
                       T.StructField("at", T.TimestampNTZType()), T.StructField("last", T.StringType())])
TEXTS = [None, "", " ", "  both ends \t", '"', '""', 'say "hi"', "\\", "\\\"", "a\\nb", "a\nb", "a\r\nb", "\r", "\n", "a,b", "null", "\\N", "#1", "NaN", "-", "é 漢 😀", "'", ";", "\t", "\0x", "a\\"]


def back(spark, rows: list[tuple], path: str) -> list[tuple]:
    write_csv_sets(spark.createDataFrame(rows, SCHEMA), path, "year", F.year("at"))
    years = {r[3].year for r in rows}
    return [tuple(r) for y in years for r in read_csv_set(spark, path, "year", y, SCHEMA).collect()]


def test_every_value_comes_back(spark, tmp_path):
    times = [datetime(2022, 1, 1), datetime(2023, 12, 31, 23, 59, 59, 999999), datetime(2023, 6, 1, 0, 0, 0, 10)]
    numbers = [(None, None), (-3, 0.1 + 0.2), (2 ** 62, 1e-300), (0, -0.0), (1, float("inf"))]
    rows = [(a, *numbers[i % 5], times[i % 3], b) for i, (a, b) in enumerate(product(TEXTS, TEXTS))]
    rows += rows[:5]
    assert sorted(back(spark, rows, str(tmp_path / "sets")), key=repr) == sorted(rows, key=repr)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(st.characters(exclude_categories=["Cs"]), max_size=6), min_size=20, max_size=80))
def test_any_text_comes_back(spark, tmp_path_factory, texts):
    rows = [(t, 1, 1.0, datetime(2023, 1, 1), t[::-1]) for t in texts]
    assert sorted(back(spark, rows, str(tmp_path_factory.mktemp("sets") / "a"))) == sorted(rows)


def test_a_second_run_replaces_the_first(spark, tmp_path):
    path = str(tmp_path / "sets")
    back(spark, [("old", 1, 1.0, datetime(2021, 5, 1), "")], path)
    assert back(spark, [("new", 1, 1.0, datetime(2022, 5, 1), "")], path)[0][0] == "new"
    with pytest.raises(AnalysisException):
        read_csv_set(spark, path, "year", 2021, SCHEMA).collect()


def test_rows_need_not_be_sorted_by_data_set(spark, tmp_path, monkeypatch):
    """A writer that deals rows to folders sorts them first, so it may get none."""
    writer, dealt = type(spark.range(1).write), []
    partition_by = writer.partitionBy
    monkeypatch.setattr(writer, "partitionBy", lambda self, *names: dealt.append(self._df.count()) or partition_by(self, *names))
    rows = [(str(y), 1, 1.0, datetime(y, 5, 1), "") for y in (2021, 2022, 2022)]
    assert sorted(back(spark, rows, str(tmp_path / "sets"))) == rows
    assert sum(dealt) == 0
