"""Result tables that the jobs write, read back."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from lodestar.plans import customers
from lodestar.sources.sinks import read_written, write_table
from lodestar.sources.tables import SCHEMAS, read_table
from lodestar.sources.versions import version_paths
from lodestar.streaming import invoice_rfm


def test_clean_and_quarantined_lines_add_up_to_the_input(spark, sf0001, tmp_path):
    kept, rejected = str(tmp_path / "kept"), str(tmp_path / "rejected")
    for _ in range(2):  # the second run replaces the tables of the first
        customers.transactions_clean(spark, sf0001, clean_path=kept, quarantine_path=rejected)
    lines = read_table(spark, sf0001, "invoice_lines").count()
    good, bad = read_written(spark, kept), read_written(spark, rejected)
    assert 0 < bad.count() < lines and good.count() + bad.count() == lines
    assert good.filter("customer_id IS NULL OR contains(invoice, 'C')").isEmpty()


def test_segment_table_equals_the_returned_rows(spark, sf0001, tmp_path):
    path = str(tmp_path / "segments")
    returned = customers.rfm_segmentation(spark, sf0001, output=path)
    written = read_written(spark, path)
    assert written.columns == returned.columns
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, returned.collect()))


def test_csv_round_trip_keeps_commas_quotes_and_nulls(spark, tmp_path):
    rows = [(1, 'a, "b"', 0.5), (2, None, None), (3, "é", -1.0)]
    schema = "id long, name string, x double"
    write_table(spark.createDataFrame(rows, schema), str(tmp_path / "t"), fmt="csv")
    assert sorted(map(tuple, read_written(spark, str(tmp_path / "t"), fmt="csv", schema=schema).collect())) == rows


def test_a_failed_run_leaves_the_old_table(spark, tmp_path):
    path = str(tmp_path / "t")
    with pytest.raises(FileNotFoundError):
        read_written(spark, path)
    write_table(spark.range(5), path)
    broken = spark.range(100, numPartitions=10).selectExpr("id + if(id = 77, raise_error('lost'), 0) AS id")
    with pytest.raises(Exception, match="lost"):
        write_table(broken, path)
    assert read_written(spark, path).count() == 5
    write_table(spark.range(7), path)
    assert read_written(spark, path).count() == 7


def test_small_batches_write_few_files_and_may_be_repeated(spark, tmp_path):
    # The invoice lines are made up for the test.
    def batch(*invoices: tuple[int, str, int]):
        rows = [(i, "p", "d", 1, datetime(2023, 1, day), 2.0, c, "x", datetime(2023, 2, 1)) for c, i, day in invoices]
        return spark.createDataFrame(rows, SCHEMAS["invoice_lines"])

    table = str(tmp_path)
    invoice_rfm.merge_batch(batch(*[(c, f"a{c}", 1) for c in range(200)]), table, 0, buckets=64)
    before = version_paths(spark, os.path.join(table, "customers"))
    for _ in range(2):  # as after a failure
        invoice_rfm.merge_batch(batch((5, "a5", 3), (5, "b", 2), (5, "C9", 9)), table, 1, buckets=64)
    after = version_paths(spark, os.path.join(table, "customers"))
    assert len(before) == len(after) > 30 and len(set(after) - set(before)) == 1
    found = {r.customer_id: r[1:] for r in invoice_rfm.customer_table(spark, table).collect()}
    assert len(found) == 200 and found[5] == (datetime(2023, 1, 3), 2, 6.0) and found[6] == (datetime(2023, 1, 1), 1, 2.0)
    invoice_rfm.merge_batch(batch(), table, 2, buckets=64)
    assert invoice_rfm.customer_table(spark, table).count() == 200
