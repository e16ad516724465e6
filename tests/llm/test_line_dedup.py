"""Removal of repeated lines against a plain version, on small rows made up for the test."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pytest

from lodestar.llm import line_dedup

SCHEMA = "doc_id long, text string, dropped string, key string, n_lines int"
LAST = 1 << 62


def plain(rows: list[tuple]) -> list[tuple]:
    """(doc_id, text, n_lines, n_dropped) by a look-up of every line."""
    lower = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    place = lambda doc_id: LAST if doc_id is None else doc_id
    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[lower(line)].add(place(doc_id))
    out = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(lower(x)) < 10 or min(holders[lower(x)]) == place(doc_id)]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def rows():
    notice = "  All rights RESERVED\t"
    texts = [f"one line here\n{notice}\n{notice}\nend", f"{notice.lower()}\nshort\nanother line", None, "", "\n\n", "short\nÄÖÜäöüßéèê",
             "äÖÜäöüßéèê\nÄÖÜäöüßéèê", "ÄÖÜäöüßéè", "ÄÖÜäöüßéè", "another line\r\nall rights reserved", "x" * 100_000 + "\nanother line", "all rights reserved"]
    out = [(i, t, "a", "b", 1) for i, t in enumerate(texts)]
    return [*out, out[1], out[9], (None, "another line\nonly here, twice\nonly here, twice", None, None, None), (None, "only here, twice", None, None, None)]


def test_repeated_lines_equal_a_look_up_of_every_line(spark, rows):
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted(map(tuple, found), key=str) == plain(rows)


def test_full_filters_and_frequent_lines_change_nothing(spark, monkeypatch):
    """With filters far too small, and with lines in most documents joined apart from the rest."""
    rng = np.random.default_rng(5)
    common = ["the same line everywhere", "a frequent line of text"]
    rows = [(i, "\n".join([*common, f"line of its own {i}", f"shared by a few {rng.integers(40)}"]), "", "", 0) for i in range(300)]
    monkeypatch.setattr(line_dedup, "MOST_BITS", 8 * line_dedup.BLOCK)
    monkeypatch.setattr(line_dedup, "BITS_A_LINE", 1)
    monkeypatch.setattr(line_dedup, "HOT_KEYS", 10)
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=str) == plain(rows)


def test_no_documents(spark):
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_merged_filters_hold_every_key_seen_twice():
    keys = [bytes([i, *([7 * i % 251] * 15)]) for i in range(200)]
    first, second = line_dedup.SeenFilters(line_dedup.BLOCK), line_dedup.SeenFilters(line_dedup.BLOCK)
    first.add(keys[:100])
    first.add(keys[50:60])
    second.add(keys[90:])
    import pyarrow as pa

    blocks = pa.table({"block": [0, 0], "once": [first.once.tobytes(), second.once.tobytes()], "again": [first.again.tobytes(), second.again.tobytes()]})
    again = np.frombuffer(line_dedup._merge(blocks)["again"][0].as_buffer(), np.uint8)
    found = line_dedup._has(again, line_dedup._positions(keys, len(again)))
    assert found[50:60].all() and found[90:100].all() and found.sum() < 30
