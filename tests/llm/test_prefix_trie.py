"""The trie of conversation openings against a plain one, on small rows made up for the test."""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from lodestar.llm.prefix_trie import Parentheses, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, words string, shard int"


def plain(rows: list[tuple], ids: set[int]) -> set[tuple]:
    turns = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    length = {}
    for conv_id in (set(turns) | ids) - {None}:
        path = tuple(t[2:] for t in sorted(turns[conv_id]))
        length[conv_id] = len(path)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, ids in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(ids) - 1) * len(path[-1][1].split()) if path else 0
    ends = lambda path: ",".join(str(c) for c in sorted(members[path]) if length[c] == len(path))
    return {(min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), children[path], leaves[path], saved[path],
             sha256(ends(path).encode()).hexdigest()) for path, ids in members.items()}


@pytest.fixture(scope="module")
def rows():
    """Openings of all lengths, many equal conversations, a long one, nulls and repeated rows."""
    rng = np.random.default_rng(11)
    out = [(c, t, "user", f"say {rng.integers(2)} now", "x", 0) for c in range(60) for t in range(rng.integers(1, 6))]
    out += [(100 + c, t, "user", "the same every time", None, None) for c in range(40) for t in range(3)]
    out += [(200, t, "user", f"a very long talk {t % 3}", None, None) for t in range(500)] + [(201, t, "user", f"a very long talk {t % 3}", None, None) for t in range(300)]
    out += [(300, None, None, None, None, None), (301, 5, "", "", None, None), (301, None, "a", "b c", None, None), (None, 1, "a", "b", None, None)]
    return [*out, out[0], out[-1]]


@pytest.mark.parametrize("shards", [1, 3, 40])
def test_trie_equals_a_plain_one(spark, rows, shards):
    ids = spark.createDataFrame([(900,), (901,), (0,)], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA), ids, shards=shards).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == plain(rows, {900, 901, 0})


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_every_parenthesis_finds_its_close():
    rng = np.random.default_rng(2)
    is_open, stack, close = [True], [0], {}
    while stack:
        opens = len(is_open) < 3000 and rng.random() < 0.52
        if opens:
            stack.append(len(is_open))
        else:
            close[stack.pop()] = len(is_open)
        is_open.append(bool(opens))
    opened = np.flatnonzero(is_open)
    assert Parentheses(np.array(is_open)).find_close(opened).tolist() == [close[i] for i in opened]
