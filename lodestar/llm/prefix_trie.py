"""The trie of conversation openings: which turns do conversations share, and how many
words would be read once instead of many times if every shared opening were kept?

1. A conversation becomes its path: a 16-byte digest for each turn. Conversations are
   range-partitioned by path, so every shard holds a connected strip of the trie, however
   many conversations open alike.
2. Each shard writes its strip as balanced parentheses, "(" on entering a node and ")" on
   leaving it. A tree of range minima over the excess of opened over closed ones finds the
   close of every node; between the two lies its subtree, whose sums are differences of
   running totals.
3. Neighbouring shards share a spine: the nodes that begin the last path of one and the
   first path of the next. Their partial sums are merged. A shared node counts as one node
   in the last shard that has it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.session import checkpoint

DIGEST = 16
#: Conversations in a shard, which one task holds as digests and counts.
SHARD_CONVERSATIONS = 50_000
#: Up to this many shared nodes (24 bytes each) are broadcast; more are joined by a shuffle.
BROADCAST_NODES = 1_000_000

_SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODES = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("shard", pa.int32()), ("conv_id", pa.int64()), ("depth", pa.int64()),
                    ("parent_conv_id", pa.int64()), *[(name, pa.int64()) for name in _SUMS], ("ends", pa.string())])
_NODES_IN_SPARK = "node binary, parent binary, shard int, conv_id long, depth long, parent_conv_id long, " \
                  "n_convs long, n_children long, n_leaves long, saved_tokens long, ends string"


class Parentheses:
    """Balanced parentheses with a tree of the least excess in blocks of doubling size."""

    def __init__(self, is_open: np.ndarray):
        self.is_open = is_open
        self.size = 1 << int(len(is_open) - 1).bit_length()
        self.low = np.full(2 * self.size, len(is_open), np.int64)
        self.low[self.size:self.size + len(is_open)] = np.cumsum(np.where(is_open, 1, -1))
        start = self.size
        while start > 1:
            self.low[start // 2:start] = self.low[start:2 * start].reshape(-1, 2).min(axis=1)
            start //= 2

    def find_close(self, opened: np.ndarray) -> np.ndarray:
        """The position that closes each position of ``opened``."""
        block, wanted = self.size + opened, self.low[self.size + opened] - 1
        while len(above := np.flatnonzero(self.low[block] > wanted)):
            following = block[above] + 1
            block[above] = following // (following & -following)  # the largest block that starts there
        while len(inner := np.flatnonzero(block < self.size)):
            left = 2 * block[inner]
            block[inner] = left + (self.low[left] > wanted[inner])
        return block - self.size


@dataclass
class Strip:
    """The nodes of sorted paths in the order of their opening parentheses, root first."""

    parentheses: Parentheses
    depth: np.ndarray
    first: np.ndarray  # the first path through the node
    ends: np.ndarray   # the node at which each path ends
    token: np.ndarray  # where the node's last turn stands among all turns


def build_strip(paths: list[bytes]) -> Strip:
    turns = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, DIGEST // 8)
    length = np.array([len(p) // DIGEST for p in paths])
    start = np.cumsum(length) - length
    same = np.append(0, np.minimum(length[1:], length[:-1]))  # turns to compare with the path before
    path = np.repeat(np.arange(len(paths)), same)
    turn = np.arange(len(path)) - np.repeat(np.cumsum(same) - same, same)
    differs = np.flatnonzero((turns[start[path] + turn] != turns[start[path - 1] + turn]).any(axis=1))
    np.minimum.at(same, path[differs], turn[differs])
    new = length - same
    closed = np.append(0, length[:-1] - same[1:])
    runs = np.concatenate([[1], np.stack([closed, new], axis=1).ravel(), [length[-1] + 1]])
    first = np.repeat(np.arange(len(paths)), new)
    depth = np.arange(len(first)) - np.repeat(np.cumsum(new) - new - same, new) + 1
    return Strip(Parentheses(np.repeat(np.arange(len(runs)) % 2 == 0, runs)), np.append(0, depth), np.append(0, first),
                 np.cumsum(new), start[first] + depth - 1)


def _spine_keys(path: bytes, depth: int) -> list[bytes]:
    """A key for each node that begins ``path``, down to ``depth``."""
    key, keys = blake2b(digest_size=DIGEST), []
    for d in range(depth + 1):
        keys.append(key.digest())
        key.update(path[DIGEST * d:DIGEST * (d + 1)])
    return keys


def strip_nodes(ids: np.ndarray, paths: list[bytes], words: np.ndarray, shared_before: int, shared_after: int) -> dict:
    """Columns of the nodes of one shard. The nodes down to the depths ``shared_before`` on
    the first path and ``shared_after`` on the last also occur in the neighbouring shards
    (-1: none): they get a key, and the ids of the paths ending there in place of a digest."""
    strip = build_strip(paths)
    n, is_open = len(strip.depth), strip.parentheses.is_open
    opened = np.flatnonzero(is_open)
    close = strip.parentheses.find_close(opened)
    after = np.cumsum(is_open)[close]  # the node that follows the subtree
    below = lambda x: (total := np.append(0, np.cumsum(x)))[after] - total[:n]
    ending = np.bincount(strip.ends, minlength=n)
    n_convs = below(ending)
    last_spine = np.flatnonzero(close >= len(is_open) - len(paths[-1]) // DIGEST - 1)[:shared_after + 1]
    counts_here = np.ones(n, np.int64)
    counts_here[last_spine] = 0
    tokens = np.append(0, words[strip.token])
    by_depth = np.sort(strip.depth * n + np.arange(n))
    parent = by_depth[np.searchsorted(by_depth, (strip.depth[1:] - 1) * n + np.arange(1, n)) - 1] % n
    members = np.stack([strip.first, strip.first + n_convs], axis=1).ravel()
    conv_id = np.minimum.reduceat(np.append(ids, np.iinfo(np.int64).max), members)[::2]
    keys = dict(zip(range(shared_before + 1), _spine_keys(paths[0], shared_before)))
    keys |= dict(zip(last_spine.tolist(), _spine_keys(paths[-1], shared_after)))
    ends, first_end = [_digest("")] * n, np.cumsum(ending) - ending
    for node in {*np.flatnonzero(ending).tolist(), *keys}:
        listed = ",".join(map(str, ids[first_end[node]:first_end[node] + ending[node]].tolist()))
        ends[node] = listed if node in keys else _digest(listed)
    parents = [None, *parent.tolist()]
    return {
        "node": [keys.get(i) for i in range(n)], "parent": [keys.get(p) for p in parents],
        "conv_id": conv_id, "depth": strip.depth, "parent_conv_id": [None, *conv_id[parent].tolist()],
        "n_convs": n_convs, "n_children": np.bincount(parent, counts_here[1:], n).astype(np.int64),
        "n_leaves": below(counts_here * ~is_open[opened + 1]), "saved_tokens": below((n_convs - counts_here) * tokens), "ends": ends}


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _shared_depths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many turns the first path of each shard shares with the last one before."""
    before = None
    for batch in batches:
        for row in batch.to_pylist():
            if before is not None:
                yield pa.record_batch({"shard": pa.array([row["shard"]], pa.int32()), "before": pa.array([before["shard"]], pa.int32()),
                                       "shared": [len(os.path.commonprefix([before["last"], row["first"]])) // DIGEST]})
            before = row


def _merge_spines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the rows of each shared node, which arrive one after the other in the order of
    their shards. The ids of the paths that end there are digested piece by piece."""
    node = digest = None
    comma = b""
    result = lambda: pa.RecordBatch.from_pylist([node | {"ends": digest.hexdigest()}], _NODES)
    for batch in batches:
        for row in batch.to_pylist():
            if node is None or row["node"] != node["node"]:
                if node is not None:
                    yield result()
                node, digest, comma = row, sha256(), b""
            else:
                node |= {k: node[k] + row[k] for k in _SUMS} | {"conv_id": min(node["conv_id"], row["conv_id"])}
            if row["ends"]:
                digest.update(comma + row["ends"].encode())
                comma = b","
    if node is not None:
        yield result()


def conversation_paths(conversations: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, words): a digest and a word count for each turn, in order."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.select(F.col("conv_id").cast("long"), F.struct(
        "turn", F.md5(F.concat(F.md5(role), text)).alias("digest"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words")).alias("turn"))
    if conv_ids is not None:
        turns = turns.unionByName(conv_ids.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    said = F.sort_array(F.collect_list("turn")).alias("turns")
    return turns.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(said) \
        .select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.words").alias("words"))


def prefix_trie(conversations: DataFrame, conv_ids: DataFrame | None = None, shards: int | None = None) -> DataFrame:
    """The openings that ``conversations`` (conv_id, turn, role, text) have, one row for each
    distinct sequence of first turns, the empty one included.

    Returns (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens,
    ends_sha256). The first ``depth`` turns of conversation ``conv_id``, the smallest one
    that opens so, are the node's text. ``saved_tokens`` counts the words of its subtree that
    repeat what another conversation already has; ``ends_sha256`` digests the ids of the
    conversations that end there.

    A null role or text is empty, and a null turn comes first. Turns with the same number
    stay in a fixed order. ``conv_ids`` (conv_id) adds conversations that may have no turns.
    Rows without a conv_id belong to no conversation. Without conversations there are no nodes.
    """
    spark = conversations.sparkSession
    paths = checkpoint(conversation_paths(conversations, conv_ids))
    shards = shards or max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-paths.count() // SHARD_CONVERSATIONS))
    paths = checkpoint(paths.repartitionByRange(shards, "path", "conv_id").sortWithinPartitions("path", "conv_id")
                       .withColumn("shard", F.spark_partition_id()))
    borders = paths.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last")).repartition(1) \
        .sortWithinPartitions("shard").mapInArrow(_shared_depths, "shard int, before int, shared long").collect()
    before, after = {b.shard: b.shared for b in borders}, {b.before: b.shared for b in borders}

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if strips := [b for b in batches if b.num_rows]:
            strip = pa.Table.from_batches(strips)
            shard, words = strip["shard"][0].as_py(), strip["words"].combine_chunks().flatten().to_numpy()
            columns = strip_nodes(strip["conv_id"].to_numpy(), strip["path"].to_pylist(), words, before.get(shard, -1), after.get(shard, -1))
            yield from pa.table(columns | {"shard": np.full(len(columns["depth"]), shard)}, _NODES).to_batches(10_000)

    found = checkpoint(paths.mapInArrow(nodes, _NODES_IN_SPARK))
    spines = checkpoint(found.filter("node IS NOT NULL").repartition("node").sortWithinPartitions("node", "shard")
                        .mapInArrow(_merge_spines, _NODES_IN_SPARK))
    opening = spines.select(F.col("node").alias("parent"), F.col("conv_id").alias("opened_by"))
    if sum(before.values()) + len(before) <= BROADCAST_NODES:
        opening = F.broadcast(opening)
    return found.filter("node IS NULL").unionByName(spines).join(opening, "parent", "left").select(
        "conv_id", "depth", F.coalesce("opened_by", "parent_conv_id").alias("parent_conv_id"), *_SUMS, F.col("ends").alias("ends_sha256"))
