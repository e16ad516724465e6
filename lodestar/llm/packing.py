"""Packing tokenised documents into sequences of a fixed capacity.

The plan is made on the histogram of piece lengths, which has one entry per possible
length however large the corpus is (a linear grouping scheme):

1. Large lengths are sorted and cut into groups of equal cardinality; every group is
   rounded up to its largest length, which leaves a few sizes.
2. Configurations of these sizes that fill a sequence best are chosen one after the
   other and repeated as often as the groups last.
3. The actual lengths are put back in place of the rounded ones.
4. Small lengths go best-fit into the room that is left, then into new sequences.

The plan maps ranges of pieces with equal length to sequences and offsets. Pieces are
ranked per length by a distributed count, so no task sees all of them.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lodestar.session import checkpoint
from lodestar.sources.tables import read_table

CAPACITY = 2048
GROUPS = 400
#: Lengths up to this share of the capacity count as small.
SMALL_SHARE = 1 / 8
_TEXTS_AT_ONCE = 256
#: How byte-level vocabularies cut a text before merging.
WORDS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


def merge_ranks(vocabulary: dict) -> dict[bytes, int] | None:
    """Token bytes -> id of a tokeniser file that is plain byte-level pair encoding with
    ids in the order of its merges; None for any other kind."""
    model, cut = vocabulary["model"], vocabulary["pre_tokenizer"] or {}
    special = vocabulary["added_tokens"]
    if (model.get("type"), vocabulary["normalizer"], model.get("dropout")) != ("BPE", None, None) \
            or (cut.get("type"), cut.get("add_prefix_space"), cut.get("use_regex", True)) != ("ByteLevel", False, True) \
            or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in special):
        return None
    merged = [model["vocab"]["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["merges"]]
    if merged != sorted(merged):
        return None
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    names = {t["content"] for t in special}
    return {bytes(byte[c] for c in token): i for token, i in model["vocab"].items() if token not in names}


@cache
def token_encoder(path: str) -> Callable[[list[str]], list[bytes]]:
    """Function from texts to their token ids as little-endian 32-bit numbers.

    Plain byte-level vocabularies run in tiktoken, which gives the same ids in about a
    third of the processor time; others run in tokenizers.
    """
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)
    if ranks := merge_ranks(vocabulary):
        special = {t["content"]: t["id"] for t in vocabulary["added_tokens"]}
        encoding = tiktoken.Encoding(path, pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
        return lambda texts: [encoding.encode_to_numpy(t, allowed_special="all").astype("<u4").tobytes() for t in texts]
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    return lambda texts: [np.array(e.ids, dtype="<u4").tobytes()
                          for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Tokenise (doc_id, text), end every document with id 0, and cut those over
    ``capacity`` into full pieces after a first piece that takes the rest.

    Returns (doc_id, piece, start, length, ids_crc32, block, rank[, ids]), where
    ``rank`` counts the pieces of the same length within the task ``block``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(capacity + 1, dtype=np.int64)
        block = TaskContext.get().partitionId()
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                part = batch.slice(at, _TEXTS_AT_ONCE)
                rows = []
                texts = [t or "" for t in part.column("text").to_pylist()]
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), token_encoder(tokenizer)(texts)):
                    ids += bytes(4)
                    n = len(ids) // 4
                    cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                    for piece, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                        span = ids[4 * a:4 * b]
                        rows.append((doc_id, piece, a, b - a, zlib.crc32(span), block, int(seen[b - a]), span if keep_ids else None))
                        seen[b - a] += 1
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "block", "rank", "ids"]
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                n = len(names) if keep_ids else len(names) - 1
                yield pa.record_batch(columns[:n], names=names[:n])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long, block int, rank long"
        + ", ids binary" * keep_ids)


class PackingPlan:
    """Ranges of equally long pieces and where they go; see :func:`plan_packing`."""

    def __init__(self, capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.placed: list[tuple[int, int, int, int]] = []  # length, first rank, first sequence, offset
        self.used: dict[int, int] = {}
        self.room: dict[int, list[tuple[int, int]]] = {}   # room left -> runs (first sequence, sequences)

    def open(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def put(self, length: int, count: int, sequence: int, offset: int) -> None:
        """The next ``count`` pieces of ``length`` go to sequences from ``sequence`` on, one each."""
        rank = self.used.get(length, 0)
        self.placed.append((length, rank, sequence, offset))
        self.used[length] = rank + count

    def leave(self, room: int, sequence: int, count: int) -> None:
        if room and count:
            self.room.setdefault(room, []).append((sequence, count))


def _best_configuration(sizes: list[int], left: list[int], capacity: int) -> list[int]:
    """How often to use each size so that the largest one left is used and the sum
    is as close to the capacity as possible."""
    first = next(i for i in range(len(sizes)) if left[i])
    space = capacity - sizes[first]
    reached = np.full(space + 1, -1, dtype=np.int64)  # last size that completes a sum
    reached[0] = len(sizes)
    before = np.zeros(space + 1, dtype=np.int64)
    for i, size in enumerate(sizes):
        for _ in range(min(left[i] - (i == first), space // size)):
            new = np.flatnonzero((reached[size:] < 0) & (reached[:space + 1 - size] >= 0))
            if not len(new):
                break
            reached[new + size], before[new + size] = i, new
    config, total = [0] * len(sizes), int(np.flatnonzero(reached >= 0)[-1])
    config[first] = 1
    while total:
        config[reached[total]] += 1
        total = int(before[total])
    return config


def plan_packing(histogram: dict[int, int], capacity: int = CAPACITY) -> PackingPlan:
    """Plan sequences for ``histogram[length]`` pieces of each length."""
    plan = PackingPlan(capacity)
    small = int(capacity * SMALL_SHARE)
    large = sorted((x for x in histogram.items() if x[0] > small), reverse=True)
    share = -(-sum(n for _, n in large) // GROUPS)
    groups: list[list[list[int]]] = [[]]
    room = share
    for length, n in large:
        while n:
            take = min(n, room)
            groups[-1].append([length, take])
            n, room = n - take, room - take
            if not room:
                groups.append([])
                room = share
    groups = [g for g in groups if g]
    sizes, left = [g[0][0] for g in groups], [sum(n for _, n in g) for g in groups]
    while any(left):
        config = _best_configuration(sizes, left, capacity)
        times = min(n // k for n, k in zip(left, config) if k)
        if not times:
            config = [min(k, n) for k, n in zip(config, left)]
            times = 1
        sequence, done = plan.open(times), 0
        slots = [i for i, k in enumerate(config) for _ in range(k)]
        runs = [_take(groups[i], times) for i in slots]
        while done < times:
            count = min(run[0][1] for run in runs)
            offset = 0
            for run in runs:
                plan.put(run[0][0], count, sequence + done, offset)
                offset += run[0][0]
                run[0][1] -= count
                if not run[0][1]:
                    run.pop(0)
            plan.leave(capacity - offset, sequence + done, count)
            done += count
        left = [n - k * times for n, k in zip(left, config)]
    for length in range(small, 0, -1):
        _best_fit(plan, length, histogram.get(length, 0))
    return plan


def _take(group: list[list[int]], count: int) -> list[list[int]]:
    """The next ``count`` lengths of a group, as runs."""
    out = []
    while count:
        length, n = group[0]
        out.append([length, min(n, count)])
        group[0][1] -= out[-1][1]
        count -= out[-1][1]
        if not group[0][1]:
            group.pop(0)
    return out


def _best_fit(plan: PackingPlan, length: int, count: int) -> None:
    while count:
        fits = [room for room in plan.room if room >= length]
        if fits:
            room = min(fits)
            sequence, sequences = plan.room[room].pop()
            if not plan.room[room]:
                del plan.room[room]
        else:
            room = plan.capacity
            sequences = -(-count // (room // length))
            sequence = plan.open(sequences)
        each = min(room // length, count)
        full = min(sequences, count // each)
        for k in range(each):
            plan.put(length, full, sequence, plan.capacity - room + k * length)
        plan.leave(room - each * length, sequence, full)
        plan.leave(room, sequence + full, sequences - full)
        count -= each * full


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Pack every row of ``docs`` (doc_id, text) into sequences of at most ``capacity``
    tokens; one row per piece: (doc_id, piece, start, length, ids_crc32, sequence_id,
    offset[, ids]).

    A null or empty text is the end token alone. Rows that repeat a doc_id are packed
    like any other row. No rows give no sequences.
    """
    pieces = checkpoint(token_pieces(docs, tokenizer, capacity, keep_ids))
    per_block = pieces.groupBy("block", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = per_block.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    histogram = {r["length"]: r["n"] for r in per_block.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    placed = np.array(sorted(plan_packing(histogram, capacity).placed), dtype=np.int64).reshape(-1, 4)
    order = (placed[:, 0] << 48) + placed[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            at = np.searchsorted(order, (batch.column("length").to_numpy() << 48) + rank, side="right") - 1
            batch = batch.drop_columns(["rank"])
            yield batch.append_column("sequence_id", pa.array(placed[at, 2] + rank - placed[at, 1])) \
                .append_column("offset", pa.array(placed[at, 3]))

    ranked = pieces.join(before.drop("n"), ["block", "length"]) \
        .select("doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids, (F.col("rank") + F.col("before")).alias("rank"))
    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                             + "ids binary, " * keep_ids + "sequence_id long, offset long")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), default_tokenizer())
