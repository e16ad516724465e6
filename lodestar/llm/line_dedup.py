"""Remove lines that an earlier document already holds, such as licence texts and menus.

1. Every task keeps two Bloom filters over the keys of its lines: one for keys seen
   once, one for keys seen again. The filters of all tasks merge block by block into
   one that holds every key seen twice anywhere.
2. Only lines whose key is in that filter are shuffled: as 16-byte digests, to confirm
   that two documents hold them and to find the first of these.
3. Each text comes back together with the numbers of the lines that it loses.

A filter takes ``BITS_A_LINE`` bits for each line, up to ``MOST_BITS``. Beyond that,
more lines are shuffled that turn out to be unique; the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.keys import with_text_key
from lodestar.session import checkpoint
from lodestar.sources.tables import read_table

MIN_CHARS = 10
BITS_A_LINE, MOST_BITS = 8, 1 << 30
#: Filters travel in blocks of this many bytes.
BLOCK = 1 << 12
#: Keys on more than one in this many shuffled lines are joined by a broadcast: there are fewer of them than this.
HOT_KEYS = 10_000
#: Order of documents without an id.
LAST = (1 << 63) - 1

_BIT = (1 << np.arange(8)).astype(np.uint8)


def line_keys(text: str | None, min_chars: int = MIN_CHARS) -> Iterator[tuple[int, bytes]]:
    """(line number, digest of the line's key) for every line with a long enough key: the
    line without white space at its ends, A-Z in lower case."""
    for number, line in enumerate((text or "").encode().split(b"\n")):
        key = line.strip(b" \t\n\v\f\r").lower()
        if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars):
            yield number, blake2b(key, digest_size=16).digest()


def _positions(digests: Iterable[bytes], filter_bytes: int) -> np.ndarray:
    """Two bit positions for each digest."""
    return (np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2) % np.uint64(8 * filter_bytes)).astype(np.int64)


def _has(bits: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether both bits of each row of positions are set."""
    return ((bits[at >> 3] & _BIT[at & 7]) > 0).all(axis=1)


class SeenFilters:
    """Two Bloom filters: keys seen, and keys seen again."""

    def __init__(self, size: int):
        self.once, self.again = np.zeros(size, np.uint8), np.zeros(size, np.uint8)

    def add(self, digests: list[bytes]) -> None:
        at, count = np.unique(_positions(digests, len(self.once)), axis=0, return_counts=True)
        repeated = at[(count > 1) | _has(self.once, at)]
        np.bitwise_or.at(self.again, repeated >> 3, _BIT[repeated & 7])
        np.bitwise_or.at(self.once, at >> 3, _BIT[at & 7])


def _merge(blocks: pa.Table) -> pa.Table:
    """One block of the filters of all tasks: bits set in two of them were seen again."""
    once, again = np.zeros(BLOCK, np.uint8), np.zeros(BLOCK, np.uint8)
    for o, a in zip(blocks["once"], blocks["again"]):
        o, a = np.frombuffer(o.as_buffer(), np.uint8), np.frombuffer(a.as_buffer(), np.uint8)
        again |= a | (once & o)
        once |= o
    return pa.table({"block": blocks["block"][:1], "again": [again.tobytes()]})


def repeated_keys_filter(docs: DataFrame, min_chars: int = MIN_CHARS) -> np.ndarray:
    """Bloom filter of the keys that ``docs`` (text) hold at least twice."""
    lines = docs.select(F.sum(F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1)).first()[0] or 0
    size = min(max(1 << (BITS_A_LINE * int(lines)).bit_length(), 8 * BLOCK), MOST_BITS) // 8

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = SeenFilters(size)
        for batch in batches:
            digests = [d for text in batch.column("text") for d in {key for _, key in line_keys(text.as_py(), min_chars)}]
            if digests:
                filters.add(digests)
        once, again = filters.once.reshape(-1, BLOCK), filters.again.reshape(-1, BLOCK)
        for block in np.flatnonzero(once.any(axis=1)):
            yield pa.record_batch({"block": [int(block)], "once": [once[block].tobytes()], "again": [again[block].tobytes()]})

    # One pair of filters for each core, not for each of many small input splits.
    tasks = docs.select("text").coalesce(docs.sparkSession.sparkContext.defaultParallelism)
    merged = tasks.mapInArrow(build, "block long, once binary, again binary") \
        .groupBy("block").applyInArrow(_merge, "block long, again binary").toArrow()
    found = np.zeros((size // BLOCK, BLOCK), np.uint8)
    for block, again in zip(merged["block"].to_pylist(), merged["again"].to_pylist()):
        found[block] = np.frombuffer(again, np.uint8)
    return found.ravel()


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, text_key, dropped): the numbers of the lines whose key an earlier document
    holds, for the documents of :func:`with_text_key` that have such lines."""
    found = docs.sparkSession.sparkContext.broadcast(repeated_keys_filter(docs, min_chars))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, number, key) for i, text in enumerate(batch.column("text"))
                    for number, key in line_keys(text.as_py(), min_chars)]
            if rows:
                doc, number, key = zip(*rows)
                keep = np.flatnonzero(_has(found.value, _positions(key, len(found.value))))
                docs = batch.select(["doc_id", "text_key"]).take(pa.array(np.array(doc)[keep]))
                yield docs.append_column("line", pa.array(np.array(number)[keep], pa.int32())) \
                    .append_column("key", pa.array(key, pa.binary()).take(pa.array(keep)))

    lines = checkpoint(docs.mapInArrow(suspects, "doc_id long, text_key long, line int, key binary"))
    place = F.coalesce("doc_id", F.lit(LAST))
    keys = checkpoint(lines.groupBy("key").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.count("*").alias("n"))
                      .filter("first < last").drop("last"))
    hot = F.broadcast(keys.filter(F.col("n") * HOT_KEYS > lines.count()).drop("n"))
    later = lines.join(hot, "key").unionByName(lines.join(hot, "key", "left_anti").join(keys.drop("n"), "key")) \
        .filter(place > F.col("first"))
    return later.groupBy("doc_id", "text_key").agg(F.collect_set("line").alias("dropped"))


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, lines, losses = [], [], []
        for text, dropped in zip(batch.column("text").to_pylist(), batch.column("dropped").to_pylist()):
            parts, lost = (text or "").split("\n"), set(dropped or ())
            kept.append("\n".join(p for i, p in enumerate(parts) if i not in lost) if lost else text or "")
            lines.append(len(parts))
            losses.append(len(lost))
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "text": pa.array(kept, pa.string()),
                               "n_lines": pa.array(lines, pa.int64()), "n_dropped": pa.array(losses, pa.int64())})


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` (doc_id, text) without the lines that a document with a smaller doc_id
    holds too: (doc_id, text, n_lines, n_dropped), one row for each input row.

    Lines are compared without white space at their ends and with A-Z in lower case;
    those of fewer than ``min_chars`` characters always stay. A line that repeats only
    within its first document stays there each time. A null text counts as one empty
    line. Rows with the same doc_id are one document; those without one are together
    the last.
    """
    docs = with_text_key(docs)
    dropped = repeated_lines(docs, min_chars).withColumnsRenamed({"doc_id": "id", "text_key": "key"})
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
    return docs.join(dropped, same, "left").select("doc_id", "text", "dropped") \
        .mapInArrow(_without_lines, "doc_id long, text string, n_lines long, n_dropped long")


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses to earlier ones, with a digest of what stays."""
    kept = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
