"""Near-duplicate documents by b-bit MinHash, with every link confirmed.

1. Each text becomes its set of distinct word shingles, 128 minima of that set
   (MinHash), 32 band keys of four minima each, and a sketch that keeps only the
   lowest two bits of every minimum (32 bytes a document).
2. Texts with equal shingle sets are merged first; one node stands for all copies.
3. Nodes that share a band key are candidates. Each is compared with the most
   central node of its bucket (the one with most company in all its buckets): first
   by the collision-corrected similarity that the differing sketch bits give, then
   on the full shingle sets.
4. The links found so far join most copies of a text into one component. Only nodes
   of *different* components that still share a bucket are compared with each other,
   by a finer sketch of 1,024 minima and then on the full sets. So a group of
   thousands of copies never produces all its pairs, documents that are merely
   related are told apart by their sketches, and no link between components is lost.

At a similarity of 0.8 two documents miss all 32 bands with a probability of
5e-8, and a sketch test rejects a true link with a probability of 3e-7.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.graph import connected_components
from lodestar.llm.hashing import as_long, mix, shingles, text_blocks, words
from lodestar.session import checkpoint
from lodestar.sources.tables import read_table

BANDS, ROWS, BITS = 32, 4, 2
MINIMA, FINE_MINIMA = BANDS * ROWS, 1024
SLACK_SIGMAS = 5.0
#: Up to this many document ids (8 bytes each) are broadcast; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000

_FACTORS = np.random.default_rng(20240229).integers(0, 1 << 63, FINE_MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _minima(hashes: np.ndarray, first: np.ndarray, n: int = MINIMA) -> np.ndarray:
    """(documents, n) smallest value of each random multiplicative order;
    ``first`` has the start of each document's (non-empty) run of hashes."""
    out = np.empty((len(first), n), dtype=np.uint64)
    ordered = np.empty_like(hashes)
    for k, factor in enumerate(_FACTORS[:n]):
        np.multiply(hashes, factor, out=ordered)
        out[:, k] = np.minimum.reduceat(ordered, first)
    return mix(out)


def _pack(minima: np.ndarray) -> np.ndarray:
    """The lowest two bits of each minimum, 32 minima to a long."""
    bits = (minima & np.uint64((1 << BITS) - 1)).reshape(len(minima), minima.shape[1] * BITS // 64, 64 // BITS)
    return np.bitwise_or.reduce(bits << np.arange(0, 64, BITS, dtype=np.uint64), axis=2)


def _band_keys(minima: np.ndarray) -> np.ndarray:
    keys = np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for row in range(ROWS):
        keys = mix(keys ^ minima[:, row::ROWS])
    return keys


def _lists(rows: np.ndarray, of: np.ndarray, n: int) -> pa.Array:
    """A list column of ``n`` rows with ``rows[i]`` at row ``of[i]`` and empty lists elsewhere."""
    sizes = np.zeros(n, dtype=np.int64)
    sizes[of] = rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()),
                                    pa.array(as_long(np.ascontiguousarray(rows).ravel())))


def sketch_documents(docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """(doc_id, n_shingles, set_id, sketch, bands) for every row of ``docs``.

    ``set_id`` is a 128-bit digest of the whole shingle set. A null text or one
    without words has no shingles, an empty sketch and no bands.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                n = len(block.offsets) - 1
                hashes, first = shingles(words(block), shingle_words)
                sets = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]
                sizes = np.array([len(s) for s in sets])
                full = np.flatnonzero(sizes)
                minima = _minima(hashes, first[:-1][full]) if len(full) else np.empty((0, MINIMA), np.uint64)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(block.row, n),
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "set_id": pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    "sketch": _lists(_pack(minima), full, n), "bands": _lists(_band_keys(minima), full, n)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_id binary, sketch array<long>, bands array<long>")


def shingle_sets(docs: DataFrame, ids: DataFrame, shingle_words: int, fine: bool = False) -> DataFrame:
    """(node, shingles, fine) of the documents in ``ids`` (doc_id): their distinct shingle
    hashes and, if wanted, a sketch of 1,024 minima."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                n = len(block.offsets) - 1
                hashes, first = shingles(words(block), shingle_words)
                sets = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]
                full = np.flatnonzero([len(s) for s in sets]) if fine else np.zeros(0, np.int64)
                sketch = _pack(_minima(hashes, first[:-1][full], FINE_MINIMA)) if len(full) else np.empty((0, 0), np.uint64)
                yield pa.record_batch({
                    "node": batch.column("doc_id").slice(block.row, n),
                    "shingles": pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, sets)]), pa.int32()),
                                                         pa.array(as_long(np.concatenate(sets)))),
                    "fine": _lists(sketch, full, n)})

    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return docs.join(ids, "doc_id", "left_semi").mapInArrow(run, "node long, shingles array<long>, fine array<long>")


def sketch_similarity(a: str, b: str, minima: int = MINIMA) -> Column:
    """Estimated Jaccard similarity of two sketch columns: the share of equal
    two-bit values, corrected for values that are equal by chance."""
    differing = F.lit(0)
    for i in range(minima * BITS // 64):
        x = F.col(a)[i].bitwiseXOR(F.col(b)[i])
        pairs = x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555))
        differing = differing + F.bit_count(pairs)
    chance = 2.0 ** -BITS
    return (1 - differing / F.lit(float(minima)) - chance) / (1 - chance)


def _may_link(percent: int, sketch: str = "sketch", minima: int = MINIMA) -> Column:
    """Cheap test on the sizes ``n`` and sketches of two nodes a and b that no true link fails."""
    share = percent / 100
    chance = 2.0 ** -BITS
    equal = chance + (1 - chance) * share
    lowest = share - SLACK_SIGMAS * np.sqrt(equal * (1 - equal) / minima) / (1 - chance)
    sizes = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
    return sizes & (sketch_similarity(f"{sketch}_a", f"{sketch}_b", minima) >= float(lowest))


def _side(nodes: DataFrame, side: str, key: str) -> DataFrame:
    return nodes.select(F.col("node").alias(key), F.col("n").alias(f"n_{side}"), F.col("sketch").alias(f"sketch_{side}"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (u, v) whose full shingle sets reach the similarity."""
    both = pairs.join(sets.select(F.col("node").alias("u"), F.col("shingles").alias("a")), "u") \
        .join(sets.select(F.col("node").alias("v"), F.col("shingles").alias("b")), "v")
    common = F.size(F.array_intersect("a", "b"))
    return both.filter(100 * common >= percent * (F.size("a") + F.size("b") - common)).select("u", "v").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): (doc_id, n_shingles,
    component_id, kept).

    Documents are linked when their sets of distinct ``shingle_words``-word
    shingles share at least ``percent`` % of their union. ``component_id`` is the
    smallest doc_id reachable over links, ``kept`` marks that document. Documents
    without words link with nothing. Rows that repeat a doc_id count as one
    document. A row without a doc_id can't name a component: it is kept unless
    its shingle set equals that of a document with an id. No rows give no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = checkpoint(sketch_documents(docs, shingle_words))
    nodes = checkpoint(
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_id")
        .agg(F.min(F.struct(F.col("doc_id").alias("node"), F.col("n_shingles").alias("n"), "sketch", "bands")).alias("x"))
        .select("set_id", "x.*"))
    entries = nodes.select("node", F.explode("bands").alias("band"))
    buckets = entries.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1")
    shared = checkpoint(entries.join(buckets, "band"))
    company = shared.groupBy("node").agg(F.sum("size").alias("company"))
    leads = shared.select("band", "node").join(company, "node").groupBy("band") \
        .agg(F.max(F.struct("company", "node"))["node"].alias("lead"))

    stars = checkpoint(
        shared.select("band", "node").join(leads, "band").filter("node <> lead")
        .select(F.col("node").alias("u"), F.col("lead").alias("v")).distinct()
        .join(_side(nodes, "a", "u"), "u").join(_side(nodes, "b", "v"), "v").filter(_may_link(percent)).select("u", "v"))
    ids = stars.select(F.explode(F.array("u", "v")).alias("doc_id")).distinct()
    links = checkpoint(_confirmed(stars, checkpoint(shingle_sets(docs, ids, shingle_words)), percent))
    components = checkpoint(connected_components(links))

    named = shared.select("band", "node").join(components, "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    mixed = named.groupBy("band").agg(F.min("component").alias("lo"), F.max("component").alias("hi")) \
        .filter("lo < hi").select("band")
    rest = checkpoint(named.join(mixed, "band"))
    sets = checkpoint(shingle_sets(docs, rest.select(F.col("node").alias("doc_id")).distinct(), shingle_words, fine=True))
    rest = rest.join(nodes.select("node", "n", "bands"), "node").join(sets.select("node", "fine"), "node")
    a, b = (rest.select("band", *[F.col(c).alias(f"{c}_{side}") for c in ("node", "component", "n", "bands", "fine")])
            for side in "ab")
    once = a["band"] == F.array_intersect("bands_a", "bands_b")[0]  # not again for each band that both have
    across = a.join(b, (a["band"] == b["band"]) & (F.col("component_a") < F.col("component_b"))
                    & _may_link(percent, "fine", FINE_MINIMA) & once).select(F.col("node_a").alias("u"), F.col("node_b").alias("v"))
    more = checkpoint(_confirmed(across, sets, percent))
    if not more.isEmpty():
        components = checkpoint(connected_components(links.unionByName(more)))

    groups = nodes.select("set_id", "node").join(components, "node", "left") \
        .select("set_id", F.coalesce("component", "node").alias("component_id"))
    out = sketches.select("doc_id", "n_shingles", "set_id").join(groups, "set_id", "left") \
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table over four-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4)
