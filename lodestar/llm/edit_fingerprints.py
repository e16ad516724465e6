"""Fingerprints that survive edits, from randomised walks over characters.

A walk reads a text from left to right; at each step a random bit, shared by all texts
and drawn from the step and the current character, says whether to move on. Two
texts with a small edit distance meet again soon after each edit, so their walks
agree at most steps: edit distance becomes Hamming distance. The fingerprint keeps
what the walk saw at 128 random steps spread over the whole text, four bits each.
One walk in about fifteen stays apart for long after an edit, so each text has three
independent walks, and the two texts are as alike as their best walk says.
Texts whose fingerprints agree on a band of samples are compared in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.graph import connected_components
from lodestar.llm.hashing import mix
from lodestar.sources.tables import read_table

WALKS, SAMPLES, CONTEXT, BAND = 3, 128, 8, 8
_PERIOD = 1024
_MOVES = np.random.default_rng(5).integers(0, 2, (WALKS, _PERIOD, 256)).astype(np.int64)
_MOVES[:, :, 0] = 0  # the end of a text holds the walk


def _sampled_steps(last: int) -> dict[int, list[int]]:
    """The samples that are taken anew at each step up to ``last``. The last time a
    sample is taken before a text ends is uniform over the text's steps, and the
    same for texts of about equal length."""
    at: dict[int, list[int]] = {0: list(range(SAMPLES))}
    for sample in range(SAMPLES):
        rng, step = np.random.default_rng([17, sample]), 0
        while (step := int((step + 1) / (1 - rng.random()))) <= last:
            at.setdefault(step, []).append(sample)
    return at


def fingerprints(texts: list[str]) -> np.ndarray:
    """(texts, 3 * 128) samples of four bits, one walk after the other; an empty text gives zeros."""
    size = np.array([len(t) for t in texts], dtype=np.int64)
    start = np.concatenate([[0], np.cumsum(size + CONTEXT)])
    codes = np.zeros(start[-1] + CONTEXT, dtype=np.uint8)
    for a, text in zip(start, texts):
        codes[a:a + len(text)] = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32) % 255 + 1
    steps = _sampled_steps(4 * int(size.max(initial=0)) + 64)
    return np.concatenate([_walk(codes, start, size, steps, moves) for moves in _MOVES], axis=1)


def _walk(codes: np.ndarray, start: np.ndarray, size: np.ndarray, steps: dict[int, list[int]], moves: np.ndarray) -> np.ndarray:
    """What one walk sees of each text."""
    out = np.zeros((len(size), SAMPLES), dtype=np.uint8)
    lane = np.flatnonzero(size)
    at, end = start[lane], start[lane] + size[lane]
    step = 0
    while len(lane):
        if step in steps:
            on = np.flatnonzero(at < end)
            seen = np.zeros(len(on), dtype=np.uint64)
            for k in range(CONTEXT):
                seen = (seen << np.uint64(8)) | codes[at[on] + k]
            for sample in steps[step]:
                out[lane[on], sample] = mix(seen + np.uint64(sample)) >> np.uint64(60)
        at += moves[step % _PERIOD][codes[at]]
        step += 1
        if step % 256 == 0:
            on = at < end
            if on.mean() < 0.9:
                lane, at, end = lane[on], at[on], end[on]
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal samples of the best walk, corrected for chance, from 0 to 1."""
    equal = (a == b).reshape(-1, WALKS, SAMPLES).mean(axis=2).max(axis=1)
    return np.clip((equal - 1 / 16) * 16 / 15, 0, 1)


def as_hex(prints: np.ndarray) -> pa.Array:
    digits = np.frombuffer(b"0123456789abcdef", np.uint8)[prints]
    return pa.array([row.tobytes().decode() for row in digits], pa.string())


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) for every row of ``docs`` (doc_id, text); null is empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "fingerprint": as_hex(fingerprints(texts))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint string")


def _likeness(a: str, b: str) -> Column:
    def differing(walk: int) -> Column:
        own = [F.split(F.substring(c, walk * SAMPLES + 1, SAMPLES), "") for c in (a, b)]
        return F.size(F.filter(F.zip_with(*own, lambda x, y: x != y), lambda differs: differs))

    return (1 - F.least(*map(differing, range(WALKS))) / SAMPLES - 1 / 16) * 16 / 15


def edit_groups(prints: DataFrame, least: float = 0.8) -> DataFrame:
    """(doc_id, group) for documents whose fingerprints are alike.

    Fingerprints that agree on one of 48 bands of eight samples are compared with the
    smallest doc_id of that bucket and linked from a likeness of ``least``. ``group`` is
    the smallest doc_id reachable. Equal fingerprints count as one; documents without
    an id are left out.
    """
    nodes = prints.filter("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    bands = nodes.select("node", "fingerprint", F.posexplode(
        F.transform(F.sequence(F.lit(0), F.lit(WALKS * SAMPLES - BAND), F.lit(BAND)), lambda i: F.substring("fingerprint", i + 1, F.lit(BAND)))))
    leads = bands.groupBy("pos", "col").agg(F.min(F.struct("node", "fingerprint")).alias("lead"))
    pairs = bands.join(leads, ["pos", "col"]).filter("node > lead.node") \
        .select(F.col("node").alias("u"), F.col("lead.node").alias("v"), "fingerprint", F.col("lead.fingerprint").alias("other")).distinct()
    components = connected_components(pairs.filter(_likeness("fingerprint", "other") >= least).select("u", "v"))
    named = nodes.join(components, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("group"))
    return prints.filter("doc_id IS NOT NULL").join(named, "fingerprint").select("doc_id", "group")


def with_next_text(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, text, bucket, guest) sorted so that the next document in
    ascending doc_id follows each one within its partition.

    Ids are cut into ranges. The first document of a range also visits the range before
    it as a guest, and the very first one visits the last range.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(docs.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts)))
    bounds = F.array(*[F.lit(int(c)) for c in cuts]).cast("array<long>")
    bucket = F.size(F.filter(bounds, lambda b: b <= F.col("doc_id")))
    bucket = F.when(F.col("doc_id").isNull(), 0).otherwise(bucket)
    ranges = docs.select("doc_id", bucket.alias("bucket"))
    firsts = ranges.groupBy("bucket").agg(F.min(F.struct("doc_id")).alias("first")).orderBy("bucket").collect()
    visits = [(r["first"]["doc_id"], firsts[i - 1]["bucket"]) for i, r in enumerate(firsts)]
    guests = docs.sparkSession.createDataFrame(visits, "first long, visited int")
    own = docs.withColumn("bucket", bucket).withColumn("guest", F.lit(0))
    visiting = docs.join(F.broadcast(guests), F.col("doc_id").eqNullSafe(F.col("first"))) \
        .select("doc_id", "text", F.col("visited").alias("bucket"), F.lit(1).alias("guest"))
    return own.unionByName(visiting).repartition(parts, "bucket").sortWithinPartitions("bucket", "guest", "doc_id", "text")


def edited_likeness(docs: DataFrame) -> DataFrame:
    """How fingerprints react to an edit, for every row of ``docs`` (doc_id, text).

    The edited text has its last half replaced by the start of the next document in
    ascending doc_id; the last document is followed by the first. Returns (doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next). Null texts
    are empty, rows without an id come first, and repeated ids follow each other by text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            held += zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "bucket", "guest")))
            if len(held) > 1:
                yield compare(held)
            held = held[-1:]

    def compare(rows: list[tuple]) -> pa.RecordBatch:
        texts = [t or "" for _, t, _, _ in rows]
        kept = [i for i, row in enumerate(rows[:-1]) if not row[3]]
        edited = [texts[i][:len(texts[i]) - len(texts[i]) // 2] + texts[i + 1][:len(texts[i]) // 2] for i in kept]
        prints, changed = fingerprints(texts), fingerprints(edited)
        own, after = prints[kept], prints[[i + 1 for i in kept]]
        return pa.record_batch({
            "doc_id": pa.array([rows[i][0] for i in kept], pa.int64()), "n_chars": pa.array([len(texts[i]) for i in kept], pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
            "fingerprint": as_hex(own), "edited_fingerprint": as_hex(changed),
            "near_edited": likeness(own, changed), "near_next": likeness(own, after)})

    return with_next_text(docs).mapInArrow(run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                                "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text."""
    return edited_likeness(read_table(spark, data_dir, "documents"))
