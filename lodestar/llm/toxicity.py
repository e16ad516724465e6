"""Toxicity scores from a sparse logistic regression over word n-grams.

Features are hashed words, word pairs and pairs with one word between them
(skip-grams), and word stems of four and five bytes, so that inflected forms share
a weight; a document has each feature at most once. The weights are learned by
FTRL-proximal: every coordinate has its own learning rate, and the L1 term keeps
uninformative coordinates at exactly zero. What remains is a short list of
weights that travels to the scoring tasks, which read whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.hashing import Words, mix, text_blocks, words
from lodestar.sources.tables import read_table

DIMENSIONS = 1 << 20
#: The training sample has this many labelled documents at most.
SAMPLE_DOCUMENTS = 16_000
PASSES = 4
RATE, SMOOTH, L1, L2 = 0.3, 1.0, 1.0, 0.0


@dataclass
class Weights:
    """Non-zero weights by feature index, and the intercept."""

    table: np.ndarray  # float32, DIMENSIONS long, zero where nothing was learned
    bias: float


def features(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """(document, feature index) of every word, stem, word pair and skip-gram."""
    h, doc = w.hashes, w.doc
    docs, found = [doc, doc, doc], [h, w.stems(4) ^ np.uint64(4), w.stems(5) ^ np.uint64(5)]
    for gap, salt in ((1, 0x2545F4914F6CDD1D), (2, 0x5851F42D4C957F2D)):
        same = doc[gap:] == doc[:-gap]
        docs.append(doc[gap:][same])
        found.append(h[:-gap][same] * np.uint64(salt) + h[gap:][same])
    return np.concatenate(docs), (mix(np.concatenate(found)) >> np.uint64(44)).astype(np.int64)


def fit_ftrl(examples: list[np.ndarray], labels: np.ndarray, passes: int = PASSES) -> tuple[np.ndarray, float]:
    """FTRL-proximal over documents given as arrays of distinct feature indices."""
    z, n = np.zeros(DIMENSIONS), np.zeros(DIMENSIONS)
    rate = min(max(float(labels.mean()), 1e-3), 1 - 1e-3)
    bias, bias_n = np.log(rate / (1 - rate)), 1.0

    def weights(at):
        zi = z[at]
        w = (np.sign(zi) * L1 - zi) / ((SMOOTH + np.sqrt(n[at])) / RATE + L2)
        return np.where(np.abs(zi) <= L1, 0.0, w)

    for epoch in range(passes):
        for i in np.random.default_rng(epoch).permutation(len(examples)):
            at = examples[i]
            w = weights(at)
            g = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -30, 30))) - labels[i]
            old = n[at]
            z[at] += g - (np.sqrt(old + g * g) - np.sqrt(old)) / RATE * w
            n[at] = old + g * g
            bias_n += g * g
            bias -= RATE * g / np.sqrt(bias_n)
    return weights(slice(None)), bias


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> Weights:
    """Learn from at most ``sample`` labelled documents, chosen by a hash of
    doc_id; the fit is sequential, so this bounded sample is read by one task.
    Only the non-zero weights come back. Without labels every score is below 0.5."""
    known = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        examples = []
        for block in text_blocks(table.column("text")):
            doc, feature = features(words(block))
            keys = np.unique(doc * DIMENSIONS + feature)
            cuts = np.searchsorted(keys, np.arange(len(block.offsets)) * DIMENSIONS)
            examples += [(keys[a:b] % DIMENSIONS).astype(np.int32) for a, b in zip(cuts[:-1], cuts[1:])]
        w, bias = fit_ftrl(examples, table.column("label").to_numpy().astype(float))
        at = np.flatnonzero(w)
        return pa.table({"feature": np.append(at, -1), "weight": np.append(w[at], bias)})

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id") \
        .select("doc_id", "text", F.col("label").cast("int"))
    learned = rows.groupBy().applyInArrow(fit, "feature long, weight double").toArrow()
    at, weight = learned.column("feature").to_numpy(), learned.column("weight").to_numpy()
    table = np.zeros(DIMENSIONS, dtype=np.float32)
    table[at[at >= 0]] = weight[at >= 0]
    return Weights(table, float(weight[at < 0].sum()) if (at < 0).any() else -1.0)


def _scores(column: pa.ChunkedArray | pa.Array, model: Weights) -> np.ndarray:
    out = np.empty(len(column))
    for block in text_blocks(column):
        n = len(block.offsets) - 1
        doc, feature = features(words(block))
        used = np.flatnonzero(model.table[feature])
        keys = np.unique(doc[used] * DIMENSIONS + feature[used])
        total = np.bincount(keys // DIMENSIONS, weights=model.table[keys % DIMENSIONS], minlength=n) + model.bias
        out[block.row:block.row + n] = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
    return out


def score_toxicity(docs: DataFrame, model: Weights) -> DataFrame:
    """(doc_id, score, predicted) for every row of ``docs``; a null or empty text
    scores as the intercept alone. ``predicted`` is 1 from a score of 0.5."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = _scores(batch.column("text"), model)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": scores,
                                   "predicted": (scores >= 0.5).astype(np.int32)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double, predicted int")


def drop_toxic(docs: DataFrame, model: Weights) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores below 0.5."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column(at), model) < 0.5))

    return docs.mapInArrow(run, docs.schema)


def _fold(modulus: int) -> Column:
    """Fold of a document, from the CRC-32 of its doc_id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus, F.lit(1))


def train_on_labels(spark: SparkSession, docs: DataFrame, data_dir: str) -> Weights:
    """Weights from the labels table, leaving every fifth document out for evaluation."""
    return train_toxicity(docs, read_table(spark, data_dir, "labels").filter(_fold(5) != 0))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, marking the documents held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_toxicity(docs, train_on_labels(spark, docs, data_dir))
    return scores.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")
