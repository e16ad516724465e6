"""Language of a text from averaged subword embeddings.

Every run of three and of four bytes of the lower-cased text is hashed to an
embedding; a linear softmax over their average gives the language. Both parts are
trained by stochastic gradient descent on a bounded sample. For scoring, embedding
and classifier are multiplied out to one small table of per-subword logits.
A temperature fitted on unseen sample rows calibrates the probabilities, and the
same rows set the score below which a prediction should be rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.hashing import TextBlock, text_blocks
from lodestar.sources.tables import read_table

BUCKETS, WIDTH = 1 << 16, 16
#: The training sample has this many documents at most.
SAMPLE_DOCUMENTS = 4_000
PASSES, RATE = 5, 2.0
#: Share of right predictions on unseen rows that the rejection score gives up.
REJECTED_SHARE = 0.01
UNKNOWN = "und"

_ASCII_LETTER = np.zeros(256, dtype=bool)
_ASCII_LETTER[97:123] = True


@dataclass
class LanguageModel:
    languages: list[str]
    logits: np.ndarray  # BUCKETS x languages
    bias: np.ndarray
    temperature: float
    reject_below: float


def subwords(block: TextBlock) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(first, buckets) for each subword length; ``first`` has each document's
    start among the buckets. Documents shorter than a subword have none."""
    data = block.data.astype(np.uint32)
    for size in (3, 4):
        count = np.maximum(np.diff(block.offsets) - size + 1, 0)
        code = np.zeros(max(len(data) - size + 1, 0), dtype=np.uint32)
        for k in range(size):
            code = (code << np.uint32(8)) | data[k:k + len(code)]
        inside = np.ones(len(code), dtype=bool)
        for cut in block.offsets[1:-1]:
            inside[max(cut - size + 1, 0):cut] = False
        yield (np.concatenate([[0], np.cumsum(count)]),
               (code[inside] * np.uint32(0x9E3779B1 + 2 * size)) >> np.uint32(16))


def _examples(column: pa.ChunkedArray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(buckets, shares) of each text."""
    out = []
    for block in text_blocks(column):
        parts = list(subwords(block))
        for i in range(len(block.offsets) - 1):
            found = np.concatenate([b[f[i]:f[i + 1]] for f, b in parts])
            at, n = np.unique(found, return_counts=True)
            out.append((at, (n / max(len(found), 1)).astype(np.float32)))
    return out


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, n_labels: int) -> tuple[np.ndarray, np.ndarray]:
    """SGD over embeddings and softmax weights; returns logits per bucket, and bias."""
    rng = np.random.default_rng(7)
    vectors = rng.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
    weights = rng.normal(0, 0.1, (WIDTH, n_labels)).astype(np.float32)
    bias = np.zeros(n_labels, dtype=np.float32)
    steps = PASSES * len(examples)
    for step in range(steps):
        i = step % len(examples)
        at, share = examples[i]
        mean = share @ vectors[at]
        slope = _softmax(mean @ weights + bias)
        slope[labels[i]] -= 1
        rate = RATE * (1 - step / steps)
        back = weights @ slope
        weights -= rate * np.outer(mean, slope)
        bias -= 0.1 * rate * slope
        vectors[at] -= rate * share[:, None] * back * min(len(at), 100)
    return vectors @ weights, bias


def train_language(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Learn from at most ``sample`` rows of (doc_id, text, lang) with a language,
    chosen by a hash of doc_id and read by one task. Without any the model knows no
    language."""
    chosen = docs.filter("doc_id IS NOT NULL AND lang IS NOT NULL").groupBy("doc_id").agg(F.min("lang").alias("label")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def learn(table: pa.Table) -> pa.Table:
        table = table.take(np.argsort(table.column("doc_id").to_numpy() * 0x9E3779B1 % 1000003, kind="stable"))
        names = sorted(set(table.column("label").to_pylist()))
        labels = np.array([names.index(x) for x in table.column("label").to_pylist()])
        examples = _examples(table.column("text"))
        test = np.arange(len(labels)) % 5 == 4
        logits, bias = fit([x for x, t in zip(examples, test) if not t], labels[~test], len(names))
        raw = np.array([share @ logits[at] + bias for (at, share), t in zip(examples, test) if t]).reshape(-1, len(names))
        truth = labels[test]
        temperatures = np.geomspace(0.1, 10, 41)
        losses = [-np.log(_softmax(raw / t)[np.arange(len(truth)), truth] + 1e-12).sum() for t in temperatures]
        temperature = float(temperatures[int(np.argmin(losses))]) if len(truth) else 1.0
        scores = _softmax(raw / temperature)
        right = scores.max(axis=1)[scores.argmax(axis=1) == truth] if len(truth) else np.zeros(0)
        reject = float(np.quantile(right, REJECTED_SHARE)) if len(right) else 0.0
        return pa.table({"languages": [names], "logits": [logits.astype(np.float32).tobytes()],
                         "bias": [bias.tobytes()], "temperature": [temperature], "reject_below": [reject]})

    found = rows.groupBy().applyInArrow(
        learn, "languages array<string>, logits binary, bias binary, temperature double, reject_below double").first()
    if found is None:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0, np.float32), 1.0, 0.0)
    n = len(found["languages"])
    return LanguageModel(list(found["languages"]), np.frombuffer(found["logits"], np.float32).reshape(-1, n),
                         np.frombuffer(found["bias"], np.float32), found["temperature"], found["reject_below"])


def _has_letter(block: TextBlock, texts: pa.Array) -> np.ndarray:
    count = np.concatenate([[0], np.cumsum(_ASCII_LETTER[block.data])])
    found = np.diff(count[block.offsets]) > 0
    for i in np.flatnonzero(~found & (np.diff(block.offsets) > 0)):
        found[i] = any(map(str.isalpha, texts[block.row + int(i)].as_py()))
    return found


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, accepted) for every row of ``docs``. Texts that are
    null or have no letter get ``und`` with score 0, as do all texts if the model knows no
    language. ``accepted`` is false where the
    score is below the calibrated rejection score."""
    if not model.languages:
        return docs.select(F.col("doc_id").cast("long"), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    names = np.array([*model.languages, UNKNOWN], dtype=object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for block in text_blocks(texts):
                n = len(block.offsets) - 1
                total, count = np.zeros((n, len(model.languages))), np.zeros(n)
                for first, buckets in subwords(block):
                    full = np.flatnonzero(np.diff(first))
                    if len(full):
                        total[full] += np.add.reduceat(model.logits[buckets], first[:-1][full], axis=0)
                    count += np.diff(first)
                share = _softmax((total / np.maximum(count, 1)[:, None] + model.bias) / model.temperature)
                known = _has_letter(block, texts)
                score = np.where(known, share.max(axis=1), 0.0)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(block.row, n),
                    "lang_pred": pa.array(names[np.where(known, share.argmax(axis=1), len(names) - 1)], pa.string()),
                    "score": score, "accepted": known & (score >= model.reject_below)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, accepted boolean")


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; every third document is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language(docs.filter(~_held_out()))
    return predict_language(docs, model).select("doc_id", _held_out().alias("held_out"), "lang_pred", "score", "accepted")
