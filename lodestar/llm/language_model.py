"""Document log-likelihoods under a gated recurrent language model.

The frequent words, sorted into classes by frequency, are predicted by a recurrent
network with a class-factored softmax: first the class, then the word within it. All
other words form one more class; its words share out the class probability by their
corpus counts (add-one, with one share for unseen words), so every text has a proper
probability. The counts cover every training document and are made by Spark.

The network is trained in NumPy by truncated backpropagation over every training
document. In each round, tasks train copies of it on their own documents; the copies
are averaged, weighted by their tokens, before the next round.
For scoring, many whole documents run side by side, and the state is carried from
window to window until each document ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.hashing import as_long, text_blocks, words
from lodestar.session import checkpoint
from lodestar.sources.tables import read_table

CLASSES, CLASS_WORDS, HIDDEN = 32, 32, 32
HEAD = CLASSES * CLASS_WORDS
PASSES, STREAMS, WINDOW, RATE = 2, 64, 24, 0.05
#: Copies of the network are averaged this often in a pass over the documents.
ROUNDS = 4
#: Training tokens for each copy: with fewer, copies would learn too little between averages.
COPY_TOKENS = 2_000_000
#: Words with at least this share of all tokens travel to every task: at most 500,000 words.
FREQUENT_SHARE = 2e-6
END = np.uint64(0x1E4D0FD0C)  # the token that closes a text
_COUNT_TOKENS = _TRAINED_TOKENS = 1 << 20
_MERGES = 16
_LANES, _SCORED_ROWS = 4096, 1 << 15


@dataclass
class Vocabulary:
    """Corpus counts of frequent words by sorted hash; ``ids`` below HEAD are words
    of the network, HEAD stands for all others."""

    hashes: np.ndarray
    counts: np.ndarray
    ids: np.ndarray
    tokens: int
    types: int
    tail_tokens: int
    tail_types: int

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, counts) of tokens; rare tokens have the id HEAD and count -1."""
        if not len(self.hashes):
            return np.full(len(hashes), HEAD), np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        known = self.hashes[at] == hashes
        return np.where(known, self.ids[at], HEAD), np.where(known, self.counts[at], -1)


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of a column with an end token after each text, and where texts start."""
    parts, sizes = [], []
    for block in text_blocks(column):
        w = words(block)
        parts.append(np.insert(w.hashes, w.first[1:], END))
        sizes.append(np.diff(w.first) + 1)
    return np.concatenate([*parts, np.zeros(0, np.uint64)]), np.concatenate([[0], *sizes]).cumsum().astype(np.int64)


def count_tokens(docs: DataFrame) -> DataFrame:
    """(word, n) for every distinct token of ``docs``, pre-counted in each task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        def counted():
            found, count = np.unique(np.concatenate(waiting), return_counts=True)
            return pa.record_batch({"word": as_long(found), "n": count})
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                waiting += [words(block).hashes, np.full(len(block.offsets) - 1, END)]
                n += len(waiting[-1]) + len(waiting[-2])
                if n >= _COUNT_TOKENS:
                    yield counted()
                    waiting, n = [], 0
        if waiting:
            yield counted()

    return docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def read_vocabulary(counts: DataFrame) -> Vocabulary:
    """Totals, and the frequent words, of a table of token counts."""
    types, tokens = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequent = counts.filter(F.col("n") >= max(1.0, FREQUENT_SHARE * tokens)).toArrow()
    hashes, n = frequent.column("word").to_numpy().view(np.uint64), frequent.column("n").to_numpy()
    best = np.lexsort((hashes, -n))
    ids = np.full(len(n), HEAD)
    ids[best[:HEAD]] = np.arange(min(HEAD, len(n)))
    order = np.argsort(hashes)
    head = int(n[ids < HEAD].sum())
    return Vocabulary(hashes[order], n[order], ids[order], tokens, types, tokens - head, types - min(HEAD, len(n)))


class RecurrentModel:
    """h' = h + z * (g - h), with gate z and candidate g from the last word and h."""

    def __init__(self, parameters: dict[str, np.ndarray]):
        self.p = parameters

    @classmethod
    def start(cls, frequency: np.ndarray) -> RecurrentModel:
        """Small random weights; the biases give the corpus frequencies of HEAD + 1 ids."""
        rng = np.random.default_rng(11)
        rand = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        words_, classes = np.log(frequency[:HEAD] + 0.5), frequency[:HEAD].reshape(CLASSES, -1).sum(axis=1)
        both = lambda rows: np.ascontiguousarray(rand(rows, 2, HIDDEN).transpose(1, 0, 2))  # for gates and for candidates
        return cls({"embed": both(HEAD + 1), "state": both(HIDDEN),
                    "class": rand(HIDDEN, CLASSES + 1), "class_bias": np.log(np.append(classes, frequency[HEAD]) + 0.5).astype(np.float32),
                    "word": rand(CLASSES, HIDDEN, CLASS_WORDS), "word_bias": words_.reshape(CLASSES, -1).astype(np.float32)})

    def into_gates(self, last: np.ndarray) -> np.ndarray:
        """What each last word brings into gates (0) and candidates (1)."""
        return np.take(self.p["embed"], last, axis=1)

    @staticmethod
    def next_state(a: np.ndarray, h: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
        """The state after ``h``. ``a``, what goes into gates and candidates, is replaced by their values."""
        z, g = a
        z *= 0.5
        np.tanh(a, out=a)  # the logistic function of x is (1 + tanh(x / 2)) / 2
        z += 1
        z *= 0.5
        out = np.subtract(g, h, out=out)
        out *= z
        out += h
        return out

    def step(self, last: np.ndarray, h: np.ndarray) -> np.ndarray:
        a = self.into_gates(last)
        a += h @ self.p["state"]
        return self.next_state(a, h)

    def log_probabilities(self, h: np.ndarray, target: np.ndarray, slopes: dict | None = None) -> np.ndarray:
        """Natural log probability of each target id given its state. With ``slopes``,
        their gradients are added there, and that of the states is kept as ``h``."""
        p = self.p
        order = np.argsort((target // CLASS_WORDS).astype(np.int16), kind="stable")
        target = target[order]
        of = target // CLASS_WORDS
        cuts = np.searchsorted(of, np.arange(CLASSES + 1)).tolist()
        own = np.ones((len(order), HIDDEN + 1), np.float32)  # the last one takes in the biases
        own[:, :HIDDEN] = h[order]
        classes = np.vstack([p["class"], p["class_bias"]]).T @ own.T
        found = _log_softmax(classes, of, slopes is not None)
        # Words are compared with those of their class only; all classes share the other operations.
        parts = [(c, slice(*cuts[c:c + 2])) for c in range(CLASSES) if cuts[c] < cuts[c + 1]]
        weights = np.concatenate([p["word"], p["word_bias"][:, None]], axis=1).transpose(0, 2, 1).copy()
        inside = np.empty((CLASS_WORDS, cuts[-1]), np.float32)
        for c, part in parts:
            np.matmul(weights[c], own[part].T, out=inside[:, part])
        found[:cuts[-1]] += _log_softmax(inside, target[:cuts[-1]] % CLASS_WORDS, slopes is not None)
        out = np.empty_like(found)
        out[order] = found
        if slopes is not None:
            d, back = classes @ own, classes.T @ p["class"].T
            slopes["class"], slopes["class_bias"] = d[:, :-1].T, d[:, -1]
            d = np.zeros_like(weights)
            for c, part in parts:
                np.matmul(inside[:, part], own[part], out=d[c])
                back[part] += inside[:, part].T @ weights[c, :, :-1]
            slopes["word"], slopes["word_bias"] = d[:, :, :-1].transpose(0, 2, 1), d[:, :, -1]
            slopes["h"] = np.empty_like(back)
            slopes["h"][order] = back
        return out


def _log_softmax(logits: np.ndarray, target: np.ndarray, slopes: bool) -> np.ndarray:
    """Log probability of the target in each column. With ``slopes``, ``logits`` then hold the gradients of its negative."""
    columns = np.arange(len(target))
    logits -= logits.max(axis=0)
    out = logits[target, columns]
    np.exp(logits, out=logits)
    total = logits.sum(axis=0)
    if slopes:
        logits /= total
        logits[target, columns] -= 1
    return out - np.log(total)


def _summed_by_word(slopes: np.ndarray, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words among ``inputs`` and the sums of their ``slopes``, of gates and of candidates."""
    order = np.argsort(inputs, kind="stable")
    used, first = np.unique(inputs[order], return_index=True)
    rows = np.concatenate([slopes[0][order], slopes[1][order]], axis=1)
    # Half of all words are in the last class; rows of one word are added faster by a product.
    total = np.empty((len(used), 2 * HIDDEN), np.float32)
    total[-1] = np.ones(len(rows) - first[-1], np.float32) @ rows[first[-1]:]
    if len(used) > 1:
        total[:-1] = np.add.reduceat(rows[:first[-1]], first[:-1], axis=0)
    return used, total.reshape(-1, 2, HIDDEN).transpose(1, 0, 2)


def train_network(model: RecurrentModel, squares: dict[str, np.ndarray], ids: np.ndarray, end: int) -> None:
    """Truncated backpropagation over the token ids of many texts, each closed by ``end``.
    The texts are read once, as parallel streams; states restart at each text. The
    parameters and their summed ``squares`` of slopes change in place."""
    p = model.p
    length = -(-len(ids) // (STREAMS * WINDOW)) * WINDOW
    stream = np.full(STREAMS * length, end, np.int16)
    stream[:len(ids)] = ids
    stream = np.ascontiguousarray(stream.reshape(STREAMS, length).T)
    real = np.ascontiguousarray((np.arange(STREAMS * length) < len(ids)).reshape(STREAMS, length).T)
    h, last = np.zeros((STREAMS, HIDDEN), np.float32), np.full(STREAMS, end, np.int16)
    before, after = np.empty((2, WINDOW, STREAMS, HIDDEN), np.float32)
    for at in range(0, length, WINDOW):
        target, counted = stream[at:at + WINDOW], real[at:at + WINDOW].ravel()
        counted = slice(None) if counted.all() else np.flatnonzero(counted)
        inputs = np.vstack([last, target[:-1]])
        going = np.repeat((inputs != end).astype(np.float32)[:, :, None], HIDDEN, axis=2)
        gates = model.into_gates(inputs)
        for t in range(WINDOW):
            np.multiply(h, going[t], out=before[t])
            a = gates[:, t]
            a += before[t] @ p["state"]
            h = model.next_state(a, before[t], after[t])
        slopes: dict[str, np.ndarray] = {}
        model.log_probabilities(after.reshape(-1, HIDDEN)[counted], target.ravel()[counted], slopes)
        from_output = np.zeros((WINDOW * STREAMS, HIDDEN), np.float32)
        from_output[counted] = slopes.pop("h")
        from_output = from_output.reshape(WINDOW, STREAMS, HIDDEN)
        # How the new state depends on what goes into gates and candidates; then the slopes of both.
        z, g = gates
        kept = 1 - z
        into = np.stack([(g - before) * z * kept, z * (1 - g * g)])
        back, state = np.zeros_like(h), p["state"].transpose(0, 2, 1).copy()
        for t in reversed(range(WINDOW)):
            d, own = from_output[t], into[:, t]
            d += back
            own *= d
            d *= kept[t]
            by_gate, by_candidate = own @ state
            d += by_gate
            d += by_candidate
            back = np.multiply(d, going[t], out=d)
        into = into.reshape(2, -1, HIDDEN)
        slopes["state"] = before.reshape(-1, HIDDEN).T @ into
        used, embed = _summed_by_word(into, inputs.ravel())
        for k, slope in slopes.items():
            slope = slope / STREAMS
            squares[k] += slope * slope
            p[k] -= RATE * slope / np.sqrt(squares[k])
        embed /= STREAMS  # words that did not occur have no slope
        own = squares["embed"][:, used] + embed * embed
        squares["embed"][:, used] = own
        p["embed"][:, used] -= RATE * embed / np.sqrt(own)
        last = target[-1]


def _named(flat: np.ndarray, like: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Views of ``flat`` with the names and shapes of ``like``."""
    cuts = np.cumsum([v.size for v in like.values()])[:-1]
    return {k: part.reshape(v.shape) for (k, v), part in zip(like.items(), np.split(flat, cuts))}


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row with the mean of the rows (tokens, state), weighted by tokens."""
    total, tokens = np.zeros(1), 0
    for batch in batches:
        for n, state in zip(batch.column("tokens").to_pylist(), batch.column("state")):
            total, tokens = total + float(n) * np.frombuffer(state.as_buffer(), np.float32), tokens + n
    if tokens:
        yield pa.record_batch({"tokens": [tokens], "state": [(total / tokens).astype(np.float32).tobytes()]})


def _encoded(docs: DataFrame, known: Vocabulary) -> DataFrame:
    """The token ids of the texts, each closed by an end token, in pieces by the round (turn) that learns from them.
    They are kept, because every pass needs them and texts take several times their space."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, starts = _tokens(batch.column("text"))
            ids = known.find(hashes)[0].astype(np.int16)
            turn = np.repeat(batch.column("turn").to_numpy(), np.diff(starts))
            for i in range(ROUNDS):
                own = ids[turn == i]
                for a in range(0, len(own), _TRAINED_TOKENS):
                    yield pa.record_batch({"turn": [i], "ids": [own[a:a + _TRAINED_TOKENS].tobytes()]})

    turn = F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS))
    return checkpoint(docs.select(turn.alias("turn"), "text").mapInArrow(run, "turn long, ids binary"))


def train_language_model(docs: DataFrame, vocabulary: Vocabulary) -> RecurrentModel:
    """Train on every row of ``docs`` (doc_id, text), in parallel."""
    end = int(vocabulary.find(np.array([END]))[0][0])
    frequency = np.zeros(HEAD + 1)
    np.add.at(frequency, vocabulary.ids, vocabulary.counts)
    frequency[HEAD] = vocabulary.tail_tokens
    top = vocabulary.ids < HEAD
    known = replace(vocabulary, hashes=vocabulary.hashes[top], counts=vocabulary.counts[top], ids=vocabulary.ids[top])
    like = RecurrentModel.start(frequency).p
    start = np.concatenate([v.ravel() for v in like.values()])
    state = np.stack([start, np.full_like(start, 1e-4)])  # parameters, summed squares of their slopes
    shapes = {k: np.empty(v.shape, np.bool_) for k, v in like.items()}

    def trainer(state: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, waiting, n, tokens = state.copy(), [], 0, 0
            model, squares = RecurrentModel(_named(own[0], shapes)), _named(own[1], shapes)
            for batch in batches:
                for ids in batch.column("ids"):
                    waiting.append(np.frombuffer(ids.as_buffer(), np.int16))
                    n, tokens = n + len(waiting[-1]), tokens + len(waiting[-1])
                    if n >= _TRAINED_TOKENS:
                        train_network(model, squares, np.concatenate(waiting), end)
                        waiting, n = [], 0
            if n:
                train_network(model, squares, np.concatenate(waiting), end)
            if tokens:
                yield pa.record_batch({"tokens": [tokens], "state": [own.tobytes()]})
        return run

    schema, copies = "tokens long, state binary", max(1, vocabulary.tokens // COPY_TOKENS)
    encoded = _encoded(docs, known)
    for i in range(PASSES * ROUNDS):
        trained = encoded.filter(F.col("turn") == i % ROUNDS).select("ids").coalesce(copies).mapInArrow(trainer(state), schema)
        if copies > 4 * _MERGES:  # fewer, of less than 1 MB each, are averaged directly
            trained = trained.repartition(_MERGES).mapInArrow(_average, schema)
        for mean in _average(iter(trained.toArrow().to_batches())):
            state = np.frombuffer(mean.column("state")[0].as_buffer(), np.float32).reshape(state.shape)
    return RecurrentModel(_named(state[0], like))


def network_scores(ids: np.ndarray, starts: np.ndarray, end: int, model: RecurrentModel) -> np.ndarray:
    """Natural log probability of each document ``ids[starts[i]:starts[i + 1]]``."""
    length = np.diff(starts)
    out = np.zeros(len(length))
    longest = np.argsort(-length, kind="stable")
    for lane in range(0, len(longest), _LANES):
        docs = longest[lane:lane + _LANES]
        first, steps = starts[docs], length[docs]
        h, last = np.zeros((len(docs), HIDDEN), np.float32), np.full(len(docs), end)
        states, targets, owners, rows = [], [], [], 0
        running = np.searchsorted(-steps, -np.arange(steps[0]), side="left")  # documents longer than t
        for t, n in enumerate(running):
            h = model.step(last[:n], h[:n])
            last = ids[first[:n] + t]
            states.append(h)
            targets.append(last)
            owners.append(docs[:n])
            rows += n
            if rows >= _SCORED_ROWS or t == len(running) - 1:
                found = model.log_probabilities(np.concatenate(states), np.concatenate(targets))
                out += np.bincount(np.concatenate(owners), weights=found, minlength=len(out))
                states, targets, owners, rows = [], [], [], 0
    return out


def score_documents(docs: DataFrame, counts: DataFrame, vocabulary: Vocabulary, model: RecurrentModel) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) for every row of ``docs``.

    ``score`` is the log10 probability of the whole text and its end under the model,
    ``base_score`` that under add-one word frequencies; ``n_known`` counts tokens seen in
    training. A null text counts as empty and has the end token alone.
    """
    v = vocabulary
    end = int(v.find(np.array([END]))[0][0])
    base_total, tail_total = np.log10(v.tokens + v.types + 1), np.log10(v.tail_tokens + v.tail_types + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, starts = _tokens(batch.column("text"))
            if not len(hashes):
                continue
            ids, count = v.find(hashes)
            rare = count < 0
            add = lambda x: np.add.reduceat(x, starts[:-1])
            share = np.log10(np.maximum(count, 0) + 1)
            tail = ids == HEAD
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_tokens": np.diff(starts), "n_known": add((~rare).astype(np.int64)),
                "base_score": add(share - base_total),
                "score": network_scores(ids, starts, end, model) / np.log(10) + add(np.where(tail, share - tail_total, 0.0)),
                "rare": pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(add(rare.astype(np.int64)))), pa.int32()),
                                                 pa.array(as_long(hashes[rare])))})

    rows = checkpoint(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<long>")
        .withColumn("row", F.monotonically_increasing_id()))
    rare = rows.select("row", F.explode("rare").alias("word")).join(counts, "word") \
        .groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("share"), F.count("*").alias("known"))
    share = F.coalesce("share", F.lit(0.0))
    return rows.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        (F.col("base_score") + share).alias("base_score"), (F.col("score") + share).alias("score"))


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood of every document; every seventh is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    training = docs.filter(~_held_out())
    counts = checkpoint(count_tokens(training))
    vocabulary = read_vocabulary(counts)
    scores = score_documents(docs, counts, vocabulary, train_language_model(training, vocabulary))
    return scores.select("doc_id", _held_out().alias("held_out"), "n_tokens", "n_known",
                         F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), "base_score", "score")
