"""Align the tokens of two tokenizers over the same texts, to carry what one model knows
about its tokens (probabilities, embeddings) over to another.

Both tokenizers cut a text at byte offsets. Where they cut at the same offset, a group ends,
and its last two tokens are linked:

1. Most tokens correspond one to one. At the current shift between the two lists of end
   offsets, stretches of doubling length are compared as a whole and skipped while equal.
2. Where the lists differ, the one that lags behind moves on until both meet again, which
   gives a new shift.
3. Links are counted over the whole corpus, which tells usual links from chance ones.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lodestar.llm.packing import WORDS, default_tokenizer, merge_ranks
from lodestar.session import checkpoint
from lodestar.sources.tables import read_table

#: At most this many linked pairs (17 bytes each) are broadcast: all of them, or those with
#: a larger share of all links than one in so many. Links of other pairs are joined by a shuffle.
BROADCAST_PAIRS = 1 << 22
#: Documents whose tokens are in memory at once.
_DOCUMENTS = 500


@dataclass
class Tokenizer:
    """Text to ids, and the bytes that each id stands for."""

    encode: Callable[[str], np.ndarray]
    pieces: list[bytes]

    def __post_init__(self):
        self.length = np.array([len(p) for p in self.pieces])

    def tokens(self, text: str, raw: bytes) -> np.ndarray:
        """Ids of ``text``; none if they don't give back ``raw``."""
        ids = self.encode(text)
        return ids if b"".join(map(self.pieces.__getitem__, ids.tolist())) == raw else ids[:0]


@cache
def byte_tokenizer(path: str) -> Tokenizer:
    """A byte-level vocabulary. Its special tokens are plain text here."""
    with open(path, encoding="utf-8") as file:
        ranks = merge_ranks(json.load(file))
    if ranks is None:
        raise ValueError(f"{path} is no plain byte-level vocabulary")
    pieces = [b""] * (max(ranks.values()) + 1)
    for piece, i in ranks.items():
        pieces[i] = piece
    encoding = tiktoken.Encoding(path, pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    return Tokenizer(lambda text: encoding.encode_to_numpy(text).astype(np.int64), pieces)


@cache
def piece_tokenizer(path: str) -> Tokenizer:
    """A sentencepiece model, which puts a space before the text by itself."""
    model = SentencePieceProcessor(model_file=path)
    pieces = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
              for i in range(model.get_piece_size())]
    return Tokenizer(lambda text: np.array(model.encode(text, num_threads=1), np.int64), pieces)


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and in ``b`` of the offsets that both have. Both rise, and end
    with the same offset."""
    one, a_bytes, b_bytes, a_ends, b_ends = a.itemsize, a.tobytes(), b.tobytes(), a.tolist(), b.tolist()
    size, at, shift = len(a_bytes), 0, 0  # all three in bytes
    stretches = []
    while at < size:
        start, step = at, one
        while a_bytes[at:at + step] == b_bytes[at + shift:at + shift + step] and at + step <= size:
            at += step
            step *= 2
        while step > one:
            step //= 2
            if a_bytes[at:at + step] == b_bytes[at + shift:at + shift + step] and at + step <= size:
                at += step
        stretches.append((start, shift, at - start))
        if at < size:
            i, j = at // one, (at + shift) // one
            x, y = a_ends[i], b_ends[j]
            while x != y:
                if x < y:
                    i += 1
                    x = a_ends[i]
                else:
                    j += 1
                    y = b_ends[j]
            at, shift = i * one, (j - i) * one
    first, shift, length = np.array(stretches, np.int64).reshape(-1, 3).T // one
    in_a = np.arange(length.sum()) + np.repeat(first - np.cumsum(length) + length, length)
    return in_a, in_a + np.repeat(shift, length)


@cache
def _decimals(n: int) -> np.ndarray:
    """The digits of each number below ``n``, after zero bytes up to the same length."""
    power = 10 ** np.arange(len(str(n)) - 1, -1, -1)
    number = np.arange(n)[:, None]
    return np.where((number >= power) | (power == 1), number // power % 10 + ord("0"), 0).astype(np.uint8)


def write_groups(a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray) -> bytes:
    """Groups as ``a1,a2|b1;a3|b2,b3``: ids of both tokenizers, cut after the given positions."""
    if not len(a_cuts):
        return b""
    ids, comma = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    a_group = np.searchsorted(a_cuts, np.arange(len(a)))
    b_group = np.searchsorted(b_cuts, np.arange(len(b)))
    a_at, b_at = np.arange(len(a)) + np.append(0, b_cuts + 1)[a_group], np.arange(len(b)) + (a_cuts + 1)[b_group]
    ids[a_at], ids[b_at] = a, b
    comma[a_at[a_cuts]], comma[b_at[b_cuts]] = ord("|"), ord(";")
    written = np.column_stack([_decimals(1 << int(ids.max()).bit_length())[ids], comma])
    return written[written > 0][:-1].tobytes()


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, _DOCUMENTS) for batch in batches for at in range(0, batch.num_rows, _DOCUMENTS))


def _aligned(docs: DataFrame, vocabulary: str, model: str, keep_groups: bool) -> tuple[DataFrame, int]:
    """One row for each document with its links as numbers ``a * n + b``, and n."""
    sizes = len(byte_tokenizer(vocabulary).pieces), len(piece_tokenizer(model).pieces)
    narrow = np.uint32 if sizes[0] * sizes[1] < 1 << 32 else np.uint64
    names = ["doc_id", "n_a", "n_b", "n_groups", "links", "groups_sha256", "groups"][:7 if keep_groups else 6]
    types = dict(zip(names, [pa.int64()] * 4 + [pa.binary(), pa.string(), pa.string()]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = byte_tokenizer(vocabulary), piece_tokenizer(model)
        for batch in _portions(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text = text.as_py() or ""
                raw = f" {text}".encode()
                a, b = (first.tokens(f" {text}", raw), second.tokens(text, raw)) if text else (np.zeros(0, np.int64),) * 2
                if not len(a) or not len(b):
                    a = b = a[:0]
                a_cuts, b_cuts = common_ends(np.cumsum(first.length[a]), np.cumsum(second.length[b]))
                links = (a[a_cuts] * sizes[1] + b[b_cuts]).astype(narrow).tobytes()
                groups = write_groups(a, b, a_cuts, b_cuts)
                rows.append((doc_id, len(a), len(b), len(a_cuts), links, sha256(groups).hexdigest() if groups else "", groups.decode() if keep_groups else None))
            yield pa.record_batch([pa.array(c, types[n]) for n, c in zip(names, zip(*rows))], names=names)

    schema = "doc_id long, n_a long, n_b long, n_groups long, links binary, groups_sha256 string" + ", groups string" * keep_groups
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema), sizes[1]


def _read_links(column: pa.Array, n_links: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All links of a batch, and the row of each."""
    count = n_links.to_numpy()
    data = b"".join(column.to_pylist())
    kind = np.uint32 if len(data) == 4 * count.sum() else np.uint64
    return np.frombuffer(data, kind).astype(np.int64), np.repeat(np.arange(len(count)), count)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _portions(batches):
        pair, n = np.unique(_read_links(batch.column("links"), batch.column("n_groups"))[0], return_counts=True)
        yield pa.record_batch({"pair": pair, "n": n})


def align_tokens(docs: DataFrame, vocabulary: str, model: str, keep_groups: bool = False, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """Align the tokens of ``docs`` (doc_id, text) under a byte-level ``vocabulary`` (a) and
    a sentencepiece ``model`` (b); one row for each input row.

    Returns (doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256[, groups]).
    ``groups`` lists the ids of both, ``a1,a2|b1;a3|b2,b3``. A pair's count is the number of
    links in all of ``docs`` between its two ids: ``count_sum`` adds it up over the links, and
    ``n_best`` counts links with no more frequent partner for their b id.

    Texts that are null or empty, or that a tokenizer can't give back byte for byte, have no
    tokens: zeros and empty strings.
    """
    aligned, n_pieces = _aligned(docs, vocabulary, model, keep_groups)
    rows = checkpoint(aligned.withColumn("row", F.monotonically_increasing_id()))
    best = F.col("n") == F.max("n").over(Window.partitionBy(F.col("pair") % n_pieces))
    pairs = checkpoint(rows.select("links", "n_groups").mapInArrow(_count_pairs, "pair long, n long")
                       .groupBy("pair").agg(F.sum("n").alias("n")).withColumn("best", best.cast("long")))
    size = pairs.agg(F.count("*").alias("pairs"), F.sum("n").alias("links")).first()
    all_known = size.pairs <= broadcast_pairs
    known = (pairs if all_known else pairs.filter(F.col("n") * broadcast_pairs > size.links)).toArrow().sort_by("pair")
    table = docs.sparkSession.sparkContext.broadcast([known[c].to_numpy() for c in ("pair", "n", "best")])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, n, best = table.value
        for batch in _portions(batches):
            link, row = _read_links(batch.column("links"), batch.column("n_groups"))
            at = np.minimum(np.searchsorted(pair, link), max(len(pair) - 1, 0))
            found = pair[at] == link if len(pair) else np.zeros(len(link), bool)
            add = lambda x: np.bincount(row[found], x[at[found]], batch.num_rows).astype(np.int64)
            rare = np.append(0, np.cumsum(np.bincount(row[~found], minlength=batch.num_rows)))
            yield batch.drop_columns(["links"]).append_column("known_best", pa.array(add(best))).append_column("known_sum", pa.array(add(n))) \
                .append_column("rare", pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(link[~found])))

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.drop("links").schema)
    scored = rows.select(*[c for c in rows.columns if c != "links"], "links") \
        .mapInArrow(look_up, f"{fields}, known_best long, known_sum long, rare array<long>")
    n_best, count_sum = F.col("known_best"), F.col("known_sum")
    if not all_known:
        scored = checkpoint(scored)
        rare = scored.select("row", F.explode("rare").alias("pair")).join(pairs, "pair") \
            .groupBy("row").agg(F.sum("best").alias("rare_best"), F.sum("n").alias("rare_sum"))
        scored = scored.join(rare, "row", "left")
        n_best, count_sum = n_best + F.coalesce("rare_best", F.lit(0)), count_sum + F.coalesce("rare_sum", F.lit(0))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), n_best.alias("n_best"),
                         count_sum.alias("count_sum"), "groups_sha256", *["groups"] * keep_groups)


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, aligned under the two default tokenizers."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return align_tokens(read_table(spark, data_dir, "documents"), default_tokenizer(), model)
