"""Whole-column text hashing with NumPy, for use inside Arrow tasks.

A text column is walked in blocks of about ``BLOCK_BYTES`` (always whole
documents), so the working arrays stay small whatever the batch size. Words are
the runs of bytes other than space and ``\\t`` to ``\\r``, after lower-casing A-Z.

A word's 64-bit hash is its byte polynomial modulo 2**64, taken for all words at
once from one running sum, then mixed. Equal words always get equal hashes; two
different words collide with a probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD = np.ones(256, dtype=bool)
_WORD[[9, 10, 11, 12, 13, 32]] = False
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


@dataclass
class TextBlock:
    """Whole documents ``row .. row + len(offsets) - 2`` of a column as bytes."""

    row: int
    data: np.ndarray     # uint8, lower-cased A-Z
    offsets: np.ndarray  # document boundaries in ``data``


@dataclass
class Words:
    """All words of a block: their hashes, and the first word of each document."""

    hashes: np.ndarray  # uint64
    first: np.ndarray   # len = documents + 1
    doc: np.ndarray     # document of each word
    starts: np.ndarray  # byte positions in the block
    ends: np.ndarray
    total: np.ndarray   # running sum of the byte polynomial

    def stems(self, size: int) -> np.ndarray:
        """Hashes of the first ``size`` bytes of each word (a shorter word whole)."""
        return _span_hashes(self.total, self.starts, np.minimum(self.starts + size, self.ends))


def _powers(n: int, base: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for ``i < n``."""
    out = np.full(max(n, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(BLOCK_BYTES + 1, _BASE)
_DOWN = _powers(BLOCK_BYTES + 1, pow(_BASE, -1, 1 << 64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if n <= len(_UP):
        return _UP, _DOWN
    return _powers(n, _BASE), _powers(n, pow(_BASE, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def text_blocks(column: pa.Array | pa.ChunkedArray, lower: bool = True) -> Iterator[TextBlock]:
    """Walk a string column in blocks of whole documents; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    n = len(column)
    if n == 0:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        stop = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1
        stop = min(max(stop, row + 1), n)
        part = data[offsets[row]:offsets[stop]]
        yield TextBlock(row, _LOWER[part] if lower else part, offsets[row:stop + 1] - offsets[row])
        row = stop


def _span_hashes(total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    down = _power_tables(len(total))[1]
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def words(block: TextBlock) -> Words:
    """Hash every word of the block."""
    data, offsets = block.data, block.offsets
    n_docs = len(offsets) - 1
    inside = _WORD[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[:-1] = inside
    edge[1:] ^= inside
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    joined = inner[inside[inner] & inside[inner - 1]]  # a word ends and the next begins at a boundary
    cuts = np.flatnonzero(edge)
    if len(joined):
        cuts = np.sort(np.concatenate([cuts, np.repeat(np.unique(joined), 2)]))
    starts, ends = cuts[::2], cuts[1::2]
    up = _power_tables(len(data) + 1)[0]
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=total[1:])
    first = np.searchsorted(starts, offsets)
    return Words(_span_hashes(total, starts, ends), first, np.repeat(np.arange(n_docs), np.diff(first)),
                 starts, ends, total)


def shingles(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words inside a document, and each
    document's first position among them. A shorter, non-empty document gives
    one hash of its whole word sequence."""
    length = np.diff(w.first)
    count = np.where(length >= size, length - size + 1, (length > 0).astype(length.dtype))
    first = np.concatenate([[0], np.cumsum(count)])
    at = np.arange(first[-1]) + np.repeat(w.first[:-1] - first[:-1], count)
    end = np.repeat(w.first[1:], count)
    padded = np.concatenate([w.hashes, np.zeros(size, dtype=np.uint64)])
    out = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + np.where(at + k < end, padded[at + k], np.uint64(k + 1))
    return mix(out), first


def as_long(x: np.ndarray) -> np.ndarray:
    """Reinterpret unsigned 64-bit hashes as Spark longs."""
    return x.view(np.int64)


def word_hash(word: str) -> int:
    """The hash of one word, for lookups outside a column."""
    return int(words(next(text_blocks(pa.array([word])))).hashes[0])
