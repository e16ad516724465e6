"""Token alignment against a plain version that calls both tokenizer libraries directly."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lodestar.llm import token_alignment

SCHEMA = "doc_id long, text string, links string, row int, pair string"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def plain(rows: list[tuple]) -> list[tuple]:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256, groups)"""
    first, second = Tokenizer.from_file(VOCABULARY), SentencePieceProcessor(model_file=MODEL)
    first.encode_special_tokens = True
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letter = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}
    a_bytes = lambda i: bytes(letter[c] for c in first.id_to_token(i))
    b_bytes = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    documents, count = [], Counter()
    for doc_id, text, *_ in rows:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        if any(b"".join(map(read, ids)) != f" {text}".encode() for read, ids in ((a_bytes, a), (b_bytes, b))):
            a = b = []
        a_ends, b_ends = np.cumsum([len(a_bytes(i)) for i in a]), np.cumsum([len(b_bytes(i)) for i in b])
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(a_ends) & set(b_ends)):
            to_i, to_j = int(np.searchsorted(a_ends, end)) + 1, int(np.searchsorted(b_ends, end)) + 1
            groups.append(",".join(map(str, a[i:to_i])) + "|" + ",".join(map(str, b[j:to_j])))
            links.append((a[to_i - 1], b[to_j - 1]))
            i, j = to_i, to_j
        count.update(links)
        documents.append((doc_id, len(a), len(b), links, ";".join(groups)))
    best = Counter()
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    return sorted(((doc_id, n_a, n_b, len(links), len(links), sum(count[x] == best[x[1]] for x in links), sum(count[x] for x in links),
                    sha256(groups.encode()).hexdigest() if groups else "", groups) for doc_id, n_a, n_b, links, groups in documents), key=str)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    alphabet = list("aeiou tnrs") + list("zZ1é.ж,!\n\t😀²")
    texts = [None, "", " ", "a", "Hello world, hello!", "  two  spaces ", "x<|endoftext|>y <s>", "a▁b", "ﬁ ½ ①", "a\0b", "é" * 50, "\n\n\n", "tokens " * 3000]
    texts += ["".join(rng.choice(alphabet, int(n))) for n in rng.integers(1, 300, 60)]
    out = [(i, t, "", 0, "") for i, t in enumerate(texts)]
    return [*out, out[4], (None, "without an id", None, None, None)]


@pytest.mark.parametrize("broadcast_pairs", [token_alignment.BROADCAST_PAIRS, 50])
def test_alignment_equals_a_plain_one(spark, rows, broadcast_pairs):
    found = token_alignment.align_tokens(spark.createDataFrame(rows, SCHEMA), VOCABULARY, MODEL, keep_groups=True, broadcast_pairs=broadcast_pairs)
    assert sorted(map(tuple, found.collect()), key=str) == plain(rows)


def test_no_documents(spark):
    assert token_alignment.align_tokens(spark.createDataFrame([], SCHEMA), VOCABULARY, MODEL).count() == 0


def test_common_ends_of_random_cuts():
    rng = np.random.default_rng(6)
    for share in (0.05, 0.5, 0.95, 1):
        for n in (1, 2, 10, 400):
            a, b = (np.append(np.flatnonzero(rng.random(n) < share), n) for _ in range(2))
            in_a, in_b = token_alignment.common_ends(a, b)
            assert a[in_a].tolist() == b[in_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
