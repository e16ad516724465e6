"""Every stage of the pipeline keeps clean documents and removes the others, on small rows made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)
rng = np.random.default_rng(21)
WORDS = [f"w{i}" for i in range(500)]


def prose(n: int) -> str:
    return " ".join(rng.choice(WORDS, n))


def frame(spark, rows: list[tuple]):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA)


def texts(df) -> list:
    assert df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A benchmark with a long text and a very short one, and labels for a toxic word."""
    path = tmp_path_factory.mktemp("tables")
    exam = prose(30)
    spark.createDataFrame([(1, exam), (2, "Yes"), (3, None)], "item_id long, text string").write.parquet(str(path / "benchmark.parquet"))
    spark.range(300).selectExpr("id AS doc_id", "0L AS quality", "bigint(id % 4 = 0) AS toxic").write.parquet(str(path / "labels.parquet"))
    return str(path), exam


def test_toxic_documents_go(spark, folder):
    rows = [(i, prose(40) + (" awful" if i % 4 == 0 else "")) for i in range(400)]
    kept = {i for i, _ in texts(STAGES["toxicity"](spark, frame(spark, rows), folder[0]))}
    assert len(kept & set(range(0, 400, 4))) < 10 and len(kept - set(range(0, 400, 4))) > 290


def test_one_of_each_group_stays(spark, folder):
    a, b, c, d = (prose(80) for _ in range(4))
    rows = [(5, a), (3, a + " more"), (7, b), (7, c), (None, b + " x"), (None, d), (None, d), (9, None), (9, None), (8, ""), (4, "short"), (6, "short")]
    kept = texts(STAGES["near_duplicates"](spark, frame(spark, rows), folder[0]))
    assert (3, a + " more") in kept and (4, "short") in kept and (7, c) in kept and (8, "") in kept
    found = [t for _, t in kept]
    assert len(found) == 8 and found.count(d) == 1 and found.count(None) == 2 and (b in found) != (b + " x" in found)


def test_repeated_ids_do_not_matter_to_unique_ones(spark, folder):
    rows = [(i, prose(30)) for i in range(20)]
    assert texts(STAGES["near_duplicates"](spark, frame(spark, rows), folder[0])) == sorted(rows, key=str)


def test_only_documents_with_benchmark_passages_go(spark, folder):
    path, exam = folder
    leak, clean = f"{prose(9)} {' '.join(exam.split()[4:16])} {prose(9)}", "Yes, " + prose(20)
    rows = [(1, leak), (1, clean), (None, leak), (None, clean), (2, clean), (3, None), (4, ""), (5, " ".join(exam.split()[:9]))]
    kept = texts(STAGES["decontamination"](spark, frame(spark, rows), path))
    assert kept == sorted([r for r in rows if r[1] != leak], key=str)


def test_secrets_are_masked_and_documents_packed(spark, folder):
    # The credential is made up for the test.
    rows = [(1, "password: hunter2000 ok"), (1, "fine"), (None, "fine"), (2, None)]
    masked = STAGES["secrets"](spark, frame(spark, rows), folder[0])
    assert texts(masked) == sorted([(1, "[SECRET] ok"), *rows[1:]], key=str)
    assert STAGES["packing"](spark, masked, folder[0]).select("doc_id", "piece").count() == 4


def test_no_documents(spark, folder):
    docs = frame(spark, [])
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder[0]).count() == 0, name
