"""Clean a document table and pack it into training sequences.

The stages run in order, each on what the one before it kept:

1. toxicity: documents that the toxicity model rejects go.
2. near_duplicates: one document of each near-duplicate group stays.
3. decontamination: documents with passages of the benchmark go.
4. secrets: credentials in the texts are masked.
5. packing: the texts are tokenised and packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.decontamination import WINDOW, benchmark_windows, find_contamination
from lodestar.llm.keys import with_own_ids, without_documents
from lodestar.llm.near_dups import BROADCAST_IDS, near_duplicates
from lodestar.llm.packing import default_tokenizer, pack_documents
from lodestar.llm.secrets import redact_secrets
from lodestar.llm.toxicity import drop_toxic, train_on_labels
from lodestar.session import checkpoint
from lodestar.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score as toxic."""
    return drop_toxic(docs, train_on_labels(spark, docs, data_dir))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of every group of texts that share 80 % of their five-word shingles: the
    one with the smallest doc_id. Different texts with the same doc_id, or without one, are
    documents of their own."""
    docs = with_own_ids(docs)
    groups = near_duplicates(docs.select(F.col("own_id").alias("doc_id"), "text"))
    copies = checkpoint(groups.filter(~F.col("kept")).select(F.col("doc_id").alias("own_id")))
    return docs.join(F.broadcast(copies) if copies.count() <= BROADCAST_IDS else copies, "own_id", "left_anti").drop("own_id")


def remove_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain ten or more words in a row of a benchmark text. Shorter
    benchmark texts, such as "Yes", are no evidence."""
    benchmark = read_table(spark, data_dir, "benchmark")
    telling = benchmark_windows(benchmark).filter(F.col("size") >= WINDOW).select("item_id")
    found = find_contamination(docs, benchmark.join(telling, "item_id", "left_semi"))
    return without_documents(docs, found.filter("n_hit > 0"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials by a mask; every document stays."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document in sequences of 2,048 tokens."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packing."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = checkpoint(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
