"""Small helpers for Spark expressions over documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.session import checkpoint

#: Up to this many rows of per-document facts are broadcast; more are joined by a shuffle.
BROADCAST_ROWS = 100_000
#: Ids of documents don't reach this far.
FIRST_NEW_ID = 1 << 62


def with_text_key(docs: DataFrame) -> DataFrame:
    """(doc_id, text, text_key): rows with the same doc_id and text are the same
    document, so repeated rows and repeated or missing ids stay apart or together
    as they should."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))


def attach(docs: DataFrame, facts: DataFrame) -> DataFrame:
    """Left-join ``facts``, one row per (doc_id, text_key), to ``docs``. When few
    documents have facts, the texts stay where they are."""
    facts = facts.select(*[F.col(c).alias(f"{c}_of") if c in ("doc_id", "text_key") else c for c in facts.columns])
    if facts.count() <= BROADCAST_ROWS:
        facts = F.broadcast(facts)
    same = F.col("doc_id").eqNullSafe(F.col("doc_id_of")) & (F.col("text_key") == F.col("text_key_of"))
    return docs.join(facts, same, "left").drop("doc_id_of", "text_key_of")


def without_documents(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id and text are both those of a row of ``gone``
    (doc_id, text). A missing doc_id equals a missing one."""
    gone = checkpoint(gone.select(F.col("doc_id").alias("gone_id"), F.xxhash64("text").alias("gone_text")).distinct())
    same = docs["doc_id"].eqNullSafe(gone["gone_id"]) & (F.xxhash64(docs["text"]) == gone["gone_text"])
    return docs.join(F.broadcast(gone) if gone.count() <= 10 * BROADCAST_ROWS else gone, same, "left_anti")


def with_own_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``own_id`` that no two rows share: the doc_id where it is the
    row's alone, else a number above ``FIRST_NEW_ID``."""
    repeated = docs.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL").select(F.col("doc_id").alias("repeated_id"))
    repeated = checkpoint(repeated)
    if repeated.isEmpty():
        return docs.withColumn("own_id", F.col("doc_id").cast("long"))
    marked = docs.join(repeated.withColumn("is_repeated", F.lit(True)), docs["doc_id"].eqNullSafe(repeated["repeated_id"]), "left")
    new = F.lit(FIRST_NEW_ID) + F.monotonically_increasing_id()
    return checkpoint(marked.select(*docs.columns, F.when(F.col("is_repeated"), new).otherwise(F.col("doc_id").cast("long")).alias("own_id")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once. A column that is used inside a
    lambda can otherwise be computed again for every element."""
    return F.get(F.transform(F.array(value), body), F.lit(0))
