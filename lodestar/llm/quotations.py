"""Conversations rebuilt from messages that quote each other.

Lines that start with ``>`` are quotations; the number of marks is their level. Every
quoted line of level one is normalised, hashed and joined to the latest earlier
message of the thread that wrote the same line. The message with most matches is the one that was
answered. Following these links gives each message its root and its depth, so
sorting a thread by (root, depth, message_id) puts replies after what they answer.

Everything runs as Spark expressions, and no thread is gathered in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.session import checkpoint

MARKS = r"^\s*((?:>\s?)+)"


def _level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 1), r"\s", ""))


def _lines(messages: DataFrame) -> DataFrame:
    """(thread_id, message_id, level, line) with the 64-bit hash of each non-blank line."""
    lines = messages.select("thread_id", "message_id", F.explode(F.split("text", r"\r?\n")).alias("raw"))
    words = F.trim(F.regexp_replace(F.lower(F.regexp_replace("raw", MARKS, "")), r"\s+", " "))
    return lines.select("thread_id", "message_id", _level(F.col("raw")).alias("level"), words.alias("words")) \
        .filter("words <> ''").select("thread_id", "message_id", "level", F.xxhash64("words").alias("line")).distinct()


def answered_messages(messages: DataFrame) -> DataFrame:
    """(thread_id, message_id, reply_to, quoted_lines) for messages whose quotations were found."""
    lines = _lines(messages.filter("thread_id IS NOT NULL AND message_id IS NOT NULL"))
    earlier = Window.partitionBy("thread_id", "line").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    source = F.last(F.when(F.col("level") == 0, F.col("message_id")), ignorenulls=True).over(earlier)
    found = lines.filter("level <= 1").withColumn("source", source).filter("level = 1 AND source IS NOT NULL")
    votes = found.groupBy("thread_id", "message_id", "source").agg(F.count("*").alias("lines"))
    return votes.groupBy("thread_id", "message_id").agg(F.max(F.struct("lines", "source")).alias("best")) \
        .select("thread_id", "message_id", F.col("best.source").alias("reply_to"), F.col("best.lines").alias("quoted_lines"))


def conversation_roots(answers: DataFrame) -> DataFrame:
    """(thread_id, message_id, reply_to, up, depth, ended) for every answer, with the root of
    its conversation in ``up``.

    Each pass doubles the distance that the open answers look back; an answer leaves the
    passes when it has reached its root, so only long conversations take part in many.
    """
    waiting = checkpoint(answers.select("thread_id", "message_id", "reply_to", F.col("reply_to").alias("up"),
                                        F.lit(1).cast("long").alias("depth"), F.lit(False).alias("ended")))
    done = waiting.limit(0)
    while not waiting.isEmpty():
        above = done.unionByName(waiting).select("thread_id", F.col("message_id").alias("up"), F.col("up").alias("next"),
                                                 F.col("depth").alias("more"), F.col("ended").alias("last"))
        # A message that is no answer itself is a root.
        further = checkpoint(waiting.join(above, ["thread_id", "up"], "left").select(
            "thread_id", "message_id", "reply_to", F.coalesce("next", "up").alias("up"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.coalesce("last", F.lit(True)).alias("ended")))
        done, waiting = done.unionByName(further.filter("ended")), further.filter("NOT ended")
    return done


def link_quotations(messages: DataFrame) -> DataFrame:
    """For every row of ``messages`` (thread_id, message_id, author, text): (thread_id,
    message_id, author, reply_to, root, depth, quote_levels, text), where ``text`` is
    without quotations.

    A message that quotes nothing, or nothing that can be found, is the root of its own
    conversation. Rows that repeat a message_id in a thread count as one message. Null
    texts are empty, and rows without ids are roots with a null root.
    """
    keys = ["thread_id", "message_id"]
    chain = conversation_roots(answered_messages(messages))
    lines = F.split(F.coalesce("text", F.lit("")), r"\r?\n")
    own = F.trim(F.array_join(F.filter(lines, lambda x: ~x.rlike(MARKS)), "\n"))
    levels = F.array_max(F.transform(lines, _level))
    return messages.select(*keys, "author", levels.alias("quote_levels"), own.alias("text")).join(chain, keys, "left").select(
        *keys, "author", "reply_to", F.coalesce("up", "message_id").alias("root"), F.coalesce("depth", F.lit(0)).cast("long").alias("depth"),
        "quote_levels", "text")
