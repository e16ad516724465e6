"""Benchmark passages in training documents, found by winnowing.

Both sides are hashed as runs of five words. From every six consecutive runs only the
smallest hash is kept as a fingerprint, so texts that share ten words in a row
always share a fingerprint, while most hashes are never stored or joined. Documents
that share one with a benchmark item are then checked window by window.

Everything runs as Spark expressions. Words are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.keys import attach, let, with_text_key
from lodestar.session import checkpoint
from lodestar.sources.tables import read_table

WINDOW, GRAM = 10, 5
#: Runs of letters and digits; every character beyond ASCII counts as a letter.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lowered(text: str) -> Column:
    return F.translate(F.coalesce(F.col(text), F.lit("")), _UPPER, _LOWER)


def _word_hashes(text: str) -> Column:
    return F.transform(F.regexp_extract_all(_lowered(text), F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))


def _runs(items: Column, size: int, of: Callable[..., Column]) -> Column:
    """``of`` applied to every run of ``size`` consecutive items; none if there are
    fewer. Items are read one by one, since ``slice`` copies the whole array."""
    last = F.size(items) - size
    runs = F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
                       lambda i: of(*[F.get(items, i + k) for k in range(size)]))
    return F.when(last >= 0, runs).otherwise(F.array().cast("array<long>"))


def fingerprints(words: Column) -> Column:
    """The smallest five-word hash of every six consecutive ones."""
    return let(_runs(words, GRAM, F.xxhash64), lambda grams: F.array_distinct(_runs(grams, WINDOW - GRAM + 1, F.least)))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """(item_id, size, windows, fingerprints) per benchmark text with words. An item
    of fewer than ten words is one window of its own size; its first word is
    its fingerprint."""
    def whole(words: Column) -> Column:
        return F.coalesce(*[F.when(F.size(words) == n, F.array(F.xxhash64(*[F.get(words, F.lit(i)) for i in range(n)])))
                            for n in range(1, WINDOW)])

    def item(words: Column) -> Column:
        short = F.size(words) < WINDOW
        return F.struct(F.least(F.size(words), F.lit(WINDOW)).alias("size"),
                        F.when(short, whole(words)).otherwise(F.array_distinct(_runs(words, WINDOW, F.xxhash64))).alias("windows"),
                        F.when(short, F.slice(words, 1, 1)).otherwise(fingerprints(words)).alias("fingerprints"))

    return benchmark.filter("item_id IS NOT NULL").select("item_id", let(_word_hashes("text"), item).alias("item")) \
        .select("item_id", "item.*").filter("size > 0")


def _occurrences(words: Column, suspects: Column, sizes: list[int]) -> Column:
    """(n_hit, items) of a text, given the benchmark items it may contain."""
    def of_size(size: int) -> Column:
        wanted = F.flatten(F.transform(F.filter(suspects, lambda s: s["size"] == size), lambda s: s["windows"]))

        def hits(own: Column) -> Column:
            return let(F.array_intersect(own, wanted), lambda found: F.struct(found.alias("windows"), F.flatten(F.filter(
                F.transform(own, lambda w, i: F.when(F.array_contains(found, w), F.sequence(i, i + (size - 1)))),
                lambda run: run.isNotNull())).alias("covered")))

        return let(_runs(words, size, F.xxhash64), hits)

    def summary(parts: Column) -> Column:
        present = F.flatten(F.transform(parts, lambda p: p["windows"]))
        return let(present, lambda present: F.struct(
            F.size(F.array_distinct(F.flatten(F.transform(parts, lambda p: p["covered"])))).cast("long").alias("n_hit"),
            F.array_sort(F.array_distinct(F.transform(
                F.filter(suspects, lambda s: F.arrays_overlap(s["windows"], present)),
                lambda s: s["item_id"].cast("string")))).alias("items")))

    return let(F.array(*[of_size(size) for size in sizes]), summary)


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): (doc_id, text, n_words, n_hit, items).

    ``n_hit`` counts the words that lie inside an occurrence of any window of ten
    consecutive words of a benchmark text, ``items`` lists the item_ids with such
    windows in string order. Null and empty texts have no words and no hits; an
    empty benchmark hits nothing. Repeated benchmark rows count once, and rows that
    share an item_id count as one item.
    """
    keyed = with_text_key(docs)
    items = checkpoint(benchmark_windows(benchmark))
    sizes = sorted(r["size"] for r in items.select("size").distinct().collect())
    short = bool(sizes) and sizes[0] < WINDOW

    prints = let(_word_hashes("text"), lambda words: F.array_union(fingerprints(words), words) if short else fingerprints(words))
    hits = keyed.select("doc_id", "text_key", F.explode(prints).alias("print")) \
        .join(items.select(F.explode("fingerprints").alias("print"), "item_id").distinct(), "print") \
        .select("doc_id", "text_key", "item_id").distinct()
    suspects = hits.join(items.drop("fingerprints"), "item_id").groupBy("doc_id", "text_key") \
        .agg(F.collect_list(F.struct("item_id", "size", "windows")).alias("suspects"))

    none = F.struct(F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"))
    found = F.when(F.col("suspects").isNull(), none).otherwise(
        let(_word_hashes("text"), lambda words: _occurrences(words, F.col("suspects"), sizes or [WINDOW])))
    return attach(keyed, checkpoint(suspects)) \
        .select("doc_id", "text", F.regexp_count(_lowered("text"), F.lit(WORD)).cast("long").alias("n_words"),
                found.alias("found")) \
        .select("doc_id", "text", "n_words", "found.n_hit", "found.items")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark overlap of every document."""
    found = find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
