"""Association rules between the items of a basket."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.session import checkpoint

#: Bytes of basket bits that a task compares at once.
_CHUNK = 1 << 24


def baskets(lines: DataFrame, basket: str, item: str, min_share: float) -> tuple[DataFrame, list, int, int]:
    """One row per basket with the numbers of its frequent items, these items in ascending order,
    the number of baskets, and the number that a frequent set needs.

    Items below ``min_share`` can't be in a frequent set. Without them a basket has at most
    as many items as there are frequent ones, however many lines it has.
    """
    pairs = checkpoint(lines.select(F.col(basket).alias("basket"), F.col(item).alias("item")).distinct())
    n = pairs.select("basket").distinct().count()
    needed = max(-(-n * round(min_share * 1_000_000) // 1_000_000), 1)
    counts = pairs.filter("item IS NOT NULL").groupBy("item").count()
    items = [r["item"] for r in counts.filter(F.col("count") >= needed).orderBy("item").collect()]
    numbers = lines.sparkSession.createDataFrame(list(zip(items, range(len(items)))), T.StructType(
        [T.StructField("item", pairs.schema["item"].dataType), T.StructField("number", T.IntegerType())]))
    sets = pairs.join(F.broadcast(numbers), "item").groupBy("basket").agg(F.collect_list("number").alias("items"))
    return sets, items, n, needed


def _basket_bits(sets: DataFrame, width: int) -> DataFrame:
    """Blocks of baskets: for each of the ``width`` items, one bit per basket that has it."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("items")
            has = np.zeros((width, len(column)), bool)
            has[column.flatten().to_numpy(), np.repeat(np.arange(len(column)), column.value_lengths().to_numpy())] = True
            yield pa.record_batch({"bits": [np.packbits(has, axis=1).tobytes()]})

    return checkpoint(sets.select("items").mapInArrow(pack, "bits binary"))


def _frequent(bits: DataFrame, width: int, candidates: np.ndarray, needed: int) -> dict[tuple[int, ...], int]:
    """Those of the ``candidates``, one set of items per row, that enough baskets hold, with their counts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(candidates), np.int64)
        for batch in batches:
            for block in batch.column("bits"):
                has = np.frombuffer(block.as_buffer(), np.uint8).reshape(width, -1)
                step = max(_CHUNK // max(has.shape[1], 1), 1)
                for i in range(0, len(candidates), step):
                    own = candidates[i:i + step]
                    both = has[own[:, 0]]
                    for j in range(1, own.shape[1]):
                        both &= has[own[:, j]]
                    total[i:i + step] += np.bitwise_count(both).sum(axis=1, dtype=np.int64)
        found = np.flatnonzero(total)
        yield pa.record_batch({"candidate": found, "baskets": total[found]})

    counts = bits.mapInArrow(count, "candidate long, baskets long").groupBy("candidate").agg(F.sum("baskets").alias("baskets"))
    return {tuple(candidates[r["candidate"]].tolist()): r["baskets"] for r in counts.filter(F.col("baskets") >= needed).collect()}


def _one_larger(sets: Iterable[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Sets of one more item whose subsets are all among ``sets``."""
    known, last = set(sets), defaultdict(list)
    for s in sorted(known):
        last[s[:-1]].append(s[-1])
    joined = (start + ends for start, items in last.items() for ends in combinations(items, 2))
    return [s for s in joined if all(s[:i] + s[i + 1:] in known for i in range(len(s) - 2))]


def frequent_sets(sets: DataFrame, width: int, needed: int) -> dict[tuple[int, ...], int]:
    """Every set of items that at least ``needed`` baskets hold, with their number.

    One pass over the baskets counts all sets of a size. How many are frequent depends on the
    share that is asked for, not on the number of baskets."""
    if not width:
        return {}
    bits = _basket_bits(sets, width)
    found, candidates = {}, [(i,) for i in range(width)]
    while candidates:
        larger = _frequent(bits, width, np.array(candidates), needed)
        found |= larger
        candidates = _one_larger(larger)
    return found


def basket_rules(lines: DataFrame, basket: str, item: str, min_share: float = 0.01) -> DataFrame:
    """Rules ``antecedent -> consequent`` from every set of two or more items that at least
    ``min_share`` of all baskets contain: each item of the set is the consequent once.

    Repeated lines count once, and a null item counts for nothing but the basket. Without
    lines there are no rules.
    """
    sets, items, n, needed = baskets(lines, basket, item, min_share)
    rows = [([items[i] for i in found], count / n) for found, count in frequent_sets(sets, len(items), needed).items()]
    found = lines.sparkSession.createDataFrame(rows, T.StructType(
        [T.StructField("items", T.ArrayType(lines.schema[item].dataType)), T.StructField("share", T.DoubleType())]))
    rules = found.filter(F.size("items") > 1).select("items", F.col("share").alias("support"), F.explode("items").alias("consequent")) \
        .withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    antecedents = found.select(F.col("items").alias("antecedent"), F.col("share").alias("antecedent_share"))
    consequents = found.filter(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("share").alias("consequent_share"))
    confidence = F.col("support") / F.col("antecedent_share")
    return rules.join(antecedents, "antecedent").join(consequents, "consequent").select(
        "antecedent", "consequent", "support", confidence.alias("confidence"), (confidence / F.col("consequent_share")).alias("lift"))
