"""A factor model of all ratings, and the best unseen items of every user.

A rating is the overall mean, plus what the user and the item add to it on average, plus the
product of their factor vectors, which alternating least squares fits to what is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.functions.ranking import with_row_number
from lodestar.session import checkpoint

RANK, ITERATIONS, PENALTY = 8, 8, 0.2
#: Ratings by which an average is drawn towards the overall mean.
ITEM_PRIOR, USER_PRIOR = 5.0, 8.0
#: Items whose vectors a task holds at once, and users scored at once.
ITEM_BLOCK, USER_BLOCK = 100_000, 256


@dataclass
class RatingModel:
    mean: float
    users: DataFrame  # user_id, user, user_bias, user_factors
    items: DataFrame  # item_id, item, item_bias, item_factors; items are numbered in the order of their ids


def _shrunk(value: Column, prior: float) -> Column:
    return F.sum(value) / (F.count("*") + prior)


def fit_ratings(ratings: DataFrame, seed: int = 7) -> RatingModel:
    """Learn from ``ratings`` (user_id, item_id, rating), one row for each pair. Ids are
    numbered first, as any 64-bit id may occur."""
    mean = ratings.agg(F.avg("rating")).first()[0] or 0.0
    items = with_row_number(ratings.groupBy("item_id").agg(_shrunk(F.col("rating") - mean, ITEM_PRIOR).alias("item_bias")), ["item_id"], "item")
    items = checkpoint(items.withColumn("item", F.col("item").cast("int")))
    left = ratings.join(items, "item_id")
    users = left.groupBy("user_id").agg(_shrunk(F.col("rating") - mean - F.col("item_bias"), USER_PRIOR).alias("user_bias"))
    users = checkpoint(with_row_number(users, ["user_id"], "user").withColumn("user", F.col("user").cast("int")))
    left = checkpoint(left.join(users, "user_id").select("user", "item", (F.col("rating") - mean - F.col("item_bias") - F.col("user_bias")).alias("left")))
    als = ALS(rank=RANK, maxIter=ITERATIONS, regParam=PENALTY, userCol="user", itemCol="item", ratingCol="left", seed=seed)
    if left.isEmpty():
        factors = [df.select(F.col(c).alias("id"), F.array().cast("array<float>").alias("features")) for df, c in ((users, "user"), (items, "item"))]
    else:
        model = als.fit(left)
        factors = [model.userFactors, model.itemFactors]
    named = [f.withColumnsRenamed({"id": c, "features": f"{c}_factors"}) for f, c in zip(factors, ("user", "item"))]
    return RatingModel(mean, checkpoint(users.join(named[0], "user")), checkpoint(items.join(named[1], "item")))


def predict_ratings(model: RatingModel, pairs: DataFrame) -> DataFrame:
    """``pairs`` (user_id, item_id, ...) with a ``predicted`` rating. Unknown users and items add nothing."""
    product = F.aggregate(F.zip_with("user_factors", "item_factors", lambda a, b: (a * b).cast("double")), F.lit(0.0), lambda s, x: s + x)
    known = lambda c: F.coalesce(c, F.lit(0.0))
    joined = pairs.join(model.items.drop("item"), "item_id", "left").join(model.users.drop("user"), "user_id", "left")
    return joined.select(*pairs.columns, (F.lit(model.mean) + known("user_bias") + known("item_bias") + known(product)).alias("predicted"))


def held_out_errors(ratings: DataFrame, share: float = 0.2) -> DataFrame:
    """Root mean squared error on a random ``share`` of the ratings that neither saw: of the
    model, and of each item's mean rating. One row (ratings, model_rmse, item_mean_rmse)."""
    ratings = checkpoint(ratings.withColumn("held_out", F.pmod(F.xxhash64("user_id", "item_id"), F.lit(1000)) < 1000 * share))
    known, unseen = ratings.filter("NOT held_out").drop("held_out"), ratings.filter("held_out")
    model = fit_ratings(known)
    means = known.groupBy("item_id").agg(F.avg("rating").alias("item_mean"))
    error = lambda predicted: F.sqrt(F.avg(F.pow(F.col("rating") - predicted, F.lit(2.0))))
    return predict_ratings(model, unseen).join(means, "item_id", "left").agg(
        F.count("*").alias("ratings"), error(F.col("predicted")).alias("model_rmse"),
        error(F.coalesce("item_mean", F.lit(model.mean))).alias("item_mean_rmse"))


def _best_of_block(block: pa.Table, mean: float, k: int):
    """Function from users to their ``k`` best unseen items of one block."""
    first = block["item"][0].as_py()
    item_ids = block["item_id"].to_numpy()
    bias = mean + block["item_bias"].to_numpy()
    vectors = np.stack(block["item_factors"].to_numpy()).astype(float)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, USER_BLOCK):
                users = batch.slice(at, USER_BLOCK)
                scores = np.stack(users.column("user_factors").to_numpy(zero_copy_only=False)) @ vectors.T + bias + users.column("user_bias").to_numpy()[:, None]
                seen = users.column("seen").flatten().to_numpy() - first
                row = np.repeat(np.arange(users.num_rows), users.column("seen").value_lengths().to_numpy())
                inside = (seen >= 0) & (seen < len(item_ids))
                scores[row[inside], seen[inside]] = -np.inf
                least = np.partition(scores, -min(k, len(item_ids)), axis=1)[:, -min(k, len(item_ids)), None]
                user, item = np.nonzero((scores >= least) & (scores > -np.inf))
                best = np.lexsort((item, -scores[user, item], user))
                user, item = user[best], item[best]
                place = np.arange(len(user)) - np.searchsorted(user, user)
                user, item = user[place < k], item[place < k]
                yield pa.record_batch({"user_id": users.column("user_id").take(pa.array(user)), "item_id": item_ids[item], "predicted": scores[user, item]})
    return run


def recommend_unseen(model: RatingModel, ratings: DataFrame, k: int = 10) -> DataFrame:
    """(user_id, position, item_id, predicted): for every user of ``ratings`` the ``k`` items
    with the highest prediction among those that the user didn't rate; ties go to the lower id.

    Items are taken in blocks of ``ITEM_BLOCK``, so a task never holds more of them. What a
    user has rated fits a row, as a user rates each item once.
    """
    seen = ratings.join(model.items.select("item_id", "item"), "item_id").groupBy("user_id").agg(F.collect_list("item").alias("seen"))
    users = checkpoint(model.users.join(seen, "user_id").select("user_id", "user_bias", "user_factors", "seen"))
    blocks = []
    for first in range(1, model.items.count() + 1, ITEM_BLOCK):
        block = model.items.filter(F.col("item").between(first, first + ITEM_BLOCK - 1)).toArrow().sort_by("item")
        blocks.append(users.mapInArrow(_best_of_block(block, model.mean, k), "user_id long, item_id long, predicted double"))
    if not blocks:
        return users.selectExpr("user_id", "0 AS position", "0L AS item_id", "0D AS predicted")
    order = F.array_sort(F.collect_list(F.struct((-F.col("predicted")).alias("below"), "item_id")))
    best = reduce(DataFrame.unionByName, blocks).groupBy("user_id").agg(F.slice(order, 1, k).alias("best"))
    return best.select("user_id", F.posexplode("best").alias("position", "found")).select(
        "user_id", (F.col("position") + 1).alias("position"), "found.item_id", (-F.col("found.below")).alias("predicted"))
