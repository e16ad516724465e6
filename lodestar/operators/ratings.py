"""Product ratings and review helpfulness ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.columns import Z_95, wilson_lower_bound
from lodestar.functions.ranking import with_row_number
from lodestar.session import checkpoint

# Weights of the four review-age quartiles, newest first.
TIME_WEIGHTS = (0.28, 0.26, 0.24, 0.22)


def review_scores(reviews: DataFrame, up: str = "helpful_yes", total: str = "total_vote",
                  z: float = Z_95) -> DataFrame:
    """Up minus down votes, share of up votes and the Wilson lower bound."""
    down = F.col(total) - F.col(up)
    return (reviews
            .withColumn("helpful_no", down)
            .withColumn("score_pos_neg_diff", F.col(up) - down)
            .withColumn("score_average_rating",
                        F.coalesce(F.try_divide(F.col(up).cast("double"), F.col(total)), F.lit(0.0)))
            .withColumn("wilson_lower_bound", wilson_lower_bound(up, total, z)))


def top_reviews(scored: DataFrame, k: int = 20, product: str = "asin",
                key: str = "review_id") -> DataFrame:
    """The ``k`` best reviews per product by Wilson bound, ties by review id.

    Spark applies the ``rank <= k`` filter inside each map task before the
    shuffle (window group limit), so a product with millions of reviews only
    ships ``k`` rows per task.
    """
    w = Window.partitionBy(product).orderBy(F.col("wilson_lower_bound").desc(), F.col(key).asc())
    return scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def time_weighted_rating(reviews: DataFrame, product: str = "asin", age: str = "day_diff",
                         rating: str = "overall", weights: tuple = TIME_WEIGHTS) -> DataFrame:
    """Per product: weighted mean of the mean ratings of the four review-age
    quartiles (right-closed, newest first); null if a quartile is empty."""
    qs = reviews.groupBy(product).agg(
        F.percentile(F.col(age).cast("double"), [0.25, 0.5, 0.75]).alias("_q"),
        F.avg(rating).alias("average_rating"),
        F.count_distinct("review_id").alias("reviews"))
    joined = reviews.join(qs, product)
    a = F.col(age)
    q1, q2, q3 = (F.col("_q")[i] for i in range(3))
    groups = [a <= q1, (a > q1) & (a <= q2), (a > q2) & (a <= q3), a > q3]
    means = joined.groupBy(product, "reviews", "average_rating").agg(
        *[F.avg(F.when(g, F.col(rating))).alias(f"_m{i}") for i, g in enumerate(groups)])
    weighted = sum(F.lit(w) * F.col(f"_m{i}") for i, w in enumerate(weights))
    return means.select(product, "reviews", "average_rating",
                        weighted.alias("time_weighted_rating"))


def bayesian_ranking(reviews: DataFrame, product: str = "asin", rating: str = "overall", stars: int = 5) -> DataFrame:
    """All products by the lower 95 % bound of their Bayesian average rating, which starts from
    one rating of each kind: a few perfect ratings can't outrank many good ones. Only whole
    ratings from 1 to ``stars`` count; ties go to the smaller product."""
    counted = reviews.filter(F.col(rating).isin([float(k) for k in range(1, stars + 1)]))
    kinds = counted.groupBy(product).agg(F.count("*").alias("reviews"), F.avg(rating).alias("average_rating"),
                                         *[F.count_if(F.col(rating) == k).alias(f"n{k}") for k in range(1, stars + 1)])
    moment = lambda power: sum(k ** power * (F.col(f"n{k}") + 1) for k in range(1, stars + 1)) / (F.col("reviews") + stars)
    mean = moment(1)
    score = mean - Z_95 * F.sqrt((moment(2) - mean * mean) / (F.col("reviews") + stars + 1))
    scored = checkpoint(kinds.select(product, "reviews", "average_rating", score.alias("score")))
    ranked = with_row_number(scored, [-F.col("score"), F.col(product)], "position")
    return ranked.select(F.col("position").cast("int").alias("position"), product, "reviews", "average_rating", "score")
