"""Item- and user-based collaborative filtering on a long rating matrix.

The rating matrix stays long, ``(user_id, title, rating)``: a dense pivot
would have one column per title and must fit in memory. Correlations are
computed only from the seed (one title or one user) outwards, never between
all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.columns import guarded_corr


def rated_titles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings with their title; ratings of unknown movie ids are dropped."""
    return ratings.join(movies.select("movie_id", "title"), "movie_id")


def popular_titles(joined: DataFrame, min_count: int) -> DataFrame:
    """Titles with more than ``min_count`` rating rows, repeats included."""
    return (joined.groupBy("title").agg(F.count(F.lit(1)).alias("n"))
                  .filter(F.col("n") > min_count).select("title"))


def rating_matrix(ratings: DataFrame, movies: DataFrame, min_count: int = 1000) -> DataFrame:
    """Mean rating per (user, popular title); repeats, re-ratings and titles
    shared by several movie ids are averaged together."""
    joined = rated_titles(ratings, movies)
    popular = joined.join(popular_titles(joined, min_count), "title", "left_semi")
    return popular.groupBy("user_id", "title").agg(F.avg("rating").alias("rating"))


def item_correlations(matrix: DataFrame, title: str) -> DataFrame:
    """Pearson correlation of every title with ``title`` over shared raters."""
    seed = matrix.filter(F.col("title") == title).select("user_id", F.col("rating").alias("_seed"))
    pairs = matrix.join(seed, "user_id")
    n, corr = guarded_corr("rating", "_seed")
    return pairs.groupBy("title").agg(n.alias("n"), corr.alias("correlation"))


def item_recommend(matrix: DataFrame, title: str, k: int = 10) -> DataFrame:
    """The ``k`` titles best correlated with ``title`` (itself included)."""
    corr = item_correlations(matrix, title).filter(F.col("correlation").isNotNull())
    w = Window.orderBy(F.col("correlation").desc(), F.col("title").asc())
    top = corr.orderBy(F.col("correlation").desc(), F.col("title").asc()).limit(k)
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select("rank", "title", "correlation")


def user_candidates(matrix: DataFrame, user_id: int, ratio: float = 60.0) -> DataFrame:
    """Other users sharing strictly more than ``ratio``% of the user's titles,
    with the share count and the rating correlation over the shared titles."""
    own = matrix.filter(F.col("user_id") == user_id).select("title", F.col("rating").alias("_own"))
    w_size = own.count()  # one number: how many popular titles the user rated
    shared = matrix.filter(F.col("user_id") != user_id).join(own, "title")
    n, corr = guarded_corr("rating", "_own")
    per_user = shared.groupBy("user_id").agg(F.count(F.lit(1)).alias("shared"), corr.alias("corr"))
    return (per_user.filter(F.col("shared") * 100.0 > F.lit(w_size * float(ratio)))
                    .select("user_id", "shared", "corr"))


def user_recommend(matrix: DataFrame, ratings: DataFrame, movies: DataFrame, user_id: int,
                   ratio: float = 60.0, cor_th: float = 0.65, score: float = 3.5) -> DataFrame:
    """Movies rated highly by users whose taste correlates with the user's.

    The score of a movie is the plain mean of ``corr * rating`` over the
    neighbours' rating rows of it (not normalised by the correlations).
    """
    neighbours = (user_candidates(matrix, user_id, ratio)
                  .filter(F.col("corr") >= cor_th).select("user_id", "corr"))
    known = ratings.join(movies.select("movie_id"), "movie_id", "left_semi")
    scored = (known.join(neighbours, "user_id")
                   .groupBy("movie_id").agg(F.avg(F.col("corr") * F.col("rating")).alias("weighted_rating"))
                   .filter(F.col("weighted_rating") > score))
    return scored.join(movies.select("movie_id", "title"), "movie_id") \
                 .select("movie_id", "title", "weighted_rating")
