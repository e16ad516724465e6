"""Movie recommendation jobs over movies and movie_ratings."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import factors
from lodestar.operators import recommend as rc
from lodestar.operators.sampling import sample_keys
from lodestar.session import checkpoint, checkpoint_dir
from lodestar.sources import read_table

log = logging.getLogger(__name__)

MIN_COUNT = 1000
SAMPLE_SEED = 45


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "movie_ratings"), read_table(spark, data_dir, "movies")


def rating_matrix(spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """Long user-by-title matrix of mean ratings over popular titles."""
    ratings, movies = _tables(spark, data_dir)
    return rc.rating_matrix(ratings, movies, min_count).select("user_id", "title", "rating")


def materialised_matrix(spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """The rating matrix written once to the checkpoint folder: the
    recommenders read it in two branches (the seed's row and everyone else)."""
    checkpoint_dir(spark)
    return rating_matrix(spark, data_dir, min_count).checkpoint(eager=True)


def most_rated_title(spark: SparkSession, data_dir: str) -> str | None:
    """The title with the most rating rows (ties to the smaller title)."""
    ratings, movies = _tables(spark, data_dir)
    row = (rc.rated_titles(ratings, movies).groupBy("title").count()
             .orderBy(F.col("count").desc(), F.col("title")).first())
    return row["title"] if row else None


def default_keyword(spark: SparkSession, data_dir: str) -> str:
    """Name part (before the year) of the most-rated title."""
    title = most_rated_title(spark, data_dir) or ""
    return title.rsplit(" (", 1)[0]


def item_search(spark: SparkSession, data_dir: str, keyword: str | None = None) -> DataFrame:
    """Distinct titles containing ``keyword`` (case-sensitive), with how many
    movie ids carry each."""
    if keyword is None:
        keyword = default_keyword(spark, data_dir)
    movies = read_table(spark, data_dir, "movies")
    return (movies.filter(F.col("title").contains(keyword))
                  .groupBy("title").agg(F.count(F.lit(1)).alias("movies")))


def item_based_recommendation(spark: SparkSession, data_dir: str, title: str | None = None,
                              min_count: int = MIN_COUNT, k: int = 10) -> DataFrame:
    """Ten titles whose ratings correlate best with ``title`` across shared raters.

    Without a title, the most-rated title is the seed.
    """
    if title is None:
        title = most_rated_title(spark, data_dir)
    return rc.item_recommend(materialised_matrix(spark, data_dir, min_count), title, k)


def target_user(spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT,
                seed: int = SAMPLE_SEED) -> int | None:
    """A seeded random user among those with a popular-title rating (any user
    when no title is popular)."""
    matrix = rating_matrix(spark, data_dir, min_count)
    pool = matrix.select("user_id").distinct()
    row = sample_keys(pool, "user_id", 1, seed).first()
    if row is None:
        row = sample_keys(read_table(spark, data_dir, "movie_ratings").select("user_id").distinct(),
                          "user_id", 1, seed).first()
    return row["user_id"] if row else None


def similar_users(spark: SparkSession, data_dir: str, user_id: int | None = None,
                  ratio: float = 60.0, min_count: int = MIN_COUNT) -> DataFrame:
    """Users sharing more than ``ratio``% of the user's popular titles, with
    their rating correlation."""
    if user_id is None:
        user_id = target_user(spark, data_dir, min_count)
    return rc.user_candidates(materialised_matrix(spark, data_dir, min_count), user_id, ratio)


def user_based_recommendation(spark: SparkSession, data_dir: str, user_id: int | None = None,
                              ratio: float = 60.0, cor_th: float = 0.65, score: float = 3.5,
                              min_count: int = MIN_COUNT) -> DataFrame:
    """Movies recommended to a user from similar users' ratings."""
    if user_id is None:
        user_id = target_user(spark, data_dir, min_count)
    ratings, movies = _tables(spark, data_dir)
    matrix = materialised_matrix(spark, data_dir, min_count)
    return rc.user_recommend(matrix, ratings, movies, user_id, ratio, cor_th, score)


def sample_rows(spark: SparkSession, data_dir: str, n: int = 1, seed: int = SAMPLE_SEED) -> DataFrame:
    """A seeded random sample of ``n`` distinct users who rated movies."""
    users = read_table(spark, data_dir, "movie_ratings").select("user_id").distinct()
    return sample_keys(users, "user_id", n, seed)


_MATRIX_SQL = """
  WITH j AS (SELECT r.user_id, m.title, r.rating FROM movie_ratings r JOIN movies m USING (movie_id)),
  p AS (SELECT title FROM j GROUP BY title HAVING count(*) > 1000)
  SELECT user_id, title, avg(rating) AS rating FROM j WHERE title IN (SELECT title FROM p)
  GROUP BY user_id, title
"""

# DuckDB statements of the recommender jobs (default seeds included).
RATING_MATRIX_SQL = _MATRIX_SQL

_SEED_TITLE_SQL = """
  (SELECT m.title FROM movie_ratings r JOIN movies m USING (movie_id)
   GROUP BY m.title ORDER BY count(*) DESC, m.title LIMIT 1)
"""

ITEM_SEARCH_SQL = f"""
SELECT title, count(*) AS movies FROM movies
WHERE contains(title, (SELECT regexp_replace(t.title, ' \\([^(]*$', '') FROM {_SEED_TITLE_SQL} t))
GROUP BY title
"""

ITEM_BASED_SQL = f"""
WITH mx AS ({_MATRIX_SQL}),
s AS (SELECT user_id, rating AS sr FROM mx WHERE title = {_SEED_TITLE_SQL}),
c AS (
  SELECT title, CASE WHEN count(*) >= 2 AND min(rating) < max(rating) AND min(sr) < max(sr)
                     THEN corr(rating, sr) END AS correlation
  FROM mx JOIN s USING (user_id) GROUP BY title
)
SELECT CAST(row_number() OVER (ORDER BY correlation DESC, title) AS INTEGER) AS rank, title, correlation
FROM c WHERE correlation IS NOT NULL ORDER BY correlation DESC, title LIMIT 10
"""

_TARGET_USER_SQL = f"""
  (SELECT coalesce(
     (SELECT user_id FROM (SELECT DISTINCT user_id FROM ({_MATRIX_SQL}))
      ORDER BY md5('45:' || CAST(user_id AS VARCHAR)), user_id LIMIT 1),
     (SELECT user_id FROM (SELECT DISTINCT user_id FROM movie_ratings)
      ORDER BY md5('45:' || CAST(user_id AS VARCHAR)), user_id LIMIT 1)))
"""

_CANDIDATES_SQL = f"""
  WITH mx AS ({_MATRIX_SQL}),
  own AS (SELECT title, rating AS o FROM mx WHERE user_id = {_TARGET_USER_SQL}),
  c AS (
    SELECT user_id, count(*) AS shared,
      CASE WHEN count(*) >= 2 AND min(rating) < max(rating) AND min(o) < max(o)
           THEN corr(rating, o) END AS corr
    FROM mx JOIN own USING (title) WHERE user_id <> {_TARGET_USER_SQL} GROUP BY user_id
  )
  SELECT * FROM c WHERE shared * 100.0 > (SELECT count(*) FROM own) * 60.0
"""

SIMILAR_USERS_SQL = _CANDIDATES_SQL

USER_BASED_SQL = f"""
WITH nb AS (SELECT user_id, corr FROM ({_CANDIDATES_SQL}) WHERE corr >= 0.65),
s AS (
  SELECT r.movie_id, avg(nb.corr * r.rating) AS weighted_rating
  FROM movie_ratings r JOIN nb USING (user_id)
  WHERE r.movie_id IN (SELECT movie_id FROM movies) GROUP BY r.movie_id
)
SELECT s.movie_id, m.title, s.weighted_rating FROM s JOIN movies m USING (movie_id)
WHERE s.weighted_rating > 3.5
"""

SAMPLE_ROWS_SQL = """
SELECT user_id FROM (SELECT DISTINCT user_id FROM movie_ratings)
ORDER BY md5('45:' || CAST(user_id AS VARCHAR)), user_id LIMIT 1
"""


def mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_id, item_id, rating) of catalogued movies; repeated ratings of a movie by a user count as their mean."""
    ratings, movies = _tables(spark, data_dir)
    return ratings.join(movies.select("movie_id"), "movie_id", "left_semi") \
        .groupBy("user_id", F.col("movie_id").alias("item_id")).agg(F.avg("rating").alias("rating"))


def rating_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the rating model on ratings held out from it, beside that of each movie's mean rating."""
    return factors.held_out_errors(mean_ratings(spark, data_dir))


def model_based_recommendation(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """``k`` unseen movies for every user, from one model of all ratings. Logs the model's
    error on held-out ratings beside that of movie means."""
    ratings = checkpoint(mean_ratings(spark, data_dir))
    error = factors.held_out_errors(ratings).first()
    log.info("error on %s held-out ratings: model %s, movie means %s", error.ratings, error.model_rmse, error.item_mean_rmse)
    best = factors.recommend_unseen(factors.fit_ratings(ratings), ratings, k)
    titles = read_table(spark, data_dir, "movies").groupBy("movie_id").agg(F.min("title").alias("title"))
    return best.withColumnRenamed("item_id", "movie_id").join(titles, "movie_id") \
        .select("user_id", "position", "movie_id", "title", F.col("predicted").alias("predicted_rating"))
