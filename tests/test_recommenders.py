"""Collaborative filtering against pandas, on ratings made up for the test."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from lodestar.operators import recommend


@pytest.fixture(scope="module")
def tables(spark):
    """Re-ratings, a title with two movie ids, an unknown movie, and a title with few ratings."""
    rng = np.random.default_rng(19)
    titles = {m: f"movie {m}" for m in range(12)} | {12: "movie 3", 13: "rare"}
    rows = [(u, m, float(rng.integers(1, 11)) / 2) for u in range(60) for m in range(13) if rng.random() < 0.7]
    rows += [(0, 1, 5.0), (0, 1, 1.0), (3, 13, 4.0), (4, 99, 4.0)]
    ratings = pd.DataFrame(rows, columns=["user_id", "movie_id", "rating"])
    movies = pd.DataFrame(titles.items(), columns=["movie_id", "title"])
    matrix = ratings.merge(movies).query("title != 'rare'").pivot_table(index="user_id", columns="title", values="rating", aggfunc="mean")
    return spark.createDataFrame(ratings), spark.createDataFrame(movies), ratings, matrix


def test_rating_matrix_has_means_of_popular_titles(tables):
    ratings, movies, _, matrix = tables
    found = recommend.rating_matrix(ratings, movies, min_count=20).toPandas()
    assert len(found) == matrix.notna().sum().sum() > 400
    assert all(r.rating == pytest.approx(matrix.loc[r.user_id, r.title]) for r in found.itertuples())


def test_titles_that_correlate_best(tables):
    ratings, movies, _, matrix = tables
    found = recommend.item_recommend(recommend.rating_matrix(ratings, movies, 20), "movie 3", k=5).toPandas().sort_values("rank")
    expected = matrix.corrwith(matrix["movie 3"]).sort_values(ascending=False).head(5)
    assert list(found["title"]) == list(expected.index) and list(found["correlation"]) == pytest.approx(list(expected))


def test_similar_users_and_their_movies(tables):
    ratings, movies, raw, matrix = tables
    built = recommend.rating_matrix(ratings, movies, 20)
    own = matrix.loc[7].dropna()
    shared = matrix.drop(index=7)[own.index].notna().sum(axis=1)
    near = matrix.drop(index=7)[own.index].T.corrwith(own)[shared * 100 > 60 * len(own)]
    found = recommend.user_candidates(built, 7, ratio=60).toPandas().set_index("user_id")
    assert set(found.index) == set(near.index) and len(near) > 20
    assert all(found.loc[u, "corr"] == pytest.approx(near[u]) and found.loc[u, "shared"] == shared[u] for u in near.index)
    best = near[near >= 0.3]
    known = raw[raw.user_id.isin(best.index) & (raw.movie_id != 99)]
    expected = (known.rating * known.user_id.map(best)).groupby(known.movie_id).mean()
    expected = expected[expected > 1.2]
    movies_found = recommend.user_recommend(built, ratings, movies, 7, ratio=60, cor_th=0.3, score=1.2).toPandas().set_index("movie_id")
    assert len(expected) > 2 and movies_found["weighted_rating"].to_dict() == pytest.approx(expected.to_dict())
