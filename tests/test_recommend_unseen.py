"""The factor model of ratings and its recommendations, on small ratings made up for the test."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from lodestar.operators import factors

SCHEMA = "user_id long, item_id long, rating double"


@pytest.fixture(scope="module")
def ratings(spark):
    """Users of two tastes, ids beyond 32 bits, items that nobody tells apart, and a user who rated everything."""
    rng = np.random.default_rng(8)
    users, items = [5_000_000_000 + 7 * u for u in range(60)], [10 ** 12 + i for i in range(40)]
    rows = [(u, i, float(3 + (1.5 if (n + m) % 2 else -1.5) + rng.normal(0, 0.1))) for n, u in enumerate(users)
            for m, i in enumerate(items) if n == 0 or rng.random() < 0.6]
    rows += [(users[1], 7, 3.0), (users[1], 3, 3.0), (users[0], 7, 3.0), (users[0], 3, 3.0)]
    return rows, spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("block", [factors.ITEM_BLOCK, 9])
def test_best_unseen_items_equal_a_full_ranking(spark, ratings, monkeypatch, block):
    rows, df = ratings
    monkeypatch.setattr(factors, "ITEM_BLOCK", block)
    monkeypatch.setattr(factors, "USER_BLOCK", 16)
    model = factors.fit_ratings(df)
    users, items, seen = {r[0] for r in rows}, {r[1] for r in rows}, {r[:2] for r in rows}
    pairs = spark.createDataFrame([(u, i) for u in users for i in items if (u, i) not in seen], "user_id long, item_id long")
    ranked = defaultdict(list)
    for r in factors.predict_ratings(model, pairs).collect():
        ranked[r.user_id].append((-r.predicted, r.item_id))
    found = defaultdict(list)
    for r in factors.recommend_unseen(model, df, k=5).orderBy("user_id", "position").collect():
        found[r.user_id].append((-r.predicted, r.item_id))
        assert r.position == len(found[r.user_id])
    assert set(found) == set(ranked) and min(users) not in found  # nothing is left for the user who rated everything
    for user, best in found.items():
        assert [p for p, _ in best] == pytest.approx([p for p, _ in sorted(ranked[user])[:5]])
        assert best == sorted(best)


def test_model_beats_item_means_on_two_tastes(ratings):
    error = factors.held_out_errors(ratings[1]).first()
    assert error.ratings > 100 and error.model_rmse < 0.7 * error.item_mean_rmse


def test_no_ratings(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert factors.recommend_unseen(factors.fit_ratings(empty), empty).count() == 0
