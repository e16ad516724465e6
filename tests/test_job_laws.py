"""Jobs whose result is not fixed row by row, checked against their laws
and small NumPy brute-force versions on the sf0.01 tables."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from lodestar.plans import (experiments, lifetime, neighbours, passengers, patients, profiling,
                            reviews)


def table(sf001, name):
    return pd.read_parquet(os.path.join(sf001, f"{name}.parquet"))


def test_logistic_fit_is_the_penalised_optimum(spark, sf001):
    got = patients.logistic_fit(spark, sf001).toPandas().set_index("term")["coefficient"]
    p = table(sf001, "patients")
    feats = list(got.index[1:])
    x = np.c_[np.ones(len(p)), p[feats].to_numpy(float)]
    y = p["outcome"].to_numpy(float)
    theta = got.to_numpy()
    prob = 1 / (1 + np.exp(-x @ theta))
    grad = x.T @ (prob - y) + np.r_[0.0, theta[1:]]
    assert np.max(np.abs(grad)) < 1e-6
    assert abs(prob.mean() - y.mean()) < 0.01


def test_survival_models_beat_majority_and_importances_sum_to_one(spark, sf001):
    for job in (passengers.forest_baseline, passengers.survival_prediction):
        out = job(spark, sf001).toPandas()
        majority = max(out.survived.mean(), 1 - out.survived.mean())
        assert (out.prediction == out.survived).mean() >= majority
        assert out.probability.between(0, 1).all()
    imp = passengers.feature_importance(spark, sf001).toPandas()
    assert abs(imp.importance.sum() - 1) < 1e-9 and (imp.importance >= 0).all()
    assert "passenger_id" not in set(imp.feature)


def test_kmeans_partition_is_stable(spark, sf001):
    out = patients.kmeans_cluster(spark, sf001).toPandas()
    p = table(sf001, "patients")
    feats = [c for c in p.columns if c not in ("patient_id", "outcome")]
    x = p[feats].to_numpy(float)
    x = (x - x.min(0)) / np.where(x.max(0) > x.min(0), x.max(0) - x.min(0), 1)
    lab = out.set_index("patient_id").loc[p.patient_id, "cluster"].to_numpy()
    centres = np.array([x[lab == c].mean(0) for c in sorted(set(lab))])
    d = ((x[:, None, :] - centres[None]) ** 2).sum(-1)
    assert (d.argmin(1) + 1 == lab).all()
    assert out.inertia.iloc[0] == pytest.approx(d.min(1).sum(), rel=1e-9)


def test_pca_laws(spark, sf001):
    var = patients.pca_variance(spark, sf001).toPandas()
    assert (np.diff(var.explained_ratio) <= 1e-12).all() and var.cumulative.iloc[-1] == pytest.approx(1.0)
    proj = patients.pca_project(spark, sf001).toPandas()
    assert abs(proj.pc1.mean()) < 1e-9 and abs(proj.pc2.mean()) < 1e-9


def test_profile_laws(spark, sf001):
    hist = profiling.histogram(spark, sf001).toPandas()
    assert hist["count"].sum() == table(sf001, "patients").glucose.notna().sum()
    matrix = profiling.correlation_matrix(spark, sf001).toPandas()
    diag = matrix[matrix.col_a == matrix.col_b].dropna()
    assert np.allclose(diag["corr"], 1.0)
    pivot = matrix.pivot(index="col_a", columns="col_b", values="corr")
    assert np.allclose(pivot.fillna(9).to_numpy(), pivot.T.fillna(9).to_numpy())


def test_review_laws(spark, sf001):
    s = reviews.review_scores(spark, sf001).toPandas()
    assert (s.wilson_lower_bound >= 0).all()
    assert (s.wilson_lower_bound <= s.score_average_rating + 1e-12).all()
    assert (s.score_average_rating <= 1).all()


def test_lifetime_laws(spark, sf001):
    summary = lifetime.lifetime_summary(spark, sf001).toPandas()
    assert (summary.recency <= summary.t).all() and (summary.frequency > 1).all()
    eov = lifetime.expected_order_value(spark, sf001, p=3.0, q=4.0, v=20.0).toPandas().merge(summary, on="customer_id")
    pop = 3.0 * 20.0 / (4.0 - 1)
    lo, hi = np.minimum(eov.monetary, pop), np.maximum(eov.monetary, pop)
    assert ((eov.expected_average_profit >= lo - 1e-9) & (eov.expected_average_profit <= hi + 1e-9)).all()
    model = lifetime.gamma_gamma_fit(spark, sf001).first()
    fitted = lifetime.expected_order_value(spark, sf001).toPandas().merge(summary, on="customer_id")
    assert model.q <= 1 < 2 * model.p + model.q and (fitted.expected_average_profit > fitted.monetary).all()
    params = lifetime.bgnbd_fit(spark, sf001).first()
    assert all(params[k] > 0 for k in ("r", "alpha", "a", "b"))


def test_purchase_checks_cover_every_count_and_the_company(spark, sf001):
    summary = lifetime.lifetime_summary(spark, sf001).toPandas()
    check = lifetime.purchase_fit_check(spark, sf001).toPandas().set_index("frequency").sort_index()
    counts = summary.frequency.value_counts()
    assert list(check.index) == list(range(2, counts.index.max() + 1))
    assert check.actual.sum() == len(summary) and (check.actual.loc[counts.index] == counts).all()
    assert 0 < check.expected.sum() <= len(summary) * (1 + 1e-9)
    out = lifetime.expected_purchases(spark, sf001).toPandas()
    total, each = out[out.customer_id.isna()], out[out.customer_id.notna()]
    assert len(total) == 1 and len(each) == len(summary) and sorted(each["rank"]) == list(range(1, len(each) + 1))
    for c in ("expected_1w", "expected_4w", "expected_12w"):
        assert total[c].iloc[0] == pytest.approx(each[c].sum())


def test_neighbour_imputation_matches_brute_force(spark, sf001):
    got = neighbours.impute_knn(spark, sf001).toPandas().set_index("passenger_id").sort_index()
    p = table(sf001, "passengers").set_index("passenger_id").sort_index()
    x = p[["pclass", "sib_sp", "parch", "fare"]].astype(float)
    x["male"], x["q"], x["s"] = p.sex == "male", p.embarked == "Q", p.embarked == "S"
    x = x.astype(float)
    x = (x - x.min()) / (x.max() - x.min())
    for column, feats in (("age", list(x)), ("embarked", list(x)[:5])):
        donors = p.index[p[column].notna()]
        for i in p.index[p[column].isna()]:
            d = ((x.loc[donors, feats] - x.loc[i, feats]) ** 2).sum(axis=1)
            near = p.loc[d.sort_index().sort_values(kind="stable").index[:5], column]
            want = near.mean() if column == "age" else near.mode().min()
            assert got.loc[i, column] == (pytest.approx(want) if column == "age" else want)
        assert got[column].notna().all() and (got[f"{column}_imputed"] == p[column].isna()).all()


def test_experiment_laws(spark, sf001):
    means = experiments.resample_means(spark, sf001).toPandas()
    bills = table(sf001, "restaurant_bills").total_bill
    assert len(means) == 10 and (means.draws == 100).all()
    assert means["mean"].between(bills.min(), bills.max()).all()
    again = experiments.resample_means(spark, sf001).toPandas()
    assert np.allclose(means.sort_values("replicate")["mean"], again.sort_values("replicate")["mean"])
    ci = experiments.mean_interval(spark, sf001).toPandas().set_index("column")
    assert (ci.lower < ci["mean"]).all() and (ci["mean"] < ci.upper).all()


def test_roc_curve_and_grid_search(spark, sf001):
    roc = neighbours.roc_curve(spark, sf001).toPandas()
    assert (np.diff(roc.fpr) >= 0).all() and (np.diff(roc.tpr) >= 0).all()
    assert roc.fpr.iloc[-1] == 1 and roc.tpr.iloc[-1] == 1
    grid = neighbours.grid_search(spark, sf001).toPandas()
    assert sorted(grid.k) == list(range(2, 50)) and grid.best.sum() == 1


def test_segment_migration_ends_in_the_current_segments(spark, sf001):
    from lodestar.plans import customers
    moves = customers.segment_migration(spark, sf001).toPandas().set_index("customer_id")
    current = customers.rfm_segmentation(spark, sf001).toPandas().set_index("customer_id")
    assert set(moves.index) == set(current.index)
    assert (moves.loc[current.index, "segment_now"] == current["segment"]).all()
    assert set(moves["move"]) <= {"new", "up", "down", "same"}
    assert (moves["segment_before"].isna() == (moves["move"] == "new")).all()


def test_purchase_holdout_check_counts_calibration_customers(spark, sf001):
    out = lifetime.purchase_holdout_check(spark, sf001).toPandas()
    assert (out.mean_expected >= 0).all() and (out.mean_actual >= 0).all()
    assert out.customers.sum() > 0 and out.frequency.min() >= 2
