"""Lifetime models: the fitted parameters are an optimum of the penalised likelihood."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import numpy as np
import pytest

from lodestar.operators import clv
from lodestar.plans import lifetime


@pytest.fixture(scope="module")
def summary(spark):
    """Customers drawn at random for the test, some of them equal."""
    rng = np.random.default_rng(17)
    x = rng.poisson(rng.gamma(2, 2, 400)) + 2
    age = rng.uniform(20, 100, 400).round(1)
    rows = [(int(f), float(r), float(t), float(m)) for f, r, t, m in zip(x, age * rng.uniform(0.3, 1, 400), age, rng.gamma(5, 20, 400).round(1) + 1)]
    rows += rows[:20]
    return rows, spark.createDataFrame(rows, "frequency long, recency double, t double, monetary double")


def slopes(f, point: list[float]) -> list[float]:
    step = lambda i, h: [v * (1 + h * (i == j)) for j, v in enumerate(point)]
    return [(f(*step(i, 1e-5)) - f(*step(i, -1e-5))) / 2e-5 for i in range(len(point))]


def test_purchase_model_is_an_optimum(summary):
    rows, df = summary
    model = clv.fit_bgnbd(df, penalizer=0.001)
    scale = 10 / max(r[2] for r in rows)
    lg = math.lgamma

    def loss(r, alpha, a, b):
        total = 0.0
        for x, tx, t, _ in rows:
            both = (alpha + t * scale) ** -(r + x) + a / (b + x - 1) * (alpha + tx * scale) ** -(r + x)
            total += lg(r + x) - lg(r) + r * math.log(alpha) + lg(a + b) + lg(b + x) - lg(b) - lg(a + b + x) + math.log(both)
        return 0.001 * (r * r + alpha * alpha + a * a + b * b) - total / len(rows)

    assert slopes(loss, [model.r, model.alpha * scale, model.a, model.b]) == pytest.approx([0] * 4, abs=1e-6)


def test_order_value_model_is_an_optimum(summary):
    rows, df = summary
    model = clv.fit_gamma_gamma(df, penalizer=0.01)
    lg = math.lgamma

    def loss(p, q, v):
        total = sum(lg(p * x + q) - lg(p * x) - lg(q) + q * math.log(v) + (p * x - 1) * math.log(m) + p * x * math.log(x)
                    - (p * x + q) * math.log(v + x * m) for x, _, _, m in rows)
        return 0.01 * (p * p + q * q + v * v) - total / len(rows)

    assert slopes(loss, [model.p, model.q, model.v]) == pytest.approx([0] * 3, abs=1e-6)


def test_order_values_are_fitted_unless_a_model_is_given(spark, sf0001):
    model = lifetime.gamma_gamma_fit(spark, sf0001).first()
    fitted, given = (dict(df.collect()) for df in (lifetime.expected_order_value(spark, sf0001), lifetime.expected_order_value(spark, sf0001, *model)))
    assert fitted == pytest.approx(given) and len(fitted) > 10
    with pytest.raises(ValueError):
        lifetime.expected_order_value(spark, sf0001, p=3.0)


def test_a_search_without_an_end_is_an_error():
    with pytest.raises(ArithmeticError):
        clv.minimise(lambda x: (x[:, 0], np.ones_like(x)), np.zeros(1), max_steps=5)


def test_expected_purchases_of_a_customer_with_very_many_invoices(spark):
    model = clv.BetaGeo(r=2.0, alpha=3.0, a=1.5, b=4.0)
    rows = spark.createDataFrame([(3, 20.0, 40.0), (50_000, 100.0, 100.0)], "frequency long, recency double, t double")
    few, many = [r[0] for r in rows.select(clv.expected_purchases(model, 12)).collect()]

    # The model's own integral for few purchases: the expected rate of those still active, by Fader, Hardie and Lee.
    r, b, z = 2.0 + 3, 4.0 + 3, 12 / 55
    series = sum(math.exp(math.lgamma(r + n) - math.lgamma(r) + math.lgamma(b + n) - math.lgamma(b)
                          - math.lgamma(b + 0.5 + n) + math.lgamma(b + 0.5) - math.lgamma(n + 1)) * z ** n for n in range(200))
    expected = (b + 0.5) / 0.5 * (1 - (43 / 55) ** r * series) / (1 + 1.5 / (b - 1) * (43 / 23) ** r)
    assert few == pytest.approx(expected)
    # About 500 purchases a week, and little chance to leave within the 12 weeks after so many.
    assert 0 < many < 50_000 * 12 / 103


@pytest.fixture(scope="module")
def shop_with_a_house_account(spark, tmp_path_factory):
    """Invoice lines made up for the test: 300 customers, and one account with 12,000 invoices."""
    rng = np.random.default_rng(5)
    start, lines = datetime(2022, 1, 3), []
    for customer in range(300):
        first = rng.uniform(0, 600)
        days = first + rng.uniform(0, 1, rng.poisson(rng.gamma(1.5, 2)) + 1) * (700 - first) * rng.uniform(0.2, 1)
        lines += [(customer, float(day)) for day in days]
    lines += [(999, float(day)) for day in np.linspace(0, 715, 12_000)]
    rows = [(str(i), "s", "d", 1, start + timedelta(days=day), round(5 + customer % 37 + i % 5 / 10, 2), customer, "k", start)
            for i, (customer, day) in enumerate(lines)]
    folder = str(tmp_path_factory.mktemp("shop"))
    spark.createDataFrame(rows, "invoice string, stock_code string, description string, quantity long, invoice_date timestamp_ntz, "
                                "price double, customer_id long, country string, loaded_at timestamp_ntz") \
         .write.parquet(f"{folder}/invoice_lines.parquet")
    return folder


def test_customers_get_a_lifetime_value_beside_a_house_account(spark, shop_with_a_house_account):
    values = lifetime.lifetime_value_segmentation(spark, shop_with_a_house_account).toPandas()
    assert 999 in set(values.customer_id) and len(values) > 100
    assert np.isfinite(values.clv).all() and (values.clv >= 0).all() and set(values.segment) == set("ABCD")


def test_the_holdout_check_covers_a_house_account(spark, shop_with_a_house_account):
    check = lifetime.purchase_holdout_check(spark, shop_with_a_house_account).toPandas().sort_values("frequency")
    assert check.frequency.iloc[-1] > 9_000 and check.mean_actual.iloc[-1] > 1_000
    assert np.isfinite(check.mean_expected).all() and (check.mean_expected >= 0).all()


def test_expected_counts_of_repeat_customers(spark):
    model = clv.BetaGeo(r=0.8, alpha=3.0, a=1.5, b=4.0)
    ages = spark.createDataFrame([(0.0, 7), (10.0, 5), (90.0, 2)], "t double, customers long")
    counts = dict(clv.expected_repeat_counts(ages, model, 300_000).collect())
    lg, beta = math.lgamma, lambda p, q: math.lgamma(p) + math.lgamma(q) - math.lgamma(p + q)

    def chance(x, t):
        bought = [math.exp(lg(0.8 + j) - lg(0.8) - lg(j + 1)) * (3 / (3 + t)) ** 0.8 * (t / (3 + t)) ** j for j in range(x + 1)]
        left = math.exp(beta(2.5, 3 + x) - beta(1.5, 4)) * (1 - sum(bought[:x])) if x else 0
        return math.exp(beta(1.5, 4 + x) - beta(1.5, 4)) * bought[x] + left

    given = lambda x, t: chance(x, t) / (1 - chance(0, t) - chance(1, t))
    assert [counts[x] for x in (2, 3, 40)] == pytest.approx([7 * (x == 2) + 5 * given(x, 10) + 2 * given(x, 90) for x in (2, 3, 40)])
    assert len(counts) == 299_999 and sum(counts.values()) == pytest.approx(14)
