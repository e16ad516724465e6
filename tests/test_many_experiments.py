"""Reports for many experiments at once, against the report of a single one."""

from __future__ import annotations

import math

import numpy as np
import pytest

from lodestar.functions.distributions import norm_ppf_array, normal_score_sums
from lodestar.operators import experiments, stats

SCHEMA = "experiment string, arm string, value double"


def rows_of(kind: str, name: str, rng) -> list[tuple]:
    draw = {"normal": lambda n, b: rng.normal(5 + b, 1, n), "spread": lambda n, b: rng.normal(5, 1 + 4 * b, n),
            "skewed": lambda n, b: rng.exponential(1 + b, n), "binary": lambda n, b: rng.random(n) < 0.3 + 0.2 * b,
            "ties": lambda n, b: rng.integers(0, 4, n)}[kind]
    return [(name, arm, float(v)) for b, arm in enumerate("AB") for v in draw(80 + 30 * b, b)]


@pytest.fixture(scope="module")
def events():
    rng = np.random.default_rng(12)
    rows = [r for i in range(2) for kind in ("normal", "spread", "skewed", "binary", "ties") for r in rows_of(kind, f"{kind} {i}", rng)]
    rows += [("one arm", "A", 1.0 * i) for i in range(9)] + [("stuck", arm, x) for arm in "AB" for x in (0.0, 0.0, 0.0)]
    rows += [("few", arm, x) for arm in "AB" for x in (1.0, 2.0)] + [("none", None, 4.0), ("none", "A", None), (None, "A", 1.0), ("few", "C", 9.0)]
    return rows


def test_each_row_equals_the_single_report(spark, events):
    df = spark.createDataFrame(events, SCHEMA)
    found = {r.experiment: r for r in experiments.arm_reports(df, "experiment", "arm", "value", "A", "B").collect()}
    assert len(found) == 14 and {r.test for r in found.values()} == {"student_t", "welch_t", "mann_whitney", None}
    for name, sizes in {"one arm": (9, 0), "stuck": (3, 3), "few": (2, 2), "none": (0, 0)}.items():
        assert tuple(found.pop(name)) == (name, *sizes, *[None] * 7)
    for name, row in found.items():
        single = stats.ab_test_report(df.filter(df.experiment == name), "value", "arm", "A", "B").first()
        assert (row.test, row.reject) == (single.test, single.reject)
        for column in ("shapiro_p_a", "shapiro_p_b", "levene_p", "statistic", "p_value"):
            assert row[column] == pytest.approx(single[column], rel=1e-6, abs=1e-12), (name, column)


def test_distances_that_are_all_equal_have_no_levene_test(spark):
    rows = [("e", arm, x) for arm in "AB" for x in (1.0, 2.0) for _ in range(15)]
    row = experiments.arm_reports(spark.createDataFrame(rows, SCHEMA), "experiment", "arm", "value", "A", "B").first()
    assert row.levene_p is None and row.test == "mann_whitney"


def test_more_experiments_take_no_more_jobs(spark, events):
    def jobs(rows: list[tuple], group: str) -> int:
        context = spark.sparkContext
        context.setJobGroup(group, group)
        experiments.arm_reports(spark.createDataFrame(rows, SCHEMA), "experiment", "arm", "value", "A", "B").collect()
        context.setLocalProperty("spark.jobGroup.id", None)
        return len(context.statusTracker().getJobIdsForGroup(group))

    many = [(f"{name} {i}", arm, value) for i in range(40) for name, arm, value in events[:400]]
    assert jobs(many, "many experiments") <= jobs(events[:400], "few experiments") + 2


@pytest.mark.parametrize("power", [1, 2])
def test_sums_of_normal_scores(power):
    n = 30_000
    scores = norm_ppf_array((np.arange(1, n + 1) - 0.375) / (n + 0.25)) ** power
    first, last = np.array([1, 1, 2500, 12, 28_000, 9]), np.array([n, 9000, 26_000, 12, n, 8])
    expected = [scores[a - 1:b].sum() for a, b in zip(first, last)]
    assert normal_score_sums(first, last, np.full(6, n), power) == pytest.approx(expected, abs=1e-8)


def test_scorecard_equals_its_formulas(spark, monkeypatch):
    """Experiments with and without an effect, users in both arms, equal values, and arms of one user or none."""
    rng = np.random.default_rng(23)
    rows = [(f"e{i:02}", "AB"[u % 2], u, float(rng.normal(u % 2 * (i % 3) * 0.5, 1))) for i in range(12) for u in range(60) for _ in range(rng.integers(1, 4))]
    rows += [("e00", "A", 1, 9.0), ("e00", "A", 2, float("nan")), ("e00", "C", 3, 1.0), ("one", "A", 1, 1.0), ("one", "B", 2, 3.0), ("half", "B", 1, 1.0),
             *[("flat", "AB"[u % 2], u, 0.1) for u in range(8)], *[("flat b", "AB"[u % 2], u, 0.1 * (u % 2 or u)) for u in range(8)]]
    monkeypatch.setattr(experiments, "_RANGE", 4)
    df = spark.createDataFrame(rows, "experiment string, arm string, user_id long, value double")
    found = {r.experiment: r for r in experiments.scorecard(df, "experiment", "arm", "user_id", "value", "A", "B").collect()}
    assert len(found) == 16 and found["e00"].crossed == 1 and found["e01"].crossed == 0
    assert tuple(found["half"])[1:] == (0, 1, 0, pytest.approx(math.erfc(math.sqrt(0.5))), *[None] * 6)
    assert tuple(found["one"])[5:] == (2.0, *[None] * 5) and tuple(found["flat"])[6:] == (None,) * 5
    judged = {}
    for name, row in found.items():
        users = {}
        for e, arm, user, value in rows:
            if e == name and arm in "AB" and not math.isnan(value):
                users.setdefault(user, []).append((arm, value))
        a, b = ([np.mean([v for _, v in x]) for x in users.values() if {arm for arm, _ in x} == {g}] for g in "AB")
        assert (row.users_a, row.users_b) == (len(a), len(b))
        if a and b:
            assert row.difference == pytest.approx(np.mean(b) - np.mean(a))
        if row.p_value is not None:
            error = math.sqrt(np.var(a, ddof=1) / len(a) + np.var(b, ddof=1) / len(b))
            assert row.high - row.difference == pytest.approx(row.difference - row.low) and (row.low > 0 or row.high < 0) == (row.p_value < 0.05)
            assert 1.9 < (row.high - row.difference) / error < 3.3
            judged[name] = row.p_value
    order = sorted(judged, key=judged.get)
    for i, name in enumerate(order):
        adjusted = min(1, *[judged[other] * len(order) / (j + 1) for j, other in enumerate(order) if j >= i])
        assert found[name].adjusted_p == pytest.approx(adjusted) and found[name].significant == (adjusted < 0.05)
    assert len(order) == 13 and {r.significant for r in found.values()} == {True, False, None}
