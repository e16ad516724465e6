"""Churn probabilities, on customers made up for the test."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest

from lodestar.operators.churn import churn_probabilities

AS_OF = datetime(2023, 6, 1)
SCHEMA = "customer_id long, invoice string, invoice_date timestamp_ntz, total double"


@pytest.fixture(scope="module")
def lines():
    """Every third customer stopped buying some time before the cutoff; 1000 is new, 1001 buys only afterwards."""
    rng = np.random.default_rng(3)
    rows = []
    for c in range(240):
        first, last = (400, 100 + rng.integers(60)) if c % 3 == 0 else (400, rng.integers(20))
        rows += [(c, f"i{c}-{d}", AS_OF - timedelta(days=int(d), hours=1), 10.0) for d in range(int(last), first, 25)]
    return rows + [(1000, "new", AS_OF - timedelta(days=5), 5.0), (1001, "later", AS_OF, 5.0)]


def test_probabilities_come_from_the_past_and_from_others(spark, lines):
    found = {r.customer_id: r for r in churn_probabilities(spark.createDataFrame(lines, SCHEMA), AS_OF).collect()}
    assert set(found) == {*range(240), 1000}
    assert (found[1000].churned, found[1000].holdout_probability) == (None, None) and 0 <= found[1000].next_probability <= 1
    assert all(found[c].churned == (c % 3 == 0) for c in range(240))
    expected = [np.mean([r.holdout_probability for r in found.values() if r.churned == label]) for label in (0, 1)]
    assert expected[1] > expected[0] + 0.3
    # What customer 0 did after the cutoff changes the outcome, but not what was expected.
    again = churn_probabilities(spark.createDataFrame([*lines, (0, "back", AS_OF - timedelta(days=2), 5.0)], SCHEMA), AS_OF)
    row = again.filter("customer_id = 0").first()
    assert row.churned == 0 and row.holdout_probability == pytest.approx(found[0].holdout_probability)


def test_without_a_past_there_is_no_lesson(spark, lines):
    rows = churn_probabilities(spark.createDataFrame(lines[-2:], SCHEMA), AS_OF).collect()
    assert [tuple(r) for r in rows] == [(1000, None, None, 0.5)]
