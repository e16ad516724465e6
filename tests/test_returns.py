"""Cancellations against a stack of single units, on invoice lines made up for the test."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from lodestar.operators.returns import kept_goods, settle_cancellations

SCHEMA = "customer_id long, stock_code string, invoice string, invoice_date timestamp, quantity long, price double"


def test_every_cancellation_takes_the_latest_units(spark):
    rng = np.random.default_rng(31)
    rows = []
    for i in range(900):
        c, code, day = int(rng.integers(6)), "ab"[rng.integers(2)], datetime(2023, 1, 1) + timedelta(days=int(rng.integers(25)))
        cancelled = rng.random() < 0.45
        rows.append((c, code, f"{'C' if cancelled else ''}{rng.integers(300)}", day, int(rng.integers(1, 9)) * (-1 if cancelled else 1), float(rng.integers(1, 4))))
    rows += rows[:30] + [(1, "a", "5", datetime(2023, 1, 2), 4, 0.0), (1, "a", "5", datetime(2023, 1, 2), -4, 2.0), (None, "a", "6", datetime(2023, 1, 2), 4, 1.0)]
    settled = settle_cancellations(spark.createDataFrame(rows, SCHEMA)).persist()

    stacks, expected, unmatched = defaultdict(list), {}, 0
    used = [r for r in rows if r[0] is not None and ((("C" in r[2]) and r[4] < 0) or (("C" not in r[2]) and r[4] > 0 and r[5] > 0))]
    for c, code, invoice, day, quantity, price in sorted(used, key=lambda r: (r[3], "C" in r[2], r[2], r[5])):
        stack = stacks[c, code]
        if quantity > 0:
            stack += [(invoice, price)] * quantity
            units, revenue = expected.get((c, invoice), (0, 0.0))
            expected[c, invoice] = (units + quantity, revenue + quantity * price)
        else:
            unmatched += max(-quantity - len(stack), 0)
            del stack[max(len(stack) + quantity, 0):]
    kept = defaultdict(lambda: [0, 0.0])
    for (c, _), stack in stacks.items():
        for invoice, price in stack:
            kept[c, invoice][0] += 1
            kept[c, invoice][1] += price
    found = {(r.customer_id, r.invoice): r for r in kept_goods(settled).collect()}
    assert set(found) == set(expected) and unmatched > 0
    for key, r in found.items():
        assert (r.units, r.revenue) == (expected[key][0], pytest.approx(expected[key][1]))
        assert [r.units_kept, r.net_revenue] == pytest.approx(kept[key])
    total = {r.is_cancelled: (r[1], r[2]) for r in settled.groupBy("is_cancelled").agg({"matched": "sum", "units": "sum"}).select("is_cancelled", "sum(matched)", "sum(units)").collect()}
    assert total[True][0] == total[False][0] == total[True][1] - unmatched
