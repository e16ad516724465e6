"""Basket rules against a search of all sets, on small baskets made up for the test."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from lodestar.operators.baskets import basket_rules, frequent_sets


def test_rules_equal_a_search_of_all_sets(spark):
    rng = np.random.default_rng(9)
    items = ["b", "B", "a", "10", "9", "é", "C "]
    baskets = {f"n{i}": {x for x, p in zip(items, (0.7, 0.6, 0.6, 0.5, 0.3, 0.1, 0.02)) if rng.random() < p} for i in range(200)}
    rows = [(k, x) for k, basket in baskets.items() for x in [*basket, *sorted(basket)[:1]]] + [(k, None) for k in baskets]
    share = lambda items: sum(set(items) <= basket for basket in baskets.values()) / len(baskets)
    expected = {}
    for size in range(2, len(items) + 1):
        for found in combinations(sorted(items), size):
            if share(found) >= 0.05:
                for item in found:
                    others = tuple(x for x in found if x != item)
                    confidence = share(found) / share(others)
                    expected[others, item] = (share(found), confidence, confidence / share([item]))
    rules = basket_rules(spark.createDataFrame(rows, "invoice string, code string"), "invoice", "code", 0.05).collect()
    assert len(rules) == len(expected) > 50
    for r in rules:
        assert (r.support, r.confidence, r.lift) == pytest.approx(expected[tuple(r.antecedent), r.consequent])


def test_a_set_exactly_on_the_border_counts(spark):
    rows = [(str(i), x) for i in range(700) for x in (("a", "b") if i < 7 else ("c",))]
    rules = basket_rules(spark.createDataFrame(rows, "invoice string, code string"), "invoice", "code", 0.01).collect()
    assert {(r.antecedent[0], r.consequent) for r in rules} == {("a", "b"), ("b", "a")}
    assert basket_rules(spark.createDataFrame(rows[:0], "invoice string, code string"), "invoice", "code").count() == 0


def test_sets_are_counted_over_all_blocks_of_baskets(spark):
    kinds = [[0, 1, 2, 3], [0, 1, 2], [3], [2, 1]]
    sets = spark.range(25_003, numPartitions=1).selectExpr(f"element_at(array({', '.join(f'array{tuple(k)}' for k in kinds).replace(',)', ')')}), int(id % 4) + 1) items")
    found = frequent_sets(sets, 4, 6_251)
    assert found == {(0,): 12_502, (1,): 18_752, (2,): 18_752, (3,): 12_502, (0, 1): 12_502, (0, 2): 12_502, (1, 2): 18_752,
                     (0, 1, 2): 12_502, (0, 3): 6_251, (1, 3): 6_251, (2, 3): 6_251, (0, 1, 3): 6_251, (0, 2, 3): 6_251,
                     (1, 2, 3): 6_251, (0, 1, 2, 3): 6_251}
