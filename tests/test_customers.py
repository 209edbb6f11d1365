"""Customers' recommendations, their backtest and coverage on small orders made up for the test."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from cobuy.operators.customers import backtest, customer_recommendations, recommend_to_customers

START = datetime(2023, 1, 1)


def tables(spark, purchases):
    """One order for each purchase: ``(customer, product, day)``."""
    orders = [(f"o{i}", c, START + timedelta(days=day)) for i, (c, _, day) in enumerate(purchases)]
    items = [(f"o{i}", p) for i, (_, p, _) in enumerate(purchases)]
    return (
        spark.createDataFrame(orders, "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz"),
        spark.createDataFrame([*items, ("missing", "a"), ("o0", None)], "order_id string, product_id string"),
    )


def dense_lists(purchases, threshold, limit):
    counts = Counter((c, p) for c, p, _ in purchases if c)
    customers, products = sorted({c for c, _ in counts}), sorted({p for _, p in counts})
    lists = {}
    for c in customers:
        scores = defaultdict(float)
        for p in products:
            for q in products:
                dot, pp, qq = (sum(counts[x, a] * counts[x, b] for x in customers) for a, b in ((p, q), (p, p), (q, q)))
                if p != q and dot and dot * dot >= threshold * threshold * pp * qq and counts[c, p] and not counts[c, q]:
                    scores[q] += counts[c, p] * dot / math.sqrt(pp * qq)
        best = sorted((-round(s, 9), q) for q, s in scores.items())[:limit]
        lists[c] = [(q, -s) for s, q in best]
    return lists


def test_lists_equal_a_dense_computation(spark):
    rng = random.Random(11)
    purchases = [(rng.choice("uvwxyz"), rng.choice("abcdefgh"), 0) for _ in range(40)]
    purchases += [("heavy", p, 0) for p in "abcdef" for _ in range(5)] + [(None, "a", 0), ("alone", "only", 0)]
    found = defaultdict(list)
    for c, rank, q, score in sorted(map(tuple, customer_recommendations(*tables(spark, purchases), 1, None, "0.3", 3).collect())):
        assert rank == len(found[c]) + 1
        found[c].append((q, round(score, 9)))
    expected = dense_lists(purchases, 0.3, 3)
    assert expected["alone"] == [] and any(len(l) == 3 for l in expected.values())
    assert found == {c: l for c, l in expected.items() if l}


def test_backtest_by_hand(spark):
    early = [(c, p, 0) for c in ("u", "v") for p in ("a", "b")] + [("w", "a", 0), ("x", "c", 0), ("y", "c", 0), ("z", "c", 0)]
    # Later, w buys b (similar to a), u buys c (the best-seller it lacks), u buys a again, and n is new.
    late = [("w", "b", 200), ("u", "c", 201), ("u", "a", 202), ("n", "a", 203), ("w", "d", 204)]
    found = backtest(*tables(spark, early + late), days=90, min_purchases=2, limit=1)
    assert sorted(map(tuple, found.collect())) == [("popular", 2, 3, 1, 1 / 3), ("similar", 2, 3, 1, 1 / 3)]


def test_backtest_without_later_purchases(spark):
    found = backtest(*tables(spark, [("u", "a", 0)]), min_purchases=1)
    assert sorted(map(tuple, found.collect())) == [("popular", 0, 0, 0, None), ("similar", 0, 0, 0, None)]


def test_candidates_stay_where_they_are_formed(spark):
    """Under a cap, scoring shuffles purchases by customer once, never the candidates."""
    cells = spark.createDataFrame([("c1", "a", 2), ("c1", "b", 1), ("c2", "b", 1)], "customer_id string, product_id string, purchase_count long")
    pairs = spark.createDataFrame([("a", "b", 0.5), ("b", "d", 0.25)], "product_id_1 string, product_id_2 string, similarity double")
    lists = recommend_to_customers(cells, pairs, max_products=1000)
    assert lists._jdf.queryExecution().executedPlan().toString().count("hashpartitioning(customer_id") == 1
    expected = [("c1", 1, "d", 0.25), ("c2", 1, "a", 0.5), ("c2", 2, "d", 0.25)]
    assert sorted(map(tuple, lists.collect())) == expected == sorted(map(tuple, recommend_to_customers(cells, pairs).collect()))
