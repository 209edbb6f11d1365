"""Basket rules, next purchases and complete lists on small tables made up for the test."""

from __future__ import annotations

import random
from datetime import datetime
from itertools import combinations

import pytest

from cobuy.operators.baskets import basket_rules, next_purchases
from cobuy.operators.complete import complete_recommendations

ITEMS = "order_id string, product_id string"


def test_rules_equal_all_combinations(spark):
    rng = random.Random(4)
    baskets = {f"o{i}": {p for p in "abcdeF" if rng.random() < 0.45} for i in range(60)}
    rows = [(order, product) for order, basket in baskets.items() for product in basket]
    rows += rows[:20] + [("o1", None), ("empty", None), ("o0", "rare")]
    baskets["o0"].add("rare")
    counts = {
        items: n
        for size in range(1, 8)
        for items in combinations(sorted({*"abcdeF", "rare"}), size)
        if (n := sum(basket.issuperset(items) for basket in baskets.values())) >= 5
    }
    n_baskets = sum(map(bool, baskets.values()))
    expected = {}
    for items, n in counts.items():
        for one in items if len(items) > 1 else ():
            rest = tuple(x for x in items if x != one)
            expected[rest, one] = (n, n / counts[rest], n / counts[rest] * n_baskets / counts[(one,)])
    got = {(tuple(r.antecedent), r.consequent): (r.n_orders, r.confidence, r.lift) for r in basket_rules(spark.createDataFrame(rows, ITEMS)).collect()}
    assert max(len(a) for a, _ in expected) >= 3 and got.keys() == expected.keys()
    for key, values in expected.items():
        assert got[key] == pytest.approx(values)
    assert basket_rules(spark.createDataFrame([], ITEMS)).count() == 0


def test_next_purchases_by_hand(spark):
    orders, items = [], []

    def buy(customer, when, *products):
        order = f"o{len(orders)}"
        orders.append((order, customer, datetime.fromisoformat(when)))
        items.extend((order, product) for product in products)

    for n in range(5):
        buy(f"c{n}", "2023-01-05", "tea", "tea")
        buy(f"c{n}", "2023-01-05", "pot")  # the same visit
        buy(f"c{n}", "2023-04-01", "cup", None)  # two months were left out
        buy(f"c{n}", "2023-04-02", "cup")
    buy("c5", "2023-01-01", "tea")
    buy("c5", "2023-01-02", "jam")
    buy("c6", "2023-01-01", "tea")  # never came back
    buy(None, "2023-01-01", "tea")
    frames = spark.createDataFrame(orders, "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz"), spark.createDataFrame(items, ITEMS)
    got = {(r.product_id, r.next_product_id): (r.n_customers, r.share) for r in next_purchases(*frames).collect()}
    assert got == {("tea", "cup"): (5, pytest.approx(5 / 6)), ("pot", "cup"): (5, 1.0), ("cup", "cup"): (5, 1.0)}


def test_lists_are_filled_up(spark):
    pairs = spark.createDataFrame([("a", "b", 0.5), ("a", "gone", 0.9)], "product_id_1 string, product_id_2 string, similarity double")
    catalogue = [("a", "x"), ("b", "x"), ("c", "x"), ("d", None), ("e", "y"), ("f", "y")]
    products = spark.createDataFrame(catalogue, "product_id string, product_category_name string")
    sold = spark.createDataFrame([("1", p) for p in ["f"] * 3 + ["c", "d", "d", "gone"]], ITEMS)
    lists: dict = {}
    for r in complete_recommendations(pairs, products, sold).orderBy("product_id", "rank").collect():
        assert r.rank == len(lists.setdefault(r.product_id, [])) + 1
        lists[r.product_id].append(r.recommended_id + r.source[0])
    assert lists["a"] == ["gones", "bs", "cc", "fo", "do"]
    assert lists["d"] == ["fo", "co", "ao", "bo", "eo"]
    assert lists["e"] == ["fc", "do", "co", "ao", "bo"]
    assert len(lists) == 6 and all(len(x) == 5 for x in lists.values())
