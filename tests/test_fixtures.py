"""Hand-computed cases: the end-to-end example, the threshold boundary, edge inputs."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cobuy.operators import matrix, profile, recommend, similarity
from cobuy.operators.interactions import popular_cells
from cobuy.operators.popularity import popular_products

ORDERS_DDL = "order_id STRING, customer_id STRING, order_status STRING"
ITEMS_DDL = "order_id STRING, order_item_id INT, product_id STRING"


def _items(spec):
    """Order lines from {order: [(product, n_lines), ...]}, numbered 1.. within each order."""
    rows = []
    for order, lines in spec.items():
        k = 0
        for product, n in lines:
            for _ in range(n):
                k += 1
                rows.append((order, k, product))
    return rows


G1_ORDERS = [
    ("o1", "c1", "delivered"),
    ("o2", "c1", "delivered"),
    ("o3", "c2", "delivered"),
    ("o4", "c3", "canceled"),
    ("o5", "c4", "delivered"),
    ("o6", "c5", "delivered"),
]
G1_ITEMS = _items(
    {
        "o1": [("A", 2), ("B", 4)],
        "o2": [("A", 1), ("E", 4)],
        "o3": [("A", 4), ("B", 3), ("C", 3)],
        "o4": [("C", 4), ("F", 4)],
        "o5": [("D", 5)],
        "o9": [("F", 1)],
    }
)


@pytest.fixture()
def g1(spark):
    orders = spark.createDataFrame(G1_ORDERS, ORDERS_DDL)
    items = spark.createDataFrame(G1_ITEMS, ITEMS_DDL)
    customers = spark.createDataFrame([(f"c{i}",) for i in range(1, 6)], "customer_id STRING")
    products = spark.createDataFrame([(p,) for p in "ABCDEF"], "product_id STRING")
    return orders, items, customers, products


def _pairs(df):
    return sorted((r.product_id_1, r.product_id_2, round(r.similarity, 12)) for r in df.collect())


def test_g1_popular_products(g1):
    _, items, _, _ = g1
    got = [(r.product_id, r.purchase_count) for r in popular_products(items).collect()]
    assert sorted(got) == [("A", 7), ("B", 7), ("C", 7), ("D", 5), ("F", 5)]


def test_g1_pairs(g1):
    orders, items, _, _ = g1
    got = _pairs(similarity.item_similarity(orders, items))
    assert got == [("A", "B", 0.96), ("A", "C", 0.48), ("B", "C", 0.36), ("C", "F", 0.8)]


def test_g1_cap_breaks_ties_by_id(g1):
    orders, items, _, _ = g1
    assert _pairs(similarity.item_similarity(orders, items, max_products=2)) == [("A", "B", 0.96)]


def test_g1_profile_and_density(spark, g1):
    orders, items, customers, products = g1
    row = profile.dataset_profile(customers, products, orders, items).first()
    assert tuple(row) == (5, 6, 6, 35, 30)
    density = profile.matrix_density(popular_cells(orders, items)).first()
    assert (density.n_customers, density.n_products, density.nnz) == (4, 5, 8)
    assert density.density == pytest.approx(0.4)


def test_g1_lookups(g1):
    orders, items, _, _ = g1
    pairs = similarity.item_similarity(orders, items)
    expected = {"A": ["B", "C"], "B": ["A", "C"], "C": ["F", "A", "B"], "F": ["C"], "D": [], "E": [], "zz": []}
    for pid, recs in expected.items():
        row = recommend.recommend(pairs, pid).collect()
        assert len(row) == 1 and row[0].product_id == pid and row[0].recommendations == recs
    assert recommend.recommend(pairs, "C", limit=2).first().recommendations == ["F", "A"]
    assert recommend.recommend(pairs, "C", limit=0).first().recommendations == []
    # Made up for the test: a request that would widen a filter spliced into SQL text.
    assert recommend.recommend(pairs, "x' OR '1'='1").first().recommendations == []
    assert recommend.recommend(pairs, None).first().recommendations == []
    with pytest.raises(ValueError):
        recommend.recommend(pairs, "A", limit=-1)


def test_g1_batch_agrees_with_lookup(spark, g1):
    orders, items, _, products = g1
    pairs = similarity.item_similarity(orders, items)
    lists = {r.product_id: r.recommendations for r in recommend.recommend_lists(pairs, products).collect()}
    for pid in "ABCDEF":
        assert lists[pid] == recommend.recommend(pairs, pid).first().recommendations
    ranked = recommend.recommend_all(pairs, 5).collect()
    by_product = {}
    for r in sorted(ranked, key=lambda r: (r.product_id, r.rank)):
        by_product.setdefault(r.product_id, []).append(r.recommended_id)
    assert by_product == {k: v for k, v in lists.items() if v}


def test_null_customer_changes_nothing(spark, g1):
    orders, items, _, _ = g1
    extra_orders = orders.unionByName(spark.createDataFrame([("o7", None, "delivered")], ORDERS_DDL))
    extra_items = items.unionByName(spark.createDataFrame([("o7", 1, "A"), ("o7", 2, "A")], ITEMS_DDL))
    assert _pairs(similarity.item_similarity(extra_orders, extra_items)) == _pairs(
        similarity.item_similarity(orders, items)
    )


def test_empty_orders_give_no_pairs_and_null_density(spark, g1):
    _, items, _, _ = g1
    empty = spark.createDataFrame([], ORDERS_DDL)
    assert similarity.item_similarity(empty, items).count() == 0
    row = profile.matrix_density(popular_cells(empty, items)).first()
    assert (row.n_customers, row.n_products, row.nnz, row.density) == (0, 0, 0, None)


def test_threshold_boundary_is_exact(spark):
    # X: customers 1-10; Y: 10-19; Z: 10 and 20-29; one line per purchase.
    rows, orders = [], []
    buyers = {"X": range(1, 11), "Y": range(10, 20), "Z": [10, *range(20, 30)]}
    for product, customers in buyers.items():
        for c in customers:
            oid = f"{product}-{c}"
            orders.append((oid, f"u{c:02d}", "delivered"))
            rows.append((oid, 1, product))
    o = spark.createDataFrame(orders, ORDERS_DDL)
    i = spark.createDataFrame(rows, ITEMS_DDL)
    assert _pairs(similarity.item_similarity(o, i)) == [("X", "Y", 0.1)]
    # A product of square roots loses the boundary pair; the exact test keeps it.
    assert 1 / (math.sqrt(10) * math.sqrt(10)) < 0.1
    pairs = similarity.item_similarity(o, i, threshold=0.09)
    assert recommend.recommend(pairs, "Z").first().recommendations == ["X", "Y"]


def test_threshold_fraction_reads_decimal_spelling():
    assert similarity.reaches_threshold is not None
    from cobuy.functions.similarity import threshold_fraction

    assert threshold_fraction(0.1).numerator == 1 and threshold_fraction(0.1).denominator == 10
    assert threshold_fraction("0.05").denominator == 20
    with pytest.raises(ValueError):
        threshold_fraction(0)


def test_pivot_fills_missing_ranks_with_zero(spark, g1):
    orders, items, _, _ = g1
    cells = popular_cells(orders, items)
    wide = matrix.pivot_matrix(cells, popular_products(items), k=5)
    assert wide.columns == ["customer_id", "rank_1", "rank_2", "rank_3", "rank_4", "rank_5"]
    got = {r.customer_id: tuple(r)[1:] for r in wide.collect()}
    # Popularity order: A, B, C (7 each), D, F (5 each).
    assert got == {"c1": (3, 4, 0, 0, 0), "c2": (4, 3, 3, 0, 0), "c3": (0, 0, 4, 0, 4), "c4": (0, 0, 0, 5, 0)}


def test_popularity_counts_null_and_orphan_lines(spark):
    items = spark.createDataFrame(
        [("o1", 1, None), ("o1", 2, None), ("o2", 1, "P"), ("o2", 1, "P"), ("o404", 1, "P")], ITEMS_DDL
    )
    got = {r.product_id: r.purchase_count for r in popular_products(items, 2, 1000).collect()}
    assert got == {"P": 3, None: 2}
    assert popular_products(items, 2, 1).first().product_id == "P"


def test_customer_pair_load(spark, g1):
    from cobuy.operators.interactions import customer_pair_load

    orders, items, _, _ = g1
    got = {r.customer_id: (r.n_products, r.n_pairs) for r in customer_pair_load(popular_cells(orders, items)).collect()}
    assert got == {"c1": (2, 1), "c2": (3, 3), "c3": (2, 1), "c4": (1, 0)}


def test_columns_and_types(g1):
    orders, items, _, _ = g1
    pairs = similarity.item_similarity(orders, items)
    assert [(f.name, f.dataType.simpleString()) for f in pairs.schema.fields] == [
        ("product_id_1", "string"),
        ("product_id_2", "string"),
        ("similarity", "double"),
    ]
    ranked = recommend.recommend_all(pairs)
    assert [f.dataType.simpleString() for f in ranked.schema.fields] == ["string", "int", "string", "double"]
    assert pairs.where(F.col("product_id_1") >= F.col("product_id_2")).count() == 0
