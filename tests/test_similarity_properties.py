"""The pair computation against a dense brute force, and its invariants."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cobuy.functions.similarity import threshold_fraction
from cobuy.operators import recommend, similarity
from cobuy.operators.matrix import dense_index, id_ranges
from cobuy.plans.incremental import pair_changes

CELLS_DDL = "customer_id STRING, product_id STRING, purchase_count BIGINT"


def _random_cells(seed: int, n_customers: int = 40, n_products: int = 25, heavy: int = 1):
    rng = random.Random(seed)
    cells = {}
    for c in range(n_customers):
        k = rng.randint(0, 6)
        for p in rng.sample(range(n_products), k):
            cells[(f"c{c:03d}", f"p{p:03d}")] = rng.randint(1, 4)
    # Heavy buyers with nearly the whole catalogue, to exercise basket tiling.
    for h in range(heavy):
        for p in range(n_products):
            if rng.random() < 0.9:
                cells[(f"heavy{h}", f"p{p:03d}")] = rng.randint(1, 3)
    return [(c, p, n) for (c, p), n in cells.items()]


def _dense_cosines(rows):
    customers = sorted({c for c, _, _ in rows})
    products = sorted({p for _, p, _ in rows})
    ci = {c: i for i, c in enumerate(customers)}
    pi = {p: i for i, p in enumerate(products)}
    m = np.zeros((len(customers), len(products)))
    for c, p, n in rows:
        m[ci[c], pi[p]] = n
    dots = m.T @ m
    ss = np.diag(dots)
    out = {}
    for a in range(len(products)):
        for b in range(a + 1, len(products)):
            if dots[a, b] > 0:
                out[(products[a], products[b])] = (dots[a, b] / np.sqrt(ss[a] * ss[b]), int(dots[a, b]), int(ss[a]), int(ss[b]))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("tile_items", [3, 2000])
def test_cosine_matches_dense_brute_force(spark, seed, tile_items):
    rows = _random_cells(seed)
    cells = spark.createDataFrame(rows, CELLS_DDL)
    expected = _dense_cosines(rows)
    got = {(r.product_id_1, r.product_id_2): r.similarity for r in similarity.cosine_pairs(cells, None, tile_items).collect()}
    assert set(got) == set(expected)
    for key, value in got.items():
        assert value == pytest.approx(expected[key][0], abs=1e-12)


@pytest.mark.parametrize("threshold", ["0.1", "0.3", "0.5"])
def test_threshold_is_exact_and_monotone(spark, threshold):
    rows = _random_cells(7)
    cells = spark.createDataFrame(rows, CELLS_DDL)
    stats = similarity.pair_statistics(cells, None, 3)
    expected = _dense_cosines(rows)
    t = threshold_fraction(threshold)
    keep = {k for k, (_, dot, s1, s2) in expected.items() if t.denominator**2 * dot * dot >= t.numerator**2 * s1 * s2}
    got = {(r.product_id_1, r.product_id_2) for r in similarity.above_threshold(stats, threshold).collect()}
    assert got == keep
    higher = {(r.product_id_1, r.product_id_2) for r in similarity.above_threshold(stats, "0.6").collect()}
    assert higher <= got


def test_row_order_and_partitioning_change_nothing(spark):
    rows = _random_cells(11)
    a = spark.createDataFrame(rows, CELLS_DDL)
    b = spark.createDataFrame(list(reversed(rows)), CELLS_DDL).repartition(7)
    pa = sorted(tuple(r) for r in similarity.cosine_pairs(a, None).collect())
    pb = sorted(tuple(r) for r in similarity.cosine_pairs(b, None).collect())
    assert pa == pb


def test_pairs_are_unique_and_ordered(spark):
    cells = spark.createDataFrame(_random_cells(5, heavy=2), CELLS_DDL)
    pairs = similarity.cosine_pairs(cells, None, 4)
    assert pairs.where(F.col("product_id_1") >= F.col("product_id_2")).count() == 0
    assert pairs.count() == pairs.select("product_id_1", "product_id_2").distinct().count()
    assert pairs.where((F.col("similarity") <= 0) | (F.col("similarity") > 1 + 1e-12)).count() == 0


def test_lookup_agrees_with_batch(spark):
    cells = spark.createDataFrame(_random_cells(3), CELLS_DDL)
    pairs = similarity.cosine_pairs(cells, None)
    ranked = recommend.recommend_all(pairs, 3).collect()
    by_product = {}
    for r in sorted(ranked, key=lambda r: (r.product_id, r.rank)):
        by_product.setdefault(r.product_id, []).append(r.recommended_id)
    for pid in sorted(by_product)[:8]:
        assert recommend.recommend(pairs, pid, 3).first().recommendations == by_product[pid]


@pytest.mark.parametrize("tile_items", [3, 2000])
def test_pair_changes_are_the_difference_of_two_full_builds(spark, tile_items):
    rng = random.Random(5)
    cells = [(f"c{c}", f"p{p}", rng.choice([0, 1, 2]), rng.choice([0, 0, 0, 1, 3])) for c in range(9) for p in range(8)]
    cells = [c for c in cells if c[2] or c[3]]
    expected = {}
    for customer, p, before_p, change_p in cells:
        for other, q, before_q, change_q in cells:
            if customer == other and p < q:
                dot = (before_p + change_p) * (before_q + change_q) - before_p * before_q
                expected[p, q] = expected.get((p, q), 0) + dot
    frame = spark.createDataFrame(cells, "customer_id STRING, product_id STRING, before BIGINT, change BIGINT")
    got = {(r.product_id_1, r.product_id_2): r.dot for r in pair_changes(frame, tile_items).collect()}
    assert got == {pair: dot for pair, dot in expected.items() if dot}


def test_dense_index_is_gapless_and_ascending(spark):
    # Ids of uneven length and shared prefixes, several ranges.
    ids = [f"{p}{i}" for p in ("a", "ab", "abc", "b", "Z", "é") for i in range(37)] + [None, "a1", "a1"]
    frame = spark.createDataFrame([(x,) for x in ids], "id STRING")
    got = [(r.id, r.idx) for r in dense_index(frame, "id", num_ranges=5).orderBy("idx").collect()]
    expected = sorted({x for x in ids if x is not None}, key=lambda s: s.encode("utf-8"))
    assert [i for _, i in got] == list(range(len(expected)))
    assert [x for x, _ in got] == expected


def test_dense_index_spreads_two_families_of_ids(spark):
    ids = [f"{family}-000000-{i:06d}" for family in ("BR", "US") for i in range(0, 20_000, 7)]
    frame = spark.createDataFrame([(x,) for x in ids], "id STRING")
    sizes = [r["count"] for r in id_ranges(frame, "id", 8).groupBy("_range").count().collect()]
    assert len(sizes) == 8
    assert max(sizes) < 2 * len(ids) / 8
    got = [(r.id, r.idx) for r in dense_index(frame, "id", num_ranges=8).orderBy("idx").collect()]
    assert got == [(x, i) for i, x in enumerate(sorted(ids))]


def test_dense_index_numeric_ids(spark):
    frame = spark.createDataFrame([(x,) for x in [5, -3, 10**12, 7, 7, 0]], "id BIGINT")
    got = [(r.id, r.idx) for r in dense_index(frame, "id", num_ranges=3).orderBy("idx").collect()]
    assert got == [(-3, 0), (0, 1), (5, 2), (7, 3), (10**12, 4)]


def test_pairs_without_a_cap_never_travel(spark):
    """What is shuffled are the cells, not the pairs: one basket of 300 products has 44,850."""
    cells = spark.createDataFrame([("c", f"p{i:03}", 1 + i % 2) for i in range(300)], CELLS_DDL)
    stats = similarity.pair_statistics(cells, None, threshold="0.1")
    plan = stats._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(product_id_1" not in plan
    assert stats.count() == stats.select("product_id_1", "product_id_2").distinct().count() == 44_850
    assert all((r.dot**2, r.shared_customers) == (r.ss_1 * r.ss_2, 1) for r in stats.collect())
