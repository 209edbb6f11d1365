"""Approximations against exact counts, and the shape of the physical plans."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cobuy import tables as T
from cobuy.operators import profile, recommend, similarity
from cobuy.operators.interactions import popular_cells
from cobuy.plans import jobs


@pytest.fixture(scope="module")
def sample(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_approx_counts_within_five_percent(spark, sample):
    est = jobs.approx_distinct_entity_counts(spark, sample).first()
    customers = T.read_export(spark, sample, T.CUSTOMERS)
    products = T.read_export(spark, sample, T.PRODUCTS)
    orders = T.read_export(spark, sample, T.ORDERS)
    items = T.read_export(spark, sample, T.ORDER_ITEMS)
    exact = {
        "num_customers": customers.select("customer_id").where("customer_id IS NOT NULL").distinct().count(),
        "num_products": products.select("product_id").where("product_id IS NOT NULL").distinct().count(),
        "active_customers": orders.select("customer_id").where("customer_id IS NOT NULL").distinct().count(),
        "active_products": items.select("product_id").where("product_id IS NOT NULL").distinct().count(),
    }
    for name, value in exact.items():
        assert abs(est[name] - value) <= 0.05 * value, name


def test_heavy_products_are_found(spark, sample):
    items = T.read_export(spark, sample, T.ORDER_ITEMS)
    n = items.count()
    exact = {r.product_id: r.c for r in items.where("product_id IS NOT NULL").groupBy("product_id").agg(F.count("*").alias("c")).collect()}
    got = {r.product_id: r.est_count for r in jobs.approx_product_popularity(spark, sample).collect()}
    for pid, c in exact.items():
        if c >= 0.01 * n:
            assert pid in got
        if c < 0.005 * n:
            assert pid not in got
    for pid, est in got.items():
        assert abs(est - exact[pid]) <= 0.0005 * n


def test_approx_density_within_bounds(spark, sample):
    est = jobs.approx_matrix_density(spark, sample).first()
    exact = jobs.matrix_density(spark, sample).first()
    for name in ("n_customers", "n_products", "nnz"):
        assert abs(est[name] - exact[name]) <= 0.05 * exact[name]
    assert abs(est.density - exact.density) <= 0.16 * exact.density


def test_flagship_plan_has_no_cartesian_product_or_python(spark, sample):
    plan = _plan(jobs.item_similarity(spark, sample))
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert forbidden not in plan
    assert "LeftSemi" in plan


def test_batch_ranking_limits_before_the_shuffle(spark, sample):
    plan = _plan(jobs.recommend_batch(spark, sample))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_lookup_filter_reaches_the_scan(spark, scratch, sample):
    pairs_path = os.path.join(scratch, "pairs")
    jobs.similarity_pairs(spark, sample).write.parquet(pairs_path)
    pairs = spark.read.parquet(pairs_path)
    plan = recommend.pairs_for(pairs, "abc")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(" in plan


def test_scans_read_only_needed_columns(spark, sample):
    plan = _plan(jobs.item_similarity(spark, sample))
    assert "price" not in plan and "order_status" not in plan


def test_uncapped_pairs_tile_heavy_baskets(spark, sample):
    cells = popular_cells(T.read_export(spark, sample, T.ORDERS), T.read_export(spark, sample, T.ORDER_ITEMS), 5, None)
    tiled = similarity.cosine_pairs(cells, None, tile_items=3)
    plain = similarity.cosine_pairs(cells, 1000)
    assert sorted(tuple(r)[:2] for r in tiled.collect()) == sorted(tuple(r)[:2] for r in plain.collect())
    assert "explode" in _plan(tiled).lower() or "Generate" in _plan(tiled)


def test_profile_holds_one_row_on_empty_tables(spark):
    empty = spark.createDataFrame([], "customer_id STRING, product_id STRING, order_id STRING")
    row = profile.dataset_profile(empty, empty, empty, empty).collect()
    assert [tuple(r) for r in row] == [(0, 0, 0, 0, 0)]


@pytest.mark.parametrize("job", ["item_similarity", "item_similarity_uncapped"])
def test_purchases_are_computed_once_per_plan(spark, sample, job):
    """Each table is scanned once and the cells' shuffle is reused by the pair join and the norms."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        frame = getattr(jobs, job)(spark, sample)
        plan = frame._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("FileScan") == 3
    assert plan.count("ReusedExchange") >= 2


def test_lookup_layout_answers_like_the_pairs(spark, scratch):
    rows = [(f"p{i:03}", f"p{j:03}", ((i * j) % 7 + 1) / 10) for i in range(60) for j in range(i + 1, 60, 3)]
    pairs = spark.createDataFrame(rows, "product_id_1 string, product_id_2 string, similarity double")
    recommend.lookup_layout(pairs).write.parquet(f"{scratch}/neighbours")
    neighbours = spark.read.parquet(f"{scratch}/neighbours")
    for pid in ("p000", "p031", "none"):
        for lookup in (recommend.pairs_for, recommend.other_end, recommend.top_pairs, recommend.recommend):
            a, b = lookup(pairs, pid), lookup(neighbours, pid)
            assert a.columns == b.columns and sorted(a.collect()) == sorted(b.collect())
    plan = recommend.recommend(neighbours, "p031")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(product_id,p031)" in plan and "Or(" not in plan
    files = neighbours.groupBy(F.input_file_name()).agg(F.min("product_id").alias("low"), F.max("product_id").alias("high"))
    ranges = sorted((r.low, r.high) for r in files.collect())
    assert all(high <= low for (_, high), (low, _) in zip(ranges, ranges[1:], strict=False))
