"""Streams restarted from their checkpoints, and the incremental build against a full rebuild."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cobuy.operators.interactions import interaction_counts, order_lines
from cobuy.operators.popularity import product_popularity
from cobuy.operators.similarity import item_similarity
from cobuy.plans.incremental import IncrementalSimilarity
from cobuy.plans.refresh import SIMILARITY_TABLE
from cobuy.sources.store import TableStore
from cobuy.streaming.csv_ingest import read_ingested, start_csv_ingest
from cobuy.streaming.interactions import (
    compact_interaction_counts,
    current_interaction_counts,
    start_interaction_stream,
)
from cobuy.streaming.popularity import POPULARITY_TABLE, start_popularity_stream
from tests.test_fixtures import G1_ITEMS, G1_ORDERS, ITEMS_DDL, ORDERS_DDL


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _land(spark, rows, ddl, folder, name):
    """Write rows as one Parquet file and move it into ``folder`` complete, as a producer would."""
    staging = os.path.join(os.path.dirname(folder), f"_out-{name}")
    spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(staging)
    os.makedirs(folder, exist_ok=True)
    (part,) = [f for f in os.listdir(staging) if f.startswith("part-")]
    os.rename(os.path.join(staging, part), os.path.join(folder, f"{name}.parquet"))


def test_popularity_stream_survives_restart(spark, scratch):
    source = os.path.join(scratch, "lines")
    store = TableStore(spark, os.path.join(scratch, "wh"))
    checkpoint = os.path.join(scratch, "ckpt")
    schema = spark.createDataFrame([], ITEMS_DDL).schema
    rows = G1_ITEMS + [("o8", 1, None)]
    _land(spark, rows[:10], ITEMS_DDL, source, "a")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    _run(start_popularity_stream(spark, source, schema, checkpoint, store, state_partitions=2))
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    _land(spark, rows[10:], ITEMS_DDL, source, "b")
    _run(start_popularity_stream(spark, source, schema, checkpoint, store))
    _run(start_popularity_stream(spark, source, schema, checkpoint, store))
    got = sorted((tuple(r) for r in store.read(POPULARITY_TABLE).collect()), key=repr)
    expected = product_popularity(spark.createDataFrame(rows, ITEMS_DDL)).collect()
    assert got == sorted((tuple(r) for r in expected), key=repr)
    assert (None, 1) in got


def test_interaction_stream_matches_lines_that_come_first(spark, scratch):
    lines_in, orders_in = os.path.join(scratch, "lines"), os.path.join(scratch, "orders")
    checkpoint, target = os.path.join(scratch, "ckpt"), os.path.join(scratch, "counts")
    items_schema = spark.createDataFrame([], ITEMS_DDL).schema
    orders_schema = spark.createDataFrame([], ORDERS_DDL).schema

    def run():
        _run(start_interaction_stream(spark, lines_in, items_schema, orders_in, orders_schema, checkpoint, target))

    base = TableStore(spark, os.path.join(scratch, "base"))
    _land(spark, G1_ITEMS, ITEMS_DDL, lines_in, "all")
    _land(spark, G1_ORDERS[:1], ORDERS_DDL, orders_in, "first")
    run()
    folded = compact_interaction_counts(spark, target, base)
    assert folded >= 0
    _land(spark, G1_ORDERS[1:], ORDERS_DDL, orders_in, "rest")
    run()
    batch = interaction_counts(
        order_lines(spark.createDataFrame(G1_ITEMS, ITEMS_DDL), spark.createDataFrame(G1_ORDERS, ORDERS_DDL))
    )
    expected = sorted(tuple(r) for r in batch.collect())
    assert sorted(tuple(r) for r in current_interaction_counts(spark, target).collect()) == expected
    assert sorted(tuple(r) for r in current_interaction_counts(spark, target, base).collect()) == expected
    compact_interaction_counts(spark, target, base)
    assert sorted(tuple(r) for r in current_interaction_counts(spark, target, base).collect()) == expected


def test_csv_stream_reads_each_file_once(spark, scratch):
    landing, target, checkpoint = (os.path.join(scratch, n) for n in ("landing", "table", "ckpt"))
    os.makedirs(landing)
    header = "order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value\n"
    with open(os.path.join(landing, "a.csv"), "w") as f:
        f.write(header + "o1,1,A,s1,2021-01-02 03:04:05,10.5,0.0\no1,1,A,s1,2021-01-02 03:04:05,10.5,0.0\n")
    _run(start_csv_ingest(spark, landing, target, checkpoint))
    with open(os.path.join(landing, "b.csv"), "w") as f:
        f.write(header + "o2,1,B,s2,2021-02-03 00:00:00,1.25,3.5\n")
    _run(start_csv_ingest(spark, landing, target, checkpoint))
    _run(start_csv_ingest(spark, landing, target, checkpoint))
    frame = read_ingested(spark, target)
    assert frame.count() == 3
    assert frame.where(F.col("order_id") == "o1").count() == 2
    assert dict((f.name, f.dataType.simpleString()) for f in frame.schema.fields)["shipping_limit_date"] == "timestamp_ntz"


@pytest.mark.parametrize("restart_after, compact_every", [(1, 8), (2, 8), (1, 1)])
def test_incremental_equals_full_rebuild(spark, scratch, restart_after, compact_every):
    orders = spark.createDataFrame(G1_ORDERS, ORDERS_DDL)
    items = spark.createDataFrame(G1_ITEMS, ITEMS_DDL)
    # Three batches; the second holds lines whose order only comes in the third.
    batches = [
        (orders.where("order_id IN ('o1', 'o2')"), items.where("order_id IN ('o1', 'o2')")),
        (orders.where("order_id = 'o3'"), items.where("order_id IN ('o3', 'o4')")),
        (orders.where("order_id IN ('o4', 'o5', 'o6')"), items.where("order_id IN ('o5', 'o9')")),
    ]
    store = TableStore(spark, os.path.join(scratch, "wh"))
    state = os.path.join(scratch, "state")
    first = IncrementalSimilarity(spark, state, store, compact_every=compact_every)
    for i, (o, it) in enumerate(batches[:restart_after]):
        assert first.apply(i, o, it)
    second = IncrementalSimilarity(spark, state, store, compact_every=compact_every)
    applied = [second.apply(i, o, it) for i, (o, it) in enumerate(batches)]
    assert applied == [False] * restart_after + [True] * (len(batches) - restart_after)
    got = sorted((r.product_id_1, r.product_id_2, round(r.similarity, 12)) for r in store.read(SIMILARITY_TABLE).collect())
    full = sorted((r.product_id_1, r.product_id_2, round(r.similarity, 12)) for r in item_similarity(orders, items).collect())
    assert got == full


def test_similarity_stream_equals_full_rebuild(spark, scratch):
    from cobuy.streaming.similarity import start_similarity_stream

    lines_in, orders_in = os.path.join(scratch, "lines"), os.path.join(scratch, "orders")
    items_schema = spark.createDataFrame([], ITEMS_DDL).schema
    orders_schema = spark.createDataFrame([], ORDERS_DDL).schema
    store = TableStore(spark, os.path.join(scratch, "wh"))
    state, checkpoint = os.path.join(scratch, "state"), os.path.join(scratch, "ckpt")

    def run():
        engine = IncrementalSimilarity(spark, state, store)
        _run(start_similarity_stream(spark, lines_in, items_schema, orders_in, orders_schema, checkpoint, engine))

    # Lines land first; their orders follow after a stop and restart.
    _land(spark, G1_ITEMS, ITEMS_DDL, lines_in, "lines")
    _land(spark, G1_ORDERS[:3], ORDERS_DDL, orders_in, "first")
    run()
    _land(spark, G1_ORDERS[3:], ORDERS_DDL, orders_in, "rest")
    run()
    run()
    orders = spark.createDataFrame(G1_ORDERS, ORDERS_DDL)
    items = spark.createDataFrame(G1_ITEMS, ITEMS_DDL)
    got = sorted((r.product_id_1, r.product_id_2, round(r.similarity, 12)) for r in store.read(SIMILARITY_TABLE).collect())
    full = sorted((r.product_id_1, r.product_id_2, round(r.similarity, 12)) for r in item_similarity(orders, items).collect())
    assert got == full


def test_last_batch_is_published_again_after_a_stop(spark, scratch):
    orders = spark.createDataFrame(G1_ORDERS, ORDERS_DDL)
    items = spark.createDataFrame(G1_ITEMS, ITEMS_DDL)
    store = TableStore(spark, os.path.join(scratch, "wh"))
    engine = IncrementalSimilarity(spark, os.path.join(scratch, "state"), store)
    publish, engine.publish = engine.publish, lambda: None  # the stop comes before the pairs are out
    assert engine.apply(0, orders, items)
    engine.publish = publish
    assert not engine.apply(0, orders, items)
    assert store.read(SIMILARITY_TABLE).count() == item_similarity(orders, items).count() > 0


def test_state_refuses_another_stream(spark, scratch):
    engine = IncrementalSimilarity(spark, os.path.join(scratch, "state"), TableStore(spark, os.path.join(scratch, "wh")))
    engine.bind("first")
    engine.bind("first")
    with pytest.raises(ValueError, match="another stream"):
        engine.bind("second")


def test_late_files_are_ingested(spark, scratch):
    """Made-up lines; the second file is a month older than the first."""
    landing, target, checkpoint = (os.path.join(scratch, x) for x in ("late", "late-out", "late-check"))
    os.makedirs(landing)
    header = "order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value\n"
    for name, age in (("a.csv", 0), ("b.csv", 30)):
        path = os.path.join(landing, name)
        with open(path, "w") as file:
            file.write(header + f"{name},1,p,s,2021-01-01 00:00:00,1.0,0.5\n")
        then = os.path.getmtime(path) - age * 86400
        os.utime(path, (then, then))
        _run(start_csv_ingest(spark, landing, target, checkpoint))
    assert read_ingested(spark, target).count() == 2


def test_a_batch_that_was_left_out_is_refused(spark, scratch):
    orders = spark.createDataFrame([("o1", "c1")], "order_id string, customer_id string")
    lines = spark.createDataFrame([("o1", "p1")], "order_id string, product_id string")
    upkeep = IncrementalSimilarity(spark, f"{scratch}/state", TableStore(spark, f"{scratch}/wh"))
    assert upkeep.apply(3, orders, lines) and upkeep.apply(5, orders, lines)
    assert not upkeep.apply(3, orders, lines)
    with pytest.raises(ValueError, match="never applied"):
        upkeep.apply(4, orders, lines)


def test_pairs_are_kept_for_popular_products_only(spark, scratch):
    """Made-up purchases: the two best-sellers change with every batch, and c1 buys everything."""
    store, state = TableStore(spark, f"{scratch}/wh"), f"{scratch}/state"
    settings = {"min_purchases": 1, "max_products": 2, "compact_every": 2}
    orders = spark.createDataFrame([(f"o{i}", f"c{i % 3}") for i in range(30)], "order_id string, customer_id string")
    sold, seen = [("a", "b"), ("b", "c"), ("a", "c"), ("a", "b"), ("d", "a")], []
    for batch, best in enumerate(sold):
        rows = [(f"o{6 * batch + i}", p) for i in range(6) for p in best * (batch + 1)] + [(f"o{6 * batch + 1}", f"x{i}") for i in range(20)]
        lines = spark.createDataFrame(rows, "order_id string, product_id string")
        ids = [f"o{6 * batch + i}" for i in range(6)]
        assert IncrementalSimilarity(spark, state, store, **settings).apply(batch, orders.where(F.col("order_id").isin(ids)), lines)
        seen += rows
        full = item_similarity(orders, spark.createDataFrame(seen, lines.schema), 1, 2)
        assert store.read(SIMILARITY_TABLE).collect() == full.collect() != []
        assert spark.read.parquet(f"{state}/batch={batch}/dots").count() <= 3
    # Other settings need no new batch.
    other = IncrementalSimilarity(spark, state, store, min_purchases=1, max_products=3)
    full = item_similarity(orders, spark.createDataFrame(seen, lines.schema), 1, 3)
    assert sorted(other.pairs().collect()) == sorted(full.collect())
