"""The command line: refresh a landing folder, then write the batch recommendations."""

from __future__ import annotations

import os

from cobuy.__main__ import main
from tests.test_fixtures import G1_ITEMS, G1_ORDERS


def _csv(path, header, rows):
    with open(path, "w", encoding="utf-8") as f:
        f.write(header + "\n")
        for row in rows:
            f.write(",".join(str(v) for v in row) + "\n")


def test_refresh_then_recommend_all(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    _csv(os.path.join(landing, "x_orders_dataset.csv"), "order_id,customer_id,order_status", G1_ORDERS)
    _csv(os.path.join(landing, "x_order_items_dataset.csv"), "order_id,order_item_id,product_id", G1_ITEMS)
    _csv(os.path.join(landing, "x_customers_dataset.csv"), "customer_id", [(f"c{i}",) for i in range(1, 6)])
    _csv(os.path.join(landing, "x_products_dataset.csv"), "product_id", [(p,) for p in "ABCDEF"])
    warehouse, output = os.path.join(scratch, "wh"), os.path.join(scratch, "recs")
    assert main(["refresh", landing, warehouse, "--prefix", "x_"]) == 0
    assert main(["recommend-all", warehouse, output, "--limit", "2"]) == 0
    rows = spark.read.parquet(output).orderBy("product_id", "rank").collect()
    got = {}
    for r in rows:
        got.setdefault(r.product_id, []).append(r.recommended_id)
    assert got == {"A": ["B", "C"], "B": ["A", "C"], "C": ["F", "A"], "F": ["C"]}


def test_stream_command_keeps_the_pairs_current(spark, scratch):
    from pyspark.sql.types import StructType

    from cobuy.plans.refresh import SIMILARITY_TABLE
    from cobuy.sources.schemas import DECLARED_DDL
    from cobuy.sources.store import TableStore
    from tests.test_fixtures import G1_ITEMS, G1_ORDERS

    lines_in, orders_in = os.path.join(scratch, "lines"), os.path.join(scratch, "orders")
    items = spark.createDataFrame(
        [(o, k, p, "s1", None, 1.0, 0.0) for o, k, p in G1_ITEMS], StructType.fromDDL(DECLARED_DDL["order_items"])
    )
    orders = spark.createDataFrame(
        [(o, c, s, None, None, None, None, None) for o, c, s in G1_ORDERS], StructType.fromDDL(DECLARED_DDL["orders"])
    )
    items.coalesce(1).write.parquet(lines_in)
    orders.coalesce(1).write.parquet(orders_in)
    args = [lines_in, orders_in, os.path.join(scratch, "ckpt"), os.path.join(scratch, "state"), os.path.join(scratch, "wh")]
    assert main(["stream", *args, "--available-now"]) == 0
    got = sorted(tuple(r)[:2] for r in TableStore(spark, os.path.join(scratch, "wh")).read(SIMILARITY_TABLE).collect())
    assert got == [("A", "B"), ("A", "C"), ("B", "C"), ("C", "F")]
