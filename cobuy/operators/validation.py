"""Data checks around the similarity build: orphan lines and the published table's invariants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.operators.similarity import KEPT_PAIRS_CTE

# Order lines whose order is missing, all columns, each occurrence kept.
ORPHAN_ORDER_LINES_SQL = """
SELECT * FROM order_items i
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
"""

# Violations per rule of the item_similarity pairs (all zero on a correct table).
SIMILARITY_TABLE_CHECK_SQL = KEPT_PAIRS_CTE + """
SELECT 'null' AS rule, count(*) FILTER (WHERE product_id_1 IS NULL OR product_id_2 IS NULL
                                         OR similarity IS NULL) AS n_violations FROM kept
UNION ALL
SELECT 'order', count(*) FILTER (WHERE product_id_1 >= product_id_2) FROM kept
UNION ALL
SELECT 'duplicate', coalesce(sum(n - 1), 0) FROM (
  SELECT count(*) AS n FROM kept GROUP BY product_id_1, product_id_2)
UNION ALL
SELECT 'range', count(*) FILTER (WHERE similarity < 0.1 OR similarity > 1 + 1e-12) FROM kept
UNION ALL
SELECT 'mirror', count(*) FROM kept a
WHERE EXISTS (SELECT 1 FROM kept b WHERE b.product_id_1 = a.product_id_2
                                    AND b.product_id_2 = a.product_id_1)
"""

CHECK_RULES = ("null", "order", "duplicate", "range", "mirror")


def orphan_order_lines(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines whose ``order_id`` matches no order: the rows the purchase join drops."""
    return order_items.join(orders.select("order_id"), "order_id", "left_anti").select(
        *order_items.columns
    )


def similarity_table_check(pairs: DataFrame, threshold: float = 0.1) -> DataFrame:
    """``(rule, n_violations)`` for the five invariants of a published pairs table.

    ``null``: a null column; ``order``: ``product_id_1 >= product_id_2``; ``duplicate``: rows
    beyond the first per pair; ``range``: a score below ``threshold`` or above ``1 + 1e-12``;
    ``mirror``: rows whose reversed pair is also stored.  Always five rows.
    """
    null_row = (
        F.col("product_id_1").isNull() | F.col("product_id_2").isNull() | F.col("similarity").isNull()
    )
    out_of_range = (F.col("similarity") < F.lit(threshold)) | (F.col("similarity") > F.lit(1.0 + 1e-12))
    per_pair = pairs.groupBy("product_id_1", "product_id_2").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(null_row).alias("_null"),
        F.count_if(F.col("product_id_1") >= F.col("product_id_2")).alias("_order"),
        F.count_if(out_of_range).alias("_range"),
    )
    # per_pair holds each stored key once, so a left join with the reversed keys flags mirrors.
    reversed_keys = per_pair.select(F.col("product_id_2").alias("_r1"), F.col("product_id_1").alias("_r2"))
    flagged = per_pair.join(
        reversed_keys,
        (per_pair["product_id_1"] == reversed_keys["_r1"]) & (per_pair["product_id_2"] == reversed_keys["_r2"]),
        "left",
    )
    totals = flagged.agg(
        F.coalesce(F.sum("_null"), F.lit(0)).alias("null"),
        F.coalesce(F.sum("_order"), F.lit(0)).alias("order"),
        F.coalesce(F.sum(F.col("_n") - F.lit(1)), F.lit(0)).alias("duplicate"),
        F.coalesce(F.sum("_range"), F.lit(0)).alias("range"),
        F.coalesce(F.sum(F.when(F.col("_r1").isNotNull(), F.col("_n"))), F.lit(0)).alias("mirror"),
    )
    rows = F.array(
        *[
            F.struct(F.lit(rule).alias("rule"), F.col(rule).cast("long").alias("n_violations"))
            for rule in CHECK_RULES
        ]
    )
    return totals.select(F.inline(rows))


def assert_valid_pairs(pairs: DataFrame, threshold: float = 0.1) -> None:
    """Raise ``ValueError`` naming every rule with a violation.  Runs one small job."""
    report = {r["rule"]: r["n_violations"] for r in similarity_table_check(pairs, threshold).collect()}
    bad = {rule: n for rule, n in report.items() if n}
    if bad:
        raise ValueError(f"similarity table fails its checks: {bad}")
