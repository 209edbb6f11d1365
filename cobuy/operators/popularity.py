"""Product popularity: order lines per product, minimum support and the popular-product cut.

One order line is one purchase.  Popularity is counted on the order lines alone, before any
join: a line whose order is missing still counts, and repeated lines count each time.  A null
product id forms a group of its own, which can take a slot among the popular products and then
matches no line.

Scale: the per-product count is a hash aggregate with a map-side partial step, so a
best-seller that holds a large share of all lines is combined on every mapper before the
shuffle.  The popular cut is a distributed top-k (each partition keeps its best ``k`` rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobuy.session import materialize

__all__ = [
    "popular_products",
    "popularity_cut_ties",
    "product_popularity",
    "restrict_to_popular",
    "with_min_support",
]


# Order lines per product, nulls grouped (DuckDB over the export tables).
PRODUCT_POPULARITY_SQL = """
SELECT product_id, count(*) AS purchase_count
FROM order_items
GROUP BY product_id
"""

# Products with at least 5 order lines.
MIN_SUPPORT_SQL = """
SELECT product_id, count(*) AS purchase_count
FROM order_items
GROUP BY product_id
HAVING count(*) >= 5
"""

# The 1000 most purchased products with at least 5 lines, ties by ascending id, null last.
POPULAR_PRODUCTS_SQL = """
SELECT product_id, count(*) AS purchase_count
FROM order_items
GROUP BY product_id
HAVING count(*) >= 5
ORDER BY purchase_count DESC, product_id ASC NULLS LAST
LIMIT 1000
"""

# Products tied on count at the 1000-product cut, and whether the cut keeps them.
POPULARITY_CUT_TIES_SQL = """
WITH supported AS (
  SELECT product_id, count(*) AS purchase_count FROM order_items
  GROUP BY product_id HAVING count(*) >= 5),
popular AS (
  SELECT * FROM supported ORDER BY purchase_count DESC, product_id ASC NULLS LAST LIMIT 1000)
SELECT s.product_id, s.purchase_count,
       EXISTS (SELECT 1 FROM popular p WHERE p.product_id IS NOT DISTINCT FROM s.product_id) AS kept
FROM supported s
WHERE (SELECT count(*) FROM supported) > 1000
  AND s.purchase_count = (SELECT min(purchase_count) FROM popular)
"""


def product_popularity(order_items: DataFrame, product_col: str = "product_id") -> DataFrame:
    """``(product_id, purchase_count)``: the number of order lines per product, nulls grouped."""
    return order_items.groupBy(F.col(product_col).alias("product_id")).agg(
        F.count(F.lit(1)).alias("purchase_count")
    )


def with_min_support(counts: DataFrame, min_purchases: int = 5) -> DataFrame:
    """Keep products with at least ``min_purchases`` order lines (inclusive)."""
    return counts.where(F.col("purchase_count") >= F.lit(min_purchases))


def popularity_order() -> list[Column]:
    """Most purchased first; ties by ascending product id in binary order, null last."""
    return [F.col("purchase_count").desc(), F.col("product_id").asc_nulls_last()]


# Products up to which a set is sent to every task: some 10 MB of ids.
BROADCAST_PRODUCTS = 100_000


def broadcast_if_few(products: DataFrame, max_rows: int | None) -> DataFrame:
    """Broadcast a frame that is known to hold few rows; adaptive execution decides on others."""
    return F.broadcast(products) if max_rows is not None and max_rows <= BROADCAST_PRODUCTS else products


def popular_products(
    order_items: DataFrame,
    min_purchases: int = 5,
    max_products: int | None = 1000,
    product_col: str = "product_id",
) -> DataFrame:
    """The at most ``max_products`` most purchased products among those with enough support.

    ``max_products=None`` keeps every product that reaches the support.
    """
    supported = with_min_support(product_popularity(order_items, product_col), min_purchases)
    if max_products is None:
        return supported
    if max_products < 0:
        raise ValueError(f"max_products must be >= 0, got {max_products}")
    return supported.orderBy(*popularity_order()).limit(max_products)


def restrict_to_popular(
    lines: DataFrame,
    popular: DataFrame,
    product_col: str = "product_id",
    max_products: int | None = 1000,
) -> DataFrame:
    """Keep the lines whose product is popular (a left semi join; null never matches).

    A popular set with a small cap is broadcast, so that the (large) line table is filtered where
    it is read, without a shuffle.  Otherwise adaptive execution decides at run time, from the
    measured size, whether to broadcast it.
    """
    keys = popular.select(F.col("product_id").alias("_popular_id")).where(
        F.col("_popular_id").isNotNull()
    )
    keys = broadcast_if_few(keys, max_products)
    return lines.join(keys, lines[product_col] == keys["_popular_id"], "left_semi")


def popularity_cut_ties(
    order_items: DataFrame,
    min_purchases: int = 5,
    max_products: int = 1000,
    product_col: str = "product_id",
) -> DataFrame:
    """The products tied on count at the popularity cut, and whether the cut keeps each.

    Empty unless more than ``max_products`` products reach the support.  Output:
    ``(product_id, purchase_count, kept)``.
    """
    # One row per supported product, read three times below: computed once and kept.
    supported = materialize(with_min_support(product_popularity(order_items, product_col), min_purchases))
    popular = supported.orderBy(*popularity_order()).limit(max_products)
    n_supported = supported.agg(F.count(F.lit(1))).scalar()
    cut_count = popular.agg(F.min("purchase_count")).scalar()
    tied = supported.where(
        (F.col("purchase_count") == cut_count) & (n_supported > F.lit(max_products))
    )
    kept = broadcast_if_few(
        popular.select(F.col("product_id").alias("_kept_id"), F.lit(True).alias("_kept")), max_products
    )
    return tied.join(kept, tied["product_id"].eqNullSafe(kept["_kept_id"]), "left").select(
        "product_id", "purchase_count", F.coalesce(F.col("_kept"), F.lit(False)).alias("kept")
    )
