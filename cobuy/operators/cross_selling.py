"""Other views of what is bought together: by seller, by season and by product category.

All of them reuse the pair sums of :mod:`cobuy.operators.similarity`, so a pair is formed once per
shared customer and the threshold is decided exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.operators.interactions import popular_cells
from cobuy.operators.similarity import KEPT_PAIRS_CTE, _pairs_sql, above_threshold, item_similarity, pair_statistics

# Pairs of sellers with cosine >= 0.1, over every seller with at least 5 lines.
SELLER_CO_PURCHASE_SQL = _pairs_sql(
    """
WITH cells AS (
  SELECT o.customer_id, i.seller_id AS product_id, count(*) AS purchase_count
  FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id
  WHERE o.customer_id IS NOT NULL
    AND i.seller_id IN (SELECT seller_id FROM order_items GROUP BY seller_id HAVING count(*) >= 5)
  GROUP BY o.customer_id, i.seller_id)
""",
    """SELECT product_id_1 AS seller_id_1, product_id_2 AS seller_id_2, similarity
FROM scored WHERE 100 * dot * dot >= ss_1 * ss_2""",
)

# Pairs of products with cosine >= 0.1 from the orders of the last three months alone.
TIME_WINDOW_ITEM_SIMILARITY_SQL = _pairs_sql(
    """
WITH latest AS (SELECT max(order_purchase_timestamp) AS t FROM shop_orders),
recent AS (
  SELECT o.* FROM shop_orders o, latest
  WHERE order_purchase_timestamp > t - INTERVAL 3 MONTH AND order_purchase_timestamp <= t),
lines AS (SELECT * FROM order_items WHERE order_id IN (SELECT order_id FROM recent)),
popular AS (
  SELECT product_id, count(*) AS purchase_count FROM lines
  GROUP BY product_id HAVING count(*) >= 5
  ORDER BY purchase_count DESC, product_id ASC NULLS LAST LIMIT 1000),
cells AS (
  SELECT o.customer_id, i.product_id, count(*) AS purchase_count
  FROM lines i JOIN recent o ON o.order_id = i.order_id
  WHERE o.customer_id IS NOT NULL
    AND i.product_id IN (SELECT product_id FROM popular WHERE product_id IS NOT NULL)
  GROUP BY o.customer_id, i.product_id)
""",
    "SELECT product_id_1, product_id_2, similarity FROM scored WHERE 100 * dot * dot >= ss_1 * ss_2",
)

# The kept product pairs per unordered pair of categories, a missing category last.
CATEGORY_SIMILARITY_ROLLUP_SQL = KEPT_PAIRS_CTE + """
, named AS (
  SELECT a.product_category_name AS a, b.product_category_name AS b, similarity
  FROM kept
  LEFT JOIN products a ON a.product_id = product_id_1
  LEFT JOIN products b ON b.product_id = product_id_2)
SELECT CASE WHEN a <= b OR b IS NULL THEN a ELSE b END AS category_1,
       CASE WHEN a <= b OR b IS NULL THEN b ELSE a END AS category_2,
       count(*) AS n_pairs, avg(similarity) AS mean_similarity, max(similarity) AS max_similarity
FROM named GROUP BY 1, 2
"""


def seller_co_purchase(
    orders: DataFrame, order_items: DataFrame, min_purchases: int = 5, threshold: float | str = 0.1
) -> DataFrame:
    """``(seller_id_1, seller_id_2, similarity)``: sellers with enough lines whose customers overlap."""
    lines = order_items.select("order_id", F.col("seller_id").alias("product_id"))
    cells = popular_cells(orders, lines, min_purchases, None)
    return above_threshold(pair_statistics(cells, None, threshold=threshold), threshold).withColumnsRenamed(
        {"product_id_1": "seller_id_1", "product_id_2": "seller_id_2"}
    )


def recent_item_similarity(
    orders: DataFrame,
    order_items: DataFrame,
    months: int = 3,
    min_purchases: int = 5,
    max_products: int | None = 1000,
    threshold: float | str = 0.1,
) -> DataFrame:
    """Item similarity as if there were only the orders of the last ``months`` calendar months.

    The window ends with the latest purchase.  Lines without an order have no date and count
    nowhere, not even for popularity.
    """
    bought = F.col("order_purchase_timestamp")
    start = orders.agg((F.max(bought) - F.make_ym_interval(F.lit(0), F.lit(months))).alias("start")).scalar()
    recent = orders.where(bought > start)
    lines = order_items.join(recent.select("order_id"), "order_id", "left_semi")
    return item_similarity(recent, lines, min_purchases, max_products, threshold)


def category_rollup(pairs: DataFrame, products: DataFrame) -> DataFrame:
    """Number, mean and highest similarity of the product pairs between two categories.

    Products without a category, or missing in ``products``, form a category of their own: null,
    which comes last in a pair.
    """
    named = pairs
    for side in ("1", "2"):
        names = products.select(F.col("product_id").alias(f"product_id_{side}"), F.col("product_category_name").alias(f"name_{side}"))
        named = named.join(names, f"product_id_{side}", "left")
    both = F.col("name_1").isNotNull() & F.col("name_2").isNotNull()
    return named.groupBy(
        F.least("name_1", "name_2").alias("category_1"), F.when(both, F.greatest("name_1", "name_2")).alias("category_2")
    ).agg(
        F.count(F.lit(1)).alias("n_pairs"), F.avg("similarity").alias("mean_similarity"), F.max("similarity").alias("max_similarity")
    )
