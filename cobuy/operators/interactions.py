"""Purchases and the customer-by-product count cells they form.

A purchase is an order line joined to its order's customer.  Lines without an order drop out;
an order row that appears twice matches each of its lines twice.  The count of purchases per
customer and product, ``n(c, p)``, is the implicit rating the similarity uses: quantity, price,
status and dates play no part.  Lines with a null customer are dropped before counting, so
they inflate no norm.

Scale: lines of popular products are filtered by a broadcast semi join at the scan, joined to
orders on ``order_id`` (no key is hot: an order has few lines), and counted with a partial
aggregate per (customer, product).  A heavy account's lines are spread over its products by
that grouping, so no single task sees them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.operators.popularity import popular_products, restrict_to_popular

# Shared DuckDB definitions of the popular products and the count cells over the export tables:
# support 5, cap 1000, ties by ascending id with null last; null customers dropped.
POPULAR_CELLS_CTE = """
WITH popular AS (
  SELECT product_id, count(*) AS purchase_count FROM order_items
  GROUP BY product_id HAVING count(*) >= 5
  ORDER BY purchase_count DESC, product_id ASC NULLS LAST LIMIT 1000),
cells AS (
  SELECT o.customer_id, i.product_id, count(*) AS purchase_count
  FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id
  WHERE o.customer_id IS NOT NULL
    AND i.product_id IN (SELECT product_id FROM popular WHERE product_id IS NOT NULL)
  GROUP BY o.customer_id, i.product_id)
"""

# Every pair of a line row and an order row with equal order_id.
ORDER_LINES_JOIN_SQL = """
SELECT i.order_id, o.customer_id, i.product_id
FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id
"""

# Order lines of popular products, all columns.
POPULAR_SEMI_JOIN_SQL = """
WITH popular AS (
  SELECT product_id, count(*) AS purchase_count FROM order_items
  GROUP BY product_id HAVING count(*) >= 5
  ORDER BY purchase_count DESC, product_id ASC NULLS LAST LIMIT 1000)
SELECT * FROM order_items
WHERE product_id IN (SELECT product_id FROM popular WHERE product_id IS NOT NULL)
"""

# Purchases per customer and popular product.
INTERACTION_COUNTS_SQL = POPULAR_CELLS_CTE + """
SELECT customer_id, product_id, CAST(purchase_count AS BIGINT) AS purchase_count FROM cells
"""

# The customers and products of the count cells, the matrix axes.
ACTIVE_ENTITIES_SQL = POPULAR_CELLS_CTE + """
SELECT DISTINCT 'customer' AS axis, customer_id AS id FROM cells
UNION ALL
SELECT DISTINCT 'product' AS axis, product_id AS id FROM cells
"""

# Distinct products per customer and the product pairs its basket generates.
CUSTOMER_PAIR_LOAD_SQL = POPULAR_CELLS_CTE + """
SELECT customer_id, CAST(count(*) AS BIGINT) AS n_products,
       CAST(count(*) * (count(*) - 1) / 2 AS BIGINT) AS n_pairs
FROM cells GROUP BY customer_id
"""


def order_lines(
    order_items: DataFrame,
    orders: DataFrame,
    user_col: str = "customer_id",
) -> DataFrame:
    """``(order_id, customer_id, product_id)``: each order line with its order's customer.

    An inner equi-join on ``order_id``.  Repeated lines and repeated order rows multiply;
    nulls in the customer or product are kept.
    """
    lines = order_items.select("order_id", "product_id")
    owners = orders.select("order_id", F.col(user_col).alias("customer_id"))
    return lines.join(owners, "order_id", "inner").select("order_id", "customer_id", "product_id")


def interaction_counts(purchases: DataFrame) -> DataFrame:
    """``(customer_id, product_id, purchase_count)`` from purchase rows; null customers dropped."""
    return (
        purchases.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "product_id")
        .agg(F.count(F.lit(1)).alias("purchase_count"))
    )


def popular_purchases(
    orders: DataFrame,
    order_items: DataFrame,
    min_purchases: int = 5,
    max_products: int | None = 1000,
    user_col: str = "customer_id",
    popular: DataFrame | None = None,
) -> DataFrame:
    """Purchases of popular products: the lines restricted by the semi join, then joined.

    ``popular`` is the popular set when the caller has already computed it (for example once,
    materialised, to check it before the build); by default it is derived from ``order_items``.
    """
    if popular is None:
        popular = popular_products(order_items, min_purchases, max_products)
    lines = restrict_to_popular(order_items, popular, max_products=max_products)
    return order_lines(lines, orders, user_col)


def popular_cells(
    orders: DataFrame,
    order_items: DataFrame,
    min_purchases: int = 5,
    max_products: int | None = 1000,
    user_col: str = "customer_id",
    user_map: DataFrame | None = None,
    popular: DataFrame | None = None,
) -> DataFrame:
    """The count cells ``n(c, p)`` over popular products (``popular`` as in :func:`popular_purchases`).

    ``user_map`` re-keys the user: a DataFrame ``(customer_id, user_id)`` such as the
    accounts table with ``customer_unique_id`` as ``user_id``, so that one person's accounts
    form one vector.  Cells are counted per account first and re-keyed after, so the join to
    the map sees one row per (account, product) instead of one per line.  Each matching map
    row counts; accounts missing from the map drop out.
    """
    cells = interaction_counts(
        popular_purchases(orders, order_items, min_purchases, max_products, user_col, popular)
    )
    if user_map is None:
        return cells
    mapped = cells.join(user_map.select("customer_id", "user_id"), "customer_id", "inner")
    return (
        mapped.where(F.col("user_id").isNotNull())
        .groupBy(F.col("user_id").alias("customer_id"), "product_id")
        .agg(F.sum("purchase_count").alias("purchase_count"))
    )


def active_entities(cells: DataFrame) -> DataFrame:
    """``(axis, id)``: the distinct customers (``axis='customer'``) and products of the cells."""
    customers = cells.select(F.lit("customer").alias("axis"), F.col("customer_id").alias("id"))
    products = cells.select(F.lit("product").alias("axis"), F.col("product_id").alias("id"))
    return customers.distinct().unionByName(products.distinct())


def customer_pair_load(cells: DataFrame) -> DataFrame:
    """``(customer_id, n_products, n_pairs)``: how many product pairs each basket generates.

    A basket of ``d`` products yields ``d (d - 1) / 2`` pairs in the co-purchase self join;
    the heaviest baskets show which customers dominate that step.
    """
    baskets = cells.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_products"))
    return baskets.withColumn("n_pairs", F.expr("(n_products * (n_products - 1)) div 2"))
