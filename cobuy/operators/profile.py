"""Size profiles of the input and the purchase matrix, and declared-key checks.

Each profile is one row built from scalar subqueries over one-row aggregates, so it holds
exactly one row even on empty tables.  Counting is exact: distinct counts are two-phase
aggregates (deduplicate per value, then count), and row counts are partial sums.

Key checks report and never reject: the commerce exports enforce no keys, so duplicated or
null keys are listed for the data owner and the rows are left as they are.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.operators.interactions import POPULAR_CELLS_CTE

# Distinct customers and products in the two dimension tables.
DISTINCT_ENTITY_COUNTS_SQL = """
SELECT (SELECT count(DISTINCT customer_id) FROM shop_customers) AS num_customers,
       (SELECT count(DISTINCT product_id) FROM products) AS num_products
"""

# Rows of the two fact tables.
FACT_ROW_COUNTS_SQL = """
SELECT (SELECT count(*) FROM shop_orders) AS num_orders,
       (SELECT count(*) FROM order_items) AS num_order_items
"""

# The one-row input profile.
DATASET_PROFILE_SQL = """
WITH c AS (
  SELECT (SELECT count(DISTINCT customer_id) FROM shop_customers) AS num_customers,
         (SELECT count(DISTINCT product_id) FROM products) AS num_products,
         (SELECT count(*) FROM shop_orders) AS num_orders,
         (SELECT count(*) FROM order_items) AS num_order_items)
SELECT num_customers, num_products, num_orders, num_order_items,
       num_customers * num_products AS potential_cells
FROM c
"""

# Shape, non-zero cells and density of the purchase matrix.
MATRIX_DENSITY_SQL = POPULAR_CELLS_CTE + """
SELECT count(DISTINCT customer_id) AS n_customers, count(DISTINCT product_id) AS n_products,
       count(*) AS nnz,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE count(*) / (count(DISTINCT customer_id) * count(DISTINCT product_id)) END AS density
FROM cells
"""

# Duplicate or null values of the declared keys, under the export's table names.
KEY_VIOLATIONS_SQL = """
SELECT 'shop_orders' AS table_name, order_id AS key_1, NULL::VARCHAR AS key_2, count(*) AS n_rows
FROM shop_orders GROUP BY order_id HAVING count(*) > 1 OR order_id IS NULL
UNION ALL
SELECT 'products', product_id, NULL, count(*) FROM products
GROUP BY product_id HAVING count(*) > 1 OR product_id IS NULL
UNION ALL
SELECT 'shop_customers', customer_id, NULL, count(*) FROM shop_customers
GROUP BY customer_id HAVING count(*) > 1 OR customer_id IS NULL
UNION ALL
SELECT 'order_items', order_id, CAST(order_item_id AS VARCHAR), count(*) FROM order_items
GROUP BY order_id, order_item_id HAVING count(*) > 1 OR order_id IS NULL OR order_item_id IS NULL
UNION ALL
SELECT 'order_reviews', review_id, NULL, count(*) FROM order_reviews
GROUP BY review_id HAVING count(*) > 1 OR review_id IS NULL
UNION ALL
SELECT 'sellers', seller_id, NULL, count(*) FROM sellers
GROUP BY seller_id HAVING count(*) > 1 OR seller_id IS NULL
"""

# The declared primary keys of the commerce tables, by logical table name.
DECLARED_KEYS: Mapping[str, tuple[str, ...]] = {
    "orders": ("order_id",),
    "products": ("product_id",),
    "customers": ("customer_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_reviews": ("review_id",),
    "sellers": ("seller_id",),
}


def _one_row(spark: SparkSession, **columns) -> DataFrame:
    return spark.range(1).select(*[col.alias(name) for name, col in columns.items()])


def distinct_entity_counts(customers: DataFrame, products: DataFrame) -> DataFrame:
    """``(num_customers, num_products)``: distinct non-null ids, exactly."""
    spark = customers.sparkSession
    return _one_row(
        spark,
        num_customers=customers.agg(F.count_distinct("customer_id")).scalar(),
        num_products=products.agg(F.count_distinct("product_id")).scalar(),
    )


def fact_row_counts(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """``(num_orders, num_order_items)``: every row counts, repeats and nulls included."""
    spark = orders.sparkSession
    return _one_row(
        spark,
        num_orders=orders.agg(F.count(F.lit(1))).scalar(),
        num_order_items=order_items.agg(F.count(F.lit(1))).scalar(),
    )


def dataset_profile(
    customers: DataFrame, products: DataFrame, orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """The input profile: the two distinct counts, the two row counts and customers x products."""
    entities = distinct_entity_counts(customers, products)
    facts = fact_row_counts(orders, order_items)
    spark = customers.sparkSession
    c = entities.select("num_customers").scalar()
    p = entities.select("num_products").scalar()
    return _one_row(
        spark,
        num_customers=c,
        num_products=p,
        num_orders=facts.select("num_orders").scalar(),
        num_order_items=facts.select("num_order_items").scalar(),
        potential_cells=c * p,
    )


def matrix_density(cells: DataFrame) -> DataFrame:
    """``(n_customers, n_products, nnz, density)`` of the count cells; density null when empty.

    Cells are unique per (customer, product), so the non-zero count is the row count.
    """
    stats = cells.agg(
        F.count_distinct("customer_id").alias("n_customers"),
        F.count_distinct("product_id").alias("n_products"),
        F.count(F.lit(1)).alias("nnz"),
    )
    return stats.withColumn(
        "density",
        F.try_divide(
            F.col("nnz").cast("double"),
            (F.col("n_customers") * F.col("n_products")).cast("double"),
        ),
    ).withColumn(
        "density", F.when(F.col("nnz") > 0, F.col("density"))
    )


def key_violations(
    tables: Mapping[str, DataFrame],
    keys: Mapping[str, Sequence[str]] = DECLARED_KEYS,
) -> DataFrame:
    """``(table_name, key_1, key_2, n_rows)``: key values that repeat or have a null part.

    ``key_2`` holds the second key column as text for two-column keys, else null.  Each
    table is grouped on its key with a partial count, so a repeated key costs one row per
    map task before the shuffle.
    """
    reports = []
    for name, frame in tables.items():
        cols = list(keys[name])
        counted = frame.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_rows"))
        any_null = F.lit(False)
        for c in cols:
            any_null = any_null | F.col(c).isNull()
        second = F.col(cols[1]).cast("string") if len(cols) > 1 else F.lit(None).cast("string")
        reports.append(
            counted.where((F.col("n_rows") > 1) | any_null).select(
                F.lit(name).alias("table_name"),
                F.col(cols[0]).cast("string").alias("key_1"),
                second.alias("key_2"),
                "n_rows",
            )
        )
    result = reports[0]
    for frame in reports[1:]:
        result = result.unionByName(frame)
    return result
