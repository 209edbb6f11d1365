"""Matrix exports: dense id positions, encoded cells, sparse row and column vectors, a wide pivot.

These serve users who want the customer-by-product matrix itself, for example to feed a
linear-algebra library.  The similarity build does not need them: it works on the long cell
table directly.

Dense positions number the distinct ids from 0 in ascending (binary) order without gaps.  A
window over all ids would put every id in one task, so the distinct ids are sorted into ordered
ranges and written once with the number of their range; ids are numbered within their range, and
each range is offset by the sizes of the ranges before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cobuy.operators.interactions import POPULAR_CELLS_CTE
from cobuy.operators.popularity import broadcast_if_few, popularity_order
from cobuy.session import materialize

# Positions of the distinct non-null customer ids of the orders, in binary order.
DENSE_ID_INDEX_SQL = """
SELECT customer_id, CAST(row_number() OVER (ORDER BY customer_id) - 1 AS BIGINT) AS idx
FROM (SELECT DISTINCT customer_id FROM shop_orders WHERE customer_id IS NOT NULL)
"""

# The cells with customers and products replaced by their positions.
_ENCODED_CTE = POPULAR_CELLS_CTE + """,
customer_index AS (
  SELECT customer_id, row_number() OVER (ORDER BY customer_id) - 1 AS customer_idx
  FROM (SELECT DISTINCT customer_id FROM cells)),
product_index AS (
  SELECT product_id, row_number() OVER (ORDER BY product_id) - 1 AS product_idx
  FROM (SELECT DISTINCT product_id FROM cells)),
encoded AS (
  SELECT CAST(ci.customer_idx AS BIGINT) AS customer_idx, CAST(pi.product_idx AS BIGINT) AS product_idx,
         CAST(c.purchase_count AS BIGINT) AS purchase_count
  FROM cells c JOIN customer_index ci USING (customer_id) JOIN product_index pi USING (product_id))
"""

# Encoded cells.
ID_ENCODE_SQL = _ENCODED_CTE + "SELECT customer_idx, product_idx, purchase_count FROM encoded"

# Encoded cells decoded again: equal to the cells.
ID_DECODE_SQL = _ENCODED_CTE + """SELECT ci.customer_id, pi.product_id, e.purchase_count
FROM encoded e JOIN customer_index ci ON ci.customer_idx = e.customer_idx
JOIN product_index pi ON pi.product_idx = e.product_idx"""

# One sparse row per customer position: product positions and counts, ascending.
SPARSE_USER_ITEM_MATRIX_SQL = _ENCODED_CTE + """SELECT customer_idx,
       list(product_idx ORDER BY product_idx) AS indices,
       list(purchase_count ORDER BY product_idx) AS "values"
FROM encoded GROUP BY customer_idx"""

# One sparse column per product position: customer positions and counts, ascending.
ITEM_VECTORS_SQL = _ENCODED_CTE + """SELECT product_idx,
       list(customer_idx ORDER BY customer_idx) AS indices,
       list(purchase_count ORDER BY customer_idx) AS "values"
FROM encoded GROUP BY product_idx"""

# The counts of the five most popular non-null products, one row per customer with any cell.
USER_ITEM_PIVOT_SQL = POPULAR_CELLS_CTE + """,
top AS (
  SELECT product_id, row_number() OVER (ORDER BY purchase_count DESC, product_id ASC) AS rank
  FROM (SELECT * FROM popular WHERE product_id IS NOT NULL
        ORDER BY purchase_count DESC, product_id ASC LIMIT 5))
SELECT c.customer_id,
       CAST(coalesce(sum(c.purchase_count) FILTER (WHERE t.rank = 1), 0) AS BIGINT) AS rank_1,
       CAST(coalesce(sum(c.purchase_count) FILTER (WHERE t.rank = 2), 0) AS BIGINT) AS rank_2,
       CAST(coalesce(sum(c.purchase_count) FILTER (WHERE t.rank = 3), 0) AS BIGINT) AS rank_3,
       CAST(coalesce(sum(c.purchase_count) FILTER (WHERE t.rank = 4), 0) AS BIGINT) AS rank_4,
       CAST(coalesce(sum(c.purchase_count) FILTER (WHERE t.rank = 5), 0) AS BIGINT) AS rank_5
FROM cells c LEFT JOIN top t ON t.product_id = c.product_id
GROUP BY c.customer_id"""


def id_ranges(ids: DataFrame, id_col: str, num_ranges: int | None = None) -> DataFrame:
    """``(id_col, _range)``: the distinct non-null ids, cut into ordered ranges of about equal size."""
    n_ranges = num_ranges or int(ids.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct_ids = ids.select(id_col).where(F.col(id_col).isNotNull()).distinct()
    ranged = distinct_ids.repartitionByRange(n_ranges, id_col)
    # Written once: every later reader sees the same ranges, also after a lost executor.
    return materialize(ranged.withColumn("_range", F.spark_partition_id()))


def dense_index(
    ids: DataFrame,
    id_col: str,
    index_col: str = "idx",
    num_ranges: int | None = None,
) -> DataFrame:
    """``(id_col, index_col)``: the distinct non-null ids numbered 0..n-1 in ascending order.

    Runs one job, which writes the ids with their ranges; the result is then a lazy plan.
    """
    ranges = id_ranges(ids, id_col, num_ranges)
    sizes = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")
    )
    numbered = ranges.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_range").orderBy(id_col)) - F.lit(1)
    )
    # At most one row for each range: a proven bound.
    return numbered.join(F.broadcast(offsets), "_range").select(
        id_col, (F.col("_offset") + F.col("_pos")).cast("long").alias(index_col)
    )


def encode(
    cells: DataFrame,
    customer_index: DataFrame,
    product_index: DataFrame,
    max_products: int | None = 1000,
) -> DataFrame:
    """``(customer_idx, product_idx, purchase_count)``: the cells with ids replaced by positions.

    ``customer_index`` is ``(customer_id, customer_idx)`` and ``product_index`` is
    ``(product_id, product_idx)``.  The product index is broadcast when the popular cap bounds it.
    """
    products = broadcast_if_few(product_index, max_products)
    return (
        cells.join(customer_index, "customer_id")
        .join(products, "product_id")
        .select("customer_idx", "product_idx", F.col("purchase_count").cast("long"))
    )


def decode(
    encoded: DataFrame,
    customer_index: DataFrame,
    product_index: DataFrame,
    max_products: int | None = 1000,
) -> DataFrame:
    """``(customer_id, product_id, purchase_count)``: positions mapped back to ids."""
    products = broadcast_if_few(product_index, max_products)
    return (
        encoded.join(customer_index, "customer_idx")
        .join(products, "product_idx")
        .select("customer_id", "product_id", "purchase_count")
    )


def _vectors(encoded: DataFrame, row_col: str, col_col: str) -> DataFrame:
    entries = F.sort_array(F.collect_list(F.struct(F.col(col_col).alias("i"), F.col("purchase_count").alias("v"))))
    return (
        encoded.groupBy(row_col)
        .agg(entries.alias("_entries"))
        .select(
            row_col,
            F.transform("_entries", lambda e: e["i"]).alias("indices"),
            F.transform("_entries", lambda e: e["v"]).alias("values"),
        )
    )


def user_vectors(encoded: DataFrame) -> DataFrame:
    """``(customer_idx, indices, values)``: one sparse row per customer, positions ascending."""
    return _vectors(encoded, "customer_idx", "product_idx")


def item_vectors(encoded: DataFrame) -> DataFrame:
    """``(product_idx, indices, values)``: one sparse column per product, positions ascending.

    A best-seller's vector lists every buyer and is one long row by design.
    """
    return _vectors(encoded, "product_idx", "customer_idx")


def pivot_matrix(cells: DataFrame, popular: DataFrame, k: int = 5) -> DataFrame:
    """``(customer_id, rank_1 .. rank_k)``: counts of the ``k`` most popular non-null products.

    Customers with any cell get a row; a product they did not buy, or a rank with no product,
    gives 0.  The pivot values are the ranks 1..k, fixed in advance, so the output columns are
    the same at every scale and no id list is collected.
    """
    top = popular.where(F.col("product_id").isNotNull()).orderBy(*popularity_order()).limit(k)
    ranked = top.select(
        "product_id", F.row_number().over(Window.orderBy(*popularity_order())).alias("_rank")
    )
    wide = (
        cells.join(F.broadcast(ranked), "product_id", "left")
        .groupBy("customer_id")
        .pivot("_rank", list(range(1, k + 1)))
        .agg(F.sum("purchase_count"))
    )
    return wide.select(
        "customer_id",
        *[F.coalesce(F.col(str(r)), F.lit(0)).cast("long").alias(f"rank_{r}") for r in range(1, k + 1)],
    )
