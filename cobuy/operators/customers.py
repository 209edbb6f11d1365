"""Recommendations for customers, and a test of them on purchases they have not seen.

A customer's candidates are the neighbours of what they bought.  A candidate's score adds up the
similarity to each purchase, and products that the customer owns drop out.

Scale: candidates outnumber purchases many times over, so they stay in the task that forms them.
Purchases are dealt by customer, each task knows the neighbours of all products (few, under a cap),
and scores, owned products and ranks need no further shuffle.  Without a cap, scores are summed in
each task first and then by customer and product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cobuy.operators.interactions import order_lines, popular_cells
from cobuy.operators.popularity import broadcast_if_few, popularity_order, product_popularity
from cobuy.operators.recommend import DIRECTED_CTE, both_directions
from cobuy.operators.similarity import above_threshold, pair_statistics
from cobuy.session import materialize

# Each customer's five best candidates.
CUSTOMER_RECOMMENDATIONS_SQL = DIRECTED_CTE + """, candidates AS (
  SELECT c.customer_id, d.recommended_id, round(sum(c.purchase_count * d.similarity), 9) AS score
  FROM cells c JOIN directed d ON d.product_id = c.product_id
  WHERE NOT EXISTS (SELECT 1 FROM cells o WHERE o.customer_id = c.customer_id AND o.product_id = d.recommended_id)
  GROUP BY ALL)
SELECT customer_id, CAST(row_number() OVER best AS INTEGER) AS rank, recommended_id, score FROM candidates
WINDOW best AS (PARTITION BY customer_id ORDER BY score DESC, recommended_id)
QUALIFY rank <= 5"""

_TRAINING = """WITH cutoff AS (SELECT max(order_purchase_timestamp) - INTERVAL 90 DAY AS last_known FROM main.shop_orders),
shop_orders AS (SELECT * FROM main.shop_orders WHERE order_purchase_timestamp <= (SELECT last_known FROM cutoff)),
order_items AS (SELECT * FROM main.order_items WHERE order_id IN (SELECT order_id FROM shop_orders)),
popular AS"""

# Hits among later purchases: the lists above from earlier orders, and best-sellers not yet owned.
BACKTEST_SQL = CUSTOMER_RECOMMENDATIONS_SQL.replace("WITH popular AS", _TRAINING, 1).replace("SELECT customer_id, CAST", ", offered AS (SELECT customer_id, CAST") + """),
owned AS (SELECT DISTINCT customer_id, product_id FROM order_items JOIN shop_orders USING (order_id)
          WHERE customer_id IS NOT NULL AND product_id IS NOT NULL),
targets AS (
  SELECT DISTINCT o.customer_id, i.product_id FROM main.order_items i JOIN main.shop_orders o USING (order_id)
  WHERE o.order_purchase_timestamp > (SELECT last_known FROM cutoff) AND i.product_id IS NOT NULL
    AND o.customer_id IN (SELECT customer_id FROM owned)
    AND NOT EXISTS (SELECT 1 FROM owned w WHERE w.customer_id = o.customer_id AND w.product_id = i.product_id)),
sold AS (SELECT product_id, count(*) AS n FROM order_items WHERE product_id IS NOT NULL GROUP BY product_id),
best AS (
  SELECT c.customer_id, s.product_id FROM (SELECT DISTINCT customer_id FROM targets) c CROSS JOIN sold s
  WHERE NOT EXISTS (SELECT 1 FROM owned w WHERE w.customer_id = c.customer_id AND w.product_id = s.product_id)
  QUALIFY row_number() OVER (PARTITION BY c.customer_id ORDER BY s.n DESC, s.product_id) <= 5),
hits AS (
  SELECT 'similar' AS method, (SELECT count(*) FROM targets t JOIN offered s ON s.customer_id = t.customer_id AND s.recommended_id = t.product_id) AS n_hits
  UNION ALL
  SELECT 'popular', (SELECT count(*) FROM targets JOIN best USING (customer_id, product_id)))
SELECT method, n_customers, n_targets, n_hits, CASE WHEN n_targets > 0 THEN n_hits / n_targets END AS recall
FROM hits, (SELECT count(DISTINCT customer_id) AS n_customers, count(*) AS n_targets FROM targets)"""


def recommend_to_customers(
    cells: DataFrame, pairs: DataFrame, limit: int = 5, max_products: int | None = None
) -> DataFrame:
    """``(customer_id, rank, recommended_id, score)``: the best products each customer has not bought.

    ``cells`` are purchase counts (``customer_id``, ``product_id``, ``purchase_count``) of at least
    all products in ``pairs``.  The score of a product sums purchase count times similarity over
    what the customer bought, to nine decimals; ties go to the smaller id.  Customers whose
    purchases have no neighbours have no rows.  ``max_products`` is the most products that pairs can hold,
    if that is known.
    """
    near = both_directions(pairs).groupBy("product_id")
    near = near.agg(F.collect_list(F.struct(F.col("recommended_id").alias("offer"), "similarity")).alias("near"))
    # A product is its own neighbour too, at no score, which shows what a customer owns.
    itself = F.struct(F.col("product_id").alias("offer"), F.lit(0.0).alias("similarity"))
    near = broadcast_if_few(near.select("product_id", F.array_append("near", itself).alias("near")), max_products)
    if max_products is not None:
        # Many small tasks, whatever is read: what fills their memory are the candidates.
        tasks = 8 * int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        cells = cells.repartition(tasks, "customer_id")
    offers = cells.join(near, "product_id").select("customer_id", "purchase_count", F.col("product_id").alias("bought"), F.inline("near"))
    scores = offers.groupBy("customer_id", F.col("offer").alias("product_id")).agg(
        F.round(F.sum(F.col("purchase_count") * F.col("similarity")), 9).alias("score"), F.bool_or(F.col("offer") == F.col("bought")).alias("owned")
    )
    scores = scores.where(~F.col("owned"))
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    ranked = scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= limit)
    return ranked.select("customer_id", "rank", F.col("product_id").alias("recommended_id"), "score")


def customer_recommendations(
    orders: DataFrame,
    order_items: DataFrame,
    min_purchases: int = 5,
    max_products: int | None = 1000,
    threshold: float | str = "0.1",
    limit: int = 5,
) -> DataFrame:
    """:func:`recommend_to_customers` from the tables; pairs and scores share one count of purchases."""
    cells = materialize(popular_cells(orders, order_items, min_purchases, max_products))
    pairs = above_threshold(pair_statistics(cells, max_products, threshold=threshold), threshold)
    return recommend_to_customers(cells, pairs, limit, max_products)


def backtest(
    orders: DataFrame,
    order_items: DataFrame,
    days: int = 90,
    min_purchases: int = 5,
    max_products: int | None = 1000,
    threshold: float | str = "0.1",
    limit: int = 5,
) -> DataFrame:
    """How many purchases of the last ``days`` days were on the customers' lists before.

    Lists are made from orders up to the cutoff.  Targets are products that a customer with earlier
    purchases bought only later.  Two rows compare the methods: ``similar`` is
    :func:`customer_recommendations`, ``popular`` the most purchased products that the customer did
    not own.  Columns: ``method``, ``n_customers``, ``n_targets``, ``n_hits`` and ``recall`` (null
    without targets).  Customers with short or empty lists count.
    """
    at = F.col("order_purchase_timestamp")
    cutoff = orders.agg((F.max(at) - F.make_dt_interval(F.lit(days))).alias("cutoff")).scalar()
    early = orders.where(at <= cutoff)
    early_lines = order_items.join(early.select("order_id"), "order_id", "left_semi")

    # Once for every customer and product: was it bought before the cutoff?
    dated = orders.select("order_id", F.struct("customer_id", (at <= cutoff).alias("early")).alias("buyer"))
    bought = order_lines(order_items, dated, "buyer").selectExpr("customer_id.*", "product_id")
    bought = bought.where("customer_id IS NOT NULL AND product_id IS NOT NULL")
    bought = materialize(bought.groupBy("customer_id", "product_id").agg(F.bool_or("early").alias("owned")))

    # A best-seller is on a customer's list if fewer than ``limit`` better ones are not owned.
    most_owned = bought.where("owned").groupBy("customer_id").count().agg(F.max("count")).first()[0] or 0
    sold = product_popularity(early_lines).where("product_id IS NOT NULL")
    places = sold.orderBy(*popularity_order()).limit(limit + most_owned)
    places = places.select("product_id", F.row_number().over(Window.orderBy(*popularity_order())).alias("place"))
    better = Window.partitionBy("customer_id").orderBy(F.col("place").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    free = F.col("place") - F.count_if("owned").over(better)
    targets = bought.join(places, "product_id", "left").withColumn("popular", F.coalesce(free <= limit, F.lit(False))).where("NOT owned")
    targets = targets.join(bought.where("owned").select("customer_id"), "customer_id", "left_semi")

    similar = customer_recommendations(early, early_lines, min_purchases, max_products, threshold, limit)
    similar = similar.select("customer_id", F.col("recommended_id").alias("product_id"), F.lit(True).alias("similar"))
    hits = {name: F.count_if(name).alias(name) for name in ("similar", "popular")}
    totals = targets.join(similar, ["customer_id", "product_id"], "left").agg(
        F.count_distinct("customer_id").alias("n_customers"), F.count(F.lit(1)).alias("n_targets"), *hits.values()
    )
    rows = F.array(*(F.struct(F.lit(name).alias("method"), F.col(name).alias("n_hits")) for name in hits))
    found = totals.select("n_customers", "n_targets", F.inline(rows))
    return found.select("method", "n_customers", "n_targets", "n_hits", F.try_divide("n_hits", "n_targets").alias("recall"))
