"""What is bought together in one order, and what on the next visit.

Scale: baskets and visits are joined on their own keys, so only products that really meet form a
pair, and rare products leave before that.  A rule's products must share enough baskets in every
smaller combination too, so sets grow by one product at a time from those that were frequent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cobuy.operators.interactions import order_lines
from cobuy.session import materialize

# Products that at least five customers bought on the visit after buying another one.
NEXT_PURCHASES_SQL = """WITH bought AS (
  SELECT DISTINCT o.customer_id, o.order_purchase_timestamp AS visited, i.product_id
  FROM order_items i JOIN shop_orders o USING (order_id) WHERE o.customer_id IS NOT NULL AND i.product_id IS NOT NULL),
visits AS (
  SELECT customer_id, visited, lead(visited) OVER (PARTITION BY customer_id ORDER BY visited) AS next_visited
  FROM (SELECT DISTINCT customer_id, visited FROM bought)),
returned AS (SELECT * FROM bought JOIN visits USING (customer_id, visited) WHERE next_visited IS NOT NULL),
pairs AS (
  SELECT r.product_id, n.product_id AS next_product_id, count(DISTINCT r.customer_id) AS n_customers
  FROM returned r JOIN bought n ON n.customer_id = r.customer_id AND n.visited = r.next_visited
  GROUP BY ALL HAVING count(DISTINCT r.customer_id) >= 5)
SELECT product_id, next_product_id, n_customers, n_customers / n AS share
FROM pairs JOIN (SELECT product_id, count(DISTINCT customer_id) AS n FROM returned GROUP BY product_id) USING (product_id)"""


def basket_rules(order_items: DataFrame, min_orders: int = 5) -> DataFrame:
    """Rules "who buys all of these also buys that" with at least ``min_orders`` orders behind them.

    Returns ``antecedent`` (ids in ascending order, one or more), ``consequent``, ``n_orders`` with all of
    them, ``confidence`` (their share of the orders with the antecedent) and ``lift`` (that share over the
    consequent's share of all orders).  An order is the set of its products: repeated lines count
    once, null products not at all.
    """
    lines = materialize(order_items.where("order_id IS NOT NULL AND product_id IS NOT NULL").select("order_id", "product_id").distinct())
    n_baskets = lines.agg(F.count_distinct("order_id")).scalar()
    held = lines.select("order_id", F.array("product_id").alias("items"))
    frequent = _frequent(held, min_orders)
    sets = frequent
    # Only products that are frequent alone can extend a set.
    single = lines.join(frequent.select(F.col("items")[0].alias("product_id")), "product_id", "left_semi")
    while not frequent.isEmpty():
        held = materialize(held.join(frequent, "items", "left_semi"))
        wider = held.join(single, "order_id").where(F.col("product_id") > F.element_at("items", -1))
        held = wider.select("order_id", F.array_append("items", F.col("product_id")).alias("items"))
        frequent = _frequent(held, min_orders)
        sets = sets.unionByName(frequent)
    rules = sets.where(F.size("items") > 1).select(F.explode("items").alias("consequent"), "items", F.col("n").alias("n_orders"))
    rules = rules.select(F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "n_orders")
    antecedents = sets.select(F.col("items").alias("antecedent"), F.col("n").alias("n_antecedent"))
    consequents = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("n").alias("n_consequent"))
    confidence = F.col("n_orders") / F.col("n_antecedent")
    return (
        rules.join(antecedents, "antecedent")
        .join(consequents, "consequent")
        .select("antecedent", "consequent", "n_orders", confidence.alias("confidence"), (confidence * n_baskets / F.col("n_consequent")).alias("lift"))
    )


def _frequent(held: DataFrame, min_orders: int) -> DataFrame:
    return materialize(held.groupBy("items").agg(F.count("*").alias("n")).where(F.col("n") >= min_orders))


def next_purchases(orders: DataFrame, order_items: DataFrame, min_customers: int = 5) -> DataFrame:
    """What at least ``min_customers`` customers bought on the visit after buying a product.

    Returns ``product_id``, ``next_product_id``, ``n_customers`` and ``share``: of all customers who bought the
    product and came back.  Orders of one customer at the same time are one visit.  Buying the same
    product again counts; null customers and products do not.
    """
    times = orders.select("order_id", F.struct("customer_id", F.col("order_purchase_timestamp").alias("visited")).alias("customer_id"))
    bought = order_lines(order_items, times).where("customer_id.customer_id IS NOT NULL AND product_id IS NOT NULL")
    bought = materialize(bought.select("customer_id.*", "product_id").distinct())
    returned = bought.join(_next_visits(bought), ["customer_id", "visited"])
    buyers = returned.select("product_id", "customer_id").distinct().groupBy("product_id").agg(F.count("*").alias("n_buyers"))
    buyers = buyers.where(F.col("n_buyers") >= min_customers)
    later = bought.select("customer_id", F.col("visited").alias("next_visited"), F.col("product_id").alias("next_product_id"))
    pairs = (
        returned.join(buyers.select("product_id"), "product_id", "left_semi")
        .join(later, ["customer_id", "next_visited"])
        .select("product_id", "next_product_id", "customer_id")
        .distinct()
        .groupBy("product_id", "next_product_id")
        .agg(F.count("*").alias("n_customers"))
        .where(F.col("n_customers") >= min_customers)
    )
    return pairs.join(buyers, "product_id").select("product_id", "next_product_id", "n_customers", (F.col("n_customers") / F.col("n_buyers")).alias("share"))


def _next_visits(bought: DataFrame) -> DataFrame:
    """``(customer_id, visited, next_visited)`` of every visit but a customer's last.

    Visits are ordered within a customer's months, and the months among each other, so that an
    account with very many visits is spread over tasks.
    """
    visits = bought.select("customer_id", "visited", F.date_trunc("month", "visited").alias("month")).distinct()
    months = visits.groupBy("customer_id", "month").agg(F.min("visited").alias("first"))
    months = months.select("customer_id", "month", F.lead("first").over(Window.partitionBy("customer_id").orderBy("month")).alias("next_month"))
    within = F.lead("visited").over(Window.partitionBy("customer_id", "month").orderBy("visited"))
    found = visits.withColumn("later", within).join(months, ["customer_id", "month"])
    return found.select("customer_id", "visited", F.coalesce("later", "next_month").alias("next_visited")).where("next_visited IS NOT NULL")
