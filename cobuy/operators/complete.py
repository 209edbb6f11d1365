"""Recommendation lists that are always full: similar products first, then best-sellers.

Scale: a list of ``limit`` needs no more than the ``limit + 1`` best-sellers of its category and of the whole
catalogue, since each of its other places, and the product itself, can rule out only one of
them.  So each category is a single short row, and products are only joined to that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cobuy.operators.popularity import product_popularity
from cobuy.operators.recommend import DIRECTED_CTE, recommend_all

# Five products for each one of the catalogue: neighbours, then its category's best-sellers, then any.
COMPLETE_RECOMMENDATIONS_SQL = DIRECTED_CTE + """, sold AS (
  SELECT p.product_id, p.product_category_name AS category, count(i.product_id) AS n
  FROM products p LEFT JOIN order_items i ON i.product_id = p.product_id GROUP BY ALL),
offers AS (
  SELECT product_id, recommended_id, 1 AS tier, row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, recommended_id) AS place
  FROM directed WHERE product_id IN (SELECT product_id FROM products) QUALIFY place <= 5
  UNION ALL
  SELECT p.product_id, s.product_id, 2, s.place FROM sold p
  JOIN (SELECT *, row_number() OVER (PARTITION BY category ORDER BY n DESC, product_id) AS place FROM sold) s USING (category) WHERE s.place <= 12
  UNION ALL
  SELECT p.product_id, s.product_id, 3, s.place FROM sold p
  CROSS JOIN (SELECT *, row_number() OVER (ORDER BY n DESC, product_id) AS place FROM sold) s WHERE s.place <= 12),
once AS (
  SELECT * FROM offers WHERE product_id <> recommended_id
  QUALIFY row_number() OVER (PARTITION BY product_id, recommended_id ORDER BY tier) = 1)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY tier, place) AS INTEGER) AS rank,
       recommended_id, ['similar', 'category', 'overall'][tier] AS source
FROM once QUALIFY rank <= 5"""


def complete_recommendations(pairs: DataFrame, products: DataFrame, order_items: DataFrame, limit: int = 5) -> DataFrame:
    """``(product_id, rank, recommended_id, source)``: ``limit`` products for each one in ``products``.

    The neighbours in ``pairs`` come first (``source`` is ``similar``), then what sells best in the product's
    category (``category``; none if that is null) and in the catalogue (``overall``).  Order lines decide
    what sells best, ties go to the smaller id.  A list is only shorter if the catalogue is.
    """
    sold = product_popularity(order_items).where("product_id IS NOT NULL")
    catalogue = products.select("product_id", F.col("product_category_name").alias("category")).join(sold, "product_id", "left")
    catalogue = catalogue.select("product_id", "category", F.coalesce("purchase_count", F.lit(0)).alias("n"))

    def in_order(place: str, value: str):
        return F.transform(F.array_sort(F.collect_list(F.struct(place, value))), lambda x: x[value])

    best = [F.desc("n"), F.asc("product_id")]
    place = F.row_number().over(Window.partitionBy("category").orderBy(*best))
    by_category = catalogue.where("category IS NOT NULL").withColumn("place", place).where(F.col("place") <= limit + 1)
    by_category = by_category.groupBy("category").agg(in_order("place", "product_id").alias("in_category"))
    top = catalogue.orderBy(*best).limit(limit + 1)
    overall = top.select((-F.col("n")).alias("place"), "product_id").agg(in_order("place", "product_id"))
    similar = recommend_all(pairs, limit).groupBy("product_id").agg(in_order("rank", "recommended_id").alias("similar"))

    ids = "array<string>"
    rows = (
        catalogue.join(similar, "product_id", "left")
        .join(by_category, "category", "left")
        .select("product_id", *(F.coalesce(c, F.array().cast(ids)).alias(c) for c in ("similar", "in_category")), overall.scalar().alias("overall"))
    )
    offered = F.array_remove(F.array_distinct(F.concat("similar", "in_category", "overall")), F.col("product_id"))
    source = F.when(F.array_contains("similar", F.col("recommended_id")), "similar").when(
        F.array_contains("in_category", F.col("recommended_id")), "category"
    )
    listed = rows.select("*", F.posexplode(F.slice(offered, 1, limit)).alias("position", "recommended_id"))
    return listed.select("product_id", (F.col("position") + 1).alias("rank"), "recommended_id", source.otherwise("overall").alias("source"))
