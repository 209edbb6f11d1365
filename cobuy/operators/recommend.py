"""Recommendations from the similarity pairs: lookups, ranked lists and batch answers.

The pairs table stores each unordered pair once, ``product_id_1 < product_id_2``.  A product's
neighbours are the other ends of the pairs that contain it, ranked by similarity descending
and then by the neighbour's id ascending, so that ties are decided the same way every time.
The threshold has already been applied, so a list can be shorter than the limit; there is no
popularity fallback.

Ids are bound as values of the id column's type, never spliced into query text: an id such as
``x' OR '1'='1`` matches nothing.  Matching is exact (case and white space count).

Scale: the batch forms rank with ``row_number() <= limit`` over a window per product, which
Spark runs as a group limit on both sides of the shuffle, so even a product with a neighbour in
every pair moves at most ``limit`` rows per map task.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from cobuy.operators.similarity import KEPT_PAIRS_CTE

# The item_similarity pairs seen from both ends.
DIRECTED_CTE = KEPT_PAIRS_CTE + """, directed AS (
  SELECT product_id_1 AS product_id, product_id_2 AS recommended_id, similarity FROM kept
  UNION ALL
  SELECT product_id_2 AS product_id, product_id_1 AS recommended_id, similarity FROM kept)
"""

# Each stored pair as two directed neighbour rows.
PAIR_BOTH_DIRECTIONS_SQL = DIRECTED_CTE + "SELECT product_id, recommended_id, similarity FROM directed"

# The five best neighbours of every product, ranked from 1.
RECOMMEND_BATCH_SQL = DIRECTED_CTE + """SELECT product_id, rank, recommended_id, similarity FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY product_id
                                    ORDER BY similarity DESC, recommended_id ASC) AS INTEGER) AS rank
  FROM directed)
WHERE rank <= 5"""

# The smallest first id among the pairs: the product the single-product lookups ask about.
_PROBE = "(SELECT min(product_id_1) FROM kept)"

# Pairs with the probe product at either end.
PAIRS_FOR_PRODUCT_SQL = DIRECTED_CTE + f"""SELECT product_id_1, product_id_2, similarity FROM kept
WHERE product_id_1 = {_PROBE} OR product_id_2 = {_PROBE}"""

# Neighbours of the probe product with their scores.
OTHER_ENDPOINT_SQL = DIRECTED_CTE + f"""SELECT recommended_id, similarity FROM directed
WHERE product_id = {_PROBE}"""

# The five best pairs of the probe product, ranked from 1.
TOP_SIMILAR_PAIRS_SQL = DIRECTED_CTE + f"""SELECT rank, product_id_1, product_id_2, similarity FROM (
  SELECT CAST(row_number() OVER (ORDER BY similarity DESC,
           CASE WHEN product_id_1 = {_PROBE} THEN product_id_2 ELSE product_id_1 END ASC) AS INTEGER) AS rank,
         product_id_1, product_id_2, similarity
  FROM kept WHERE product_id_1 = {_PROBE} OR product_id_2 = {_PROBE})
WHERE rank <= 5"""


# The lookup for the probe product: its five best neighbours, best first, as one list.
RECOMMEND_SIMILAR_SQL = DIRECTED_CTE + f"""SELECT {_PROBE} AS product_id,
       coalesce((SELECT list(recommended_id ORDER BY similarity DESC, recommended_id ASC)
                 FROM (SELECT * FROM directed WHERE product_id = {_PROBE}
                       ORDER BY similarity DESC, recommended_id ASC LIMIT 5)), []) AS recommendations"""

# A list for every distinct catalogue product; empty where it has no neighbour.
RECOMMEND_BATCH_LISTS_SQL = DIRECTED_CTE + """, ranked AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id
                                 ORDER BY similarity DESC, recommended_id ASC) AS rank
    FROM directed) WHERE rank <= 5),
lists AS (
  SELECT product_id, list(recommended_id ORDER BY rank) AS recommendations
  FROM ranked GROUP BY product_id)
SELECT r.product_id, coalesce(l.recommendations, []) AS recommendations
FROM (SELECT DISTINCT product_id FROM products WHERE product_id IS NOT NULL) r
LEFT JOIN lists l ON l.product_id = r.product_id"""

# The first five pairs by pair key.
SIMILARITY_PREVIEW_SQL = KEPT_PAIRS_CTE + """SELECT product_id_1, product_id_2, similarity FROM kept
ORDER BY product_id_1, product_id_2 LIMIT 5"""


def _as_column(value: Any, dtype: DataType) -> Column:
    """A request bound as a value of the id type; one that does not convert matches nothing."""
    if isinstance(value, Column):
        return value
    if value is None:
        return F.lit(None).cast(dtype)
    return F.lit(value).try_cast(dtype)


def _check_limit(limit: int) -> None:
    if limit < 0:
        raise ValueError(f"limit must be >= 0, got {limit}")


def lookup_layout(pairs: DataFrame) -> DataFrame:
    """The pairs as lookups read them best: from both ends, one product's neighbours next to each other.

    Written as Parquet, each file and row group covers a narrow range of ``product_id``, so a filter on that
    column skips all others.  All lookups take this layout as well as the pairs themselves.
    """
    order = ["product_id", F.desc("similarity"), "recommended_id"]
    return both_directions(pairs).repartitionByRange(*order).sortWithinPartitions(*order)


def _id_type(pairs: DataFrame) -> DataType:
    return pairs.schema["product_id" if "recommended_id" in pairs.columns else "product_id_1"].dataType


def pairs_for(pairs: DataFrame, product_id: Any) -> DataFrame:
    """The pairs with ``product_id`` at either end.  The filter is pushed down to a Parquet scan."""
    pid = _as_column(product_id, _id_type(pairs))
    if "recommended_id" in pairs.columns:
        return _as_pairs(other_end(pairs, product_id), pid)
    return pairs.where((F.col("product_id_1") == pid) | (F.col("product_id_2") == pid))


def _as_pairs(neighbours: DataFrame, pid: Column, *more: str) -> DataFrame:
    ends = F.least(pid, "recommended_id"), F.greatest(pid, "recommended_id")
    return neighbours.select(*more, ends[0].alias("product_id_1"), ends[1].alias("product_id_2"), "similarity")


def other_end(pairs: DataFrame, product_id: Any) -> DataFrame:
    """``(recommended_id, similarity)``: the neighbours of ``product_id`` with their scores."""
    pid = _as_column(product_id, _id_type(pairs))
    if "recommended_id" in pairs.columns:
        return pairs.where(F.col("product_id") == pid).select("recommended_id", "similarity")
    other = F.when(F.col("product_id_1") == pid, F.col("product_id_2")).otherwise(F.col("product_id_1"))
    return pairs_for(pairs, product_id).select(other.alias("recommended_id"), "similarity")


def _best_first() -> list[Column]:
    return [F.col("similarity").desc(), F.col("recommended_id").asc()]


def top_pairs(pairs: DataFrame, product_id: Any, limit: int = 5) -> DataFrame:
    """``(rank, product_id_1, product_id_2, similarity)``: the best ``limit`` pairs of one product.

    Both ends are ranked together.  The cut is a distributed top-k; ranks are numbered on the
    at most ``limit`` rows that remain.
    """
    _check_limit(limit)
    top = other_end(pairs, product_id).orderBy(*_best_first()).limit(limit)
    rank = F.row_number().over(Window.orderBy(*_best_first())).cast("int")
    return _as_pairs(top.withColumn("rank", rank), _as_column(product_id, _id_type(pairs)), "rank")


def recommend(pairs: DataFrame, product_id: Any, limit: int = 5) -> DataFrame:
    """``(product_id, recommendations)``: exactly one row, the neighbours best first.

    An unknown, null or isolated id, and ``limit=0``, give an empty list; a negative limit
    raises ``ValueError``.  Scores are not returned.
    """
    _check_limit(limit)
    id_type = _id_type(pairs)
    top = other_end(pairs, product_id).orderBy(*_best_first()).limit(limit)
    ordered = top.agg(
        F.sort_array(
            F.collect_list(F.struct((-F.col("similarity")).alias("_key"), "recommended_id"))
        ).alias("_ranked")
    )
    request = (
        product_id if isinstance(product_id, Column) else F.lit(product_id).cast("string")
    )
    return ordered.select(
        request.alias("product_id"),
        F.transform("_ranked", lambda r: r["recommended_id"]).cast(ArrayType(id_type)).alias(
            "recommendations"
        ),
    )


def both_directions(pairs: DataFrame) -> DataFrame:
    """``(product_id, recommended_id, similarity)``: each pair seen from both of its ends."""
    return pairs.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("product_id_1").alias("product_id"),
                    F.col("product_id_2").alias("recommended_id"),
                    "similarity",
                ),
                F.struct(
                    F.col("product_id_2").alias("product_id"),
                    F.col("product_id_1").alias("recommended_id"),
                    "similarity",
                ),
            )
        )
    )


def recommend_all(pairs: DataFrame, limit: int = 5) -> DataFrame:
    """``(product_id, rank, recommended_id, similarity)``: every product's best ``limit`` neighbours."""
    _check_limit(limit)
    ranking = Window.partitionBy("product_id").orderBy(*_best_first())
    return (
        both_directions(pairs)
        .withColumn("_rn", F.row_number().over(ranking))
        .where(F.col("_rn") <= F.lit(limit))
        .select("product_id", F.col("_rn").cast("int").alias("rank"), "recommended_id", "similarity")
    )


def recommend_lists(
    pairs: DataFrame,
    requests: DataFrame,
    limit: int = 5,
    request_col: str = "product_id",
) -> DataFrame:
    """``(product_id, recommendations)`` for each distinct non-null request.

    Requests without a neighbour, unknown ids included, get an empty list, never null.
    """
    id_type = pairs.schema["product_id_1"].dataType
    ranked = recommend_all(pairs, limit)
    lists = ranked.groupBy("product_id").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("rank", "recommended_id"))),
            lambda r: r["recommended_id"],
        ).alias("_recommendations")
    )
    wanted = (
        requests.select(F.col(request_col).alias("product_id"))
        .where(F.col("product_id").isNotNull())
        .distinct()
    )
    empty = F.array().cast(ArrayType(id_type))
    return wanted.join(lists, "product_id", "left").select(
        "product_id", F.coalesce(F.col("_recommendations"), empty).alias("recommendations")
    )


def similarity_preview(pairs: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` pairs ordered by ``(product_id_1, product_id_2)``."""
    return pairs.orderBy("product_id_1", "product_id_2").limit(n)


def changed_lists(previous: DataFrame, current: DataFrame) -> DataFrame:
    """The products whose ranked neighbours differ between two results of :func:`recommend_all`.

    Returns ``(product_id, change, previous_recommendations, current_recommendations)``.  ``change``
    is ``added`` where there was no list before, ``removed`` where there is none now, and else
    ``changed``: other members or another order.  A product whose scores alone moved has no row.
    Putting the current lists in place of the previous ones turns the one state into the other.
    """

    def lists(ranked: DataFrame, name: str) -> DataFrame:
        rows = F.sort_array(F.collect_list(F.struct("rank", "recommended_id")))
        return ranked.groupBy("product_id").agg(rows["recommended_id"].alias(name))

    names = ["previous_recommendations", "current_recommendations"]
    both = lists(previous, names[0]).join(lists(current, names[1]), "product_id", "full_outer")
    before, now = (F.coalesce(F.col(name), F.array().cast(both.schema[name].dataType)) for name in names)
    change = F.when(F.size(before) == 0, "added").when(F.size(now) == 0, "removed").otherwise("changed")
    return both.where(before != now).select("product_id", change.alias("change"), before.alias(names[0]), now.alias(names[1]))
