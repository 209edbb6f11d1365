"""Item-to-item cosine similarity from customer purchase counts.

For products ``p < q`` (binary order of the id) that share at least one customer:

    dot(p, q) = sum_c n(c, p) n(c, q)        ss(p) = sum_c n(c, p)^2
    similarity(p, q) = dot / sqrt(ss(p) ss(q))

The pair sums come from a self join of the count cells on the customer, with ``p < q`` in the
join condition so that each unordered pair is formed once and no self-pair is formed.  Pairs
without a shared customer are never generated: they would score 0.  The product-by-product
matrix is never materialised.

Scale:

* The join output of a customer with ``d`` products is ``d (d - 1) / 2`` rows.  Under the
  popular-product cap ``d`` is bounded by the cap, so the plain join is used, and its pair sums are
  a partial aggregate: each task combines its rows per pair before the shuffle.
* Without a cap a heavy account's basket grows with the data, and its pairs with the square of it.
  So pairs never travel: products are dealt into blocks, every two blocks meet in one task with all
  their purchases, and that task forms and sums their pairs a few products at a time
  (:func:`block_pairs`).  What is shuffled are the cells, once for each block.
* The squared norms are one row per product.  Under the cap that is at most ``max_items`` rows
  and they are broadcast; without it adaptive execution picks the join from measured sizes.
* The threshold test is exact on integers (see :mod:`cobuy.functions.similarity`).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.functions.similarity import cosine, reaches_threshold, threshold_fraction
from cobuy.operators.interactions import POPULAR_CELLS_CTE, popular_cells
from cobuy.operators.popularity import broadcast_if_few

# If baskets can hold more products than this, pairs are summed in blocks of products.
DEFAULT_TILE_ITEMS = 2000

# Blocks of products.  A task holds the cells of two, and each cell is shuffled once for each block.
BLOCKS = 12

# Pairs of purchases that a task forms at a time.
_PAIRS_AT_ONCE = 2_000_000


def _pairs_sql(cells_cte: str, select: str) -> str:
    """DuckDB text: norms and pair sums over ``cells``, then ``select`` over ``scored``."""
    return (
        cells_cte
        + """,
norms AS (
  SELECT product_id, CAST(sum(purchase_count * purchase_count) AS HUGEINT) AS ss
  FROM cells GROUP BY product_id),
dots AS (
  SELECT a.product_id AS product_id_1, b.product_id AS product_id_2,
         CAST(sum(a.purchase_count * b.purchase_count) AS HUGEINT) AS dot,
         count(*) AS shared_customers
  FROM cells a JOIN cells b
    ON a.customer_id = b.customer_id AND a.product_id < b.product_id
  GROUP BY a.product_id, b.product_id),
scored AS (
  SELECT d.product_id_1, d.product_id_2, d.dot, d.shared_customers, x.ss AS ss_1, y.ss AS ss_2,
         CAST(d.dot AS DOUBLE) / sqrt(CAST(x.ss AS DOUBLE) * CAST(y.ss AS DOUBLE)) AS similarity
  FROM dots d
  JOIN norms x ON x.product_id = d.product_id_1
  JOIN norms y ON y.product_id = d.product_id_2)
"""
        + select
    )


# Every co-purchased pair of popular products with its cosine, before any threshold.
ITEM_COSINE_SQL = _pairs_sql(
    POPULAR_CELLS_CTE, "SELECT product_id_1, product_id_2, similarity FROM scored"
)

# Pairs of popular products with cosine >= 0.1, decided exactly (100 dot^2 >= ss_1 ss_2).
ITEM_SIMILARITY_SQL = _pairs_sql(
    POPULAR_CELLS_CTE,
    "SELECT product_id_1, product_id_2, similarity FROM scored WHERE 100 * dot * dot >= ss_1 * ss_2",
)

# The CTEs up to ``kept``: the pairs of ITEM_SIMILARITY_SQL, for queries that consume them.
KEPT_PAIRS_CTE = _pairs_sql(
    POPULAR_CELLS_CTE,
    """, kept AS (
  SELECT product_id_1, product_id_2, similarity FROM scored
  WHERE 100 * dot * dot >= ss_1 * ss_2)
""",
)

# Pairs with cosine >= 0.05, decided exactly (400 dot^2 >= ss_1 ss_2).
SIMILARITY_THRESHOLD_SQL = _pairs_sql(
    POPULAR_CELLS_CTE,
    "SELECT product_id_1, product_id_2, similarity FROM scored WHERE 400 * dot * dot >= ss_1 * ss_2",
)

# Co-purchased pairs with the number of customers who bought both.
UNIQUE_PAIRS_SQL = _pairs_sql(
    POPULAR_CELLS_CTE,
    "SELECT product_id_1, product_id_2, CAST(shared_customers AS BIGINT) AS shared_customers FROM scored",
)

# How many pairs each candidate threshold keeps, decided exactly.
THRESHOLD_PAIR_COUNTS_SQL = _pairs_sql(
    POPULAR_CELLS_CTE,
    """SELECT CAST(t.threshold AS DOUBLE) AS threshold, CAST(count(s.product_id_1) AS BIGINT) AS n_pairs
FROM (VALUES (0.05, 1, 20), (0.1, 1, 10), (0.2, 1, 5), (0.3, 3, 10), (0.5, 1, 2))
     AS t(threshold, num, den)
LEFT JOIN scored s ON CAST(t.den * t.den AS HUGEINT) * s.dot * s.dot
                      >= CAST(t.num * t.num AS HUGEINT) * s.ss_1 * s.ss_2
GROUP BY t.threshold""",
)

# The CTEs up to ``scored`` over every product with at least 5 lines (no cap).
UNCAPPED_SCORES_CTE = _pairs_sql(
    """
WITH popular AS (
  SELECT product_id FROM order_items GROUP BY product_id HAVING count(*) >= 5),
cells AS (
  SELECT o.customer_id, i.product_id, count(*) AS purchase_count
  FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id
  WHERE o.customer_id IS NOT NULL
    AND i.product_id IN (SELECT product_id FROM popular WHERE product_id IS NOT NULL)
  GROUP BY o.customer_id, i.product_id)
""",
    "",
)

# Pairs with cosine >= 0.1 over those products.
ITEM_SIMILARITY_UNCAPPED_SQL = UNCAPPED_SCORES_CTE + (
    "SELECT product_id_1, product_id_2, similarity FROM scored WHERE 100 * dot * dot >= ss_1 * ss_2"
)

# Pairs with cosine >= 0.1 with the person (customer_unique_id) as the user key.
ITEM_SIMILARITY_UNIQUE_CUSTOMERS_SQL = _pairs_sql(
    """
WITH popular AS (
  SELECT product_id, count(*) AS purchase_count FROM order_items
  GROUP BY product_id HAVING count(*) >= 5
  ORDER BY purchase_count DESC, product_id ASC NULLS LAST LIMIT 1000),
cells AS (
  SELECT c.customer_unique_id AS customer_id, i.product_id, count(*) AS purchase_count
  FROM order_items i
  JOIN shop_orders o ON o.order_id = i.order_id
  JOIN shop_customers c ON c.customer_id = o.customer_id
  WHERE c.customer_unique_id IS NOT NULL
    AND i.product_id IN (SELECT product_id FROM popular WHERE product_id IS NOT NULL)
  GROUP BY c.customer_unique_id, i.product_id)
""",
    "SELECT product_id_1, product_id_2, similarity FROM scored WHERE 100 * dot * dot >= ss_1 * ss_2",
)


def item_norms(cells: DataFrame) -> DataFrame:
    """``(product_id, ss)``: the squared norm of each product's count vector, as a long."""
    n = F.col("purchase_count").cast("long")
    return cells.groupBy("product_id").agg(F.sum(n * n).alias("ss"))


def _co_purchase_rows(cells: DataFrame) -> DataFrame:
    """One row per basket and co-purchased pair ``p < q``: ``(product_id_1, product_id_2, n_1, n_2)``."""
    base = cells.select("customer_id", "product_id", F.col("purchase_count").cast("long").alias("n"))
    left = base.select("customer_id", F.col("product_id").alias("product_id_1"), F.col("n").alias("n_1"))
    right = base.select(
        F.col("customer_id").alias("_customer_id_2"),
        F.col("product_id").alias("product_id_2"),
        F.col("n").alias("n_2"),
    )
    same_basket = left["customer_id"] == right["_customer_id_2"]
    joined = left.join(right, same_basket & (left["product_id_1"] < right["product_id_2"]), "inner")
    return joined.select("product_id_1", "product_id_2", "n_1", "n_2")


def _pair_sums(cells: pa.Table, least: float) -> Iterator[pa.RecordBatch]:
    """The pairs between two blocks of products, or within one, from all cells of both."""
    names = pc.unique(cells["product_id"])
    names = names.take(pc.sort_indices(names))
    product = pc.index_in(cells["product_id"], names).to_numpy().astype(np.int64)
    customer = pc.index_in(cells["customer_id"], pc.unique(cells["customer_id"])).to_numpy()
    second, n = cells["second"].to_numpy(), cells["n"].to_numpy()
    norms = np.empty(len(names), n.dtype)
    norms[product] = cells["ss"].to_numpy()

    # The partners of a cell are a stretch of its customer's basket: all of it in the other block,
    # or, within one block, what comes after the cell itself.
    one_block = not second.any() or second.all()
    basket = np.lexsort((product, customer)) if one_block else np.flatnonzero(second)[np.lexsort((product[second], customer[second]))]
    first = np.arange(len(n)) if one_block else np.flatnonzero(~second)
    start = np.searchsorted(customer[basket], customer[first], "left")
    end = np.searchsorted(customer[basket], customer[first], "right")
    if one_block:
        start[basket] = np.arange(1, len(n) + 1)
    paired = end > start
    first, start, size = first[paired], start[paired], (end - start)[paired]
    order = np.argsort(product[first], kind="stable")
    first, start, size = first[order], start[order], size[order]

    # Cut between products only, so that every sum is whole.
    changes = np.append(np.flatnonzero(np.diff(product[first])) + 1, len(first))
    formed = np.append(0, np.cumsum(size))
    at = 0
    while at < len(first):
        fits = np.searchsorted(formed[changes], formed[at] + _PAIRS_AT_ONCE, "right") - 1
        to = changes[max(fits, np.searchsorted(changes, at, "right"))]
        reps = np.repeat(np.arange(at, to), size[at:to])
        other = basket[start[reps] + np.arange(len(reps)) - (formed[reps] - formed[at])]
        reps = first[reps]
        key, weight = product[reps] * len(names) + product[other], n[reps] * n[other]
        order = np.argsort(key, kind="stable")
        key = key[order]
        begins = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        dot, shared = np.add.reduceat(weight[order], begins), np.diff(np.append(begins, len(key)))
        p, q = np.divmod(key[begins], len(names))
        p, q = np.minimum(p, q), np.maximum(p, q)
        near = dot.astype(float) ** 2 >= least * norms[p].astype(float) * norms[q].astype(float)
        p, q = p[near], q[near]
        columns = [names.take(pa.array(p)), names.take(pa.array(q)), dot[near], shared[near], norms[p], norms[q]]
        yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], _STATISTICS)
        at = to


_STATISTICS = ["product_id_1", "product_id_2", "dot", "shared_customers", "ss_1", "ss_2"]


def block_pairs(
    cells: DataFrame, threshold: float | str | None = None, unit: bool = False, blocks: int = BLOCKS
) -> DataFrame:
    """:func:`pair_statistics` for baskets of any size, summed where two blocks of products meet.

    With ``threshold``, pairs that clearly miss it are left out; those at its very edge stay, for an
    exact test.  ``unit`` says that the weights in ``purchase_count`` are already divided by their
    product's norm.  A task holds ``2 / blocks`` of all cells: take more blocks beyond some 30 million.
    """
    weight = "double" if unit else "long"
    least = 0.0 if threshold is None else float(threshold_fraction(threshold) ** 2) * (1 - 1e-9)
    block = F.pmod(F.xxhash64("product_id"), F.lit(blocks)).cast("int")
    counts = cells.select("customer_id", "product_id", F.col("purchase_count").cast(weight).alias("n"))
    if unit:
        counts = counts.withColumn("ss", F.lit(1.0))
    else:
        # A basket of one product has no pairs and only counts in the norm.  Reading the (positive)
        # count keeps the input of all three uses alike, so that Spark shuffles the cells once for them.
        several = counts.groupBy("customer_id").agg(F.count_if(F.col("n") > 0).alias("products")).where("products > 1")
        counts = counts.join(several, "customer_id", "left_semi").join(item_norms(cells), "product_id")
    dealt = counts.select("*", block.alias("block")).select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other"))
    meeting = F.least("block", "other") * blocks + F.greatest("block", "other")
    dealt = dealt.select("customer_id", "product_id", "n", "ss", (F.col("block") > F.col("other")).alias("second"), meeting.alias("meeting"))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).combine_chunks()
        # A block without a partner's cells has nothing to pair here.
        if table["meeting"][0].as_py() % (blocks + 1) == 0 or pc.count_distinct(table["second"]).as_py() == 2:
            yield from _pair_sums(table, least)

    schema = f"product_id_1 string, product_id_2 string, dot {weight}, shared_customers long, ss_1 {weight}, ss_2 {weight}"
    # A fixed number of tasks: the work follows the pairs, not the size of what is read.
    return dealt.repartition(blocks * blocks, "meeting").groupBy("meeting").applyInArrow(sums, schema)


def co_purchase_dots(
    cells: DataFrame, max_items: int | None = None, tile_items: int = DEFAULT_TILE_ITEMS
) -> DataFrame:
    """``(product_id_1, product_id_2, dot, shared_customers)`` for every co-purchased pair.

    ``max_items`` is the most products any basket can hold (the popular cap), or ``None``
    when unbounded; pairs are summed in blocks only when baskets can exceed ``tile_items``.
    """
    if max_items is None or max_items > tile_items:
        return block_pairs(cells).select("product_id_1", "product_id_2", "dot", "shared_customers")
    return _co_purchase_rows(cells).groupBy("product_id_1", "product_id_2").agg(
        F.sum(F.col("n_1") * F.col("n_2")).alias("dot"),
        F.count(F.lit(1)).alias("shared_customers"),
    )


def pair_statistics(
    cells: DataFrame,
    max_items: int | None = None,
    tile_items: int = DEFAULT_TILE_ITEMS,
    threshold: float | str | None = None,
) -> DataFrame:
    """``(product_id_1, product_id_2, dot, shared_customers, ss_1, ss_2)``: exact integer sums.

    Every score and threshold test of a pair derives from these four integers.  If only pairs from
    some ``threshold`` on are of use, naming it here spares the others where they are many.
    """
    if max_items is None or max_items > tile_items:
        return block_pairs(cells, threshold)
    dots = co_purchase_dots(cells, max_items, tile_items)
    norms = item_norms(cells)
    norms_1 = norms.select(F.col("product_id").alias("product_id_1"), F.col("ss").alias("ss_1"))
    norms_2 = norms.select(F.col("product_id").alias("product_id_2"), F.col("ss").alias("ss_2"))
    # At most max_items rows each: when they are few, the pair sums need no shuffle.
    norms_1, norms_2 = broadcast_if_few(norms_1, max_items), broadcast_if_few(norms_2, max_items)
    return dots.join(norms_1, "product_id_1").join(norms_2, "product_id_2")


def scored(stats: DataFrame) -> DataFrame:
    """Pair statistics with ``similarity`` added."""
    return stats.withColumn("similarity", cosine("dot", "ss_1", "ss_2"))


def above_threshold(stats: DataFrame, threshold: float | str = 0.1) -> DataFrame:
    """``(product_id_1, product_id_2, similarity)`` of the pairs scoring at least ``threshold``."""
    kept = stats.where(reaches_threshold("dot", "ss_1", "ss_2", threshold))
    return scored(kept).select("product_id_1", "product_id_2", "similarity")


def cosine_pairs(
    cells: DataFrame, max_items: int | None = None, tile_items: int = DEFAULT_TILE_ITEMS
) -> DataFrame:
    """``(product_id_1, product_id_2, similarity)`` for every co-purchased pair, unthresholded."""
    return scored(pair_statistics(cells, max_items, tile_items)).select(
        "product_id_1", "product_id_2", "similarity"
    )


def unique_pairs(
    cells: DataFrame, max_items: int | None = None, tile_items: int = DEFAULT_TILE_ITEMS
) -> DataFrame:
    """``(product_id_1, product_id_2, shared_customers)``: each co-purchased pair once, smaller id first."""
    return co_purchase_dots(cells, max_items, tile_items).select(
        "product_id_1", "product_id_2", "shared_customers"
    )


def threshold_pair_counts(
    stats: DataFrame, thresholds: Sequence[float | str] = ("0.05", "0.1", "0.2", "0.3", "0.5")
) -> DataFrame:
    """``(threshold, n_pairs)``: how many pairs each candidate threshold keeps, in one pass."""
    counts = stats.agg(
        *[
            F.count_if(reaches_threshold("dot", "ss_1", "ss_2", t)).alias(f"_n{i}")
            for i, t in enumerate(thresholds)
        ]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(float(t)).alias("threshold"),
                F.col(f"_n{i}").cast("long").alias("n_pairs"),
            )
            for i, t in enumerate(thresholds)
        ]
    )
    return counts.select(F.inline(rows))


def item_similarity(
    orders: DataFrame,
    order_items: DataFrame,
    min_purchases: int = 5,
    max_products: int | None = 1000,
    threshold: float | str = 0.1,
    user_col: str = "customer_id",
    user_map: DataFrame | None = None,
    tile_items: int = DEFAULT_TILE_ITEMS,
    popular: DataFrame | None = None,
) -> DataFrame:
    """The similarity pairs: popular products, count cells, pair sums, exact threshold.

    Returns ``(product_id_1, product_id_2, similarity)`` with ``product_id_1 < product_id_2``
    and ``similarity >= threshold``.  Lazy: nothing runs until the result is used.  ``popular``
    passes a popular set computed beforehand (see :func:`~cobuy.operators.interactions.popular_purchases`).
    """
    cells = popular_cells(orders, order_items, min_purchases, max_products, user_col, user_map, popular)
    return above_threshold(pair_statistics(cells, max_products, tile_items, threshold), threshold)
