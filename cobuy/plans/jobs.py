"""Jobs over an export folder: each reads the tables it needs and returns a lazy DataFrame.

Every job has the signature ``job(spark, folder) -> DataFrame``, where ``folder`` holds one
Parquet dataset per table (see :mod:`cobuy.tables`).  Parameters are the production defaults:
support 5, cap 1000, threshold 0.1, five recommendations.  The jobs only compose operators;
all the logic lives in :mod:`cobuy.operators`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy import tables as T
from cobuy.operators import approx as A
from cobuy.operators import baskets as B
from cobuy.operators import complete as C
from cobuy.operators import coverage as CO
from cobuy.operators import cross_selling as X
from cobuy.operators import customers as CU
from cobuy.operators import interactions as I
from cobuy.operators import matrix as M
from cobuy.operators import popularity as P
from cobuy.operators import profile as PR
from cobuy.operators import recommend as R
from cobuy.operators import similarity as S
from cobuy.operators import validation as V
from cobuy.plans.keyed_load import keyed_load as load_under_keys
from cobuy.session import materialize, shared_folder
from cobuy.sources import fs
from cobuy.sources.store import TableStore, read_query

MIN_PURCHASES = 5
MAX_PRODUCTS = 1000
THRESHOLD = "0.1"
LIMIT = 5


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return T.read_export(spark, folder, table)


def _cells(spark: SparkSession, folder: str, max_products: int | None = MAX_PRODUCTS) -> DataFrame:
    return I.popular_cells(
        _read(spark, folder, T.ORDERS),
        _read(spark, folder, T.ORDER_ITEMS),
        MIN_PURCHASES,
        max_products,
    )


def _stats(spark: SparkSession, folder: str) -> DataFrame:
    return S.pair_statistics(_cells(spark, folder), MAX_PRODUCTS)


def similarity_pairs(spark: SparkSession, folder: str, threshold: str = THRESHOLD) -> DataFrame:
    """The published pairs: popular products, cells, pair sums and the exact threshold."""
    return S.above_threshold(_stats(spark, folder), threshold)


def _published_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The pairs written once, as a lookup service reads them: a Parquet table ordered by product,
    which lookups filter at the scan."""
    return materialize(R.lookup_layout(similarity_pairs(spark, folder)))


def _probe_product(pairs: DataFrame):
    """The smallest id among the pairs, as a scalar subquery: a product that has neighbours."""
    return pairs.agg(F.min("product_id")).scalar()


# --- popularity --------------------------------------------------------------------------


def product_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines per product, before any join."""
    return P.product_popularity(_read(spark, folder, T.ORDER_ITEMS))


def min_support_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Products with at least 5 order lines."""
    return P.with_min_support(P.product_popularity(_read(spark, folder, T.ORDER_ITEMS)), MIN_PURCHASES)


def popular_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 1000 most purchased products that reach the support."""
    return P.popular_products(_read(spark, folder, T.ORDER_ITEMS), MIN_PURCHASES, MAX_PRODUCTS)


def popularity_cut_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Products tied at the 1000-product cut and whether the cut keeps them."""
    return P.popularity_cut_ties(_read(spark, folder, T.ORDER_ITEMS), MIN_PURCHASES, MAX_PRODUCTS)


def popular_semi_join(spark: SparkSession, folder: str) -> DataFrame:
    """All order lines of popular products."""
    items = _read(spark, folder, T.ORDER_ITEMS)
    popular = P.popular_products(items, MIN_PURCHASES, MAX_PRODUCTS)
    return P.restrict_to_popular(items, popular, max_products=MAX_PRODUCTS)


# --- purchases ---------------------------------------------------------------------------


def order_lines_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each order line with its order's customer."""
    return I.order_lines(_read(spark, folder, T.ORDER_ITEMS), _read(spark, folder, T.ORDERS))


def interaction_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases per customer and popular product."""
    return _cells(spark, folder)


def active_entities(spark: SparkSession, folder: str) -> DataFrame:
    """The customers and products of the purchase matrix."""
    return I.active_entities(_cells(spark, folder))


def customer_pair_load(spark: SparkSession, folder: str) -> DataFrame:
    """Products and generated pairs per customer basket."""
    return I.customer_pair_load(_cells(spark, folder))


# --- similarity --------------------------------------------------------------------------


def item_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship: pairs of popular products scoring at least 0.1.

    Raises ``ValueError`` naming every required table missing from the folder, and when no
    product has at least 5 order lines (one small job); the pairs themselves stay lazy.
    """
    missing = [t for t in T.REQUIRED_FOR_SIMILARITY if not fs.exists(spark, T.export_path(folder, t))]
    if missing:
        raise ValueError(f"required tables are missing: {missing}")
    items = _read(spark, folder, T.ORDER_ITEMS)
    # The popular set (at most 1000 rows) is computed once: the check and the build share it.
    popular = materialize(P.popular_products(items, MIN_PURCHASES, MAX_PRODUCTS))
    if popular.where(F.col("product_id").isNotNull()).isEmpty():
        raise ValueError(f"no product has at least {MIN_PURCHASES} order lines")
    return S.item_similarity(
        _read(spark, folder, T.ORDERS), items, MIN_PURCHASES, MAX_PRODUCTS, THRESHOLD, popular=popular
    )


def item_similarity_uncapped(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs scoring at least 0.1 over every product with at least 5 lines."""
    cells = _cells(spark, folder, max_products=None)
    return S.above_threshold(S.pair_statistics(cells, None, threshold=THRESHOLD), THRESHOLD)


def item_similarity_unique_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs scoring at least 0.1 with the person, not the account, as the user."""
    people = _read(spark, folder, T.CUSTOMERS).select(
        "customer_id", F.col("customer_unique_id").alias("user_id")
    )
    return S.item_similarity(
        _read(spark, folder, T.ORDERS),
        _read(spark, folder, T.ORDER_ITEMS),
        MIN_PURCHASES,
        MAX_PRODUCTS,
        THRESHOLD,
        user_map=people,
    )


def item_cosine(spark: SparkSession, folder: str) -> DataFrame:
    """Every co-purchased pair of popular products with its cosine."""
    return S.cosine_pairs(_cells(spark, folder), MAX_PRODUCTS)


def unique_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every co-purchased pair once, with its number of shared customers."""
    return S.unique_pairs(_cells(spark, folder), MAX_PRODUCTS)


def similarity_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs scoring at least 0.05."""
    return similarity_pairs(spark, folder, "0.05")


def threshold_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs kept by each candidate threshold."""
    return S.threshold_pair_counts(_stats(spark, folder))


def seller_co_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of sellers that share customers, scoring at least 0.1."""
    return X.seller_co_purchase(_read(spark, folder, T.ORDERS), _read(spark, folder, T.ORDER_ITEMS), MIN_PURCHASES, THRESHOLD)


def time_window_item_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products scoring at least 0.1 in the last three months."""
    orders, items = _read(spark, folder, T.ORDERS), _read(spark, folder, T.ORDER_ITEMS)
    return X.recent_item_similarity(orders, items, 3, MIN_PURCHASES, MAX_PRODUCTS, THRESHOLD)


def category_similarity_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The similarity pairs summarised per pair of product categories."""
    return X.category_rollup(similarity_pairs(spark, folder), _read(spark, folder, T.PRODUCTS))


# --- recommendations ---------------------------------------------------------------------


def pairs_for_product(spark: SparkSession, folder: str) -> DataFrame:
    """The pairs of the smallest first id among the pairs."""
    pairs = _published_pairs(spark, folder)
    return R.pairs_for(pairs, _probe_product(pairs))


def other_endpoint(spark: SparkSession, folder: str) -> DataFrame:
    """The neighbours, with scores, of the smallest first id among the pairs."""
    pairs = _published_pairs(spark, folder)
    return R.other_end(pairs, _probe_product(pairs))


def top_similar_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The five best pairs of the smallest first id among the pairs."""
    pairs = _published_pairs(spark, folder)
    return R.top_pairs(pairs, _probe_product(pairs), LIMIT)


def recommend_similar(spark: SparkSession, folder: str) -> DataFrame:
    """The lookup for the smallest first id among the pairs."""
    pairs = _published_pairs(spark, folder)
    return R.recommend(pairs, _probe_product(pairs), LIMIT)


def pair_both_directions(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored pair as two directed neighbour rows."""
    return R.both_directions(similarity_pairs(spark, folder))


def recommend_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The five best neighbours of every product, as ranked rows."""
    return R.recommend_all(similarity_pairs(spark, folder), LIMIT)


def recommend_batch_lists(spark: SparkSession, folder: str) -> DataFrame:
    """A recommendation list for every catalogue product, empty where it has no neighbour."""
    catalogue = _read(spark, folder, T.PRODUCTS).select("product_id")
    return R.recommend_lists(similarity_pairs(spark, folder), catalogue, LIMIT)


def similarity_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first five pairs by pair key."""
    return R.similarity_preview(similarity_pairs(spark, folder), 5)


def complete_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Five products for every one of the catalogue: its neighbours, then best-sellers."""
    products, items = _read(spark, folder, T.PRODUCTS), _read(spark, folder, T.ORDER_ITEMS)
    return C.complete_recommendations(similarity_pairs(spark, folder), products, items, LIMIT)


def basket_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which products of an order imply a further one, with at least five orders behind each rule."""
    return B.basket_rules(_read(spark, folder, T.ORDER_ITEMS), 5)


def next_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """What at least five customers bought on the visit after buying a product."""
    return B.next_purchases(_read(spark, folder, T.ORDERS), _read(spark, folder, T.ORDER_ITEMS), 5)


def customer_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """The five best products that each customer has not bought, from the neighbours of what they bought."""
    orders, items = _read(spark, folder, T.ORDERS), _read(spark, folder, T.ORDER_ITEMS)
    return CU.customer_recommendations(orders, items, MIN_PURCHASES, MAX_PRODUCTS, THRESHOLD, LIMIT)


def recommendation_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Hits of the customers' lists, and of best-sellers, among the purchases of the last 90 days."""
    orders, items = _read(spark, folder, T.ORDERS), _read(spark, folder, T.ORDER_ITEMS)
    return CU.backtest(orders, items, 90, MIN_PURCHASES, MAX_PRODUCTS, THRESHOLD, LIMIT)


def recommendation_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Shares of products and order lines with recommendations, for four caps and five thresholds."""
    tables = (_read(spark, folder, t) for t in (T.ORDERS, T.ORDER_ITEMS, T.PRODUCTS))
    return CO.recommendation_coverage(*tables, min_purchases=MIN_PURCHASES)


# --- profiles and checks -----------------------------------------------------------------


def distinct_entity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers and products in the dimension tables."""
    return PR.distinct_entity_counts(_read(spark, folder, T.CUSTOMERS), _read(spark, folder, T.PRODUCTS))


def fact_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the orders and order lines tables."""
    return PR.fact_row_counts(_read(spark, folder, T.ORDERS), _read(spark, folder, T.ORDER_ITEMS))


def dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The one-row input profile."""
    return PR.dataset_profile(
        _read(spark, folder, T.CUSTOMERS),
        _read(spark, folder, T.PRODUCTS),
        _read(spark, folder, T.ORDERS),
        _read(spark, folder, T.ORDER_ITEMS),
    )


def matrix_density(spark: SparkSession, folder: str) -> DataFrame:
    """Shape, non-zero cells and density of the purchase matrix."""
    return PR.matrix_density(_cells(spark, folder))


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated or null values of the declared keys, reported under the export's table names."""
    tables = {T.EXPORT_NAMES[name]: _read(spark, folder, name) for name in PR.DECLARED_KEYS}
    keys = {T.EXPORT_NAMES[name]: cols for name, cols in PR.DECLARED_KEYS.items()}
    return PR.key_violations(tables, keys)


def orphan_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines whose order is missing."""
    return V.orphan_order_lines(_read(spark, folder, T.ORDER_ITEMS), _read(spark, folder, T.ORDERS))


def similarity_table_check(spark: SparkSession, folder: str) -> DataFrame:
    """Violations per invariant of the similarity pairs."""
    return V.similarity_table_check(similarity_pairs(spark, folder), float(THRESHOLD))


# --- matrix exports ----------------------------------------------------------------------


def dense_id_index(spark: SparkSession, folder: str) -> DataFrame:
    """Gapless ascending positions of the ordering customers."""
    return M.dense_index(_read(spark, folder, T.ORDERS), "customer_id", "idx")


def _encoded(spark: SparkSession, folder: str):
    # Three consumers (two position tables and the encoding) read the cells: compute them once.
    cells = materialize(_cells(spark, folder))
    customers = M.dense_index(cells, "customer_id", "customer_idx")
    products = M.dense_index(cells, "product_id", "product_idx")
    return cells, customers, products, M.encode(cells, customers, products, MAX_PRODUCTS)


def id_encode(spark: SparkSession, folder: str) -> DataFrame:
    """The purchase cells with ids replaced by matrix positions."""
    return _encoded(spark, folder)[3]


def id_decode(spark: SparkSession, folder: str) -> DataFrame:
    """The encoded cells mapped back to ids."""
    _, customers, products, encoded = _encoded(spark, folder)
    return M.decode(encoded, customers, products, MAX_PRODUCTS)


def sparse_user_item_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """One sparse row of product positions and counts per customer position."""
    return M.user_vectors(_encoded(spark, folder)[3])


def item_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """One sparse column of customer positions and counts per product position."""
    return M.item_vectors(_encoded(spark, folder)[3])


def user_item_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of the five most popular products, one wide row per customer."""
    items = _read(spark, folder, T.ORDER_ITEMS)
    popular = P.popular_products(items, MIN_PURCHASES, MAX_PRODUCTS)
    return M.pivot_matrix(_cells(spark, folder), popular, 5)


# --- approximations ----------------------------------------------------------------------


def approx_distinct_entity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers and products, in the dimensions and in the facts."""
    return A.approx_distinct_entity_counts(
        _read(spark, folder, T.CUSTOMERS),
        _read(spark, folder, T.PRODUCTS),
        _read(spark, folder, T.ORDERS),
        _read(spark, folder, T.ORDER_ITEMS),
    )


def approx_product_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Heavily purchased products with estimated line counts, in one bounded-memory pass."""
    return A.approx_product_popularity(_read(spark, folder, T.ORDER_ITEMS))


def approx_matrix_density(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated shape, non-zero cells and density of the purchase matrix."""
    purchases = A.approx_density_purchases(_read(spark, folder, T.ORDERS), _read(spark, folder, T.ORDER_ITEMS))
    return A.approx_matrix_density(purchases)


def approx_item_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled cosine estimates over every product with at least 5 lines."""
    return A.approx_item_similarity(
        _read(spark, folder, T.ORDERS), _read(spark, folder, T.ORDER_ITEMS), MIN_PURCHASES, float(THRESHOLD)
    )


# --- stored tables -----------------------------------------------------------------------

# Orders with one status, the status bound as a parameter.
ORDERS_BY_STATUS_SQL = """
SELECT order_id, customer_id, order_status, order_purchase_timestamp
FROM orders
WHERE order_status = :status
"""

# DuckDB form of the same read for status 'canceled', over the export tables.
CANCELED_ORDERS_SQL = """
SELECT order_id, customer_id, order_status, order_purchase_timestamp
FROM shop_orders
WHERE order_status = 'canceled'
"""


def keyed_load(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Load the export's tables under their declared keys into ``warehouse``, by default a new folder
    beside the session's intermediate tables, and report what was stored, copied and set aside."""
    store = TableStore(spark, warehouse or f"{shared_folder(spark)}/keyed-{uuid.uuid4().hex}")
    tables = {T.EXPORT_NAMES[name]: _read(spark, folder, name) for name in PR.DECLARED_KEYS}
    return load_under_keys(store, tables, {T.EXPORT_NAMES[name]: key for name, key in PR.DECLARED_KEYS.items()})


def table_scan(spark: SparkSession, folder: str, status: str = "canceled") -> DataFrame:
    """Orders with one status, through a parameterised query that binds the status as a value."""
    return read_query(
        spark, ORDERS_BY_STATUS_SQL, {"status": status}, {"orders": _read(spark, folder, T.ORDERS)}
    )
