"""The daily refresh: landing CSV folder in, published similarity table out.

    ingest the folder -> check the required tables -> log the profile
      -> build the similarity pairs -> check them -> publish them

Every step replaces whole tables, so a rerun on the same folder gives the same tables, and any
scheduler can retry the job after a failure.  A run that fails at any point leaves the
previously published pairs readable and unchanged: the new pairs only become current after
they are written and pass their checks.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy import tables as T
from cobuy.operators.popularity import popular_products
from cobuy.operators.profile import dataset_profile
from cobuy.operators.recommend import changed_lists, lookup_layout, recommend_all
from cobuy.operators.similarity import item_similarity
from cobuy.operators.validation import assert_valid_pairs
from cobuy.session import materialize
from cobuy.sources.csv import header
from cobuy.sources.ingest import ingest_folder, plan_ingest
from cobuy.sources.schemas import DECLARED_DDL, declared_schema
from cobuy.sources.store import TableStore

log = logging.getLogger(__name__)

SIMILARITY_TABLE = "item_similarity"
LOOKUP_TABLE = "item_neighbours"
PAIR_COLUMNS = ("product_id_1", "product_id_2", "similarity")


def check_required_tables(store: TableStore, required=T.REQUIRED_FOR_SIMILARITY) -> None:
    """Raise ``ValueError`` naming every required table the store lacks."""
    missing = store.missing(required)
    if missing:
        raise ValueError(f"required tables are missing: {missing}")


def build_similarity(
    store: TableStore,
    min_purchases: int = 5,
    max_products: int | None = 1000,
    threshold: float | str = "0.1",
) -> DataFrame:
    """The similarity pairs over the store's tables, after the table and support checks.

    Raises ``ValueError`` when a required table is missing or when no product has at least
    ``min_purchases`` order lines.  The pairs themselves stay lazy.
    """
    check_required_tables(store)
    orders, items = store.read(T.ORDERS), store.read(T.ORDER_ITEMS)
    # Computed once and kept: the support check and the build read the same popular set.
    popular = materialize(popular_products(items, min_purchases, max_products))
    if popular.where(F.col("product_id").isNotNull()).isEmpty():
        raise ValueError(f"no product has at least {min_purchases} order lines")
    return item_similarity(orders, items, min_purchases, max_products, threshold, popular=popular)


def publish_similarity(
    store: TableStore,
    pairs: DataFrame,
    name: str = SIMILARITY_TABLE,
    threshold: float | str = "0.1",
) -> str:
    """Replace the published pairs; the new rows must pass the table checks first.

    With no pairs an empty table with the three typed columns replaces the old one, so no
    old pair survives.
    """
    columns = pairs.select(*PAIR_COLUMNS)
    return store.replace(columns, name, check=lambda written: assert_valid_pairs(written, float(threshold)))


def publish_lookup(store: TableStore) -> str:
    """Store the published pairs once more, laid out for looking up single products."""
    return store.replace(lookup_layout(store.read(SIMILARITY_TABLE)), LOOKUP_TABLE)


def published_changes(store: TableStore, limit: int = 5, name: str = SIMILARITY_TABLE) -> DataFrame:
    """The products whose recommendations the latest publication changed (see :func:`changed_lists`).

    Compares the two newest snapshots, so that whatever serves the lists replaces only these.  After
    the first publication every list is new.
    """
    newest = [store.spark.read.parquet(path) for path in islice(store.snapshots(name), 2)]
    if not newest:
        raise FileNotFoundError(f"table {name!r} has never been published under {store.root}")
    current, previous = newest[0], newest[1] if len(newest) > 1 else newest[0].limit(0)
    return changed_lists(recommend_all(previous, limit), recommend_all(current, limit))


def log_profile(store: TableStore) -> dict:
    """Compute the input profile, log it and return it as a dict (one small job)."""
    row = dataset_profile(
        store.read(T.CUSTOMERS), store.read(T.PRODUCTS), store.read(T.ORDERS), store.read(T.ORDER_ITEMS)
    ).first()
    profile = row.asDict()
    log.info(
        "profile: %(num_customers)s customers, %(num_products)s products, %(num_orders)s orders, "
        "%(num_order_items)s order lines, %(potential_cells)s potential cells",
        profile,
    )
    return profile


def daily_refresh(
    spark: SparkSession,
    landing_folder: str,
    warehouse: str,
    prefix: str = "",
    min_purchases: int = 5,
    max_products: int | None = 1000,
    threshold: float | str = "0.1",
    declared_types: bool | None = None,
    multi_line: bool | Collection[str] | None = None,
) -> DataFrame:
    """Run the whole refresh and return the published pairs as read back from the warehouse.

    Files of known commerce tables that have the declared columns are loaded with the declared types
    in one pass; types of the others are inferred.  ``declared_types=True`` fails on other columns,
    and ``False`` infers all types.  ``multi_line`` is passed to the ingest.
    """
    store = TableStore(spark, warehouse)
    schemas = {} if declared_types is False else {name: declared_schema(name) for name in DECLARED_DDL}
    if declared_types is None:
        files = plan_ingest(spark, landing_folder, prefix)
        schemas = {n: s for n, s in schemas.items() if n in files and header(spark, files[n]) == s.names}
    ingest_folder(spark, landing_folder, store, prefix, multi_line, schemas).collect()
    check_required_tables(store)
    log_profile(store)
    pairs = build_similarity(store, min_purchases, max_products, threshold)
    publish_similarity(store, pairs, SIMILARITY_TABLE, threshold)
    publish_lookup(store)
    return store.read(SIMILARITY_TABLE)
