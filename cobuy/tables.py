"""Logical commerce tables and where an export folder keeps them.

An export folder holds one Parquet dataset per table, ``<folder>/<physical name>.parquet``.
The order and customer tables carry a ``shop_`` prefix there, so that they can sit beside
other datasets' ``orders`` and ``customer`` tables in one folder.  Jobs address tables by
their logical names (``orders``, ``order_items``, ``customers``, ...).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

ORDERS = "orders"
ORDER_ITEMS = "order_items"
CUSTOMERS = "customers"
PRODUCTS = "products"
SELLERS = "sellers"
GEOLOCATION = "geolocation"
ORDER_PAYMENTS = "order_payments"
ORDER_REVIEWS = "order_reviews"

LOGICAL_TABLES = (
    ORDERS,
    ORDER_ITEMS,
    CUSTOMERS,
    PRODUCTS,
    SELLERS,
    GEOLOCATION,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
)

# The tables the similarity build needs before it starts.
REQUIRED_FOR_SIMILARITY = (ORDERS, ORDER_ITEMS, CUSTOMERS, PRODUCTS)

# Physical names in an export folder, by logical name.
EXPORT_NAMES: Mapping[str, str] = {
    ORDERS: "shop_orders",
    ORDER_ITEMS: "order_items",
    CUSTOMERS: "shop_customers",
    PRODUCTS: "products",
    SELLERS: "sellers",
    GEOLOCATION: "geolocation",
    ORDER_PAYMENTS: "order_payments",
    ORDER_REVIEWS: "order_reviews",
}


def export_path(folder: str, table: str, names: Mapping[str, str] = EXPORT_NAMES) -> str:
    """Path of ``table`` (a logical name) inside an export folder."""
    return f"{folder.rstrip('/')}/{names.get(table, table)}.parquet"


def read_export(
    spark: SparkSession, folder: str, table: str, names: Mapping[str, str] = EXPORT_NAMES
) -> DataFrame:
    """Read one table of an export folder.  Column pruning and filters reach the scan."""
    return spark.read.parquet(export_path(folder, table, names))
