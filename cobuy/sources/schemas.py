"""Declared column types of the eight commerce tables.

Column names and types follow the export's data definition, spelling included
(``product_name_lenght``).  Money and coordinates are 8-byte floating point, counts and zip
prefixes 4-byte integers, times carry no time zone.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql.types import StructType

# Spark DDL of each table, in column order.
DECLARED_DDL: Mapping[str, str] = {
    "orders": (
        "order_id STRING, customer_id STRING, order_status STRING, "
        "order_purchase_timestamp TIMESTAMP_NTZ, order_approved_at TIMESTAMP_NTZ, "
        "order_delivered_carrier_date TIMESTAMP_NTZ, order_delivered_customer_date TIMESTAMP_NTZ, "
        "order_estimated_delivery_date TIMESTAMP_NTZ"
    ),
    "products": (
        "product_id STRING, product_category_name STRING, product_name_lenght INT, "
        "product_description_lenght INT, product_photos_qty INT, product_weight_g INT, "
        "product_length_cm INT, product_height_cm INT, product_width_cm INT"
    ),
    "customers": (
        "customer_id STRING, customer_unique_id STRING, customer_zip_code_prefix INT, "
        "customer_city STRING, customer_state STRING"
    ),
    "geolocation": (
        "geolocation_zip_code_prefix INT, geolocation_lat DOUBLE, geolocation_lng DOUBLE, "
        "geolocation_city STRING, geolocation_state STRING"
    ),
    "order_items": (
        "order_id STRING, order_item_id INT, product_id STRING, seller_id STRING, "
        "shipping_limit_date TIMESTAMP_NTZ, price DOUBLE, freight_value DOUBLE"
    ),
    "order_payments": (
        "order_id STRING, payment_sequential INT, payment_type STRING, "
        "payment_installments INT, payment_value DOUBLE"
    ),
    "order_reviews": (
        "review_id STRING, order_id STRING, review_score INT, review_comment_title STRING, "
        "review_comment_message STRING, review_creation_date DATE, "
        "review_answer_timestamp TIMESTAMP_NTZ"
    ),
    "sellers": (
        "seller_id STRING, seller_zip_code_prefix INT, seller_city STRING, seller_state STRING"
    ),
}


def declared_schema(table: str) -> StructType:
    """The declared schema of a logical table."""
    try:
        ddl = DECLARED_DDL[table]
    except KeyError:
        raise KeyError(f"no declared schema for table {table!r}; known: {sorted(DECLARED_DDL)}") from None
    return StructType.fromDDL(ddl)
