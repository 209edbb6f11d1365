"""Loading tables under their declared keys.

Exports enforce no keys: rows come twice, and now and then one key has two different rows.  A keyed
load drops the copies, sets aside every row whose key is null or contested, and stores the rest, so
that joins on the stored tables never multiply.  Nothing is decided for the data's owner: all
contested rows go to the quarantine, whole.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.session import materialize
from cobuy.sources.store import TableStore

QUARANTINE = "{}_quarantine"


def _load_sql(table: str, key: Sequence[str]) -> str:
    null_key = " OR ".join(f"{k} IS NULL" for k in key)
    return f"""
SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS n_input,
       (SELECT count(*) FROM {table}) - count(*) AS n_copies,
       count(*) FILTER (broken) AS n_quarantined, count(*) FILTER (NOT broken) AS n_stored
FROM (SELECT count(*) OVER (PARTITION BY {", ".join(key)}) > 1 OR {null_key} AS broken FROM (SELECT DISTINCT * FROM {table}))"""


# What a load of the export's tables reports.
KEYED_LOAD_SQL = "\nUNION ALL".join(
    _load_sql(table, key)
    for table, key in {
        "shop_orders": ["order_id"],
        "products": ["product_id"],
        "shop_customers": ["customer_id"],
        "order_items": ["order_id", "order_item_id"],
        "order_reviews": ["review_id"],
        "sellers": ["seller_id"],
    }.items()
)


def alone_with_key(table: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``table`` in two parts: rows whose key is whole and occurs once, and all others.

    Copies share their key too, so nothing is left to decide for the first part, which is nearly all
    of a sound table.  Only hashes of keys are shuffled to find it.  Two keys with one hash are among the others.
    """
    whole = F.lit(True)
    for name in key:
        whole = whole & F.col(name).isNotNull()
    place = F.when(whole, F.xxhash64(*key))
    repeated = table.select(place.alias("place")).where("place IS NOT NULL").groupBy("place").count()
    repeated = materialize(repeated.where("count > 1").select("place"))
    rows = table.select(F.struct("*").alias("row"), place.alias("at"))
    alone = rows.where("at IS NOT NULL").join(repeated, F.col("at") == F.col("place"), "left_anti")
    others = rows.where("at IS NULL").union(rows.join(repeated, F.col("at") == F.col("place"), "left_semi"))
    return alone.select("row.*"), others.select("row.*")


def split_by_key(table: DataFrame, key: Sequence[str]) -> DataFrame:
    """The distinct rows of ``table`` as ``row``, with ``valid``: whether the key is whole and theirs alone.

    Copies are merged in the tasks that read them.  Keys with several rows are looked up by a join
    that rows without a key skip, so neither a repeated row nor a missing key fills one task.
    """
    rows = table.distinct().select(F.struct("*").alias("row"), F.struct(*key).alias("key"))
    whole = F.lit(True)
    for name in key:
        whole = whole & F.col("key")[name].isNotNull()
    # Rows without a key get one of their own, of no other row.
    place = F.when(whole, F.xxhash64("key")).otherwise(F.xxhash64("row"))
    rows = rows.select("row", F.when(whole, F.col("key")).alias("key"), place.alias("place"))
    contested = rows.where("key IS NOT NULL").groupBy("place", "key").count().where("count > 1")
    contested = contested.select("place", F.col("key").alias("contested"))
    joined = rows.join(contested, (rows["place"] == contested["place"]) & (rows["key"] == contested["contested"]), "left")
    return joined.select("row", (F.col("key").isNotNull() & F.col("contested").isNull()).alias("valid"))


def keyed_load(store: TableStore, tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Store each table's valid rows under its name and the others under ``<name>_quarantine``.

    Returns ``(table_name, n_input, n_copies, n_quarantined, n_stored)``, one row for each table; the
    counts add up.  The quarantine is written first: a load that stops leaves the earlier table in
    place, and running it again, or loading a stored table, stores the same rows.
    """
    report = []
    for name, table in tables.items():
        n_input = table.count()
        alone, others = alone_with_key(table, keys[name])
        split = materialize(split_by_key(others, keys[name]))
        store.replace(split.where("NOT valid").select("row.*"), QUARANTINE.format(name))
        store.replace(alone.union(split.where("valid").select("row.*")), name)
        quarantined, stored = store.read(QUARANTINE.format(name)).count(), store.read(name).count()
        report.append((name, n_input, n_input - quarantined - stored, quarantined, stored))
    schema = "table_name string, n_input long, n_copies long, n_quarantined long, n_stored long"
    return store.spark.createDataFrame(report, schema)
