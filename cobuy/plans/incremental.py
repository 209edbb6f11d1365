"""Keeping the published similarity current as batches of orders and lines arrive.

A full rebuild forms every customer's pairs again.  Here only the customers a batch touches are
paired again, and of their pairs only those with a product whose purchases changed; all other
contributions to the pair sums stay as they are.  The result after each batch equals a full
rebuild over everything applied so far, exactly, because all sums are integers.

Pairs are summed for popular products only, so their number is bounded by the cap and not by the
square of the largest basket.  When a product becomes popular, all its purchases so far count as new.

State is append-only.  Each batch writes only its own changes, under
``<state root>/batch=<n>/``:

* ``counts``  new lines per (order, product) (``kind=line``), new order rows per (order, customer)
  (``kind=owner``) and new lines per product (``kind=popularity``, null grouped, lines without an
  order included), so that a line arriving before or after its order is matched once;
* ``cells``   the change of purchases per (customer, product);
* ``popular-<settings>``  the products that are popular after the batch, and ``since`` which batch
  they have been without a break;
* ``dots``    the change of pair sums over popular products, a product's squared norm being its pair
  with itself.  A pair's sum begins with the batch since which both products are popular.

The current value of any of these is a base plus the changes written after it.  Every
``compact_every`` batches the sums are written as a new base, ``<state root>/base=<n>/``, so
reads stay short.  A batch folder is written under a staging name and renamed into place in one
step: a stop at any point leaves the last committed batch intact, and applying a batch that is
already committed does nothing, so a restart never counts a batch twice.  Per batch the writes
are the size of the batch; the reads (matching, publishing) scan the current state, but only rows
that can share an order with the batch are shuffled.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.operators.popularity import broadcast_if_few, popularity_order, product_popularity, with_min_support
from cobuy.operators.similarity import DEFAULT_TILE_ITEMS, above_threshold
from cobuy.plans.refresh import SIMILARITY_TABLE, publish_similarity
from cobuy.sources import fs
from cobuy.sources.store import TableStore

_SCHEMAS = {
    "counts": "order_id STRING, key STRING, n BIGINT",
    "cells": "customer_id STRING, product_id STRING, purchase_count BIGINT",
    "dots": "product_id_1 STRING, product_id_2 STRING, dot BIGINT, batch BIGINT",
}
_PARTS = {
    "lines": ("counts", "line"),
    "owners": ("counts", "owner"),
    "popularity": ("counts", "popularity"),
    "cells": ("cells", None),
    "dots": ("dots", None),
}
_KEYS = {
    "lines": ["order_id", "key"],
    "owners": ["order_id", "key"],
    "popularity": ["order_id", "key"],
    "cells": ["customer_id", "product_id"],
}
_VALUE = {"lines": "n", "owners": "n", "popularity": "n", "cells": "purchase_count"}

# Order ids are told apart by this many hash values when stored rows are looked through for a batch's
# orders, which bounds what is sent to every task.
_ORDER_HASHES = 1 << 22


def sharing_orders(rows: DataFrame, batch: DataFrame) -> DataFrame:
    """The ``rows`` whose order can be in ``batch``: all that are, and few others, found without a shuffle."""
    orders = batch.select(F.pmod(F.xxhash64("order_id"), F.lit(_ORDER_HASHES)).alias("hash")).distinct()
    return rows.join(F.broadcast(orders), F.pmod(F.xxhash64(rows["order_id"]), F.lit(_ORDER_HASHES)) == orders["hash"], "left_semi")


def pair_changes(cells: DataFrame, tile_items: int = DEFAULT_TILE_ITEMS) -> DataFrame:
    """By how much the pair sums change when purchases do: ``(product_id_1, product_id_2, dot)``.

    ``cells`` are whole baskets: ``(customer_id, product_id, before, change)``.  Only changed cells
    are joined with the rest of their basket.  With ``p < q``, the product of their counts grows by
    ``change(p) * after(q) + before(p) * change(q)``: one term for each of the two that changed.
    Baskets of more than ``tile_items`` products are joined in tiles, each in a task of its own.
    """
    tiles = F.ceil(F.count(F.lit(1)) / F.lit(tile_items)).cast("int")
    sized = cells.join(cells.groupBy("customer_id").agg(tiles.alias("tiles")), "customer_id")
    tile, every = F.pmod(F.xxhash64("product_id"), F.col("tiles")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    changed = sized.where("change != 0").select(
        "customer_id", F.col("product_id").alias("p"), "change", tile.alias("tile_p"), every.alias("tile_q")
    )
    basket = sized.select(
        "customer_id", F.col("product_id").alias("q"), "before", (F.col("before") + F.col("change")).alias("after"),
        every.alias("tile_p"), tile.alias("tile_q"),
    )
    other = F.when(F.col("p") < F.col("q"), F.col("after")).otherwise(F.col("before"))
    return (
        changed.join(basket, ["customer_id", "tile_p", "tile_q"])
        .where("p != q")
        .groupBy(F.least("p", "q").alias("product_id_1"), F.greatest("p", "q").alias("product_id_2"))
        .agg(F.sum(F.col("change") * other).cast("long").alias("dot"))
        .where("dot != 0")
    )


class IncrementalSimilarity:
    """Applies batches in order and republishes the pairs after each one."""

    def __init__(
        self,
        spark: SparkSession,
        state_root: str,
        store: TableStore,
        min_purchases: int = 5,
        max_products: int | None = 1000,
        threshold: float | str = "0.1",
        tile_items: int = DEFAULT_TILE_ITEMS,
        compact_every: int = 8,
    ):
        self.spark = spark
        self.state_root = state_root.rstrip("/")
        self.store = store
        self.min_purchases = min_purchases
        self.max_products = max_products
        self.threshold = threshold
        self.tile_items = tile_items
        self.compact_every = compact_every
        # Published snapshots this object writes: older ones are removed as newer ones appear.
        self._publisher = TableStore(store.spark, store.root, keep_own=2)
        self._own_bases: list[str] = []

    # -- layout ---------------------------------------------------------------------------

    def _numbered(self, prefix: str) -> list[tuple[int, str]]:
        found = []
        for entry in fs.glob(self.spark, f"{self.state_root}/{prefix}=*"):
            if entry.is_dir:
                found.append((int(entry.name.split("=", 1)[1]), entry.path))
        return sorted(found)

    def last_batch(self) -> int | None:
        """The id of the last committed batch, or ``None`` before the first."""
        batches = self._numbered("batch")
        return batches[-1][0] if batches else None

    def _base(self) -> tuple[int, str | None]:
        bases = self._numbered("base")
        return bases[-1] if bases else (-1, None)

    def _part(self, folder: str, part: str) -> DataFrame | None:
        path = self._part_path(folder, part)
        if not fs.exists(self.spark, path):
            return None
        return self.spark.read.schema(_SCHEMAS[_PARTS[part][0]]).parquet(path)

    def _part_path(self, folder: str, part: str) -> str:
        table, kind = _PARTS[part]
        return f"{folder}/{table}" + (f"/kind={kind}" if kind else "")

    def _rows(self, part: str, upto: int | None = None, staging: str | None = None) -> DataFrame:
        """All stored rows of ``part`` (base and later changes, up to batch ``upto``), unsummed.

        One scan over every folder that holds the part, ``staging`` included.
        """
        through, base = self._base()
        folders = [base] if base else []
        folders += [p for b, p in self._numbered("batch") if b > through and (upto is None or b <= upto)]
        folders += [staging] if staging else []
        paths = [self._part_path(f, part) for f in folders]
        paths = [p for p in paths if fs.exists(self.spark, p)]
        schema = _SCHEMAS[_PARTS[part][0]]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _current(self, part: str, upto: int | None = None) -> DataFrame:
        """The summed current value of ``part``."""
        value = _VALUE[part]
        return (
            self._rows(part, upto)
            .groupBy(*_KEYS[part])
            .agg(F.sum(value).cast("long").alias(value))
            .where(F.col(value) != 0)
        )

    def _settings(self) -> str:
        return f"popular-{self.min_purchases}-{self.max_products}"

    def _known_popular(self, batch_id: int | None, settings: str | None = None) -> DataFrame | None:
        """``(product_id, since)`` as stored with a batch, if it was applied under these ``settings``."""
        found = fs.glob(self.spark, f"{self.state_root}/batch={batch_id}/{settings or 'popular-*'}")
        return self.spark.read.schema("product_id STRING, since BIGINT").parquet(found[0].path) if found else None

    def _popular(self, staging: str | None = None) -> DataFrame:
        """The ids of the popular products, with the batch in ``staging`` counted."""
        counts = self._rows("popularity", staging=staging).groupBy(F.col("key").alias("product_id"))
        supported = with_min_support(counts.agg(F.sum("n").alias("purchase_count")), self.min_purchases)
        if self.max_products is not None:
            supported = supported.orderBy(*popularity_order()).limit(self.max_products)
        return supported.where("product_id IS NOT NULL").select("product_id")

    def _new_sums(self, popular: DataFrame, known: DataFrame, delta: DataFrame) -> DataFrame:
        """What to add to the sums of ``popular`` products (``product_id``, ``new``) for the cells in ``delta``.

        Of products that are ``new`` among them, the ``known`` cells are added too.
        """
        cells = known.withColumn("added", F.lit(False)).unionByName(delta.withColumn("added", F.lit(True)))
        cells = cells.join(broadcast_if_few(popular, self.max_products), "product_id")
        added = F.col("added") | F.col("new")
        cells = cells.select(
            "customer_id", "product_id", F.when(added, 0).otherwise(F.col("purchase_count")).alias("before"),
            F.when(added, F.col("purchase_count")).otherwise(0).alias("change"),
        )
        touched = cells.where("change != 0").select("customer_id").distinct()
        baskets = (
            cells.join(touched, "customer_id", "left_semi")
            .groupBy("customer_id", "product_id")
            .agg(F.sum("before").alias("before"), F.sum("change").alias("change"))
        )
        norms = baskets.where("change != 0").groupBy(F.col("product_id").alias("product_id_1"))
        norms = norms.agg(F.first("product_id").alias("product_id_2"), F.expr("sum(change * (2 * before + change))").alias("dot"))
        return pair_changes(baskets, self.tile_items).unionByName(norms)

    def _sums(self, popular: DataFrame, upto: int | None = None) -> DataFrame:
        """The stored sums of pairs of ``popular`` products (``product_id``, ``since``)."""
        rows = self._rows("dots", upto)
        for end in ("1", "2"):
            side = popular.select(F.col("product_id").alias(f"product_id_{end}"), F.col("since").alias(f"since_{end}"))
            rows = rows.join(broadcast_if_few(side, self.max_products), f"product_id_{end}")
        rows = rows.where("batch >= since_1 AND batch >= since_2")
        return rows.groupBy("product_id_1", "product_id_2").agg(F.sum("dot").alias("dot"))

    # -- update ---------------------------------------------------------------------------

    def bind(self, stream: str) -> None:
        """Tie the state to the stream that feeds it, by the id in the stream's checkpoint.

        Batches are numbered by stream.  One with a new checkpoint starts from 0 again, so its first
        batches would pass for applied ones and be lost: for another stream this raises.
        """
        path = f"{self.state_root}/_stream"
        if fs.exists(self.spark, path):
            known = self.spark.read.text(path).first()[0]
            if known != stream:
                raise ValueError(f"{self.state_root} belongs to another stream or checkpoint; start with a new state folder")
        elif self.last_batch() is not None:
            raise ValueError(f"{self.state_root} holds batches that no stream is known for; start with a new state folder")
        else:
            self.spark.createDataFrame([(stream,)], "value string").coalesce(1).write.text(path)

    def apply(self, batch_id: int, orders: DataFrame, order_items: DataFrame) -> bool:
        """Fold one batch into the state and republish; ``False`` if it was already applied.

        Ids must rise.  A batch that comes after a later one was never applied and cannot be any
        more, which raises ``ValueError``: give its rows a new id.
        When the last batch comes again after a stop, its pairs are published once more, since the
        stop may have come before that.
        """
        last = self.last_batch()
        if last is not None and batch_id <= last:
            if not fs.exists(self.spark, f"{self.state_root}/batch={batch_id}"):
                raise ValueError(f"batch {batch_id} comes after batch {last} but was never applied; give it a new id")
            if batch_id == last:
                self.publish()
            return False
        staging = f"{self.state_root}/_staging-{batch_id}-{uuid.uuid4().hex[:12]}"

        new_lines = (
            order_items.where(F.col("product_id").isNotNull())
            .groupBy("order_id", F.col("product_id").alias("key"))
            .agg(F.count(F.lit(1)).alias("n"))
        )
        new_owners = (
            orders.where(F.col("customer_id").isNotNull())
            .groupBy("order_id", F.col("customer_id").alias("key"))
            .agg(F.count(F.lit(1)).alias("n"))
        )
        new_popularity = product_popularity(order_items).select(
            F.lit(None).cast("string").alias("order_id"),
            F.col("product_id").alias("key"),
            F.col("purchase_count").alias("n"),
        )
        (
            new_lines.withColumn("kind", F.lit("line"))
            .unionByName(new_owners.withColumn("kind", F.lit("owner")))
            .unionByName(new_popularity.withColumn("kind", F.lit("popularity")))
            .write.partitionBy("kind")
            .parquet(f"{staging}/counts")
        )
        batch_lines = self._part(staging, "lines")
        batch_owners = self._part(staging, "owners")

        # New matches: the batch's lines with all order rows so far (including the batch's),
        # and earlier lines with the batch's order rows.  Stored rows join as they are; each
        # matching pair of rows contributes the product of their counts.
        matches = []
        if batch_lines is not None:
            matches.append((batch_lines, sharing_orders(self._rows("owners", staging=staging), batch_lines)))
        if batch_owners is not None:
            matches.append((sharing_orders(self._rows("lines"), batch_owners), batch_owners))
        matches = [
            lines.select("order_id", F.col("key").alias("product_id"), F.col("n").alias("lines"))
            .join(owners.select("order_id", F.col("key").alias("customer_id"), F.col("n").alias("owners")), "order_id")
            .select("customer_id", "product_id", (F.col("lines") * F.col("owners")).alias("purchase_count"))
            for lines, owners in matches
        ]
        if matches:
            combined = matches[0] if len(matches) == 1 else matches[0].unionByName(matches[1])
            delta_cells = combined.groupBy("customer_id", "product_id").agg(
                F.sum("purchase_count").cast("long").alias("purchase_count")
            )
        else:
            delta_cells = self.spark.createDataFrame([], _SCHEMAS["cells"])
        delta_cells.write.parquet(f"{staging}/cells")
        delta_cells = self._part(staging, "cells")

        popular, known = self._popular(staging), self._known_popular(last, self._settings())
        popular = popular.withColumn("since", F.lit(None).cast("long")) if known is None else popular.join(known, "product_id", "left")
        path = f"{staging}/{self._settings()}"
        popular.select("product_id", F.coalesce("since", F.lit(batch_id)).cast("long").alias("since")).coalesce(1).write.parquet(path)
        popular = self.spark.read.schema("product_id STRING, since BIGINT").parquet(path)
        popular = popular.select("product_id", (F.col("since") == batch_id).alias("new"))
        sums = self._new_sums(popular, self._rows("cells"), delta_cells)
        sums.withColumn("batch", F.lit(batch_id).cast("long")).write.parquet(f"{staging}/dots")

        fs.rename(self.spark, staging, f"{self.state_root}/batch={batch_id}")
        through, _ = self._base()
        if batch_id - through >= self.compact_every:
            self.compact(batch_id)
        self.publish()
        return True

    def compact(self, upto: int) -> str:
        """Write the sums of everything up to batch ``upto`` as a new base and return its path."""
        staging = f"{self.state_root}/_staging-base-{upto}-{uuid.uuid4().hex[:12]}"
        (
            self._current("lines", upto).withColumn("kind", F.lit("line"))
            .unionByName(self._current("owners", upto).withColumn("kind", F.lit("owner")))
            .unionByName(self._current("popularity", upto).withColumn("kind", F.lit("popularity")))
            .write.partitionBy("kind")
            .parquet(f"{staging}/counts")
        )
        self._current("cells", upto).write.parquet(f"{staging}/cells")
        popular = self._known_popular(upto)
        if popular is not None:
            self._sums(popular, upto).withColumn("batch", F.lit(upto).cast("long")).write.parquet(f"{staging}/dots")
        target = f"{self.state_root}/base={upto}"
        fs.rename(self.spark, staging, target)
        # Bases this object wrote earlier are superseded; keep the newest two.
        self._own_bases.append(target)
        while len(self._own_bases) > 2:
            fs.delete_own(self.spark, self._own_bases.pop(0))
        return target

    # -- result ---------------------------------------------------------------------------

    def pairs(self) -> DataFrame:
        """The similarity pairs of the current state, as a full rebuild would give them."""
        popular = self._known_popular(self.last_batch(), self._settings())
        if popular is not None:
            sums = self._sums(popular)
        else:  # the last batch was applied under other settings
            cells = self._rows("cells")
            sums = self._new_sums(self._popular().withColumn("new", F.lit(True)), cells, cells.limit(0))
        norms = sums.where("product_id_1 = product_id_2")
        stats = sums.where("product_id_1 != product_id_2")
        for end in ("1", "2"):
            side = norms.select(F.col("product_id_1").alias(f"product_id_{end}"), F.col("dot").alias(f"ss_{end}"))
            stats = stats.join(broadcast_if_few(side, self.max_products), f"product_id_{end}")
        return above_threshold(stats, self.threshold)

    def publish(self) -> str:
        return publish_similarity(self._publisher, self.pairs(), SIMILARITY_TABLE, self.threshold)
