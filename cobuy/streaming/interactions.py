"""Customer-by-product purchase counts kept current while order and order-line files land.

Both tables stream.  A stream-stream inner join on ``order_id`` emits each (line, order) match
exactly once, whichever side arrives first: Spark buffers unmatched rows of both sides in its
state store, so a line that lands before its order still counts when the order comes.  No
watermark bounds that buffer, because a line may precede its order by any amount; give the
cluster a disk-backed state store (RocksDB) for large histories.

Each micro-batch's matches are counted per (customer, product) and written as that batch's
delta, ``<target>/batch_id=<n>``.  A replayed batch rewrites its own delta, so a restart after a
stop neither loses nor double-counts rows.  The current counts are the sum of the committed
deltas; compaction folds them into a base snapshot so that reads stay cheap as batches pile up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cobuy.operators.interactions import interaction_counts, order_lines
from cobuy.sources import fs
from cobuy.session import state_partitions as fixed_state_partitions
from cobuy.sources.store import TableStore
from cobuy.streaming import KEEP_FILES


def start_interaction_stream(
    spark: SparkSession,
    lines_source: str,
    lines_schema: StructType,
    orders_source: str,
    orders_schema: StructType,
    checkpoint: str,
    target: str,
    files_per_batch: int = 1,
    available_now: bool = True,
    file_format: str = "parquet",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start joining and counting the two streams; returns the running query."""

    def stream(source: str, schema: StructType) -> DataFrame:
        return (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("maxFileAge", KEEP_FILES)
            .format(file_format)
            .load(source)
        )

    items = stream(lines_source, lines_schema).select("order_id", "product_id")
    orders = stream(orders_source, orders_schema).select("order_id", "customer_id")
    purchases = order_lines(items, orders).where(F.col("product_id").isNotNull())

    def append_delta(batch: DataFrame, batch_id: int) -> None:
        delta = interaction_counts(batch)
        delta.write.mode("overwrite").parquet(f"{target.rstrip('/')}/batch_id={batch_id}")

    writer = (
        purchases.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(append_delta)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    with fixed_state_partitions(spark, state_partitions):
        return writer.start()


_DELTA_SCHEMA = "customer_id STRING, product_id STRING, purchase_count BIGINT"
BASE_TABLE = "interaction_counts_base"


def _committed_deltas(spark: SparkSession, target: str, after: int) -> list[tuple[int, str]]:
    """``(batch id, path)`` of the deltas whose write has committed, newer than ``after``."""
    found = []
    for entry in fs.glob(spark, f"{target.rstrip('/')}/batch_id=*"):
        batch = int(entry.name.split("=", 1)[1])
        if entry.is_dir and batch > after and fs.exists(spark, f"{entry.path}/_SUCCESS"):
            found.append((batch, entry.path))
    return sorted(found)


def _base(store: TableStore | None):
    if store is None or not store.exists(BASE_TABLE):
        return None, -1
    base = store.read(BASE_TABLE)
    through = base.agg(F.max("through_batch")).first()[0]
    return base, (-1 if through is None else int(through))


def _summed(
    spark: SparkSession, target: str, base_store: TableStore | None, last: int | None = None
) -> DataFrame:
    """The base (if any) plus the committed deltas after it, up to batch ``last``."""
    base, through = _base(base_store)
    paths = [p for b, p in _committed_deltas(spark, target, through) if last is None or b <= last]
    parts = []
    if paths:
        parts.append(spark.read.schema(_DELTA_SCHEMA).parquet(*paths))
    if base is not None:
        parts.append(base.select("customer_id", "product_id", "purchase_count"))
    if not parts:
        return spark.createDataFrame([], _DELTA_SCHEMA)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return rows.groupBy("customer_id", "product_id").agg(
        F.sum("purchase_count").cast("long").alias("purchase_count")
    )


def current_interaction_counts(
    spark: SparkSession, target: str, base_store: TableStore | None = None
) -> DataFrame:
    """``(customer_id, product_id, purchase_count)``: the compacted base plus newer deltas.

    Only deltas whose write has committed are read, so a batch being written is never seen
    half-way.  Without a base every committed delta is summed.
    """
    return _summed(spark, target, base_store)


def compact_interaction_counts(spark: SparkSession, target: str, base_store: TableStore) -> int:
    """Fold the committed deltas into a new base snapshot; return the last batch folded in.

    Readers given the same store then read one base table plus the few deltas written since,
    instead of every delta ever written.  Delta folders are left in place.
    """
    _, through = _base(base_store)
    newer = _committed_deltas(spark, target, through)
    if not newer:
        return through
    last = newer[-1][0]
    folded = _summed(spark, target, base_store, last)
    base_store.replace(folded.withColumn("through_batch", F.lit(last).cast("long")), BASE_TABLE)
    return last
