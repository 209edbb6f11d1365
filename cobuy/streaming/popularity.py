"""Per-product order-line counts kept current while order-line files land.

A streaming aggregation counts lines per product (null is a group).  Spark keeps the running
counts in its state store and recovers them from the checkpoint after a stop, so a restart
neither loses nor double-counts a file.  After each micro-batch the whole count table, one
row per product, replaces the published table; its size is bounded by the catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cobuy.operators.popularity import product_popularity
from cobuy.session import state_partitions as fixed_state_partitions
from cobuy.sources.store import TableStore
from cobuy.streaming import KEEP_FILES

POPULARITY_TABLE = "product_popularity"


def start_popularity_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    checkpoint: str,
    store: TableStore,
    table: str = POPULARITY_TABLE,
    files_per_batch: int = 1,
    available_now: bool = True,
    file_format: str = "parquet",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start counting lines per product from files in ``source``; returns the running query.

    ``available_now=True`` processes the files present and stops (a scheduled catch-up run);
    ``False`` keeps polling.  Each micro-batch reads at most ``files_per_batch`` new files.
    """
    lines = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", KEEP_FILES)
        .format(file_format)
        .load(source)
    )
    counts = product_popularity(lines)

    # Each micro-batch publishes a full snapshot; this stream keeps only its last two.
    own = TableStore(store.spark, store.root, keep_own=2)

    def publish(batch: DataFrame, batch_id: int) -> None:
        own.replace(batch, table)

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    with fixed_state_partitions(spark, state_partitions):
        return writer.start()
