"""The published similarity kept current by a stream of landed order and order-line files.

Both file streams are read as one (a union tagged by kind); each micro-batch is folded into an
:class:`~cobuy.plans.incremental.IncrementalSimilarity`, which republishes the pairs.  Spark
reuses a micro-batch's id when it replays the batch after a failure, and the incremental state
skips ids it has already committed, so every landed file counts exactly once across stops and
restarts.  Lines may land before or after their orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cobuy.plans.incremental import IncrementalSimilarity
from cobuy.streaming import KEEP_FILES


def start_similarity_stream(
    spark: SparkSession,
    lines_source: str,
    lines_schema: StructType,
    orders_source: str,
    orders_schema: StructType,
    checkpoint: str,
    engine: IncrementalSimilarity,
    files_per_batch: int = 1,
    available_now: bool = True,
    file_format: str = "parquet",
) -> StreamingQuery:
    """Start folding landed files into ``engine``; returns the running query."""

    def stream(source: str, schema: StructType) -> DataFrame:
        return (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("maxFileAge", KEEP_FILES)
            .format(file_format)
            .load(source)
        )

    lines = stream(lines_source, lines_schema).select(
        F.lit("line").alias("_kind"),
        "order_id",
        "product_id",
        F.lit(None).cast("string").alias("customer_id"),
    )
    orders = stream(orders_source, orders_schema).select(
        F.lit("order").alias("_kind"),
        "order_id",
        F.lit(None).cast("string").alias("product_id"),
        "customer_id",
    )

    def fold(batch: DataFrame, batch_id: int) -> None:
        engine.bind(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])
        engine.apply(
            batch_id,
            batch.where(F.col("_kind") == "order").select("order_id", "customer_id"),
            batch.where(F.col("_kind") == "line").select("order_id", "product_id"),
        )

    writer = (
        lines.unionByName(orders)
        .writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(fold)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()
