"""Order-line CSV files ingested as they land, each exactly once, into a typed Parquet table.

The file source remembers which files it has read in its checkpoint, and the Parquet file sink
commits each micro-batch through its own log, so every landed file is appended exactly once,
across stops and restarts.  Records are parsed with the declared schema; one that does not fit
stops the stream rather than being dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cobuy.sources.schemas import declared_schema
from cobuy.streaming import KEEP_FILES


def start_csv_ingest(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    table: str = "order_items",
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start appending the CSV files of ``landing`` to the Parquet table at ``target``."""
    records = (
        spark.readStream.schema(declared_schema(table))
        .option("header", True)
        .option("enforceSchema", False)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", KEEP_FILES)
        .option("pathGlobFilter", "*.csv")
        .csv(landing)
    )
    writer = (
        records.writeStream.format("parquet")
        .outputMode("append")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """The rows committed so far (the sink's log decides which files count)."""
    return spark.read.parquet(target)
