"""Reading CSV exports: inferred types, declared types, and configurable null tokens.

The exports follow RFC 4180: a header row, fields quoted with ``"`` and quotes doubled inside
them, and line breaks allowed inside quoted fields.  Spark's defaults split such a record in
two and misread doubled quotes, so every reader here sets ``multiLine`` and ``escape='"'``.
Leading and trailing white space is kept, and only an empty field is null unless more null
tokens are configured.

``multiLine`` makes a file one read task, since a record may span any split point.  So the
readers first look whether any record does (:func:`needs_whole_file`), by many tasks, and split
every file in which each line is a record.  Large files with longer records are first cut between
records (:func:`cut_between_records`).  ``multi_line`` skips that look, and the cutting.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    StringType,
    StructField,
    StructType,
)

from cobuy.session import materialize, shared_folder
from cobuy.sources import fs
from cobuy.sources.schemas import declared_schema

# Tokens read as missing by common data-frame libraries, in addition to the empty field.
DEFAULT_NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def _reader(spark: SparkSession, multi_line: bool):
    return (
        spark.read.option("header", True)
        .option("multiLine", multi_line)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
    )


def needs_whole_file(spark: SparkSession, path: str) -> bool:
    """Whether some record of a CSV file is not exactly one line, so that no task can start inside it.

    The first line of a record that goes on ends within quotes, and so has an odd number of them.
    Lines of white space alone count too: Spark skips them when it splits a file.
    """
    lines = spark.read.text(path)
    quotes = F.length(F.regexp_replace("value", '[^"]+', ""))
    return not lines.where((quotes % 2 == 1) | F.col("value").rlike(r"^[\x00-\x20]+$")).isEmpty()


def cut_between_records(spark: SparkSession, path: str) -> str | list[str]:
    """The same records in files that are small enough for one task each, every one with the header.

    Tasks read the lines of their part of a file.  Whether a part begins within quotes follows from
    the number of quotes before it; the lines up to its first new record go to the part before.
    What one task can read anyway stays as it is, and so does a file whose header spans lines.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("line"),
    )
    odd = F.length(F.regexp_replace("value", '[^"]+', "")) % 2 == 1
    parts = materialize(lines.groupBy("file", "part").agg(
        (F.count_if(odd) % 2).alias("odd"), F.min(F.when(odd, F.col("line"))).alias("first_odd"), F.min_by("value", "line").alias("header")
    ))
    headers = parts.where("part = 0")
    spans = F.length(F.regexp_replace("header", '[^"]+', "")) % 2 == 1
    if parts.where("part > 0").isEmpty() or not headers.where(spans | (F.trim("header") == "")).isEmpty():
        return path

    before = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    within = F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2 == 1
    parts = parts.drop("header").withColumn("after", F.when(within, F.col("first_odd")).otherwise(-1))
    parts = parts.withColumn("previous", F.last(F.when(F.col("after").isNotNull(), F.col("part")), ignorenulls=True).over(before))
    parts = parts.join(headers.select("file", "header", F.row_number().over(Window.orderBy("file")).alias("number")), "file")
    target = F.when(F.col("line") > F.col("after"), F.col("part")).otherwise(F.col("previous")).alias("target")
    rows = lines.join(F.broadcast(parts), ["file", "part"]).select("number", target, "part", "line", "value")
    repeated = parts.where("part > 0 AND after IS NOT NULL").select(
        "number", F.col("part").alias("target"), F.lit(-1).alias("part"), F.lit(-1).alias("line"), F.col("header").alias("value")
    )
    folder = f"{shared_folder(spark)}/records-{uuid.uuid4().hex}"
    ordered = rows.unionByName(repeated).repartition("number", "target").sortWithinPartitions("number", "target", "part", "line")
    ordered.select("number", "target", "value").write.partitionBy("number", "target").option("lineSep", "\n").text(folder)
    return [file.path for file in fs.glob(spark, f"{folder}/number=*/target=*/part-*")]


def _source(spark: SparkSession, path: str, multi_line: bool | None) -> tuple[str | list[str], bool]:
    """What to read for ``path``, and whether its records may span lines."""
    if multi_line is not None:
        return path, multi_line
    if needs_whole_file(spark, path):
        return cut_between_records(spark, path), True
    return path, False


def infer_schema(
    spark: SparkSession, path: str | list[str], multi_line: bool = True, sampling_ratio: float = 1.0
) -> StructType:
    """The types Spark infers for a CSV file, with time zones only where it states them.

    Inference reads the file (or a ``sampling_ratio`` share of it) once.  Whole numbers become
    ``int`` or ``bigint``, ``yyyy-MM-dd`` columns ``date``, timestamps ``timestamp_ntz``, or
    ``timestamp`` if they have a zone, anything else ``string``, as is an all-empty column.
    """
    key = "spark.sql.timestampType"
    before = spark.conf.get(key)
    spark.conf.set(key, "TIMESTAMP_NTZ")
    try:
        return (
            _reader(spark, multi_line)
            .option("inferSchema", True)
            .option("samplingRatio", sampling_ratio)
            .csv(path)
            .schema
        )
    finally:
        spark.conf.set(key, before)


def read_csv(
    spark: SparkSession, path: str, multi_line: bool | None = None, sampling_ratio: float = 1.0
) -> DataFrame:
    """Read a CSV file (or folder of them) with a header, inferring column types.

    Records with too few or too many fields, and values that do not fit the types inferred from a
    sample, fail the read.
    """
    path, multi_line = _source(spark, path, multi_line)
    schema = infer_schema(spark, path, multi_line, sampling_ratio)
    return _reader(spark, multi_line).schema(schema).option("mode", "FAILFAST").csv(path)


def header(spark: SparkSession, path: str) -> list[str]:
    """The column names of a CSV file."""
    return _reader(spark, False).csv(path).columns


def read_typed(spark: SparkSession, path: str, schema: StructType, multi_line: bool | None = None) -> DataFrame:
    """Read a CSV file with declared types, lazily: records are only checked in the columns used."""
    path, multi_line = _source(spark, path, multi_line)
    reader = _reader(spark, multi_line).schema(schema).option("enforceSchema", False)
    return reader.option("mode", "FAILFAST").csv(path)


def load_typed(
    spark: SparkSession,
    path: str,
    table: str | None = None,
    schema: StructType | None = None,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read a CSV file with the declared schema of ``table``; any record that does not fit fails.

    The header must name the declared columns in order; a record with too few or too many
    fields, or a value that does not parse as its column's type, fails the whole read.  Spark only
    parses the columns that a query uses, so the file is loaded once in full, into the checkpoint
    folder, and read from there.
    """
    if schema is None:
        if table is None:
            raise ValueError("give a table name or a schema")
        schema = declared_schema(table)
    return materialize(read_typed(spark, path, schema, multi_line))


def read_csv_with_null_tokens(
    spark: SparkSession,
    path: str,
    schema: StructType,
    null_tokens: Iterable[str] = DEFAULT_NULL_TOKENS,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read a CSV file with ``schema``, treating any of ``null_tokens`` as a missing value.

    A field is null when it is empty or equals a token exactly: case counts and nothing is
    trimmed, so ``na`` and `` NA`` stay text.  Fields are read as text, tokens are nulled, and
    values are then converted to their types; a value that still does not convert fails.
    """
    path, multi_line = _source(spark, path, multi_line)
    tokens = sorted(set(null_tokens))
    as_text = StructType([StructField(f.name, StringType(), True) for f in schema.fields])
    raw = (
        _reader(spark, multi_line)
        .schema(as_text)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    columns = []
    for field in schema.fields:
        text = F.col(field.name)
        cleaned = F.when(text.isin(tokens), F.lit(None).cast("string")).otherwise(text)
        if isinstance(field.dataType, StringType):
            columns.append(cleaned.alias(field.name))
            continue
        converted = cleaned.try_cast(field.dataType)
        checked = F.when(
            cleaned.isNotNull() & converted.isNull(),
            F.raise_error(
                F.concat(F.lit(f"value does not fit {field.name} {field.dataType.simpleString()}: "), cleaned)
            ),
        ).otherwise(converted)
        columns.append(checked.cast(field.dataType).alias(field.name))
    return raw.select(*columns)
