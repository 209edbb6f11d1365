"""Loading a landing folder of CSV exports into named tables.

Every ``*.csv`` file directly in the folder (not in sub-folders) becomes its own table.  The
table name is the file stem with every occurrence of the export's file prefix and of
``_dataset`` removed, so ``<prefix>order_items_dataset.csv`` becomes ``order_items``.

The whole folder is checked before anything is written: no CSV file is a not-found error, two
files that map to one table name are an error, and so are empty files or names starting with
``_`` or ``.``, which Spark's file sources would otherwise skip without a word.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cobuy.sources import fs
from cobuy.sources.csv import read_csv, read_typed
from cobuy.sources.store import TableStore

log = logging.getLogger(__name__)

_SUFFIX = "_dataset"


def table_name_for(file_name: str, prefix: str = "") -> str:
    """The table a CSV file loads into: its stem without the prefix and ``_dataset``."""
    stem = file_name[: -len(".csv")] if file_name.lower().endswith(".csv") else file_name
    if prefix:
        stem = stem.replace(prefix, "")
    return stem.replace(_SUFFIX, "")


def plan_ingest(spark: SparkSession, folder: str, prefix: str = "") -> dict[str, str]:
    """``{table name: file path}`` for the folder, after every check; writes nothing."""
    files = [f for f in fs.glob(spark, f"{folder.rstrip('/')}/*.csv") if not f.is_dir]
    if not files:
        raise FileNotFoundError(f"no CSV file in {folder}")
    hidden = [f.name for f in files if f.name.startswith(("_", "."))]
    empty = [f.name for f in files if f.size == 0]
    if hidden or empty:
        raise ValueError(
            f"CSV files that cannot be loaded in {folder}: hidden names {hidden}, empty files {empty}"
        )
    plan: dict[str, list[str]] = {}
    for f in files:
        plan.setdefault(table_name_for(f.name, prefix), []).append(f.path)
    clashes = {name: paths for name, paths in plan.items() if len(paths) > 1}
    if clashes:
        raise ValueError(f"several CSV files map to one table name: {clashes}")
    return {name: paths[0] for name, paths in sorted(plan.items())}


def ingest_folder(
    spark: SparkSession,
    folder: str,
    store: TableStore,
    prefix: str = "",
    multi_line: bool | Collection[str] | None = None,
    schemas: Mapping[str, StructType] | None = None,
) -> DataFrame:
    """Load each CSV file of ``folder`` into ``store``, replacing earlier tables of that name.

    Types are inferred, which reads each file twice.  Tables named in ``schemas`` are loaded
    with those types instead, in one pass, and a record that does not fit fails the load.
    By default, files are looked through for records that span lines, and only those that hold one
    are parsed as one task each.  ``multi_line`` says it instead: ``True`` (every file may), ``False``
    (none does), or the names of the tables that may.

    Returns ``(table_name, n_rows, n_columns)``, one row per table written: ``n_rows`` counts
    CSV records (a quoted field spanning lines is one record), read from the written table.
    """
    plan = plan_ingest(spark, folder, prefix)
    summaries = []
    for name, path in plan.items():
        spans_lines = multi_line if multi_line is None or isinstance(multi_line, bool) else name in multi_line
        if schemas and name in schemas:
            frame = read_typed(spark, path, schemas[name], spans_lines)
        else:
            frame = read_csv(spark, path, multi_line=spans_lines)
        store.replace(frame, name)
        log.info("loaded table %s from %s", name, path)
        written = store.read(name)
        summaries.append(
            written.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"),
                "n_rows",
                F.lit(len(written.columns)).cast("int").alias("n_columns"),
            )
        )
    result = summaries[0]
    for frame in summaries[1:]:
        result = result.unionByName(frame)
    return result
