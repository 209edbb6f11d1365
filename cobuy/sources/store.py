"""A folder of named Parquet tables that are replaced whole and read as of the last good write.

Each table is a folder of snapshots, ``<root>/<name>/v=<time>-<id>/``.  Only after Spark has written one
whole (and an optional check passes) does it get an empty file ``_PUBLISHED``, and readers open the
newest snapshot that has it.  Creating one file is a single step on any storage, object stores
included, where renaming a folder is not.  So:

* a replace swaps rows and schema at once and never adds an index column;
* a write that fails, or a check that rejects the new rows, leaves the previous table readable
  and unchanged;
* running the same write twice leaves one copy of the rows, not two.

Snapshots written by other runs are never removed; retire them with the storage's own
retention.  A store made with ``keep_own`` removes older snapshots that it wrote itself, which
suits jobs that republish after every batch.
Parameterised queries bind their parameters as values (``spark.sql(..., args=...)``), never
by splicing text, so a parameter such as ``x' OR '1'='1`` is only ever a value.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cobuy.sources import fs

_SNAPSHOT_PREFIX = "v="
_PUBLISHED = "_PUBLISHED"


class TableStore:
    """Named tables under ``root`` (any path the cluster can write).

    ``keep_own`` bounds how many snapshots of one table that this store object itself wrote
    stay on disk: older ones it wrote are removed once a newer one is current.  Snapshots
    written by other runs are never touched.
    """

    def __init__(self, spark: SparkSession, root: str, keep_own: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keep_own = keep_own
        self._written: dict[str, list[str]] = {}

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def current_path(self, name: str) -> str | None:
        """The newest committed snapshot of ``name``, or ``None``."""
        return next(self.snapshots(name), None)

    def snapshots(self, name: str) -> Iterator[str]:
        """The published snapshots of ``name``, newest first."""
        marks = fs.glob(self.spark, f"{self.table_path(name)}/{_SNAPSHOT_PREFIX}*/{_PUBLISHED}")
        for mark in reversed(marks):
            yield mark.path.removesuffix(f"/{_PUBLISHED}")

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def names(self) -> list[str]:
        """Tables that have at least one committed snapshot."""
        folders = [e for e in fs.glob(self.spark, f"{self.root}/*") if e.is_dir]
        return sorted(f.name for f in folders if self.exists(f.name))

    def missing(self, names: Iterable[str]) -> list[str]:
        return [n for n in names if not self.exists(n)]

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} has no committed snapshot under {self.root}")
        return self.spark.read.parquet(path)

    def replace(
        self,
        frame: DataFrame,
        name: str,
        check: Callable[[DataFrame], None] | None = None,
    ) -> str:
        """Write ``frame`` as the new content of ``name``; return the snapshot path.

        ``check`` receives the written rows (read back from the new snapshot) and raises to
        reject them; the previous snapshot then stays current.  An empty frame writes an empty
        table that keeps the frame's columns and types.
        """
        stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
        target = f"{self.table_path(name)}/{_SNAPSHOT_PREFIX}{stamp}"
        try:
            frame.write.mode("errorifexists").parquet(target)
            if check is not None:
                check(self.spark.read.parquet(target))
        except BaseException:
            if fs.exists(self.spark, target):
                fs.delete_own(self.spark, target)
            raise
        fs.create_empty(self.spark, f"{target}/{_PUBLISHED}")
        own = self._written.setdefault(name, [])
        own.append(target)
        if self.keep_own is not None:
            while len(own) > max(self.keep_own, 1):
                fs.delete_own(self.spark, own.pop(0))
        return target

    def query(self, sql: str, args: Mapping[str, Any] | None = None, tables: Iterable[str] = ()) -> DataFrame:
        """Run ``sql`` over the named tables (as temporary views) with bound parameters.

        Parameters are named markers in the text (``:status``) and are passed as values.
        """
        return read_query(self.spark, sql, args, {name: self.read(name) for name in tables})


def read_query(
    spark: SparkSession,
    sql: str,
    args: Mapping[str, Any] | None = None,
    views: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run parameterised SQL over DataFrames under the names given in ``views``.

    The names hold for this statement alone: the session's own temporary views stay as they are.
    """
    with _named(spark, views or {}):
        return spark.sql(sql, args=dict(args or {}))


@contextmanager
def _named(spark: SparkSession, frames: Mapping[str, DataFrame]) -> Iterator[None]:
    catalog = spark.catalog
    taken = {n: spark.table(n) for n in frames if catalog.tableExists(n) and catalog.getTable(n).isTemporary}
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    try:
        yield
    finally:
        for name in frames:
            catalog.dropTempView(name)
            if name in taken:
                taken[name].createOrReplaceTempView(name)
