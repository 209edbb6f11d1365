"""Spark session settings that suit the cobuy jobs.

The jobs rely on adaptive query execution: it coalesces small shuffle partitions, turns
sort-merge joins into broadcast joins when a side turns out small at run time, and splits
skewed join partitions. These settings are switched on here for sessions the library builds;
a cluster session configured elsewhere is used as it is.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager
from functools import cache

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  Values are strings, as Spark stores them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "cobuy",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with :data:`RECOMMENDED_CONF` applied.

    ``master`` is left to ``spark-submit`` when not given.  ``shuffle_partitions`` should be
    sized so that one shuffle partition of the largest stage fits an executor's memory;
    with adaptive execution a generous number is cheap, since small partitions are coalesced.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, or ``None`` when unset."""
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    return spark.conf.get("spark.checkpoint.dir", None) or None


@cache
def _local_folder() -> tempfile.TemporaryDirectory:
    """A folder for sessions on one machine, removed when Python ends."""
    return tempfile.TemporaryDirectory(prefix="cobuy-")


def shared_folder(spark: SparkSession) -> str:
    """Where intermediate tables go: the checkpoint folder, which a cluster has to name.

    Spark in local mode has no other machines to share with and gets a temporary folder.
    """
    root = checkpoint_root(spark)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if master == "local" or master.startswith("local["):
        return f"file:{_local_folder().name}"
    raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")


def materialize(frame):
    """Write ``frame`` once as Parquet in the cluster's checkpoint folder and read it back.

    For a result that several later jobs read: they scan the written files instead of
    recomputing the plan, and its lineage is cut, so a lost executor costs a re-read, not a
    recomputation.  A file scan also compares equal wherever it appears in one plan, so Spark
    still reuses shuffles above it.
    """
    path = f"{shared_folder(frame.sparkSession)}/materialized-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def state_partitions(spark: SparkSession, n: int | None):
    """Start a stateful stream with ``n`` state partitions, leaving the session as it was.

    A streaming query fixes its number of state partitions from ``spark.sql.shuffle.partitions``
    when it first starts, and keeps it in its checkpoint for every restart.  Size it for the
    state, which can differ a lot from the batch jobs' shuffles.  ``None`` changes nothing.
    """
    if n is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, before)
