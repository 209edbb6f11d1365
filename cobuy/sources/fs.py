"""File listing and renames through Hadoop's FileSystem, for any path scheme the cluster reads.

Spark's file sources hide names that start with ``_`` or ``.`` and skip empty files when they
list a folder.  Ingest must see those files to report them, and tables are published by creating
one, so both go through the same ``FileSystem`` API that Spark itself uses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileInfo:
    path: str
    name: str
    size: int
    is_dir: bool


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _fs_and_path(spark: SparkSession, path: str):
    jvm = _jvm(spark)
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def glob(spark: SparkSession, pattern: str) -> list[FileInfo]:
    """Entries matching a glob pattern (not recursive), hidden and empty files included."""
    fs, jpath = _fs_and_path(spark, pattern)
    statuses = fs.globStatus(jpath)
    if statuses is None:
        return []
    return sorted(
        (
            FileInfo(
                path=s.getPath().toString(),
                name=s.getPath().getName(),
                size=int(s.getLen()),
                is_dir=bool(s.isDirectory()),
            )
            for s in statuses
        ),
        key=lambda f: f.path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def is_local(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is on a disk that Python can open too."""
    return _fs_and_path(spark, path)[0].getUri().getScheme() == "file"


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target`` (atomic on HDFS and local filesystems)."""
    fs, src = _fs_and_path(spark, source)
    _, dst = _fs_and_path(spark, target)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src, dst):
        raise OSError(f"could not rename {source} to {target}")


def create_empty(spark: SparkSession, path: str) -> None:
    """Create an empty file that does not exist yet."""
    fs, jpath = _fs_and_path(spark, path)
    fs.create(jpath, False).close()


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (staging output)."""
    fs, jpath = _fs_and_path(spark, path)
    fs.delete(jpath, True)
