"""Folder listing and deletion on any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return bool(fs.exists(hpath))


def plain_path(spark: SparkSession, path: str) -> str:
    """The absolute path without its file system."""
    hpath, fs = _fs(spark, path)
    return fs.makeQualified(hpath).toUri().getPath()


def make(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents."""
    hpath, fs = _fs(spark, path)
    fs.mkdirs(hpath)


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def delete(spark: SparkSession, path: str) -> None:
    """Delete a folder; callers pass only folders their own job created."""
    hpath, fs = _fs(spark, path)
    fs.delete(hpath, True)


def numbered_dirs(spark: SparkSession, path: str, key: str = "batch", complete_only: bool = True) -> list[int]:
    """Numbers N of ``key=N`` sub-folders, ascending; optionally only those with ``_SUCCESS``."""
    out = []
    for name in child_dirs(spark, path):
        if name.startswith(f"{key}="):
            n = int(name.split("=", 1)[1])
            if not complete_only or exists(spark, f"{path}/{name}/_SUCCESS"):
                out.append(n)
    return sorted(out)
