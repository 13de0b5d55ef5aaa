"""Files beside the tables: markers that outlive a stopped run, and folders a run made for itself.

Paths are those of Spark, so they may lie in any store that Spark can write.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _file(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path there."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()), at


def exists(spark: SparkSession, path: str) -> bool:
    files, at = _file(spark, path)
    return files.exists(at)


def put_marker(spark: SparkSession, path: str) -> None:
    """An empty file; Spark's readers pass over names that start with an underscore."""
    files, at = _file(spark, path)
    files.create(at, True).close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a file or folder that the caller itself has written in this run."""
    files, at = _file(spark, path)
    files.delete(at, True)
