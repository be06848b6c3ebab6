"""Output folders that are written again without deleting anything.

Every write goes to a new folder of its own below the folder that the caller names,
and readers take the newest complete one.  A write that stops halfway leaves the
earlier output in place, and files that were in the folder before are never touched.
Older outputs can be removed by whoever owns the storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_PREFIX = "output-"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and ``path`` as it takes it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder."""
    fs, hadoop_path = file_system(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what is in the folder ``path``; none if there is no such folder."""
    if not is_directory(spark, path):
        return []
    fs, hadoop_path = file_system(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def _outputs(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """Number and name of each output below ``path``, newest first."""
    names = [n for n in folder_names(spark, path) if n.startswith(_PREFIX)]
    return sorted(((int(n.split("-")[1]), n) for n in names), reverse=True)


def new_output(spark: SparkSession, path: str) -> str:
    """A folder below ``path`` that does not exist yet, for the next output."""
    number = max([0, *[n for n, _ in _outputs(spark, path)]]) + 1
    return f"{path.rstrip('/')}/{_PREFIX}{number}-{uuid.uuid4().hex}"


def newest_output(spark: SparkSession, path: str) -> str | None:
    """The newest output below ``path`` whose write is complete."""
    for _, name in _outputs(spark, path):
        found = f"{path.rstrip('/')}/{name}"
        fs, mark = file_system(spark, f"{found}/_SUCCESS")
        if fs.exists(mark):
            return found
    return None
