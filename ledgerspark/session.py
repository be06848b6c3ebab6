"""Spark session defaults and the shared working folder.

The defaults favour large batch reports: adaptive execution re-plans joins and
coalesces partitions from runtime sizes, skewed join partitions are split, and
timestamps are read in UTC so calendar years never shift with the client.
"""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming state (deduplication keys) lives in RocksDB on executor disk,
    # not on the JVM heap, so it can grow with the data.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None,
    app_name: str = "ledgerspark",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the defaults above.

    ``master`` is left to the cluster launcher when None.  ``shuffle_partitions``
    should be sized so that one shuffle partition stays near 128-256 MB at the
    target scale; adaptive execution coalesces small ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that materialise intermediate tables or keep streaming progress write
    below this folder, which every executor can reach.  It is never guessed: a
    session without it is refused, because a machine-local folder would lose
    data when an executor is replaced.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return found.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder below the shared folder for one run."""
    return f"{shared_dir(spark)}/ledgerspark/{purpose}-{uuid.uuid4().hex}"


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a file or folder on whatever file system its path names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)


# Intermediate tables written by this process and not yet removed.
_intermediates: set[str] = set()


def write_intermediate(df: DataFrame, purpose: str = "stage") -> str:
    """Write ``df`` once as Parquet below the shared folder; returns its path.

    The folder lives until ``release`` is called on it, or until the process
    that wrote it ends.
    """
    path = new_run_dir(df.sparkSession, purpose)
    _intermediates.add(path)
    df.write.mode("errorifexists").parquet(path)
    return path


def release(spark: SparkSession, *paths: str) -> None:
    """Remove intermediate tables that nothing will read any more.

    Only folders written by ``write_intermediate`` in this process are removed.
    """
    for path in paths:
        if path in _intermediates:
            delete_path(spark, path)
            _intermediates.discard(path)


@atexit.register
def _release_all() -> None:
    spark = SparkSession.getActiveSession()
    if spark is not None:
        release(spark, *list(_intermediates))


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet below the shared folder and read it back.

    Used where a reduced intermediate (per-group totals, the extreme buyer
    rows) feeds several later branches: without it every branch would rerun
    the joins that produced it.  One write job (an RDD checkpoint would run
    the plan twice), and the copy on shared storage survives a lost executor
    and gives adaptive execution exact sizes for the joins that follow.
    """
    schema = df.schema
    path = write_intermediate(df, purpose)
    return df.sparkSession.read.schema(schema).parquet(path)
