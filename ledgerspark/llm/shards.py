"""Sharding by rendezvous hashing of record keys over weighted shards.

Every shard draws a number for a record from a hash of the record's key and the
shard's own number, and the highest draw wins.  A shard's draws don't depend on the
others, so a new shard takes only the records it wins, about its share by weight,
and all others stay where they are.

``write_shards`` stores records by shard, in several files where a shard is large.
A record's slot, its place in the shard, is counted within its file and moved on by
the lengths of the files before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: ``monotonically_increasing_id`` keeps the task's number above this bit.
_TASK_BITS = 33


def rendezvous_shard(key: str | Column, weights: Sequence[float]) -> Column:
    """The shard (from 0) that wins the key; of equal draws the lower shard.

    A shard gets records in proportion to its weight, which must be positive.  A
    null key is a key like any other.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("there must be a shard, and weights must be positive")
    name = F.coalesce((F.col(key) if isinstance(key, str) else key).cast("string"), F.lit("\0"))

    def draw(shard: Column, weight: Column) -> Column:
        # 52 bits of the hash as a fraction between 0 and 1, both excluded.
        bits = F.shiftrightunsigned(F.xxhash64(name, shard), 12)
        fraction = (bits + F.lit(0.5)) / F.lit(float(1 << 52))
        return F.struct((weight / -F.ln(fraction)).alias("draw"), (-shard).alias("shard"))

    shards = F.sequence(F.lit(0), F.lit(len(weights) - 1))
    if len(set(weights)) == 1:
        draws = F.transform(shards, lambda shard: draw(shard, F.lit(1.0)))
    else:
        draws = F.zip_with(shards, F.lit([float(w) for w in weights]), draw)
    return -F.array_max(draws)["shard"]


def write_shards(
    records: DataFrame, folder: str, weights: Sequence[float], key: str = "doc_id"
) -> None:
    """Write all records to ``folder``, which must be new, by the shard of their key.

    Repeated rows are all kept.  All rows with one key go to one shard, but not to
    one task: a large shard is split between tasks, each of which writes a file.
    """
    placed = records.select(
        F.struct(*[F.col(f"`{name}`") for name in records.columns]).alias("record"),
        rendezvous_shard(F.col(key), weights).alias("shard"),
    )
    numbered = (
        placed.hint("rebalance", "shard")
        .sortWithinPartitions("shard")
        # Counts up within each task, so without gaps along each of its shards.
        .withColumn("number", F.monotonically_increasing_id())
    )
    # An empty table, which tells the columns where there is no record.
    records.sparkSession.createDataFrame([], numbered.schema).write.parquet(f"{folder}/columns")
    numbered.write.partitionBy("shard").parquet(f"{folder}/records")

    stored = records.sparkSession.read.schema(numbered.schema).parquet(f"{folder}/records")
    earlier = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    files = (
        stored.groupBy("shard", F.shiftright("number", _TASK_BITS).alias("task"))
        .agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("rows"))
        .withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
    )
    files.write.parquet(f"{folder}/files")


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All records of ``write_shards`` with ``shard`` and ``slot`` added (or replaced).

    Slots count from 0 in each shard without gaps.  They stay the same for as long
    as the files do.
    """
    columns = spark.read.parquet(f"{folder}/columns").schema
    stored = spark.read.schema(columns).parquet(f"{folder}/records")
    # One row for each file: Spark broadcasts it while it is small.
    files = spark.read.parquet(f"{folder}/files").withColumnsRenamed({"shard": "_shard", "task": "_task"})
    same = (F.col("shard") == F.col("_shard")) & (
        F.shiftright("number", _TASK_BITS) == F.col("_task")
    )
    slot = F.col("number") - F.col("first") + F.col("before")
    return stored.join(files, same).select(
        *[
            F.col(f"record.`{name}`")
            for name in columns["record"].dataType.names
            if name.lower() not in ("shard", "slot")
        ],
        "shard",
        slot.alias("slot"),
    )
