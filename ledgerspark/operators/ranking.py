"""Exact ranks and running totals without a window that holds a whole group.

``Window.orderBy`` with no partition moves every row into one task.  Here the
distinct values are range-partitioned instead: each task orders only its own
range, and a table with one row per range (at most the number of shuffle
partitions) supplies the count of rows in all earlier ranges.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.session import materialize


def count_strictly_below(df: DataFrame, value: str, out: str = "below") -> DataFrame:
    """Add ``out``: the number of rows of ``df`` whose ``value`` is strictly smaller.

    Rows with a null value get null.  Equal values share their count, so
    ``1 + below`` is the SQL ``rank()`` in ascending order.  Works on the
    distinct values with their multiplicities, so a value repeated on a third
    of the rows is one row in the ranking step.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(value)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    ranged = materialize(
        counts.repartitionByRange(parts, value).withColumn("_range", F.spark_partition_id()),
        "rank-ranges",
    )
    earlier_in_range = Window.partitionBy("_range").orderBy(value).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranged = ranged.withColumn(
        "_before", F.coalesce(F.sum("_n").over(earlier_in_range), F.lit(0))
    )
    # One row per range, at most ``parts`` rows: a global window here is tiny.
    earlier_ranges = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("_range")
        .agg(F.sum("_n").alias("_size"))
        .withColumn("_offset", F.coalesce(F.sum("_size").over(earlier_ranges), F.lit(0)))
    )
    below = ranged.join(F.broadcast(offsets.select("_range", "_offset")), "_range").select(
        value, (F.col("_offset") + F.col("_before")).cast("bigint").alias(out)
    )
    return df.join(below, value, "left")


def in_sections(df: DataFrame, groups: list[str], order: list[str]) -> DataFrame:
    """A stored copy of ``df``, cut into even sections of its order, in ``_section``.

    The order is by ``groups``, then ``order``.  A large group spans several
    sections, so what runs along it (see ``running_totals``) needs no task that
    holds it whole.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *groups, *order)
    return materialize(ranged.withColumn("_section", F.spark_partition_id()), "sections")


def running_totals(
    sections: DataFrame,
    groups: list[str],
    order: list[str],
    totals: dict[str, Column],
    total: Callable[[Column | str], Column] = F.sum,
    add: Callable[[Column, Column], Column] = add,
) -> DataFrame:
    """Add each of ``totals`` (name to value) added up within the group so far.

    The row itself is included.  ``sections`` comes from ``in_sections`` with the
    same groups and order.  ``total`` is the aggregate and ``add`` combines two of
    its results.  Rows that tie in the whole order are taken in any order.
    """
    inside = Window.partitionBy(*groups, "_section").orderBy(*order)
    inside = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*groups).orderBy("_section")
    earlier = earlier.rowsBetween(Window.unboundedPreceding, -1)
    sums = sections.groupBy(*groups, "_section").agg(
        *[total(value).alias(f"_sum_{name}") for name, value in totals.items()]
    )
    # Only a group that began in an earlier section has something to add, and a
    # section has one such group at most: no more rows than sections.
    before = (
        sums.withColumns({f"_before_{name}": total(f"_sum_{name}").over(earlier) for name in totals})
        .withColumn("_number", F.row_number().over(Window.partitionBy(*groups).orderBy("_section")))
        .where("_number > 1")
        .select(
            F.col("_section").alias("_at"),
            *[F.col(name).alias(f"_of_{name}") for name in groups],
            *[f"_before_{name}" for name in totals],
        )
    )
    same = F.col("_section") == F.col("_at")
    for name in groups:
        same &= F.col(name).eqNullSafe(F.col(f"_of_{name}"))
    summed = sections.withColumns({name: total(value).over(inside) for name, value in totals.items()})
    joined = summed.join(F.broadcast(before), same, "left")
    for name in totals:
        so_far = F.col(f"_before_{name}")
        joined = joined.withColumn(
            name, F.when(so_far.isNull(), F.col(name)).otherwise(add(so_far, F.col(name)))
        )
    return joined.select(*sections.columns, *totals)
