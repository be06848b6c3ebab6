"""Connected components of a graph given as a table of edges.

Alternates two joins against each node's smallest neighbour until nothing
changes.  The large step hangs every neighbour bigger than a node on that
node's smallest neighbour; the small step does the same for the neighbours
that are not bigger.  Both keep the components as they are and shorten the
paths in them, so a long chain needs a number of rounds that grows with the
logarithm of its length, not with the length itself.

A node's smallest neighbour is a grouped minimum, combined before the shuffle,
and it is joined back to the edges, so a node with very many neighbours is
never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.session import release, write_intermediate


def _smallest(pairs: DataFrame) -> DataFrame:
    """Per node ``a`` the smaller of itself and its smallest neighbour ``b``."""
    return (
        pairs.groupBy("a")
        .agg(F.min("b").alias("_b"))
        .select(F.col("a").alias("_node"), F.least("a", "_b").alias("_least"))
    )


def _large_step(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").unionAll(
        edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    least = _smallest(both)
    return (
        both.where(F.col("b") > F.col("a"))
        .join(least, F.col("a") == F.col("_node"))
        .select(F.col("b").alias("a"), F.col("_least").alias("b"))
        .distinct()
    )


def _small_step(edges: DataFrame) -> DataFrame:
    """``edges`` hold the bigger node in ``a``; so does the result."""
    least = _smallest(edges)
    moved = edges.join(least, F.col("a") == F.col("_node")).select(
        F.col("b").alias("a"), F.col("_least").alias("b")
    )
    kept = least.select(F.col("_node").alias("a"), F.col("_least").alias("b"))
    return moved.unionAll(kept).where(F.col("a") > F.col("b")).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Per node that has an edge to another node: ``node`` and ``component``,
    the smallest node it can reach.

    Edges have no direction and may repeat; edges with a null end and loops
    are ignored, so a node without a real edge has no row.  Each round is
    written once below the shared folder, which cuts the lineage, and the
    round before it is removed.
    """
    spark = edges.sparkSession
    current = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
    current = current.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    path = write_intermediate(current.distinct(), "components")
    schema = current.schema
    before = None
    while True:
        current = spark.read.schema(schema).parquet(path)
        state = current.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))
        ).first()
        if state == before or state[0] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        following = write_intermediate(_small_step(_large_step(current)), "components")
        release(spark, path)
        path = following
