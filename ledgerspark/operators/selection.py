"""Per-group extremes: leaders with ties, top-n with ties, one lowest row.

Each operator reduces rows before any wide shuffle: maxima are partial
aggregates, and ``rank() <= n`` filters are planned by Spark with a group limit
that runs inside the map tasks.  None of them gathers a whole group in one
task, so a group that holds a third of the rows does not stall a stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_leaders(
    df: DataFrame,
    by: Sequence[str],
    measure: str,
    bounded_groups: bool = False,
    keep_max_as: str | None = None,
) -> DataFrame:
    """Every row tied for its group's largest ``measure``.

    Rows with a null measure never lead.  The maxima are a partial aggregate;
    when the number of groups is bounded by fixed reference data
    (``bounded_groups``, e.g. region x year) they are broadcast back, otherwise
    the join back is a shuffle join that adaptive execution may still
    broadcast when the maxima turn out small.
    """
    by = list(by)
    maxima = df.where(F.col(measure).isNotNull()).groupBy(*by).agg(
        F.max(measure).alias("_group_max")
    )
    if bounded_groups:
        maxima = F.broadcast(maxima)
    joined = df.join(maxima, by, "inner").where(F.col(measure) == F.col("_group_max"))
    if keep_max_as:
        return joined.withColumnRenamed("_group_max", keep_max_as)
    return joined.drop("_group_max")


def top_n_with_ties(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows whose rank within the group is at most ``n``; ties at the cut stay.

    rank = 1 + the number of rows of the group that sort strictly before.
    Spark turns ``rank() <= n`` into a partial group limit ahead of the
    shuffle, so each map task forwards at most the top ``n`` (plus ties) of
    every group.
    """
    window = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.rank().over(window)).where(F.col(rank_col) <= n)


def lowest_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Exactly one row per group: the smallest by ``order`` (a lexicographic key).

    ``order`` must end in columns that make the choice unique.  Implemented as
    ``min(struct(order..., carry...))``, a partial aggregate, so a hot group is
    reduced on the map side and never sorted as a whole in one task.  Order
    columns should be non-null; a null field sorts first inside a struct.
    """
    fields = [*order, *[c for c in carry if c not in order]]
    best = F.min(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return df.groupBy(*by).agg(best).select(*by, *[F.col(f"_best.{c}").alias(c) for c in fields])


def extreme_rows(
    df: DataFrame,
    by: Sequence[str],
    measure: str,
    bounded_groups: bool = False,
) -> DataFrame:
    """Rows at the group's smallest or largest non-null ``measure``.

    Adds boolean ``is_min`` and ``is_max``; a row at both ends has both true.
    """
    by = list(by)
    ends = df.where(F.col(measure).isNotNull()).groupBy(*by).agg(
        F.min(measure).alias("_lo"), F.max(measure).alias("_hi")
    )
    if bounded_groups:
        ends = F.broadcast(ends)
    return (
        df.join(ends, by, "inner")
        .where((F.col(measure) == F.col("_lo")) | (F.col(measure) == F.col("_hi")))
        .withColumn("is_min", F.col(measure) == F.col("_lo"))
        .withColumn("is_max", F.col(measure) == F.col("_hi"))
        .drop("_lo", "_hi")
    )


def trailing_years(df: DataFrame, year: str, n: int = 3) -> DataFrame:
    """Rows whose ``year`` lies within the ``n`` calendar years ending at the
    latest non-null year of the whole frame; null years drop.

    The latest year is a scalar subquery: Spark computes the one-row
    aggregate once and inlines its value into the filter, so the cut costs
    one extra partial aggregate and no shuffle of the rows.
    """
    latest = df.agg(F.max(year)).scalar()
    return df.where((F.col(year) > latest - n) & (F.col(year) <= latest))
