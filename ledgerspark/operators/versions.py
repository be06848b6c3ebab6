"""Versioned rows: keep the newest version of each key, or its full history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def latest_version(df: DataFrame, key: str | Sequence[str], version: str) -> DataFrame:
    """One row per key: the row with the largest ``version``.

    Rows that share key and version must be identical copies, so which copy
    survives does not matter.  The shuffle is on the key, which is what the
    following joins on the same key need, so Spark reuses the partitioning.
    Spark plans ``row_number() = 1`` with a partial group limit ahead of the
    shuffle, so each map task already drops superseded versions.
    """
    order = Window.partitionBy(*_keys(key)).orderBy(F.col(version).desc())
    return (
        df.withColumn("_version_rank", F.row_number().over(order))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def version_history(df: DataFrame, key: str | Sequence[str], version: str) -> DataFrame:
    """Each distinct (key, version) once, with the interval in which it was current.

    Adds ``version`` numbering from 1 for the oldest, ``valid_from`` (the
    version value), ``valid_to`` (the next version of the same key, null for
    the newest) and ``is_current``.  Exact repeated rows count once.
    """
    keys = _keys(key)
    distinct = latest_version(df, [*keys, version], version)
    ordered = Window.partitionBy(*keys).orderBy(F.col(version))
    return (
        distinct.withColumn("version_number", F.row_number().over(ordered))
        .withColumn("valid_from", F.col(version))
        .withColumn("valid_to", F.lead(version).over(ordered))
        .withColumn("is_current", F.col("valid_to").isNull())
    )
