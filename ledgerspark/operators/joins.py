"""Join helpers: null-safe keys and suffixed columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where a null key matches a null key (``<=>``).

    The right side's key columns are dropped from the result.
    """
    renamed = right.select(
        *[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns]
    )
    condition = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        condition = term if condition is None else condition & term
    return left.join(renamed, condition, how).drop(*[f"_r_{k}" for k in keys])


def join_with_suffixes(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Equi-join where non-key columns present on both sides get suffixes."""
    clash = (set(left.columns) & set(right.columns)) - set(on)
    lsuf, rsuf = suffixes
    left = left.withColumnsRenamed({c: c + lsuf for c in clash})
    right = right.withColumnsRenamed({c: c + rsuf for c in clash})
    return left.join(right, list(on), how)
