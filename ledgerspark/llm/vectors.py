"""What the vector searches share: clean rows, blocks of them, and bounded query groups.

Candidates stay where they are stored.  Queries are sent to them, in groups that take
a bounded amount of memory, and each group passes over all candidates once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.session import materialize

#: A group of queries takes about so much memory in each worker.
GROUP_BYTES = 16 << 20
#: Candidates that are compared at once.
BLOCK_ROWS = 4_096


def clean_vectors(rows: DataFrame, id_column: str, vector: str, *others: str) -> DataFrame:
    """``id``, ``vector`` (doubles) and the ``others``, one row per id, stored.

    Rows with a null id, vector, component or other column, or a component that is
    not finite, are left out.  Of rows that share an id the smallest counts, by the
    other columns and then the vector.
    """
    values = [*others, "vector"]
    picked = rows.select(
        F.col(id_column).cast("long").alias("id"),
        *[F.col(name) for name in others],
        F.col(vector).cast("array<double>").alias("vector"),
    )
    whole = picked.dropna().where(
        F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    )
    one = whole.groupBy("id").agg(F.min(F.struct(*values)).alias("one"))
    return materialize(one.select("id", "one.*"), "vectors")


def matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    """A column of vectors as rows of a matrix; shorter ones continue with zeros."""
    offsets = column.offsets.to_numpy()
    sizes = np.diff(offsets)
    values = column.values.to_numpy()[offsets[0] : offsets[-1]]
    if len(sizes) and (sizes == dimensions).all():
        return values.reshape(-1, dimensions)
    rows = np.zeros((len(sizes), dimensions))
    rows[np.arange(dimensions) < sizes[:, None]] = values
    return rows


def vector_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in slices of ``BLOCK_ROWS`` at most."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            yield batch.slice(start, BLOCK_ROWS)


def query_groups(queries: DataFrame, dimensions: int) -> Iterator[pa.Table]:
    """``queries`` (stored, with ``id`` and ``vector``) by id, in groups of ``GROUP_BYTES``."""
    count = queries.count()
    groups = -(-count * dimensions * 8 // GROUP_BYTES)
    number = F.pmod(F.xxhash64("id"), F.lit(groups))
    for group in range(groups):
        yield queries.where(number == group).toArrow().combine_chunks().sort_by("id")


def products(queries: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whole inner products; doubles are exact up to 2**53, larger ones are added as integers."""
    largest = np.abs(queries).max(initial=0) * np.abs(others).max(initial=0) * queries.shape[1]
    if largest < 2**53:
        return (queries @ others.T).astype(np.int64)
    return queries.astype(np.int64) @ others.astype(np.int64).T


def best_of_each(
    owner: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each owner the ``k`` highest scores, ties to the smaller id, in order."""
    order = np.lexsort((ids, -scores, owner))
    owner, scores, ids = owner[order], scores[order], ids[order]
    best = np.arange(len(owner)) - np.searchsorted(owner, owner) < k
    return owner[best], scores[best], ids[best]
