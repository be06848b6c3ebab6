"""Exact k best matches by inner product, found through score histograms.

Candidates stay where they are stored, and queries are sent to them in bounded groups.
The first passes only count: each query's scores fall into bins, the counts of all tasks
are added up, and the bin that holds the k-th best score is split again until its value
is known.  The last pass returns the scores that reach it, and ties at that value go to
the smaller id.  So vectors are never shuffled; a task sends on a few counts, or at most
k rows, for each query.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.vectors import (
    best_of_each,
    clean_vectors,
    matrix,
    products,
    query_groups,
    vector_blocks,
)
from ledgerspark.session import write_intermediate

#: Queries that are scored at once against a block of candidates.
QUERY_ROWS = 1_024
BINS = 128


def quantized(vector: str, scale: int = 64) -> Column:
    """Whole components: ``floor(scale * x)``, computed in double precision.

    A component that is not finite becomes null.
    """
    return F.transform(
        F.col(vector),
        lambda x: F.when(
            F.abs(x) < float("inf"), F.floor(x.cast("double") * scale).cast("double")
        ),
    )


class _Queries:
    """A bounded group of queries with the range of scores that holds each k-th best."""

    def __init__(self, rows: pa.Table, dimensions: int, k: int, bound: int):
        self.ids = rows["id"].to_numpy()
        self.vectors = matrix(rows["vector"].combine_chunks(), dimensions)
        self.low = np.full(len(self.ids), -bound)
        self.top = np.full(len(self.ids), bound)
        self.wanted = np.full(len(self.ids), k)  # how many of the best lie in the range
        self.width = -(-2 * bound // BINS)

    def scores(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Some queries, some candidates' ids, their scores, and which pairs count."""
        for block in vector_blocks(batches):
            others = block.column("id").to_numpy()
            vectors = matrix(block.column("vector"), self.vectors.shape[1])
            for start in range(0, len(self.ids), QUERY_ROWS):
                part = slice(start, start + QUERY_ROWS)
                found = products(self.vectors[part], vectors)
                fits = (found >= self.low[part, None]) & (self.ids[part, None] != others)
                yield part, others, found, fits

    def count(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A task's number of scores in each bin of each query's range."""
        counts = np.zeros((len(self.ids), BINS), np.int64)
        for part, _, found, fits in self.scores(batches):
            query, other = np.nonzero(fits & (found < self.top[part, None]))
            bins = (found[query, other] - self.low[part][query]) // self.width
            size = counts[part].size
            counts[part] += np.bincount(query * BINS + bins, minlength=size).reshape(-1, BINS)
        # Below the bin that holds the task's own last wanted score lies no winner.
        above = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
        query, bins = np.nonzero((counts > 0) & (above < self.wanted[:, None]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (self.ids[query], self.wanted[query], bins, counts[query, bins])],
            ["query_id", "wanted", "bin", "n"],
        )

    def narrow(self, counts: DataFrame) -> None:
        """Make each range the bin that holds the last wanted score.

        A query with fewer candidates than wanted keeps them all; its range ends where it
        begins, so that nothing more is counted.
        """
        downwards = Window.partitionBy("query_id").orderBy(F.desc("bin"))
        reached = (
            counts.groupBy("query_id", "wanted", "bin")
            .agg(F.sum("n").alias("n"))
            .withColumn("left", F.col("wanted") - F.sum("n").over(downwards) + F.col("n"))
            .where("left > 0 and left <= n")
            .select("query_id", "bin", "left")
            .toArrow()
        )
        place = np.searchsorted(self.ids, reached["query_id"].to_numpy())
        top = self.low.copy()
        self.low[place] += reached["bin"].to_numpy() * self.width
        top[place] = np.minimum(self.low[place] + self.width, self.top[place])
        self.top = top
        self.wanted[place] = reached["left"].to_numpy()
        self.width = -(-self.width // BINS)

    def best(self, k: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A task's ``k`` best scores of each query, as far as they reach its range."""
        kept = {}
        for part, others, found, fits in self.scores(batches):
            query, other = np.nonzero(fits)
            new = (query + part.start, found[query, other], others[other])
            if part.start in kept:
                new = [np.concatenate(both) for both in zip(kept[part.start], new)]
            kept[part.start] = best_of_each(*new, k)
        for query, scores, ids in kept.values():
            yield pa.RecordBatch.from_arrays(
                [pa.array(self.ids[query]), pa.array(ids), pa.array(scores)], ["query_id", "id", "score"]
            )


def _longest(vectors: DataFrame) -> tuple[int, float]:
    """Most components, and the largest squared length."""
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    size, square = vectors.agg(F.max(F.size("vector")), F.max(squares)).first()
    return size or 1, square or 0.0


def top_matches(
    vectors: DataFrame, queries: DataFrame, k: int, id_column: str = "id", vector: str = "vector"
) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query.

    Components must be whole numbers (see ``quantized``).  ``vectors`` holds the
    candidates, ``queries`` the queries; a candidate with the query's own id is
    left out.  Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``;
    equal scores rank by smaller id, and a query with fewer than ``k`` candidates
    gets them all.  Rows with a null id, a null vector, or null or non-finite
    components take no part.  Of rows that share an id the one with the smallest
    vector counts.  A vector shorter than the longest one continues with zeros.

    Each group of queries passes over all candidates a few times.
    """
    candidates, asked = (clean_vectors(rows, id_column, vector) for rows in (vectors, queries))
    (size, square), (asked_size, asked_square) = _longest(candidates), _longest(asked)
    dimensions = max(size, asked_size)
    # No inner product is larger than the product of the two lengths.
    bound = int((square * asked_square) ** 0.5) + 2
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    stored = []
    # A query takes the room of its vector or of its bins, whichever is larger.
    for rows in query_groups(asked, max(dimensions, BINS)):
        group = _Queries(rows, dimensions, k, bound)
        while (group.low + 1 < group.top).any():
            group.narrow(candidates.mapInArrow(group.count, "query_id long, wanted long, bin long, n long"))
        found = (
            candidates.mapInArrow(partial(group.best, k), "query_id long, id long, score long")
            .withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k)
        )
        stored.append(write_intermediate(found.select("query_id", "rank", "id", "score"), "matches"))
    schema = "query_id long, rank int, id long, score long"
    spark = vectors.sparkSession
    return spark.read.schema(schema).parquet(*stored) if stored else spark.createDataFrame([], schema)
