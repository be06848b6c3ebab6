"""Hard negatives: rows of other labels that score almost as high as an anchor's positives.

Anchors are clustered by direction.  For a cluster, each candidate has an upper bound
on its score with any member: the cluster's centre tells the angle, and a member is no
farther from the centre than the cluster's widest one.  Candidates are sorted by that
bound once for each cluster, and every member walks down the shared list until the
bound proves that nothing below can count.

Candidates stay where they are stored, and each block of them has its own lists.  What a
member has found so far goes with it from block to block.  A first walk over a small part
of all rows gives each anchor a score to beat, so the full walk stops early and returns
few rows from each task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.vectors import (
    best_of_each,
    clean_vectors,
    matrix,
    products,
    query_groups,
    vector_blocks,
)
from ledgerspark.session import materialize

#: Centres are fitted on so many anchors at most; the bounds hold for any centres.
SAMPLED_ANCHORS = 4_096
CLUSTERS = 32
#: Candidates between two looks at the bound.
STRIDE = 256
#: One row in so many takes part in the first walk.
FIRST_WALK = 32
_NONE = np.iinfo(np.int64).min


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors and lengths; a vector of length zero stays zero."""
    lengths = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(lengths > 0, lengths, 1)[:, None], lengths


def cluster_centres(anchors: DataFrame, dimensions: int, count: int = CLUSTERS) -> np.ndarray:
    """Directions of about ``count`` clusters, by spherical k-means on a bounded sample."""
    drawn = anchors.orderBy(F.xxhash64("id"), "id").limit(SAMPLED_ANCHORS).toArrow()
    points, _ = _directions(matrix(drawn["vector"].combine_chunks(), dimensions))
    centres = points[:count]
    for _ in range(8):
        nearest = (points @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres, lengths = _directions(sums)
        centres = centres[lengths > 0]
    return centres


class AnchorGroup:
    """A bounded group of anchors with their clusters, as sent to the tasks."""

    def __init__(self, rows: pa.Table, centres: np.ndarray):
        self.ids = rows["id"].to_numpy()
        self.labels = rows["label"].to_numpy()
        self.vectors = matrix(rows["vector"].combine_chunks(), centres.shape[1])
        self.centres = centres
        directions, self.lengths = _directions(self.vectors)
        cosines = np.clip(directions @ centres.T, -1, 1)
        cluster = cosines.argmax(axis=1)
        angles = np.arccos(cosines[np.arange(len(cluster)), cluster])
        self.members = [np.flatnonzero(cluster == c) for c in range(len(centres))]
        self.widest = np.array([angles[m].max(initial=0) for m in self.members])

    def shared_lists(
        self, vectors: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Per cluster its members, and the candidates by falling bound with those bounds.

        A bound times a member's length is at least the member's score.
        """
        directions, lengths = _directions(vectors)
        angles = np.arccos(np.clip(directions @ self.centres.T, -1, 1))
        # Rounding must not lower a bound, so the angle gets some room.
        nearest = np.clip(angles - self.widest - 1e-6, 0, np.pi)
        bounds = lengths[:, None] * np.cos(nearest)
        bounds += np.abs(bounds) * 1e-9 + 1e-9
        for c, members in enumerate(self.members):
            if len(members):
                order = np.argsort(-bounds[:, c], kind="stable")
                yield c, members, order, bounds[order, c]


def walk(
    group: AnchorGroup,
    least: np.ndarray,
    most: np.ndarray,
    wanted: int,
    fits: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray],
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that finds each slot's ``wanted`` best candidates.

    An anchor has one or more slots, the columns of ``least`` and ``most``, which hold
    the scores that a slot takes; one that takes nothing has the largest integer as its
    least.  ``fits`` tells from ids and labels which candidates an anchor may take.
    """
    slots = least.shape[1]

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        needed = least.copy()
        nothing = (np.zeros(0, np.int64),) * 3
        best = [nothing] * len(group.members)  # per cluster: slots, scores and ids
        for block in vector_blocks(batches):
            others = block.column("id").to_numpy()
            labels = block.column("label").to_numpy()
            vectors = matrix(block.column("vector"), group.centres.shape[1])
            for c, members, order, bounds in group.shared_lists(vectors):
                for start in range(0, len(order), STRIDE):
                    # Certified: no later candidate reaches what the member still needs.
                    reach = group.lengths[members] * bounds[start]
                    members = members[reach >= needed[members].min(axis=1)]
                    if not len(members):
                        break
                    at = order[start : start + STRIDE]
                    found = products(group.vectors[members], vectors[at])
                    allowed = fits(
                        group.ids[members, None], group.labels[members, None], others[at], labels[at]
                    )
                    new = [best[c]]
                    for slot in range(slots):
                        low, high = needed[members, slot, None], most[members, slot, None]
                        row, column = np.nonzero(allowed & (found >= low) & (found <= high))
                        if len(row):
                            owner = members[row] * slots + slot
                            new.append((owner, found[row, column], others[at[column]]))
                    if len(new) > 1:
                        owner, scores, _ = best[c] = best_of_each(
                            *[np.concatenate(parts) for parts in zip(*new)], wanted
                        )
                        # Where a slot is full, its last score is the one to beat.
                        filled, counts = np.unique(owner, return_counts=True)
                        last = scores[np.cumsum(counts) - 1]
                        full = counts == wanted
                        needed.reshape(-1)[filled[full]] = last[full]
        owner, scores, ids = (np.concatenate(parts) for parts in zip(*best))
        anchor, slot = np.divmod(owner, slots)
        yield pa.RecordBatch.from_arrays(
            [pa.array(group.ids[anchor]), pa.array(slot), pa.array(ids), pa.array(scores)],
            ["anchor_id", "slot", "id", "score"],
        )

    return task


def _best_matches(
    candidates: DataFrame, group: AnchorGroup, least: np.ndarray, most: np.ndarray, wanted: int, fits
) -> DataFrame:
    """The ``wanted`` best candidates of each anchor's slots over all tasks, stored."""
    best = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    part = F.pmod(F.xxhash64("id", F.lit("first walk")), F.lit(FIRST_WALK)) == 0
    for rows in (candidates.where(part), candidates):
        found = materialize(
            rows.mapInArrow(
                walk(group, least, most, wanted, fits),
                "anchor_id long, slot long, id long, score long",
            )
            .withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= wanted),
            "matches",
        )
        if rows is not candidates:
            # What the first walk found is a lower limit for the full one.
            last = found.where(F.col("rank") == wanted).select("anchor_id", "slot", "score").toArrow()
            least = least.copy()
            place = np.searchsorted(group.ids, last["anchor_id"].to_numpy())
            least[place, last["slot"].to_numpy()] = last["score"].to_numpy()
    return found


def _same_label(anchor_ids, anchor_labels, ids, labels):
    return (anchor_labels == labels) & (anchor_ids != ids)


def _other_label(anchor_ids, anchor_labels, ids, labels):
    return anchor_labels != labels


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
    id_column: str = "id",
    label: str = "label",
    vector: str = "vector",
) -> DataFrame:
    """The best candidates of another label for each anchor and each of its positives.

    An anchor's positives are the ``positives`` rows of its label with the highest
    inner product.  A negative's score is between ``least_percent`` and
    ``most_percent`` of the positive's.  Higher scores come first, ties by smaller id,
    and there are fewer rows where fewer fit; a positive with a negative score has none.

    ``vectors`` and ``anchors`` hold ids and labels as whole numbers and vectors of whole
    components (see ``topk.quantized``).  Rows with a null in any of these, or with a component
    that is not finite, take no part.  Of rows that share an id the one with the smallest
    label, then vector, counts.  A vector shorter than the longest continues with zeros.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    spark = vectors.sparkSession
    candidates, asked = (
        clean_vectors(rows.withColumn("label", F.col(label).cast("long")), id_column, vector, "label")
        for rows in (vectors, anchors)
    )
    sizes = [rows.agg(F.max(F.size("vector"))).first()[0] or 1 for rows in (candidates, asked)]
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    mined = spark.createDataFrame([], schema)
    if asked.isEmpty():
        return mined
    centres = cluster_centres(asked, max(sizes))
    for rows in query_groups(asked, max(sizes)):
        group = AnchorGroup(rows, centres)
        any_score = np.full((len(group.ids), 1), _NONE)
        nearest = _best_matches(candidates, group, any_score, -(any_score + 1), positives, _same_label)

        # One slot for each positive, which takes the scores between its two limits.
        known = nearest.toArrow()
        place = np.searchsorted(group.ids, known["anchor_id"].to_numpy())
        slot, score = known["rank"].to_numpy() - 1, known["score"].to_numpy()
        least = np.full((len(group.ids), positives), np.iinfo(np.int64).max)
        most = np.full((len(group.ids), positives), _NONE)
        takes = score >= 0
        least[place[takes], slot[takes]] = -(-score[takes] * least_percent // 100)
        most[place[takes], slot[takes]] = score[takes] * most_percent // 100
        close = _best_matches(candidates, group, least, most, negatives, _other_label)
        pairs = close.select(
            "anchor_id", (F.col("slot") + 1).cast("int").alias("_positive"), "rank",
            F.col("id").alias("negative_id"), F.col("score").alias("negative_score"),
        ).join(
            nearest.select(
                "anchor_id", F.col("rank").alias("_positive"),
                F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
            ),
            ["anchor_id", "_positive"],
        )
        mined = mined.unionByName(pairs.drop("_positive"))
    return mined
