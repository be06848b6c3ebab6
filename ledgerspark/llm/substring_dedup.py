"""Removal of passages that repeat anywhere in a corpus, found by seed and extend.

A passage counts as repeated when a run of ``length`` words occurs at two places,
in one document or in two.  Comparing all runs of that length would move several
times the corpus, so each run is represented by one anchor: the smallest hash
among the short word sequences inside it.  Equal runs have their anchor at the
same place, and neighbouring runs mostly share one, so there are few anchors.

1. Seed: anchors that occur once end the search for all runs they represent.
2. Extend: an anchor's surroundings, as far as its runs reach, are compared as
   a whole.  Where they are equal at two places, all those runs repeat.
3. Only where equal anchors have different surroundings are runs compared one
   by one, from one document for each different surrounding.

Overlapping repeated runs make up the maximal repeats, which are cut out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.batches import text_blocks, text_version
from ledgerspark.session import materialize

LENGTH = 35
ANCHOR_WORDS = 10
_BASE = 0x9E3779B97F4A7C15


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


@cache
def _powers(base: int, size: int) -> np.ndarray:
    """1, base, base**2 and so on, modulo 2**64."""
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


class WordRuns:
    """Hashes of any run of a document's words, from one pass over them."""

    def __init__(self, words: list[bytes]):
        self.size = len(words)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, self.size)
        room = 1 << (self.size + 1).bit_length()
        self.back = _powers(pow(_BASE, -1, 1 << 64), room)
        self.sums = np.zeros(self.size + 1, np.uint64)
        np.cumsum(hashes * _powers(_BASE, room)[: self.size], out=self.sums[1:])

    def hash(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return _mixed((self.sums[starts + lengths] - self.sums[starts]) * self.back[starts])


def _anchors(runs: WordRuns, length: int, size: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, hash of the surroundings, first run and number of runs.

    Runs are numbered by their first word.  The leftmost smallest anchor counts,
    so equal runs agree on its place.
    """
    starts = np.arange(runs.size - size + 1)
    hashes = runs.hash(starts, size)
    inside = np.lib.stride_tricks.sliding_window_view(hashes, length - size + 1)
    at = inside.argmin(axis=1) + np.arange(len(inside))
    first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    count = np.diff(np.append(first, len(at)))
    place = (at[first] - first).astype(np.uint64) * np.uint64(64) + count.astype(np.uint64)
    around = _mixed(runs.hash(first, count - 1 + length) + place * np.uint64(_BASE))
    return hashes[at[first]].view(np.int64), around.view(np.int64), first, count


def _words(text: str | None) -> list[bytes]:
    """Words between ASCII white space."""
    return (text or "").encode().split()


def seeds(rows: DataFrame, length: int, anchor_words: int) -> DataFrame:
    """Each document's anchors; ``rows`` have ``key``, ``version`` and ``text``."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            parts, owners = [], []
            for row, text in enumerate(block.column("text").to_pylist()):
                words = _words(text)
                if len(words) >= length:
                    parts.append(_anchors(WordRuns(words), length, anchor_words))
                    owners.append(np.full(len(parts[-1][0]), row))
            if parts:
                owner = pa.array(np.concatenate(owners))
                anchor, around, first, count = (np.concatenate(c) for c in zip(*parts))
                columns = [
                    block.column("key").take(owner),
                    block.column("version").take(owner),
                    *[pa.array(c) for c in (anchor, around)],
                    *[pa.array(c.astype(np.int32)) for c in (first, count)],
                ]
                yield pa.RecordBatch.from_arrays(columns, fields)

    fields = ["key", "version", "anchor", "around", "first", "count"]
    return rows.mapInArrow(
        find, "key long, version binary, anchor long, around long, first int, count int"
    )


def _single_runs(rows: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """``anchor``, ``run`` (hash), ``key``, ``version`` and ``first`` of each run of
    the ``wanted`` seeds."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            owners, parts = [], []
            for row, text in enumerate(block.column("text").to_pylist()):
                found = block.column("seeds")[row].values
                first, count, anchor = (
                    found.field(name).to_numpy(zero_copy_only=False)
                    for name in ("first", "count", "anchor")
                )
                begins = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                hashes = WordRuns(_words(text)).hash(begins, length).view(np.int64)
                parts.append((np.repeat(anchor, count), hashes, begins.astype(np.int32)))
                owners.append(np.full(len(begins), row))
            owner = pa.array(np.concatenate(owners))
            columns = [pa.array(np.concatenate(c)) for c in zip(*parts)]
            columns += [block.column("key").take(owner), block.column("version").take(owner)]
            yield pa.RecordBatch.from_arrays(columns, ["anchor", "run", "first", "key", "version"])

    by_document = wanted.groupBy(
        F.col("key").alias("_key"), F.col("version").alias("_version")
    ).agg(F.collect_set(F.struct("first", "count", "anchor")).alias("seeds"))
    same = F.col("key").eqNullSafe(F.col("_key")) & (F.col("version") == F.col("_version"))
    return (
        rows.join(by_document, same)
        .select("key", "version", "text", "seeds")
        .mapInArrow(find, "anchor long, run long, first int, key long, version binary")
    )


def repeated_runs(rows: DataFrame, length: int, anchor_words: int) -> DataFrame:
    """``key``, ``version``, ``first`` and ``count`` of the runs that repeat."""
    found = materialize(seeds(rows, length, anchor_words), "seeds")
    # Stored, so that the join below can split an anchor with very many places.
    repeated = materialize(
        found.groupBy(F.col("anchor").alias("_anchor"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            (F.min("around") != F.max("around")).alias("differ"),
        )
        .where("n > 1")
        .drop("n"),
        "anchors",
    )
    linked = materialize(
        found.join(repeated, F.col("anchor") == F.col("_anchor")).drop("_anchor"), "repeats"
    )
    place = ["key", "version", "first", "count"]
    mixed = linked.where("differ")
    surroundings = materialize(
        mixed.groupBy("anchor", "around").agg(
            F.count(F.lit(1)).alias("n"), F.min(F.struct(*place)).alias("one")
        ),
        "surroundings",
    )
    shared = surroundings.where("n > 1").select(
        F.col("anchor").alias("_anchor"), F.col("around").alias("_around")
    )
    same = (F.col("anchor") == F.col("_anchor")) & (F.col("around") == F.col("_around"))
    runs = materialize(
        _single_runs(rows, surroundings.select("anchor", "one.*"), length), "runs"
    )
    twice = (
        runs.groupBy(F.col("anchor").alias("_anchor"), F.col("run").alias("_run"))
        .count()
        .where("count > 1")
        .drop("count")
    )
    same_run = (F.col("anchor") == F.col("_anchor")) & (F.col("run") == F.col("_run"))
    return (
        linked.where("not differ")
        .select(*place)
        .unionAll(mixed.join(shared, same, "left_semi").select(*place))
        .unionAll(
            runs.join(twice, same_run, "left_semi").select(
                "key", "version", "first", F.lit(1).alias("count")
            )
        )
    )


def remove_repeated_passages(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    length: int = LENGTH,
    anchor_words: int = ANCHOR_WORDS,
) -> DataFrame:
    """Per document ``key``, ``n_words``, ``n_removed`` and ``kept_text``.

    Every word inside a run of ``length`` words that also starts elsewhere in the
    corpus is removed, at all its places; runs are judged on the texts as given.
    ``kept_text`` joins the other words by one space.  A null or empty text has no
    words.  Each row is a document of its own, so rows repeated exactly lose all
    they share; a null key is a key like any other.
    """
    rows = documents.select(
        F.col(key).cast("long").alias("key"),
        text_version(text).alias("version"),
        F.col(text).alias("text"),
    )
    ranges = (
        repeated_runs(rows, length, anchor_words)
        .groupBy(F.col("key").alias("_key"), F.col("version").alias("_version"))
        .agg(F.collect_set(F.struct("first", "count")).alias("runs"))
    )

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            totals, removed, texts = [], [], []
            for text, runs in zip(block.column("text").to_pylist(), block.column("runs")):
                words = _words(text)
                edges = np.zeros(len(words) + 1, np.int64)
                if runs.is_valid:
                    first = runs.values.field("first").to_numpy(zero_copy_only=False)
                    count = runs.values.field("count").to_numpy(zero_copy_only=False)
                    np.add.at(edges, first, 1)
                    np.add.at(edges, first + count - 1 + length, -1)
                keep = np.cumsum(edges)[:-1] == 0
                totals.append(len(words))
                removed.append(len(words) - int(keep.sum()))
                left = [w for w, k in zip(words, keep.tolist()) if k] if removed[-1] else words
                texts.append(b" ".join(left).decode())
            yield pa.RecordBatch.from_arrays(
                [block.column("key"), pa.array(totals), pa.array(removed), pa.array(texts)],
                ["key", "n_words", "n_removed", "kept_text"],
            )

    same = F.col("key").eqNullSafe(F.col("_key")) & (F.col("version") == F.col("_version"))
    return (
        rows.join(ranges, same, "left")
        .select("key", "text", "runs")
        .mapInArrow(cut, "key long, n_words long, n_removed long, kept_text string")
        .withColumnRenamed("key", key)
    )
