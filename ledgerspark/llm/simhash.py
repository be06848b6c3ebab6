"""Near-duplicate documents by SimHash fingerprints within a few bits.

A fingerprint has 64 bits, each set where more than half of the document's word
shingles have it set in their hash.  Fingerprints are compared exactly, by
exclusive-or and bit count, in tiles.  A tile holds the fingerprints with the
same number of set bits in each byte, and one bit of difference changes one of
these numbers by one; so tiles whose counts differ by more than the radius can
hold no pair and never meet.  Each fingerprint also joins the tiles beside its
own, out to half the radius, which brings every pair within the radius together.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.batches import text_blocks
from ledgerspark.operators.components import connected_components
from ledgerspark.session import materialize

SHINGLE_WORDS = 3
RADIUS = 2
TILE_ROWS = 2_048
_SEED = 42
SLICE_BYTES = 1 << 18
_SPACE = re.compile(rb"\s")


def _word_slices(text: bytes) -> Iterator[bytes]:
    """The text in slices of about ``SLICE_BYTES`` that end between words."""
    start = 0
    while start < len(text):
        space = _SPACE.search(text, start + SLICE_BYTES)
        end = space.start() if space else len(text)
        yield text[start:end]
        start = end


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The text's fingerprint as a signed 64-bit number; 0 without words.

    A-Z are lower-cased, words end at ASCII white space, and repeated shingles
    count each time.  A text shorter than a shingle is one shingle.  A long text is
    hashed in slices, which take little memory beside it.
    """
    digest = xxhash.xxh64_intdigest
    ones, count, found = np.zeros(64, np.int64), 0, []
    for part in _word_slices((text or "").encode()):
        found += part.lower().split()
        if len(found) < words:
            continue
        joined = b" ".join(found)
        ends = np.cumsum([len(word) + 1 for word in found]) - 1
        starts = np.append(0, ends[:-1] + 1)
        hashes = [
            digest(joined[a:b], _SEED)
            for a, b in zip(starts[: len(found) - words + 1].tolist(), ends[words - 1 :].tolist())
        ]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
        count += len(hashes)
        found = found[len(found) - words + 1 :]
    if not count:
        if not found:
            return 0
        only = np.array([digest(b" ".join(found), _SEED)], ">u8")
        return int(only.view(">i8")[0])
    return int(np.packbits(2 * ones > count).view(">i8")[0])


def fingerprints(
    documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS
) -> DataFrame:
    """``key`` (the documents' own) and ``fingerprint`` (signed 64-bit) of every document."""

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            found = [fingerprint(t, words) for t in block.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [block.column("key"), pa.array(found, pa.int64())], ["key", "fingerprint"]
            )

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(hashed, rows.select("key").schema.add("fingerprint", "long"))


def _distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Number of differing bits; of a signed number only the size would be counted."""
    return np.bitwise_count((left ^ right).astype(np.uint64))


def _tile_numbers(prints: np.ndarray, reach: int) -> np.ndarray:
    """Numbers of the tiles within ``reach`` steps of each fingerprint's own."""
    counts = np.bitwise_count(prints.view(np.uint8).reshape(-1, 8)).astype(np.int64) + reach
    places = np.int64(16) ** np.arange(8)
    own = counts @ places
    steps = {0}
    for size in range(1, reach + 1):
        for bytes_ in combinations_with_replacement(range(8), size):
            for signs in product((1, -1), repeat=size):
                steps.add(int(sum(s * places[b] for s, b in zip(signs, bytes_))))
    return own[:, None] + np.array(sorted(steps))


def _links(left: np.ndarray, right: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join whatever is connected between the two blocks.

    Each fingerprint is linked to the first one within the radius, and firsts
    that share a neighbour are linked, so a dense group needs no pair for each
    two of its members.
    """
    near = _distance(left[:, None], right[None]) <= radius
    if left is right and np.count_nonzero(near) == len(left):
        return []
    rows, columns = near.any(axis=1), near.any(axis=0)
    first_right, first_left = near.argmax(axis=1), near.argmax(axis=0)
    found = set(zip(left[rows].tolist(), right[first_right[rows]].tolist()))
    found |= set(zip(left[first_left[columns]].tolist(), right[columns].tolist()))
    # Pairs that those links do not connect yet.
    label = {}

    def root(x: int) -> int:
        while label.setdefault(x, x) != x:
            label[x] = x = label[label[x]]
        return x

    for a, b in found:
        label[root(a)] = root(b)
    roots_left = np.array([root(x) for x in left.tolist()])
    roots_right = np.array([root(x) for x in right.tolist()])
    while True:
        rows, columns = np.nonzero(near & (roots_left[:, None] != roots_right[None]))
        if not len(rows):
            return [(a, b) for a, b in found if a != b]
        for i in np.unique(rows, return_index=True)[1]:
            a, b = int(left[rows[i]]), int(right[columns[i]])
            if root(a) != root(b):
                found.add((a, b))
                label[root(a)] = root(b)
        roots_left = np.array([root(x) for x in left.tolist()])
        roots_right = np.array([root(x) for x in right.tolist()])


def linked_fingerprints(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a``, ``b`` that connect all ``fingerprint`` values within ``radius`` bits.

    Not every close pair is listed, but every close pair is connected.
    """
    reach = (radius + 1) // 2

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1 << 16):
                prints = batch.column(0).slice(start, 1 << 16).to_numpy()
                tiles = _tile_numbers(prints, reach)
                columns = [pa.array(tiles.ravel()), pa.array(np.repeat(prints, tiles.shape[1]))]
                yield pa.RecordBatch.from_arrays(columns, ["tile", "fingerprint"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: set[tuple[int, int]] = set()
            lefts, rights = batch.column("left"), batch.column("right")
            for i in range(batch.num_rows):
                left = lefts[i].values.to_numpy()
                right = rights[i].values.to_numpy() if rights[i].is_valid else left
                if len(left) == 2 and not rights[i].is_valid:
                    if _distance(left[0], left[1]) <= radius:
                        found.add((int(left[0]), int(left[1])))
                else:
                    found.update(_links(left, right, radius))
            pairs = np.array(sorted(found), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    tiles = distinct.select("fingerprint").mapInArrow(spread, "tile long, fingerprint long")
    sizes = tiles.groupBy("tile").count().where("count > 1")
    blocks = F.ceil(F.col("count") / TILE_ROWS).cast("int")
    packed = materialize(
        tiles.join(sizes, "tile")
        .groupBy(
            "tile",
            blocks.alias("blocks"),
            F.pmod(F.xxhash64("fingerprint"), blocks).cast("int").alias("block"),
        )
        .agg(F.collect_list("fingerprint").alias("left")),
        "tiles",
    )
    # A crowded tile is cut into blocks, and each pair of its blocks is one row.
    alone = packed.select("left", F.lit(None).cast("array<long>").alias("right"))
    crowded = packed.where("blocks > 1")
    others = crowded.select("tile", F.col("block").alias("other"), F.col("left").alias("right"))
    pairs = crowded.join(others, "tile").where("block < other").select("left", "right")
    return alone.unionAll(pairs).mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    only: DataFrame | None = None,
) -> DataFrame:
    """``key``, ``fingerprint`` (16 hex digits) and ``component_id`` per document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked, and
    ``component_id`` is the smallest key that a document reaches over links,
    itself included.  Null and empty texts have fingerprint 0 and are linked like
    any others.  Every row counts, also one that repeats a key or has none; a
    component in which no row has a key has a null ``component_id``.  Keys can be of
    any type that has an order, structs included.

    ``only``, a table of one column, limits the work to documents with these keys.
    They are picked after the fingerprints are taken, so no text is shuffled.
    """
    hashed = fingerprints(documents, key, text, words)
    if only is not None:
        hashed = hashed.join(only.toDF("key"), "key", "left_semi")
    hashed = materialize(hashed, "fingerprints")
    groups = hashed.groupBy("fingerprint").agg(F.min("key").alias("_least"))
    components = connected_components(linked_fingerprints(groups, radius), "a", "b")
    linked = groups.join(components, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "_least", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = linked.groupBy("component").agg(F.min("_least").alias("component_id"))
    named = linked.join(smallest, "component").select(
        F.col("fingerprint").alias("_fingerprint"), "component_id"
    )
    return hashed.join(named, F.col("fingerprint") == F.col("_fingerprint")).select(
        F.col("key").alias(key),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
