"""Finding benchmark items in documents by greedy string tiling.

Documents and items that share a run of five words are compared.  Tiling marks
the longest run of words that both have, then the longest of what is left, and so
on; each word is used once.  The share of the item's words under tiles is its
coverage.  Order plays no part in it, so an item whose sentences were moved
around is found as well as a plain copy.

Short runs of words are common, so tiles of three and four words only count near a
shared run of five: no further from it than the item is long.  An item that has fewer
than five words itself is found where a document holds all of it in one run.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.batches import text_blocks

LEAST_WORDS = 5
COVERAGE = 0.8
#: Tiles near a shared run of ``LEAST_WORDS`` may be as short as this.
SHORT_TILE = 3
#: Items are sent to the executors in groups of about so much text.
GROUP_CHARS = 16_000_000
_WORD = re.compile(r"\w+")
_BASE = 0x9E3779B97F4A7C15


def _words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin hashes of all runs of ``size`` words."""
    count = max(0, len(words) - size + 1)
    found = np.zeros(count, np.uint64)
    for step in range(size):
        found = found * np.uint64(_BASE) + words[step : step + count]
    return found


def _common_runs(
    item: np.ndarray, text: np.ndarray, free_item: np.ndarray, free_text: np.ndarray, size: int
) -> list[tuple[int, int, int]]:
    """The longest unmarked runs of ``size`` words or more that both have.

    Each is (-length, place in the item, place in the text).
    """
    places = defaultdict(list)
    for place, value in enumerate(_run_hashes(text, size).tolist()):
        if free_text[place : place + size].all():
            places[value].append(place)
    found = []
    for a, value in enumerate(_run_hashes(item, size).tolist()):
        if not free_item[a : a + size].all():
            continue
        for b in places.get(value, ()):
            before = a and b and free_item[a - 1] and free_text[b - 1] and item[a - 1] == text[b - 1]
            if before or not np.array_equal(item[a : a + size], text[b : b + size]):
                continue  # a longer run begins earlier, or only the hashes agree
            n = size
            while (
                a + n < len(item)
                and b + n < len(text)
                and free_item[a + n]
                and free_text[b + n]
                and item[a + n] == text[b + n]
            ):
                n += 1
            found.append((-n, a, b))
    return found


def tile(item: np.ndarray, text: np.ndarray, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """Tiles as (place in the item, place in the text, length), longest first.

    Both are arrays of word numbers.  The search starts with long runs and halves
    their least length, so most words are marked before short runs are looked at.
    """
    free_item, free_text = np.ones(len(item), bool), np.ones(len(text), bool)
    tiles = []
    size = max(least, min(len(item), len(text)))
    while size >= least:
        runs = _common_runs(item, text, free_item, free_text, size)
        heapq.heapify(runs)
        while runs:
            n, a, b = heapq.heappop(runs)
            n = -n
            free = free_item[a : a + n] & free_text[b : b + n]
            if free.all():
                free_item[a : a + n] = free_text[b : b + n] = False
                tiles.append((a, b, n))
                continue
            edges = np.flatnonzero(np.diff(np.concatenate([[0], free, [0]]).astype(int)))
            for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
                if end - start >= size:  # what longer tiles left of this run
                    heapq.heappush(runs, (start - end, a + start, b + start))
        if size == least:
            break
        size = max(least, size // 2)
    return tiles


def _under_runs(item: np.ndarray, text: np.ndarray, size: int) -> float:
    """Share of the item's words that are in a run of ``size`` words of the text too."""
    shared = np.isin(_run_hashes(item, size), _run_hashes(text, size))
    return np.convolve(shared, np.ones(size)).astype(bool).sum() / len(item)


class _Items:
    """Benchmark items, indexed by their runs of ``least`` words, or whole if shorter."""

    def __init__(self, items: list[tuple[int, str]], least: int):
        self.least = least
        self.short_tile = min(SHORT_TILE, least)
        self.numbers: dict[str, int] = {}
        self.items = {}
        #: Items with fewer than ``least`` words, by their words.
        self.short = defaultdict(set)
        for key, text in items:
            words = _words(text)
            numbers = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words]
            if len(words) >= least:
                self.items.setdefault(key, []).append(np.array(numbers, np.uint64))
            elif words:
                self.short[tuple(numbers)].add(key)
        self.short_hashes = {
            size: np.array(
                [_run_hashes(np.array(n, np.uint64), size)[0] for n in self.short if len(n) == size]
            )
            for size in set(map(len, self.short))
        }
        pairs = {
            (seed, key)
            for key, texts in self.items.items()
            for text in texts
            for seed in _run_hashes(text, least).tolist()
        }
        found = sorted(pairs)
        self.seeds = np.array([seed for seed, _ in found], np.uint64)
        self.keys = [key for _, key in found]

    def matches(self, text: str | None, least_share: float) -> list[tuple[int, float, int]]:
        """Key, coverage and number of tiles of each item that the text holds."""
        number = self.numbers.get
        words = np.array([number(w, 0) for w in _words(text)], np.uint64)
        hashes = _run_hashes(words, self.least)
        first = np.searchsorted(self.seeds, hashes)
        last = np.searchsorted(self.seeds, hashes, side="right")
        places = defaultdict(list)
        for place in np.flatnonzero(last > first).tolist():
            for at in range(first[place], last[place]):
                places[self.keys[at]].append(place)
        found = dict.fromkeys(self._short_items(words), (1.0, 1))
        for key, starts in places.items():
            best = max(self._coverage(item, words, np.array(starts), least_share) for item in self.items[key])
            if best[0] >= least_share:
                found[key] = max(best, found.get(key, best))
        return [(key, *best) for key, best in found.items()]

    def _short_items(self, words: np.ndarray) -> set[int]:
        """Keys of the items below ``least`` words that the text holds as a run."""
        found = set()
        for size, wanted in self.short_hashes.items():
            hashes = _run_hashes(words, size)
            for place in np.flatnonzero(np.isin(hashes, wanted)).tolist():
                found |= self.short.get(tuple(words[place : place + size].tolist()), set())
        return found

    def _coverage(
        self, item: np.ndarray, words: np.ndarray, seeds: np.ndarray, least_share: float
    ) -> tuple[float, int]:
        """Coverage and tiles; none if the shared runs alone rule out ``least_share``."""
        # Only words near a shared seed can be under a tile.
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, np.maximum(seeds - len(item), 0), 1)
        np.add.at(edges, np.minimum(seeds + self.least + len(item), len(words)), -1)
        near = np.flatnonzero(np.cumsum(edges[:-1]))
        gaps = np.flatnonzero(np.diff(near) > 1) + 1
        text = np.insert(words[near], gaps, 0)
        if _under_runs(item, text, self.short_tile) < least_share:
            return 0.0, 0
        tiles = tile(item, text, self.short_tile)
        return sum(n for _, _, n in tiles) / len(item), len(tiles)


def benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    least_words: int = LEAST_WORDS,
    coverage: float = COVERAGE,
    group_chars: int = GROUP_CHARS,
) -> DataFrame:
    """``key``, ``item_id``, ``coverage`` and ``tiles`` of each item found in a document.

    An item is found where tiles cover at least the share ``coverage`` of its words, and
    one of them has ``least_words`` words or more.  An item with fewer words is found
    where a document holds it as one run.  Words are runs of letters, digits and
    underscores, in lower case.  Items and documents without any, such as null or empty
    texts, match nothing.  Of items that share a key the one covered best counts.  Rows
    that repeat a document are reported each.

    Items reach the executors in groups of about ``group_chars`` characters; a
    larger benchmark takes several passes over the documents.
    """
    items = benchmark.select(
        F.col(item_key).cast("long").alias("key"), F.col(item_text).alias("text")
    ).where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = -(-chars // group_chars) or 1
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    context = documents.sparkSession.sparkContext
    part = F.pmod(F.xxhash64("key", "text"), F.lit(groups))

    def found_in(group: int) -> DataFrame:
        listed = [(r.key, r.text) for r in items.where(part == group).collect()]
        shared = context.broadcast(_Items(sorted(listed, key=str), least_words))

        def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in text_blocks(batches):
                found = [
                    (row, *match)
                    for row, text in enumerate(block.column("text").to_pylist())
                    for match in shared.value.matches(text, coverage)
                ]
                if found:
                    owner, *columns = zip(*found)
                    keys = block.column("key").take(pa.array(owner))
                    types = (pa.int64(), pa.float64(), pa.int32())
                    yield pa.RecordBatch.from_arrays(
                        [keys, *[pa.array(c, t) for c, t in zip(columns, types)]], fields.names
                    )

        return rows.mapInArrow(find, fields)

    fields = rows.select("key").schema.add("item_id", "long").add("coverage", "double")
    fields = fields.add("tiles", "integer")
    found = reduce(DataFrame.unionAll, map(found_in, range(groups)))
    if groups > 1:  # items that share a key may be in different groups
        best = F.max(F.struct("coverage", "tiles")).alias("best")
        found = found.groupBy("key", "item_id").agg(best).select("key", "item_id", "best.*")
    return found.withColumnRenamed("key", key)
