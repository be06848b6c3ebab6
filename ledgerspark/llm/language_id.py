"""Language identification by rank-order profiles.

A language's profile is the list of its most frequent letter n-grams (one to
three letters, words padded with a blank).  A document gets the same kind of
list, and its language is the one whose profile is nearest by out-of-place
distance: the sum, over the document's n-grams, of how far each stands from its
place in the profile, where an n-gram that the profile lacks counts as the
profile's full length.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.batches import bounded_sample, text_blocks

PROFILE_SIZE = 300
#: Profiles are learned from a hash sample of at most so much text per language.
SAMPLE_DOCUMENTS = 4_000
SAMPLE_CHARS = 12_000_000
UNDETERMINED = "und"
_GRAM_BITS = 44
#: Texts are counted about so many characters at a time, which take some 15 MB.
SLICE_CHARS = 1 << 17
_NO_LETTER = re.compile(r"[\W\d_]")


@cache
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(0x110000, np.uint64)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def _slices(text: str) -> Iterator[str]:
    """The text in slices that end between words."""
    start = 0
    while start < len(text):
        cut = _NO_LETTER.search(text, start + SLICE_CHARS)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


def _gram_counts(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document number, n-gram and count of every distinct n-gram of each text.

    A long text, which must be the only one, is counted in slices that are added up.
    """
    if len(texts) == 1 and len(texts[0] or "") > 2 * SLICE_CHARS:
        grams, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for part in _slices(texts[0]):
            _, more, times = _counted([part])
            grams, place = np.unique(np.concatenate([grams, more]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, times])).astype(np.int64)
        return np.zeros(len(grams), np.int64), grams, counts
    return _counted([t or "" for t in texts])


def _counted(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    codes = np.frombuffer(("\n" + "\n".join(texts) + "\n").encode("utf-32-le"), np.uint32)
    letters = _letters()[codes]
    owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    owner = np.append(owner[:1], owner) if len(texts) else np.zeros(len(codes), np.int64)
    keep = letters > 0
    keep[1:] |= letters[:-1] > 0  # one blank after each word
    keep[0] = True
    letters, owner = letters[keep], owner[keep]
    is_letter = letters > 0
    first, middle = letters[:-1], letters[1:]
    two = np.where(is_letter[:-1], owner[:-1], owner[1:])
    inner = is_letter[1:-1]
    grams = np.concatenate(
        [
            letters[is_letter] * np.uint64(3),
            ((first << np.uint64(21)) | middle) * np.uint64(3) + np.uint64(1),
            ((letters[:-2] << np.uint64(42)) | (letters[1:-1] << np.uint64(21)) | letters[2:])[inner]
            * np.uint64(3)
            + np.uint64(2),
        ]
    )
    owners = np.concatenate([owner[is_letter], two, owner[1:-1][inner]])
    grams = (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _GRAM_BITS)
    keys = np.sort((owners.astype(np.int64) << _GRAM_BITS) | grams.astype(np.int64))
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else keys
    counts = np.diff(np.append(starts, len(keys)))
    distinct = keys[starts]
    return distinct >> _GRAM_BITS, distinct & ((1 << _GRAM_BITS) - 1), counts


def _count_by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, most=SLICE_CHARS):
        owner, grams, counts = _gram_counts(block.column("text").to_pylist())
        langs = block.column("lang").take(pa.array(owner))
        table = pa.table({"lang": langs, "gram": grams, "n": counts.astype(np.int64)})
        table = table.group_by(["lang", "gram"]).aggregate([("n", "sum")])
        yield from table.rename_columns(["lang", "gram", "n"]).to_batches()


def language_profiles(
    labelled: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    size: int = PROFILE_SIZE,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_chars: int = SAMPLE_CHARS,
) -> dict[str, list[int]]:
    """Per language its n-grams, most frequent first (ties: smaller n-gram code).

    Rows without text or language teach nothing.  Each language is learned from
    a sample bounded by ``sample_documents`` and ``sample_chars``; the result
    holds ``size`` numbers per language.
    """
    rows = labelled.select(
        F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")
    ).where("text is not null and lang is not null")
    sample = bounded_sample(
        rows, "lang", "key", sample_documents, F.length("text"), sample_chars
    )
    counted = sample.select("text", "lang").mapInArrow(
        _count_by_language, "lang string, gram long, n long"
    )
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranked = (
        counted.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= size)
    )
    profiles: dict[str, list[int]] = {}
    for row in sorted(ranked.collect(), key=lambda r: (r.lang, r.rank)):
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


def identify_language(
    documents: DataFrame,
    profiles: dict[str, list[int]],
    text: str = "text",
    size: int = PROFILE_SIZE,
) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` added (or replaced).

    ``score`` runs from 0 (nothing in common with the profile) to 1 (the same
    n-grams in the same order).  A text that is null or has no letter gets
    ``und`` and 0, and so does every text if no profile was learned.  Of equally
    near languages the first in alphabetical order wins.  Every row is kept,
    repeated ones too, with all its other columns.  Texts of any length count
    whole, in slices, so a task needs little memory beside its longest text.
    """
    langs = sorted(profiles)
    known = np.unique(np.array([g for name in langs for g in profiles[name]], np.int64))
    places = np.full((len(known) + 1, len(langs)), -1, np.int32)
    for column, name in enumerate(langs):
        places[np.searchsorted(known, profiles[name]), column] = np.arange(len(profiles[name]))

    def distances(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        owner, grams, counts = _gram_counts(texts)
        order = np.argsort((owner << 32) - counts, kind="stable")
        owner, grams = owner[order], grams[order]
        firsts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        rank = np.arange(len(owner)) - np.repeat(firsts, np.diff(np.append(firsts, len(owner))))
        top = rank < size
        owner, grams, rank = owner[top], grams[top], rank[top]
        at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
        place = places[np.where(known[at] == grams, at, len(known))]
        apart = np.where(place < 0, size, np.abs(place - rank[:, None]))
        firsts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        sizes = np.diff(np.append(firsts, len(owner)))
        return owner[firsts], np.add.reduceat(apart, firsts, axis=0), sizes

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "_text", SLICE_CHARS):
            texts = block.column("_text").to_pylist()
            found = np.full(len(texts), len(langs))
            score = np.zeros(len(texts))
            if langs and any(t and any(map(str.isalpha, t)) for t in texts):
                owner, apart, grams = distances(texts)
                best = apart.argmin(axis=1)
                found[owner] = best
                score[owner] = 1 - apart[np.arange(len(best)), best] / (grams * size)
            names = pa.array([*langs, UNDETERMINED]).take(pa.array(found))
            columns = [c for c, name in zip(block.columns, block.schema.names) if name != "_text"]
            yield pa.RecordBatch.from_arrays([*columns, names, pa.array(score)], schema_names)

    kept = documents.drop("lang_pred", "score")
    schema_names = [*kept.columns, "lang_pred", "score"]
    fields = kept.schema.add("lang_pred", "string").add("score", "double")
    return kept.withColumn("_text", F.col(text)).mapInArrow(predict, fields)
