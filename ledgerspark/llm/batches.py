"""Helpers that the text operators share: bounded blocks and bounded samples."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20


def text_blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text", most: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose texts take about ``most`` bytes together.

    A longer text is a slice of its own, so a task's working memory follows its
    longest text and not the number of rows in a batch.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, end - start)
            start = end


def bounded_sample(
    rows: DataFrame,
    group: str,
    key: str,
    most_rows: int,
    size: Column | None = None,
    most_size: int = 0,
    salt: str = "sample",
) -> DataFrame:
    """About ``most_rows`` rows of each group at most.

    With ``size`` (a column, such as a text's length) their sizes also add up to
    about ``most_size`` at most.  Rows are chosen by a hash of ``key`` and
    ``salt``, so the same rows come back each time.  A group within the bounds is
    kept whole.  There must be few groups: one row for each is broadcast.
    """
    shares = [F.lit(1.0), most_rows / F.count(F.lit(1))]
    if size is not None:
        shares.append(most_size / F.greatest(F.lit(1), F.sum(size)))
    sizes = rows.groupBy(F.col(group).alias("_group")).agg(F.least(*shares).alias("_share"))
    drawn = F.pmod(F.xxhash64(key, F.lit(salt)), F.lit(1 << 30)) / float(1 << 30)
    return (
        rows.join(F.broadcast(sizes), F.col(group) == F.col("_group"))
        .where(drawn < F.col("_share"))
        .drop("_group", "_share")
    )


def text_digest(text: Column) -> Column:
    """The 128-bit MD5 digest of a text; different texts practically never share it."""
    return F.unhex(F.md5(text))


def text_version(text: str) -> Column:
    """A digest that tells apart rows sharing an id but not their text; empty for null."""
    return F.coalesce(text_digest(F.col(text)), F.lit(b""))
