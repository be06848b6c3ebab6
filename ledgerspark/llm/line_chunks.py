"""Removal of passages of lines that repeat anywhere in a corpus.

Texts are cut into chunks where their content says so.  A rolling hash runs over the
hashes of neighbouring lines, and where it is lower than on both sides, a chunk begins
before the window's first line and ends after its last.  So a passage is cut alike
wherever it stands, whatever lines come before it.  One cut would miss passages that
end before the next low point; each text is therefore cut ``CUTS`` times, with the
hash scrambled anew.  A passage of two lines is a chunk of its own in one cut of three,
so all cuts miss about one in 400,000.

Of the places with the same chunk the first stays, and the lines of the others are
removed, once the chunks' bytes have been compared.  The first place of a line is never
removed, so no line is lost from the corpus.  Lines without text do not count, so a line
that repeats between empty lines is a single line, and it stays.

Only built-in functions are used, so the work stays in Spark's own engine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.batches import text_digest, text_version
from ledgerspark.session import materialize

CUTS = 32


def _rolled(before: Column, line: Column) -> Column:
    """The rolling hash one line on: turned by a bit, with the new line's hash mixed in."""
    turned = F.shiftleft(before, 1).bitwiseOR(F.shiftrightunsigned(before, 63))
    return turned.bitwiseXOR(line)


def _is_chunk(windows: str, i: Column) -> Column:
    """Whether the window's hash is lower than its neighbours' in one of the cuts."""

    def scrambled(at: Column, cut: Column) -> Column:
        return F.xxhash64(F.get(windows, at), cut)

    def lowest(cut: Column) -> Column:
        own = scrambled(i, cut)
        return ((i == 0) | (own < scrambled(i - 1, cut))) & (
            (i == F.size(windows) - 1) | (own < scrambled(i + 1, cut))
        )

    return F.exists(F.sequence(F.lit(1), F.lit(CUTS)), lowest)


def line_chunks(documents: DataFrame) -> DataFrame:
    """One row per chunk: ``key``, ``version``, ``first`` and ``last`` (line numbers
    from 0) and ``digest``.

    ``documents`` have ``key``, ``version`` and ``text``.  Lines without text between
    the first and the last belong to the chunk's place, but not to its digest.
    """
    split = documents.where(F.instr("text", "\n") > 0).select(
        "key", "version", F.split("text", "\n").alias("lines")
    )
    filled = F.filter(
        F.sequence(F.lit(0), F.size("lines") - 1),
        lambda i: F.btrim(F.get("lines", i), F.lit(" \t\r")) != "",
    )
    hashes = F.transform("filled", lambda i: F.xxhash64(F.get("lines", i)))
    following = F.slice("hashes", F.lit(2), F.size("hashes"))
    rolled = (
        split.withColumn("filled", filled)
        .where(F.size("filled") > 1)
        .withColumn("hashes", hashes)
        .withColumn("windows", F.slice(F.zip_with("hashes", following, _rolled), F.lit(1), F.size("hashes") - 1))
    )
    chosen = F.filter(F.sequence(F.lit(0), F.size("windows") - 1), lambda i: _is_chunk("windows", i))

    def chunk(i: Column) -> Column:
        first, last = F.get("filled", i), F.get("filled", i + 1)
        return F.struct(
            first.alias("first"), last.alias("last"), text_digest(_chunk_text("lines", first, last)).alias("digest")
        )

    # A row of its own for each chunk must not carry the whole text along.
    return rolled.select("key", "version", F.inline(F.transform(chosen, chunk)))


def _chunk_text(lines: str, first: Column, last: Column) -> Column:
    return F.concat_ws("\n", F.get(lines, first), F.get(lines, last))


def repeated_chunks(documents: DataFrame) -> DataFrame:
    """``line_chunks`` with several places, and whether each is the first (``stays``)."""
    place = F.struct("key", "version", "first")
    # Stored, as cutting takes most of the time; a join can also split what is stored
    # where a chunk has very many places.
    chunks = materialize(line_chunks(documents), "line-chunks")
    repeated = (
        chunks.groupBy(F.col("digest").alias("_digest"))
        .agg(F.min(place).alias("kept"), F.max(place).alias("final"))
        .where("kept <> final")
        .drop("final")
    )
    repeated = materialize(repeated, "repeated-chunks")
    return (
        chunks.join(repeated, F.col("digest") == F.col("_digest"))
        .select("key", "version", "first", "last", "digest", (place == F.col("kept")).alias("stays"))
    )


def remove_repeated_lines(
    documents: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``documents`` with repeated passages cut from ``text``, and ``lines_removed`` added.

    The first place of a passage is the one with the smallest key, then the one
    nearest the start of its text; a null key comes first.  Rows with the same key
    and text are one document, and both keep what it keeps.  A null text stays null,
    and one without repeated passages stays as it is.
    """
    kept = documents.drop("lines_removed").withColumns(
        {"_key": F.col(key), "_version": text_version(text)}
    )
    rows = documents.select(
        F.col(key).alias("key"), text_version(text).alias("version"), F.col(text).alias("text")
    )
    found = (
        repeated_chunks(rows)
        .groupBy("key", "version")
        .agg(F.collect_set(F.struct("first", "last", "digest", "stays")).alias("_chunks"))
        .withColumnsRenamed({"key": "_chunks_key", "version": "_chunks_version"})
    )
    same = F.col("_key").eqNullSafe(F.col("_chunks_key")) & (
        F.col("_version") == F.col("_chunks_version")
    )
    marked = materialize(
        kept.join(found, same, "left").drop("_key", "_version", "_chunks_key", "_chunks_version"),
        "marked-lines",
    )
    # Split once for each text, and only where there is something to remove.
    split = marked.withColumn("_lines", F.when(F.col("_chunks").isNotNull(), F.split(F.col(text), "\n")))

    # Byte comparison: chunks that share a digest but not their text repeat nothing.
    texts = F.transform(
        "_chunks", lambda c: F.struct(c["digest"], _chunk_text("_lines", c["first"], c["last"]).alias("said"))
    )
    differing = (
        split.where("_chunks is not null")
        .select(F.inline(texts))
        .groupBy("digest")
        .agg(F.min("said").alias("least"), F.max("said").alias("most"))
        .where("least <> most")
        .agg(F.collect_set("digest").alias("digests"))
    )
    gone = F.filter("_chunks", lambda c: ~c["stays"] & ~F.array_contains("_differing", c["digest"]))
    inside = F.array_distinct(
        F.flatten(F.transform(gone, lambda c: F.sequence(c["first"], c["last"])))
    )
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_inside"))
    cut = F.array_join(F.transform(left, lambda i: F.get("_lines", i)), "\n")
    return (
        split.withColumn("_differing", differing.scalar())
        .withColumn("_inside", F.coalesce(inside, F.array().cast("array<int>")))
        .withColumns(
            {
                text: F.when(F.size("_inside") > 0, cut).otherwise(F.col(text)),
                "lines_removed": F.size("_inside"),
            }
        )
        .select(*documents.drop("lines_removed").columns, "lines_removed")
    )
