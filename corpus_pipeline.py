"""From raw documents to token ids: the stages of a training corpus, in order.

``run(spark, folder)`` takes ``documents`` of a folder through all stages.  Each
stage is a function of the session, the documents so far and that folder; its
result is written as Parquet below the cluster's shared folder and read again as
the next stage's documents, so a lost executor repeats no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.batches import text_version
from ledgerspark.llm.bpe_chunks import encode_and_decode
from ledgerspark.llm.decontaminate import benchmark_matches
from ledgerspark.llm.language_id import UNDETERMINED, identify_language, language_profiles
from ledgerspark.llm.line_chunks import remove_repeated_lines
from ledgerspark.llm.queries import tokenizer_file
from ledgerspark.llm.simhash import near_duplicates
from ledgerspark.session import materialize


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; those without text or letters go.

    Languages are learned from the documents that name theirs; the others get theirs.
    """
    found = identify_language(docs, language_profiles(docs))
    told = found.where(F.col("lang_pred") != UNDETERMINED)
    return told.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of lines that an earlier document holds.

    One that holds nothing else goes; ``n_chars`` follows the text.
    """
    cut = remove_repeated_lines(docs)
    left = cut.where((F.col("lines_removed") == 0) | (F.trim("text") != ""))
    n_chars = F.when(F.col("lines_removed") == 0, F.col("n_chars")).otherwise(F.length("text"))
    return left.withColumn("n_chars", n_chars.cast("long")).select(*docs.columns)


def _with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``: its id and text version, so that a null or repeated id
    is never taken for another document."""
    return docs.withColumn("_row", F.struct("doc_id", text_version("text").alias("version")))


def _as_row_key(row: str) -> Column:
    """A stored ``_row`` with the type that it had: files do not keep that a version is
    never null, and a join of the two types would shuffle the texts once more."""
    version = F.coalesce(F.col(f"{row}.version"), F.lit(b"")).alias("version")
    return F.struct(F.col(f"{row}.doc_id"), version).alias(row)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest id (null first).

    Cutting lines leaves only the changed ones of a near copy, which no longer look like
    their original.  So documents are first judged by their whole text in the folder,
    then by what they hold now.  Rows whose id is missing, or is not unique in the folder,
    are judged by what they hold now only.  Rows that repeat both id and text are one
    document, and one of them stays.
    """
    whole = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet").select("doc_id", "text")
    ids = whole.select("doc_id").join(docs.select("doc_id"), "doc_id", "left_semi")
    unique = ids.groupBy("doc_id").count().where("count = 1").select("doc_id")
    copies = near_duplicates(whole, only=unique).where("doc_id <> component_id")
    rows = _with_row_key(docs)
    # Only keys are compared and joined; the texts move once, when the rows are picked.
    others = rows.select("_row", "_row.doc_id").join(copies, "doc_id", "left_anti").select("_row")
    kept = near_duplicates(rows, key="_row", only=others).where("_row = component_id")
    picked = rows.join(kept.select(_as_row_key("_row")), "_row", "left_semi")
    return picked.dropDuplicates(["_row"]).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the folder's ``benchmark`` table."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    rows = _with_row_key(docs)
    leaks = benchmark_matches(rows, benchmark, key="_row").select("_row")
    return rows.join(leaks, "_row", "left_anti").select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, with its id, language and source."""
    found = encode_and_decode(docs, tokenizer_file("word_bpe_49k.json"))
    return found.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("language identification", known_language),
    ("repeated lines", unrepeated_lines),
    ("near-duplicates", one_of_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
