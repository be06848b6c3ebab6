"""The text operators applied to the tables of a folder.

Each function takes ``(spark, source)``, where ``source`` holds
``<table>.parquet``, and returns one row per document or match.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.bpe_chunks import encode_and_decode
from ledgerspark.llm.decontaminate import benchmark_matches
from ledgerspark.llm.language_id import identify_language, language_profiles
from ledgerspark.llm.line_chunks import remove_repeated_lines
from ledgerspark.llm.quality import fit_quality_model, score_quality
from ledgerspark.llm.shards import read_shards, rendezvous_shard, write_shards
from ledgerspark.llm.simhash import near_duplicates
from ledgerspark.llm.substring_dedup import remove_repeated_passages
from ledgerspark.llm.token_files import read_token_files, write_token_files
from ledgerspark.llm.topk import quantized, top_matches
from ledgerspark.session import new_run_dir

END_OF_DOCUMENT = 2
GOOD_QUALITY = 0.3
SHARDS = 16


def _table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer's path in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(key: str, folds: int) -> Column:
    return F.crc32(F.col(key).cast("string")) % folds


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    documents = _table(spark, source, "documents").select("doc_id", "text")
    labels = _table(spark, source, "labels").where(_fold("doc_id", 5) != 0)
    scored = score_quality(documents, fit_quality_model(documents, labels))
    return scored.select(
        "doc_id",
        (_fold("doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"),
    )


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of each item found."""
    return benchmark_matches(_table(spark, source, "documents"), _table(spark, source, "benchmark"))


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all the others."""
    vectors = _table(spark, source, "embeddings").select(
        "vec_id", quantized("embedding").alias("vector")
    )
    found = top_matches(vectors, vectors.where("vec_id % 20 = 0"), 20, "vec_id")
    return found.withColumnRenamed("id", "vec_id")


def document_token_files(spark: SparkSession, source: str) -> DataFrame:
    """Place, length and checksum of every document in freshly written token files."""
    folder = new_run_dir(spark, "tokens")
    write_token_files(
        _table(spark, source, "documents"),
        folder,
        tokenizer_file("byte_bpe_50k.json"),
        END_OF_DOCUMENT,
    )
    return read_token_files(spark, folder).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(_table(spark, source, "documents"))


def documents_without_repeated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Every document without the passages of lines that an earlier one holds."""
    return remove_repeated_lines(_table(spark, source, "documents"))


def documents_without_repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Word counts and checksum of every document without its repeated passages."""
    kept = remove_repeated_passages(_table(spark, source, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, source: str) -> DataFrame:
    """Number and checksum of every document's tokens, and of the text they decode to."""
    documents = _table(spark, source, "documents").select("doc_id", "text")
    tokens = encode_and_decode(documents, tokenizer_file("word_bpe_49k.json"))
    return tokens.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Language of every document, learned from three quarters of those that name one."""
    documents = _table(spark, source, "documents").select("doc_id", "text", "lang")
    profiles = language_profiles(documents.where(_fold("doc_id", 4) != 2))
    found = identify_language(documents.select("doc_id", "text"), profiles)
    return found.select("doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, source: str) -> DataFrame:
    """Shard and slot of every document in freshly written shards of equal weight.

    ``grown_shard`` is where the document would be with one shard more.
    """
    folder = new_run_dir(spark, "shards")
    write_shards(_table(spark, source, "documents"), folder, [1.0] * SHARDS)
    text = F.coalesce("text", F.lit(""))
    return read_shards(spark, folder).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        rendezvous_shard("doc_id", [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
