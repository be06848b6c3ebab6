"""Token files: equal-length sequences and masks in the Arrow file format.

Documents are tokenized in ascending id order and their ids joined into one
stream, which is cut into sequences of equal length.  A shard is one Arrow file
with two fixed-size-list columns, ``input_ids`` and ``attention_mask``, in record
batches of equal row count, so sequence ``i`` lies at a computable place of a
memory-mapped file and is read without a copy.  Beside each shard lies a small
Arrow file with its documents' ids and lengths, and ``shards`` lists the shards in
order.  A shard begins with a new sequence; the mask is false where its last
sequence is filled up.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.batches import text_blocks
from ledgerspark.llm.word_cache import WordCache, word_cache

SEQUENCE_LENGTH = 2_048
BATCH_ROWS = 256


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a local path or a URI as Hadoop writes it."""
    path = re.sub(r"^file:/+", "/", path)
    path = re.sub(r"^s3[an]:", "s3:", path)
    return fs.FileSystem.from_uri(path)


def _encode(cache: WordCache, texts: list[str | None], end_id: int) -> list[np.ndarray]:
    end = np.array([end_id], cache.dtype).tobytes()
    return [np.frombuffer(ids + end, cache.dtype) for ids in cache.encode_spaced(texts)]


class _ShardWriter:
    """Appends token ids to one Arrow file, a full batch of sequences at a time."""

    def __init__(self, path: str, dtype: np.dtype, length: int):
        system, name = _open(path)
        self.length, self.held, self.size = length, [], 0
        self.schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(dtype), length),
                "attention_mask": pa.list_(pa.bool_(), length),
            }
        )
        self.sink = system.open_output_stream(name)
        self.writer = pa.ipc.new_file(self.sink, self.schema)

    def add(self, ids: np.ndarray) -> None:
        self.held.append(ids)
        self.size += len(ids)
        full = self.length * BATCH_ROWS
        if self.size >= full:
            joined = np.concatenate(self.held)
            for start in range(0, len(joined) - full + 1, full):
                self._write(joined[start : start + full], full)
            self.held = [joined[len(joined) // full * full :]]
            self.size = len(self.held[0])

    def _write(self, ids: np.ndarray, used: int) -> None:
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(values), self.length)
            for values in (ids, np.arange(len(ids)) < used)
        ]
        self.writer.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))

    def close(self) -> None:
        if self.size:
            ids = np.concatenate(self.held)
            rows = -(-len(ids) // self.length)
            self._write(np.pad(ids, (0, rows * self.length - len(ids))), len(ids))
        self.writer.close()
        self.sink.close()


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
    sequence_length: int = SEQUENCE_LENGTH,
) -> None:
    """Tokenize every text and write the stream to ``folder``.

    ``end_id`` follows each document's ids.  A null text counts as empty and so
    adds the end id alone; a null key comes first; rows that share a key follow
    each other by text, each as a document of its own.  No document at all gives
    no shard.  ``folder`` must be reachable from every executor.

    A task that is run again writes new files, and ``shards`` names only the
    files of the attempts that counted.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = word_cache(tokenizer_path)
        part = TaskContext.get().partitionId()
        path = f"{folder}/shard-{part:06d}-{uuid.uuid4().hex}.arrow"
        writer, keys, lengths = None, [], []
        for block in text_blocks(batches):
            writer = writer or _ShardWriter(path, cache.dtype, sequence_length)
            for ids in _encode(cache, block.column("text").to_pylist(), end_id):
                writer.add(ids)
                lengths.append(len(ids))
            keys.append(block.column("key"))
        if writer is None:
            return
        writer.close()
        listed = pa.table({"key": pa.chunked_array(keys), "n_tokens": pa.array(lengths, pa.int64())})
        system, name = _open(path + ".documents")
        with system.open_output_stream(name) as sink, pa.ipc.new_file(sink, listed.schema) as out:
            out.write_table(listed)
        yield pa.RecordBatch.from_pydict(
            {"shard": [part], "path": [path], "n_tokens": [sum(lengths)]}
        )

    system, name = _open(folder)
    system.create_dir(name, recursive=True)
    (
        documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
        # The start of the text splits rows that share a key, or have none, in order.
        .repartitionByRange("key", F.substring("text", 1, 64))
        .sortWithinPartitions("key", "text")
        .mapInArrow(write, "shard long, path string, n_tokens long")
        .write.parquet(f"{folder}/shards")
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each document of the files in ``folder``, with its ids.

    Returns ``key``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``token_ids`` (the ids as little-endian unsigned 32-bit integers).  Shards are
    read in parallel; only their list, a row for each, passes through the driver.
    """
    shards = spark.read.parquet(f"{folder}/shards").orderBy("shard").collect()
    starts = np.cumsum([0, *[s.n_tokens for s in shards]])
    listed = [(s.path, int(start)) for s, start in zip(shards, starts)]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start in (pair for b in batches for pair in zip(*b.to_pydict().values())):
            system, name = _open(path)
            with system.open_input_file(name + ".documents") as source:
                documents = pa.ipc.open_file(source).read_all()
            lengths = documents.column("n_tokens").to_numpy()
            begins = start + np.cumsum(lengths) - lengths
            at = 0
            for ids in _documents(system, name, lengths):
                rows = slice(at, at + len(ids))
                keys = documents.column("key")[rows].combine_chunks()
                columns = [keys, begins[rows], lengths[rows], pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in columns], ["key", "start", "n_tokens", "token_ids"]
                )
                at += len(ids)

    files = spark.createDataFrame(listed, "path string, start long")
    return files.repartition(max(1, len(listed)), "path").mapInArrow(
        read, "key long, start long, n_tokens long, token_ids binary"
    )


def _documents(system: fs.FileSystem, name: str, lengths: np.ndarray) -> Iterator[list[bytes]]:
    """The ids of a shard's documents, as many at a time as a batch completes."""
    with system.open_input_file(name) as source:
        reader = pa.ipc.open_file(source)
        held, next_document = np.empty(0, np.uint32), 0
        for number in range(reader.num_record_batches):
            batch = reader.get_batch(number)
            ids = batch.column("input_ids").flatten().to_numpy()
            mask = batch.column("attention_mask").flatten().to_numpy(zero_copy_only=False)
            held = np.concatenate([held, ids[mask].astype("<u4")])
            done, at = [], 0
            while next_document < len(lengths) and at + lengths[next_document] <= len(held):
                done.append(held[at : at + lengths[next_document]].tobytes())
                at += lengths[next_document]
                next_document += 1
            held = held[at:]
            if done:
                yield done


def sequence(path: str, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and mask of one sequence of a local shard.

    The ids are a view of the memory-mapped file; nothing else is read.
    """
    reader = pa.ipc.open_file(pa.memory_map(os.fspath(path)))
    batch = reader.get_batch(number // BATCH_ROWS)
    ids, mask = (column[number % BATCH_ROWS].values for column in batch.columns)
    return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)
