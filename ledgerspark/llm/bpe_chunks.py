"""BPE encoding that reuses content-defined chunks of text.

A rolling hash of the characters before a white space decides whether a chunk
ends there, so a passage is cut alike wherever it stands.  A chunk that several
documents share is encoded once and its ids are reused.  Where two chunks meet,
the words on both sides are encoded together; if that differs from what the
chunks hold, the two are encoded again as one, and so on until the join agrees.

Chunks are reused within a worker process, which keeps a bounded number of
them.  Sharing them between machines would send the whole text through a
shuffle twice, which costs more than encoding it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from ledgerspark.llm.batches import text_blocks
from ledgerspark.llm.word_cache import word_cache

CHUNK_WORDS = 48
_HASHED = 8
#: White space to Python but not to tokenizers.
_SEPARATORS = re.compile("[\x1c-\x1f]")
#: A process keeps about so many bytes of words and of chunks, then starts anew.
_WORD_BYTES = 128 << 20
_CHUNK_BYTES = 24 << 20
_ENTRY_BYTES = 180


def cut_chunks(text: str, words: int = CHUNK_WORDS) -> list[str]:
    """Cut before those white spaces whose preceding characters hash to 0.

    Chunks have about ``words`` words on average, and joined they give the text.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    spaces = np.flatnonzero((codes == 32) | (codes == 10))
    spaces = spaces[spaces >= _HASHED]
    rolled = np.zeros(len(spaces), np.uint64)
    for back in range(1, _HASHED + 1):
        rolled = rolled * np.uint64(0x100000001B3) + codes[spaces - back]
    rolled = (rolled * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
    ends = spaces[rolled % np.uint64(words) == 0].tolist()
    return [text[a:b] for a, b in zip([0, *ends], [*ends, len(text)])]


class ChunkEncoder:
    def __init__(self, path: str):
        self.words = word_cache(path, _WORD_BYTES)
        self.known: dict[str, bytes] = {}
        self.joins: dict[str, bool] = {}
        self.held = 0

    def _chunk(self, chunk: str) -> bytes:
        found = self.known.get(chunk)
        if found is None:
            words = chunk.split()
            ids = self.words.learn(words)
            found = self.known[chunk] = b"".join(map(ids.__getitem__, words))
            self.held += _ENTRY_BYTES + len(chunk) + len(found)
        return found

    def _agree(self, left: str, right: str) -> bool:
        """Whether the words beside a join have the same ids together as apart."""
        before, after = left.split()[-1:], right.split(None, 1)[:1]
        if not before or not after:
            return True
        end = right.index(after[0]) + len(after[0])
        beside = left[left.rindex(before[0]) :] + right[:end]
        agree = self.joins.get(beside)
        if agree is None:
            apart = self.words.piece(before[0]) + self.words.piece(after[0])
            agree = self.joins[beside] = self.words.whole(beside) == apart
            self.held += _ENTRY_BYTES + len(beside)
        return agree

    def encode(self, text: str | None) -> np.ndarray:
        """The ids that the tokenizers library gives the whole text."""
        if not text or self.words.has_special(text) or _SEPARATORS.search(text):
            return np.frombuffer(self.words.whole(text or ""), self.words.dtype)
        if self.held > _CHUNK_BYTES:
            self.known.clear()
            self.joins.clear()
            self.held = 0
        chunks = cut_chunks(text)
        ids = [self._chunk(chunk) for chunk in chunks]
        for i in range(1, len(chunks)):
            if not self._agree(chunks[i - 1], chunks[i]):
                chunks[i] = chunks[i - 1] + chunks[i]
                ids[i - 1], ids[i] = b"", self.words.whole(chunks[i])
        return np.frombuffer(b"".join(ids), self.words.dtype)


@cache
def _encoder(path: str) -> ChunkEncoder:
    return ChunkEncoder(path)


def encode_and_decode(documents: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """``documents`` with ``token_ids`` and ``decoded`` added (or replaced).

    For tokenizers that drop white space and keep letters and signs apart.  The
    ids are those of the whole text without added special tokens, truncation or
    padding; ``decoded`` is what the tokenizer makes of them, special tokens
    included.  A null text counts as empty: no ids and an empty decoded text.
    Every row is kept, repeated ones too, with all its other columns.
    """
    kept = documents.drop("token_ids", "decoded")
    names = [*kept.columns, "token_ids", "decoded"]

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path)
        for block in text_blocks(batches, "_text"):
            ids = [encoder.encode(t) for t in block.column("_text").to_pylist()]
            decoded = encoder.words.tokenizer.decode_batch(
                [row.tolist() for row in ids], skip_special_tokens=False
            )
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            values = pa.array(np.concatenate(ids).astype(np.int32))
            columns = [c for c, name in zip(block.columns, block.schema.names) if name != "_text"]
            columns += [pa.ListArray.from_arrays(pa.array(ends), values), pa.array(decoded)]
            yield pa.RecordBatch.from_arrays(columns, names)

    fields = kept.schema.add("token_ids", ArrayType(IntegerType())).add("decoded", "string")
    return kept.withColumn("_text", F.col(text)).mapInArrow(encode, fields)
