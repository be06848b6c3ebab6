"""Tokenizing words once: a bounded cache in front of the tokenizers library."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable
from functools import cache

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

CACHED_BYTES = 320 << 20
#: What an entry takes besides its text and ids: two object headers and its place.
_ENTRY_BYTES = 180
_WHITE_PAIR = re.compile(r"\s\s")
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_LETTERS = r"[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+"
_SIGNS = r"[!-&(-/:-@\[-`{-~]*"
#: Latin letters, then ASCII signs other than the apostrophe; perhaps after a space, and
#: perhaps with the same again on the next line.
_PLAIN = re.compile(f"( ?{_LETTERS})({_SIGNS})(?:(\n)({_LETTERS})({_SIGNS}))?")


@cache
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, once per process, without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@cache
def word_cache(path: str, most_bytes: int = CACHED_BYTES) -> WordCache:
    """The process's cache for a tokenizer file, kept from task to task."""
    return WordCache(path, most_bytes)


class WordCache:
    """Ids of pieces of text, as bytes, each piece encoded when first seen.

    For byte-level tokenizers that keep letters and signs apart.  A plain word
    is cut there and handed to the tokenizer's merge model, which skips the
    library's slower general path; any other piece takes that path.  One cache
    serves either words after a space or words alone.  It takes about ``most_bytes``,
    then starts anew.
    """

    def __init__(self, path: str, most_bytes: int = CACHED_BYTES):
        self.most_bytes = most_bytes
        self.tokenizer = load_tokenizer(path)
        self.model = self.tokenizer.model
        wide = self.tokenizer.get_vocab_size(with_added_tokens=True) > 1 << 16
        self.dtype = np.dtype("<u4" if wide else "<u2")
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        normalizer = self.tokenizer.normalizer
        self.lowers = normalizer is not None and normalizer.normalize_str("A") == "a"
        alphabet = ByteLevel(add_prefix_space=False, use_regex=False)
        self.bytes_as_text = {c: alphabet.pre_tokenize_str(chr(c))[0][0] for c in (10, *range(32, 256))}
        self.known: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.held = 0

    def whole(self, text: str) -> bytes:
        """Ids of a text straight from the library."""
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, self.dtype).tobytes()

    def has_special(self, text: str) -> bool:
        return any(mark in text for mark in self.special)

    def _part(self, part: str) -> bytes:
        found = self.parts.get(part)
        if found is None:
            shown = (part.lower() if self.lowers else part).translate(self.bytes_as_text)
            ids = array(self.dtype.char, [token.id for token in self.model.tokenize(shown)])
            found = self.parts[part] = ids.tobytes()
            self.held += _ENTRY_BYTES + len(part) + len(found)
        return found

    def piece(self, text: str) -> bytes:
        """Ids of a piece that the tokenizer cuts from what surrounds it.

        It must not hold a special token.
        """
        plain = _PLAIN.fullmatch(text)
        if plain is None:
            return self.whole(text)
        word, signs, *following = plain.groups()
        ids = self._part(word)
        if signs:
            ids += self._part(signs)
        if following[0]:
            ids += b"".join([self._part(part) for part in following if part])
        return ids

    def learn(self, pieces: Iterable[str], lead: str = "") -> dict[str, bytes]:
        """The cache, holding at least the ids of ``lead`` and each piece."""
        if self.held > self.most_bytes:
            self.known.clear()
            self.parts.clear()
            self.held = 0
        for piece in set(pieces).difference(self.known):
            ids = self.known[piece] = self.piece(lead + piece)
            self.held += _ENTRY_BYTES + len(piece) + len(ids)
        return self.known

    def encode_spaced(self, texts: list[str | None]) -> list[bytes]:
        """Ids of whole texts, for tokenizers that put a space with the word after it.

        Such a tokenizer always cuts before a single space between two words,
        so the words can be encoded apart.  Texts are left whole around other
        white space, and where they hold a special token.
        """
        found = []
        for text in texts:
            if not text or self.has_special(text):
                found.append(self.whole(text or ""))
                continue
            pairs = _WHITE_PAIR.search(text)
            first, *words = _SINGLE_SPACE.split(text) if pairs else text.split(" ")
            ids = self.learn(words, " ")
            found.append(self.piece(first) + b"".join(map(ids.__getitem__, words)))
        return found
