"""Long texts are worked on in slices: same results, little memory beside the text.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest

from ledgerspark.llm import language_id, simhash

WORDS = ["oak", "Elm,", "été", "fir.", "yew's", "2024", "²", "日本語", "a-b", "\n", "x" * 70]


@pytest.fixture()
def text():
    rng = random.Random(2)
    return " ".join(rng.choice(WORDS) for _ in range(3_000))


def test_slices_count_the_same_ngrams(text, monkeypatch):
    whole = language_id._gram_counts([text])
    monkeypatch.setattr(language_id, "SLICE_CHARS", 50)
    for found, expected in zip(language_id._gram_counts([text]), whole):
        assert np.array_equal(found, expected)


@pytest.mark.parametrize("words", [1, 3, 200])
def test_slices_give_the_same_fingerprint(text, monkeypatch, words):
    whole = simhash.fingerprint(text, words)
    monkeypatch.setattr(simhash, "SLICE_BYTES", 40)
    assert simhash.fingerprint(text, words) == whole


def test_memory_beside_a_long_text(text):
    long = text * (10_000_000 // len(text))
    for work in (lambda: language_id._gram_counts([long]), lambda: simhash.fingerprint(long)):
        tracemalloc.start()
        work()
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 50_000_000
