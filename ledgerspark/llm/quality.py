"""Quality scores from pooled random-indexing word vectors and a small network.

Random indexing gives each word a fixed sparse random vector and sums, for each
word, the random vectors of the words around it.  A document is the mean of its
words' vectors.  A network with one hidden layer turns that mean into a score,
and a temperature fitted on examples it has not seen makes the scores usable as
probabilities.

Fitting uses a bounded sample of labelled documents and runs in memory;
scoring reads every document in parallel.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.batches import bounded_sample, text_blocks

#: A model is fitted on a hash sample of at most so much text per label.
SAMPLE_DOCUMENTS = 4_000
SAMPLE_CHARS = 16_000_000
DIMENSIONS = 64
HIDDEN = 32
CONTEXT = 2
LEAST_COUNT = 20
_REPEAT = "\trepeat"
_CACHED_WORDS = 400_000


def word_shape(word: str) -> str:
    """What a rare word looks like: letters by case, digits, and its other signs.

    Runs of one kind are written once, so ``Thion,###`` becomes ``\\tAa,#``.
    """
    kinds = [
        "A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c for c in word
    ]
    return "\t" + re.sub(r"(.)\1+", r"\1", "".join(kinds), flags=re.DOTALL)


class Vocabulary:
    """Numbers for frequent words, for the shapes of rare ones, and for repeats."""

    def __init__(self, texts: list[str]):
        words = Counter(word for text in texts for word in text.split())
        shapes: Counter[str] = Counter()
        for word, n in words.items():
            if n < LEAST_COUNT:
                shapes[word_shape(word)] += n
        names = [w for w, n in words.items() if n >= LEAST_COUNT]
        names += [s for s, n in shapes.items() if n >= LEAST_COUNT]
        self.numbers = {name: i for i, name in enumerate(["\tother", _REPEAT, *sorted(names)])}
        self.cache: dict[str, int] = {}

    def __len__(self) -> int:
        return len(self.numbers)

    def __getstate__(self) -> dict:
        return {"numbers": self.numbers, "cache": {}}

    def _number(self, word: str) -> int:
        found = self.numbers.get(word)
        return self.numbers.get(word_shape(word), 0) if found is None else found

    def encode(self, text: str | None) -> np.ndarray:
        """One number per word; a word equal to the one before counts as a repeat."""
        words = (text or "").split()
        if len(self.cache) > _CACHED_WORDS:
            self.cache.clear()
        cache = self.cache
        for word in set(words).difference(cache):
            cache[word] = self._number(word)
        numbers = np.fromiter(map(cache.__getitem__, words), np.int32, len(words))
        if len(words) > 1:
            same = np.fromiter(map(eq, words[1:], words), bool, len(words) - 1)
            numbers[1:][same] = 1
        return numbers


def word_vectors(encoded: list[np.ndarray], words: int, rng: np.random.Generator) -> np.ndarray:
    """Unit vectors: the sum of the random index vectors around each word."""
    index = rng.choice([-1.0, 0.0, 1.0], (words, DIMENSIONS), p=[0.05, 0.9, 0.05])
    vectors = np.zeros((words, DIMENSIONS))
    for numbers in encoded:
        around = np.zeros((len(numbers), DIMENSIONS))
        known = index[numbers]
        for step in range(1, CONTEXT + 1):
            around[step:] += known[:-step]
            around[:-step] += known[step:]
        np.add.at(vectors, numbers, around)
    vectors += index  # keeps apart words that share their contexts
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(
        np.float32
    )


def pool(encoded: list[np.ndarray], vectors: np.ndarray) -> np.ndarray:
    """Mean word vector of each document; zeros for one without words."""
    out = np.zeros((len(encoded), vectors.shape[1]))
    for row, numbers in enumerate(encoded):
        if len(numbers):
            out[row] = vectors[numbers].mean(axis=0)
    return out


@dataclass
class QualityModel:
    vocabulary: Vocabulary
    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        hidden = np.maximum((pooled - self.centre) / self.spread @ w1 + b1, 0)
        return (hidden @ w2 + b2)[:, 0]

    def score(self, texts: list[str | None]) -> np.ndarray:
        pooled = pool([self.vocabulary.encode(t) for t in texts], self.vectors)
        return _sigmoid(self.logits(pooled) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def _train(x: np.ndarray, y: np.ndarray, rng: np.random.Generator) -> list[np.ndarray]:
    """Adam on the log loss with a little weight decay, in shuffled batches."""
    layers = [
        rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], HIDDEN)),
        np.zeros(HIDDEN),
        rng.normal(0, (1 / HIDDEN) ** 0.5, (HIDDEN, 1)),
        np.zeros(1),
    ]
    first, second = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    step = 0
    for _ in range(60):
        order = rng.permutation(len(x))
        for at in range(0, len(x), 128):
            rows = order[at : at + 128]
            w1, b1, w2, b2 = layers
            hidden = np.maximum(x[rows] @ w1 + b1, 0)
            error = (_sigmoid((hidden @ w2 + b2)[:, 0]) - y[rows])[:, None] / len(rows)
            back = error @ w2.T * (hidden > 0)
            slopes = [x[rows].T @ back, back.sum(0), hidden.T @ error, error.sum(0)]
            step += 1
            for i, slope in enumerate(slopes):
                slope = slope + 1e-4 * layers[i]
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                rate = 3e-3 * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
                layers[i] = layers[i] - rate * first[i] / (second[i] ** 0.5 + 1e-8)
    return layers


def _temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the logits with the smallest log loss."""
    choices = np.geomspace(0.25, 8, 60)
    chance = _sigmoid(logits[None] / choices[:, None])
    loss = -np.where(y[None] == 1, np.log(chance + 1e-12), np.log(1 - chance + 1e-12)).mean(1)
    return float(choices[loss.argmin()])


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_chars: int = SAMPLE_CHARS,
) -> QualityModel | None:
    """Fit on documents labelled 1 (good) or 0; None where either label is missing.

    ``labels`` has ``key`` and ``label``.  At most about ``sample_documents`` rows
    and ``sample_chars`` characters of each label are used, chosen by a hash of
    ``key``.  Rows with another label or none teach nothing.  A fifth of the
    sample is kept from training and sets the temperature.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).alias("label"))
    known = known.where("label in (0, 1)")
    totals = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    if len(totals) < 2:
        return None
    few = bounded_sample(known, "label", "key", sample_documents)
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    sample = bounded_sample(
        texts.join(F.broadcast(few), "key"),
        "label",
        "key",
        sample_documents,
        F.length("text"),
        sample_chars,
        salt="length",
    )
    found = sorted(sample.collect(), key=lambda r: (str(r.key), r.text or ""))
    y = np.array([float(r.label) for r in found])
    if len(set(y)) < 2:
        return None
    # Each label's share of the sample may differ from its share of all rows.
    drawn = {label: float((y == label).sum()) for label in totals}
    shift = np.log(totals[1] / totals[0]) - np.log(drawn[1] / drawn[0])
    rng = np.random.default_rng(7)
    vocabulary = Vocabulary([r.text or "" for r in found])
    encoded = [vocabulary.encode(r.text) for r in found]
    vectors = word_vectors(encoded, len(vocabulary), rng)
    x = pool(encoded, vectors)
    held = np.arange(len(x)) % 5 == 4
    if len(set(y[~held])) < 2 or not held.any():
        held[:] = False
    centre, spread = x[~held].mean(0), x[~held].std(0) + 1e-6
    layers = _train((x[~held] - centre) / spread, y[~held], rng)
    layers[3] = layers[3] + shift
    model = QualityModel(vocabulary, vectors, centre, spread, layers)
    if held.any():
        model.temperature = _temperature(model.logits(x[held]), y[held])
    return model


def score_quality(
    documents: DataFrame, model: QualityModel | None, text: str = "text"
) -> DataFrame:
    """``documents`` with ``score`` added (or replaced): the chance of label 1.

    A null text counts as empty, and an empty one is scored like any other.
    Without a model every score is 0.5.  Every row is kept, repeated ones too.
    """
    kept = documents.drop("score")
    shared = kept.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "_text"):
            texts = block.column("_text").to_pylist()
            found = np.full(len(texts), 0.5) if shared.value is None else shared.value.score(texts)
            columns = [c for c, name in zip(block.columns, block.schema.names) if name != "_text"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found)], names)

    names = [*kept.columns, "score"]
    return kept.withColumn("_text", F.col(text)).mapInArrow(score, kept.schema.add("score", "double"))
