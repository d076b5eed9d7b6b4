"""A quality score for texts from random-indexing word vectors and a small network.

Each word has a fixed sparse vector of a few +1 and -1, which follows from its hash.  A
frequent word's meaning is the sum of the fixed vectors of the words around it over the
whole corpus: one pass of counting, and exact sums in any order.  A rare word, met too
seldom to tell its meaning, keeps its fixed vector, so no two words share one.  A
document is pooled from its words' vectors, and a network of two layers, trained on
labelled documents, turns that into a probability, which a temperature fits to held-back
labels.

Words and punctuation marks are separate, and upper case counts, because both tell
prose from debris.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.llm.hashed_words import WORDS_AND_MARKS, Words, chunks, hash_words
from larkspur.llm.texts import column, map_texts
from larkspur.session import run_folder

#: Numbers in a vector.
SIZE = 32

#: A word is frequent if it is at least one in FREQUENT words of the corpus; there can be no more such words than that.
FREQUENT = 1 << 16

#: Places of a fixed vector that are not 0, and words to either side that count as near.
_PLACES = 4
_NEAR = 2


class WordVectors(NamedTuple):
    """Hashes of the frequent words, ascending, and the unit vector of each."""

    hashes: np.ndarray
    vectors: np.ndarray

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        """The row of each word's vector, or -1 if the word is rare."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, -1)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """The vector of each word."""
        rows = self.rows(hashes)
        rare = np.flatnonzero(rows < 0)
        out = self.vectors[rows] if len(self.vectors) else np.zeros((len(hashes), SIZE), np.float32)
        out[rare] = 0
        for place in range(_PLACES):
            at, sign = _fixed(hashes[rare], place)
            out[rare, at] += sign / np.float32(np.sqrt(_PLACES))
        return out


def _fixed(hashes: np.ndarray, place: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the fixed vectors of words have their ``place``-th entry, and its sign."""
    at = (hashes >> np.uint64(8 * place)) & np.uint64(SIZE - 1)
    sign = (hashes >> np.uint64(8 * place + 7) & np.uint64(1)).astype(np.float32) * 2 - 1
    return at.astype(np.int64), sign


class QualityModel(NamedTuple):
    """Word vectors, scaling of the pooled features, and the network."""

    words: WordVectors
    center: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Calibrated probability of label 1 for rows of pooled features."""
        layer = np.tanh((features - self.center) / self.scale @ self.hidden + self.hidden_bias)
        return 1 / (1 + np.exp(-np.clip((layer @ self.out + self.out_bias) / self.temperature, -30, 30)))


def _words(texts: pa.Array) -> Words:
    return hash_words(texts, WORDS_AND_MARKS, fold_case=False)


def frequent_words(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Hashes of the words that are at least one in FREQUENT of all words, ascending."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in chunks(batch.column(0)):
                found, counts = np.unique(_words(texts).hashes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], names=["word", "n"])

    folder = run_folder(docs.sparkSession, "word-counts")
    (docs.select(column(text).cast("string")).mapInArrow(count, "word long, n long")
     .groupBy("word").agg(F.sum("n").alias("n")).write.parquet(folder))
    counts = docs.sparkSession.read.parquet(folder)
    total = counts.agg(F.sum("n")).first()[0] or 0
    frequent = counts.where(F.col("n") >= total / FREQUENT).select("word").collect()
    return np.sort(np.array([r["word"] for r in frequent], np.int64).view(np.uint64))


def word_vectors(docs: DataFrame, text: str = "text") -> WordVectors:
    """Vectors of the frequent words, from the neighbours of every one of them in ``docs``."""
    names = [f"v{i}" for i in range(SIZE)]
    frequent = WordVectors(frequent_words(docs, text), np.zeros((0, SIZE), np.float32))
    size = len(frequent.hashes) * SIZE

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size)
        for batch in batches:
            for _, texts in chunks(batch.column(0)):
                words = _words(texts)
                rows = frequent.rows(words.hashes)
                owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
                entries = [_fixed(words.hashes, place) for place in range(_PLACES)]
                for step in range(1, _NEAR + 1):
                    together = owner[step:] == owner[:-step]
                    for word, near in ((slice(None, -step), slice(step, None)), (slice(step, None), slice(None, -step))):
                        met = together & (rows[word] >= 0)
                        start = rows[word][met] * SIZE
                        for at, sign in entries:
                            sums += np.bincount(start + at[near][met], sign[near][met], size)
        table = sums.reshape(-1, SIZE)
        used = np.flatnonzero(table.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(c) for c in table[used].T)],
                                         names=["row", *names])

    found = (docs.select(column(text).cast("string"))
             .mapInArrow(count, "row long, " + ", ".join(f"{n} double" for n in names))
             .groupBy("row").agg(*(F.sum(n).alias(n) for n in names)).toPandas())
    vectors = np.zeros((len(frequent.hashes), SIZE), np.float32)
    vectors[found["row"].to_numpy(int)] = found[names].to_numpy()
    return frequent._replace(vectors=vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9))


def pooled(texts: pa.Array, vectors: WordVectors) -> np.ndarray:
    """Features of each text: its words' mean vector, their spread, and how neighbours agree."""
    hashes, first = _words(texts)
    out = np.zeros((len(texts), 3 * SIZE), np.float32)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        words = vectors.of(hashes)
        starts, counts = first[full], np.diff(first)[full, None]
        after = np.concatenate((words[1:], words[-1:]))
        after[first[full + 1] - 1] = words[first[full + 1] - 1]  # a last word is its own neighbour
        mean = np.add.reduceat(words, starts) / counts
        out[full, :SIZE] = mean
        out[full, SIZE:2 * SIZE] = np.sqrt(np.maximum(np.add.reduceat(words * words, starts) / counts - mean ** 2, 0))
        out[full, 2 * SIZE:] = np.add.reduceat(words * after, starts) / counts
    return out


def train(features: np.ndarray, labels: np.ndarray, words: WordVectors, *, units: int = 32, rounds: int = 600,
          decay: float = 1e-3, seed: int = 5) -> QualityModel:
    """Fit the network to four fifths of the rows, and the temperature to the rest."""
    random = np.random.default_rng(seed)
    center, scale = features.mean(0), features.std(0) + 1e-3
    order = random.permutation(len(features))
    held, used = np.split(order, [len(order) // 5])
    inputs, wanted = ((features - center) / scale)[used], labels[used]
    weights = [random.normal(0, 1 / np.sqrt(inputs.shape[1]), (inputs.shape[1], units)), np.zeros(units),
               random.normal(0, 1 / np.sqrt(units), units), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, rounds + 1):
        batch = random.integers(0, len(inputs), 512)
        x, y = inputs[batch], wanted[batch]
        layer = np.tanh(x @ weights[0] + weights[1])
        off = (1 / (1 + np.exp(-np.clip(layer @ weights[2] + weights[3], -30, 30))) - y) / len(batch)
        back = np.outer(off, weights[2]) * (1 - layer ** 2)
        slopes = [x.T @ back + decay * weights[0], back.sum(0), layer.T @ off + decay * weights[2], off.sum(keepdims=True)]
        for w, slope, m, v in zip(weights, slopes, first, second):
            m += 0.1 * (slope - m)
            v += 0.001 * (slope ** 2 - v)
            w -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    model = QualityModel(words, center, scale, weights[0], weights[1], weights[2], float(weights[3][0]), 1.0)

    def loss(temperature: float) -> float:
        p = np.clip(model._replace(temperature=temperature).probabilities(features[held]), 1e-6, 1 - 1e-6)
        return -float(np.mean(labels[held] * np.log(p) + (1 - labels[held]) * np.log(1 - p)))

    return model._replace(temperature=min(np.geomspace(0.25, 8, 41), key=loss)) if len(held) else model


def fit_quality(docs: DataFrame, labels: DataFrame, *, sample: int = 20_000, text: str = "text", key: str = "doc_id",
                label: str = "quality") -> QualityModel:
    """Learn to tell label 1 from label 0 by the texts of ``docs``.

    Word vectors come from every text.  The network is trained on up to ``sample``
    labelled documents, drawn by a hash of their keys.  Rows of ``labels`` without a
    key or label are passed over; a key labelled more than once counts with its mean.
    Without any labelled document every text scores one half.
    """
    vectors = word_vectors(docs, text)
    drawn = (labels.where(column(key).isNotNull() & column(label).isNotNull())
             .groupBy(column(key).alias("_key_")).agg(F.avg(column(label)).alias("_label_"))
             .orderBy(F.xxhash64("_key_"), "_key_").limit(sample))
    labelled = docs.withColumn("_key_", column(key)).join(F.broadcast(drawn), "_key_")
    rows = map_texts(labelled, text, ["_key_", "_label_"], "features binary",
                     lambda texts: [[row.tobytes() for row in pooled(texts, vectors)]]).toPandas()
    if rows.empty:
        return QualityModel(vectors, np.zeros(1), np.ones(1), np.zeros((3 * SIZE, 1)), np.zeros(1), np.zeros(1), 0.0, 1.0)
    rows = rows.sort_values(["_key_", "features"])
    features = np.frombuffer(b"".join(rows["features"]), np.float32).reshape(len(rows), -1).astype(float)
    return train(features, rows["_label_"].to_numpy(float), vectors)


def score_quality(docs: DataFrame, model: QualityModel, *, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
                  ) -> DataFrame:
    """``keep`` columns and ``score``, the probability of label 1, of every text.

    Null and empty texts have no words and get the score of all-zero features.
    """
    return map_texts(docs, text, keep, "score double",
                     lambda texts: [model.probabilities(pooled(texts, model.words).astype(float))])
