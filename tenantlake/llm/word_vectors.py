"""A quality classifier on word vectors made by random indexing.

Every word has a fixed random index vector with two entries.  Adding up the index
vectors of its neighbours over the whole corpus gives the word's own vector, so
words used in the same surroundings come out alike.  A text is described by the
mean and spread of its words' vectors, and a network of two layers, fitted on
labelled texts, turns that into a probability.  A temperature, set on texts that
the network did not learn from, keeps it from being too sure.

Words are numbered by a hash into ``WORDS`` rows, so the table of vectors has the
same size for every corpus and no word is left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS, SIZE = 1 << 15, 64
# Words on either side of a word that count as its surroundings.
REACH = 2
# Runs of letters and digits, and runs of other signs; upper and lower case are different words.
TOKEN = re.compile(rb"[0-9A-Za-z_\x80-\xff]+|[^0-9A-Za-z_\x80-\xff\s]+")
FEATURES = 2 * SIZE + 1


def word_rows(text: str | None) -> np.ndarray:
    """The row of each word of the text; row 0 is kept for the border between texts."""
    found = TOKEN.findall((text or "").encode())
    return np.fromiter(map(crc32, found), np.int64, len(found)) % (WORDS - 1) + 1


def index_vectors(seed: int = 13) -> tuple[np.ndarray, np.ndarray]:
    """Two positions and signs for every row: all that is not zero in its index vector."""
    rng = np.random.default_rng(seed)
    return rng.integers(0, SIZE, (2, WORDS)), rng.choice([-1.0, 1.0], (2, WORDS))


def add_surroundings(total: np.ndarray, rows: np.ndarray, index: tuple[np.ndarray, np.ndarray]) -> None:
    """Add to each word's row of ``total`` the index vectors of its neighbours."""
    for reach in range(1, REACH + 1):
        for word, other in ((rows[reach:], rows[:-reach]), (rows[:-reach], rows[reach:])):
            inside = (word > 0) & (other > 0)
            for place, sign in zip(*index):
                total += np.bincount(word[inside] * SIZE + place[other[inside]], sign[other[inside]], total.size)


def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's share of all word vectors: one row for each hashed word that it met."""
    index, total, waiting, length = index_vectors(), np.zeros(WORDS * SIZE), [], 0
    border = np.zeros(REACH, np.int64)
    for batch in batches:
        for text in batch.column(0):
            waiting += [word_rows(text.as_py()), border]
            length += len(waiting[-2])
            if length > 1 << 20:
                add_surroundings(total, np.concatenate(waiting), index)
                waiting, length = [], 0
    if waiting:
        add_surroundings(total, np.concatenate(waiting), index)
    total = total.reshape(WORDS, SIZE)
    met = np.flatnonzero(total.any(axis=1))
    for part in np.array_split(met, max(1, len(met) // 4096)):
        vectors = pa.FixedSizeListArray.from_arrays(pa.array(total[part].astype(np.int64).ravel()), SIZE)
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), vectors.cast(pa.list_(pa.int64()))], ["word", "vector"])


def learn_word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit vectors of all words of the corpus: ``WORDS`` rows of ``SIZE`` numbers.

    The sums are of whole numbers, so the order of the texts makes no difference.
    """
    sums = [F.sum(F.col("vector")[i]).alias(f"v{i}") for i in range(SIZE)]
    rows = docs.select("text").mapInArrow(surroundings, "word int, vector array<bigint>").groupBy("word").agg(*sums).toArrow()
    table = np.zeros((WORDS, SIZE))
    if len(rows):
        table[rows["word"].to_numpy()] = np.stack([rows[f"v{i}"].to_numpy() for i in range(SIZE)], axis=1)
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)).astype(np.float32)


def pooled(text: str | None, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of the text's word vectors, and how long it is; all zero without words."""
    rows = word_rows(text)
    if not len(rows):
        return np.zeros(FEATURES, np.float32)
    mean, square = np.zeros(SIZE), np.zeros(SIZE)
    for start in range(0, len(rows), 1 << 16):
        part = vectors[rows[start:start + (1 << 16)]]
        mean += part.sum(axis=0)
        square += np.einsum("ij,ij->j", part, part)
    mean /= len(rows)
    return np.concatenate([mean, np.sqrt(np.maximum(square / len(rows) - mean * mean, 0)), [np.log1p(len(rows)) / 10]]).astype(np.float32)


@dataclass
class Network:
    """Two layers of weights, the scale of their inputs, and the temperature that the result is divided by."""

    centre: np.ndarray
    scale: np.ndarray
    first: np.ndarray
    second: np.ndarray
    temperature: float = 1.0

    def layers(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = np.hstack([(x - self.centre) / self.scale, np.ones((len(x), 1))])
        hidden = np.hstack([np.tanh(x @ self.first), np.ones((len(x), 1))])
        return x, hidden, hidden @ self.second

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.layers(x)[2] / self.temperature, -500, 500)))


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60, seed: int = 7) -> Network:
    """Learn from the rows ``x`` with labels ``y`` (0 or 1); every fifth row only sets the temperature.

    Without rows of both labels the probability is that of the label seen, or a half.
    """
    rng = np.random.default_rng(seed)
    net = Network(x.mean(axis=0) if len(x) else np.zeros(x.shape[1]), x.std(axis=0) + 1e-3 if len(x) else np.ones(x.shape[1]),
                  rng.standard_normal((x.shape[1] + 1, hidden)) / np.sqrt(x.shape[1]), np.zeros(hidden + 1))
    if len(set(y.tolist())) < 2:
        net.second[-1] = np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))
        return net
    aside = np.arange(len(x)) % 5 == 4
    learn, weights = np.flatnonzero(~aside), (net.first, net.second)
    steps, squares, t = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        rng.shuffle(learn)
        for rows in np.array_split(learn, -(-len(learn) // 512)):
            t += 1
            inputs, inner, result = net.layers(x[rows])
            wrong = (1 / (1 + np.exp(-np.clip(result, -500, 500))) - y[rows]) / len(rows)
            back = np.outer(wrong, net.second[:-1]) * (1 - inner[:, :-1] ** 2)
            for w, slope, step, square in zip(weights, (inputs.T @ back, inner.T @ wrong), steps, squares):
                slope += 1e-4 * w
                step += 0.1 * (slope - step)
                square += 0.001 * (slope * slope - square)
                w -= 0.01 * (step / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.999 ** t)) + 1e-8)
    if aside.any():
        result, truth = net.layers(x[aside])[2], 2 * y[aside] - 1
        net.temperature = float(min(np.geomspace(0.5, 20, 60), key=lambda t: np.logaddexp(0, -truth * result / t).sum()))
    return net


def fit_quality(labelled: DataFrame, vectors: np.ndarray) -> Network:
    """Learn from ``text, quality``; the labelled texts' features come to the driver, so their number must be bounded."""
    shared = labelled.sparkSession.sparkContext.broadcast(vectors)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [pooled(t.as_py(), shared.value) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("quality"), pa.array(rows, pa.list_(pa.float32()))],
                                             ["key", "quality", "features"])

    rows = labelled.select("text", F.xxhash64("text").alias("key"), F.col("quality").cast("int").alias("quality")).mapInArrow(
        described, "key bigint, quality int, features array<float>").toArrow()
    # A fixed order makes the fit repeatable on any number of partitions.
    rows = rows.sort_by([("key", "ascending"), ("quality", "ascending")])
    x = rows["features"].combine_chunks().flatten().to_numpy().reshape(-1, FEATURES) if len(rows) else np.zeros((0, FEATURES))
    return fit_network(x.astype(float), (rows["quality"].to_numpy() > 0).astype(float))


def score_quality(docs: DataFrame, vectors: np.ndarray, network: Network) -> DataFrame:
    """Add ``__probability``: the chance that each whole text is of good quality.

    Texts without a word, null ones included, are of no use and get 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vectors, network))

    @F.arrow_udf("double")
    def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table, net = shared.value
        for texts in batches:
            x = np.array([pooled(t.as_py(), table) for t in texts]).reshape(-1, FEATURES)
            yield pa.array(np.where(x[:, -1] > 0, net.probability(x), 0.0))

    return docs.withColumn("__probability", judged("text"))
