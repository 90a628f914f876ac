"""A quality classifier: random-indexing word vectors, pooled per document, feed a
two-layer network whose probabilities are calibrated by a temperature."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconlake.llm.by_value import share, shared
from beaconlake.llm.token_counts import groups_of

# Words share this many vectors by hash, so the vector table has a fixed size.
BUCKETS, SIZE = 1 << 13, 32
# Labelled documents that the network is fitted on, by expectation.
MAX_LABELLED = 20_000
HIDDEN, PASSES, BATCH, RATE, DECAY = 24, 60, 128, 0.01, 1e-4
CACHED_WORDS = 300_000
CHARACTERS_AT_ONCE = 1_000_000
# Runs of letters and digits, and runs of one sign after another, are words; case counts.
WORDS = re.compile(r"\w+|[^\w\s]+")
COLUMNS = [f"d{i}" for i in range(SIZE)]


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Two places and signs per bucket: its sparse random index vector."""
    random = np.random.default_rng(7)
    return random.integers(0, SIZE, (2, BUCKETS)), random.choice([-1.0, 1.0], (2, BUCKETS))


class Buckets:
    """Numbers the words of texts; remembers recent words."""

    def __init__(self):
        self.known: dict[str, int] = {}

    def of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The buckets of all words end to end, and the number of words of each text."""
        words = [WORDS.findall(t) for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        for w in {w for ws in words for w in ws}.difference(self.known):
            self.known[w] = zlib.crc32(w.encode()) % BUCKETS
        sizes = np.array([len(ws) for ws in words], np.int64)
        return np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), np.int64, int(sizes.sum())), sizes


def word_vectors(docs: DataFrame, text: str) -> np.ndarray:
    """Context vectors: for each bucket the sum of its neighbours' index vectors over all texts.

    Every task adds up its own texts; the sums travel as one row per bucket.
    """
    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places, signs = index_vectors()
        buckets, total = Buckets(), np.zeros(BUCKETS * SIZE)
        for batch in batches:
            for group in groups_of(batch["text"].tolist(), CHARACTERS_AT_ONCE):
                ids, sizes = buckets.of(group)
                owner = np.repeat(np.arange(len(sizes)), sizes)
                same = owner[1:] == owner[:-1]
                left, right = ids[:-1][same], ids[1:][same]
                for word, neighbour in ((left, right), (right, left)):
                    for place, sign in zip(places, signs):
                        total += np.bincount(word * SIZE + place[neighbour], sign[neighbour], len(total))
        sums = pd.DataFrame(total.reshape(BUCKETS, SIZE), columns=COLUMNS)
        sums.insert(0, "bucket", range(BUCKETS))
        yield sums[(sums[COLUMNS] != 0).any(axis=1)]

    schema = "bucket int, " + ", ".join(f"{c} double" for c in COLUMNS)
    summed = (docs.where(F.col(text).isNotNull()).select(F.col(text).alias("text")).mapInPandas(contexts, schema)
              .groupBy("bucket").agg(*(F.sum(c).alias(c) for c in COLUMNS)).toPandas())
    vectors = np.zeros((BUCKETS, SIZE), np.float32)
    vectors[summed["bucket"]] = summed[COLUMNS]
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pool(vectors: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Mean and spread of the word vectors of each text, and whether it has words at all."""
    out = np.zeros((len(sizes), 2 * SIZE + 1), np.float32)
    words, end = vectors[ids], 0
    for row, n in zip(out, sizes.tolist()):
        own, end = words[end:end + n], end + n
        if n:
            mean = np.einsum("ij->j", own) / n
            row[:SIZE] = mean
            row[SIZE:-1] = np.sqrt(np.maximum(np.einsum("ij,ij->j", own, own) / n - mean * mean, 0))
            row[-1] = 1
    return out


@dataclass
class Network:
    """Two layers of weights, the scale of their inputs, and the temperature of the result."""
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.layers
        return np.tanh((x - self.centre) / self.scale @ a + b) @ c + d

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray) -> Network:
    """Fit by Adam on four fifths of the rows; the rest sets the temperature.

    Without rows every score is one half; with one label it is that label's rate,
    drawn towards one half.
    """
    random = np.random.default_rng(11)
    width = 2 * SIZE + 1
    rate = (y.sum() + 1) / (len(y) + 2)
    net = Network(np.zeros(width), np.ones(width),
                  [np.zeros((width, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.array(np.log(rate / (1 - rate)))])
    if len(set(y.tolist())) < 2 or len(y) < 10:
        return net
    order = random.permutation(len(y))
    held, used = order[::5], np.delete(order, np.s_[::5])
    net.centre, net.scale = x[used].mean(0), x[used].std(0) + 1e-3
    net.layers[0] = random.normal(0, width ** -0.5, (width, HIDDEN))
    net.layers[2] = random.normal(0, HIDDEN ** -0.5, HIDDEN)
    means, squares, step = [0.0] * 4, [0.0] * 4, 0
    scaled = (x - net.centre) / net.scale
    for _ in range(PASSES):
        for rows in np.array_split(random.permutation(used), max(1, len(used) // BATCH)):
            a, b, c, d = net.layers
            hidden = np.tanh(scaled[rows] @ a + b)
            error = (1 / (1 + np.exp(-np.clip(hidden @ c + d, -30, 30))) - y[rows]) / len(rows)
            inner = np.outer(error, c) * (1 - hidden ** 2)
            slopes = [scaled[rows].T @ inner + DECAY * a, inner.sum(0), hidden.T @ error + DECAY * c, error.sum()]
            step += 1
            for i, slope in enumerate(slopes):
                means[i] = 0.9 * means[i] + 0.1 * slope
                squares[i] = 0.999 * squares[i] + 0.001 * slope ** 2
                net.layers[i] = net.layers[i] - RATE * (means[i] / (1 - 0.9 ** step)) / (
                    np.sqrt(squares[i] / (1 - 0.999 ** step)) + 1e-8)
    logits, sign = net.logits(x[held]), 2 * y[held] - 1
    choices = np.geomspace(0.25, 8, 61)
    net.temperature = float(min(choices, key=lambda t: np.logaddexp(0, -sign * logits / t).mean()))
    return net


def quality_scores(docs: DataFrame, labelled: DataFrame, text: str = "text", label: str = "quality",
                   key: str = "doc_id", threshold: float = 0.3) -> DataFrame:
    """`docs` with `score`, the calibrated probability of label 1, and `predicted`.

    `labelled` holds (key, label) rows to learn from; keys repeat or miss
    freely, and rows with a NULL label are left out. A key that many documents share is learned once. The word vectors come from
    all texts, the network from a sample of at most about MAX_LABELLED
    documents. NULL and empty texts are scored as texts without words. Columns
    of the same names are replaced.
    """
    spark = docs.sparkSession
    vectors = spark.sparkContext.broadcast(word_vectors(docs, text))
    known = labelled.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(key, label).distinct()
    drawn_part = MAX_LABELLED / max(MAX_LABELLED, known.count())
    drawn = known.where(F.pmod(F.xxhash64(F.lit("quality"), key), F.lit(1 << 20)) < drawn_part * (1 << 20)).select(
        F.col(key).alias("key"), F.col(label).cast("double").alias("label"))

    def pooled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buckets = Buckets()
        for batch in batches:
            done = [pool(vectors.value, *buckets.of(group))
                    for group in groups_of(batch["text"].tolist(), CHARACTERS_AT_ONCE)]
            if done:
                yield batch[["key", "label"]].assign(x=list(np.concatenate(done)))

    sample = (docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
              .join(F.broadcast(drawn), "key").withColumn("key", F.xxhash64("key", "label"))
              .mapInPandas(pooled, "key long, label double, x array<float>")
              .groupBy("key").agg(F.min("label").alias("label"), F.min("x").alias("x")).toPandas())
    x = np.array(sample["x"].tolist(), np.float64).reshape(len(sample), 2 * SIZE + 1)
    network = share(spark, fit(x, sample["label"].to_numpy(np.float64)))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        buckets, net = Buckets(), shared(network)
        for batch in batches:
            done = [net.score(pool(vectors.value, *buckets.of(group)))
                    for group in groups_of([t or "" for t in batch], CHARACTERS_AT_ONCE)]
            yield pd.Series(np.concatenate(done) if done else [], dtype="float64")

    return docs.withColumn("score", score(F.col(text).cast("string"))).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
