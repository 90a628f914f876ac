"""A hidden Markov language model trained by Baum-Welch over all partitions.

States emit word classes: every frequent word is a class of its own, the others
share classes by their ending. A word's probability within its class comes from
its exact count, so the model tells any two words apart while its tables keep a
fixed size.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from beaconlake.fs import ensure_checkpoint_dir
from beaconlake.llm.by_value import share, shared
from beaconlake.llm.token_counts import groups_of

STATES = 8
# Words with a class of their own, classes of word endings, and words whose counts each task keeps at hand.
OWN, ENDINGS, AT_HAND = 4096, 2048, 100_000
CLASSES = OWN + ENDINGS
# Baum-Welch steps; each reads all training texts.
STEPS = 6
# In training, texts are cut into sequences of so many tokens. Scores run over whole texts.
SEQUENCE = 256
END = b""
CHARACTERS_AT_ONCE = 4_000_000
SEQUENCES_AT_ONCE = 2048
COUNTED_AT_ONCE = 400_000
COLUMNS = [f"s{i}" for i in range(STATES)]


def tokens_of(text: str | None) -> list[bytes]:
    """Words with A-Z in lower case, then one end."""
    return [*(text or "").encode().lower().split(), END]


def word_counts(training: DataFrame, text: str) -> DataFrame:
    """(`word`, `n`, `class`) over all training texts; tasks count their own words first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"word": pa.array(found, pa.binary()),
                                               "n": pa.array(found.values(), pa.int64())})
        for batch in batches:
            for t in batch["text"]:
                found.update(tokens_of(t.as_py()))
                if len(found) > COUNTED_AT_ONCE:
                    yield rows()
                    found.clear()
        yield rows()

    own = F.pmod(F.crc32(F.expr("substring(word, greatest(length(word) - 2, 1), 3)")), F.lit(ENDINGS)) + OWN
    return (training.select(F.col(text).alias("text")).mapInArrow(count, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).withColumn("class", own.cast("int")))


def frequent_words(counts: DataFrame) -> list[Row]:
    """The most frequent words, AT_HAND at most, by falling count.

    A histogram of the counts' sizes, some hundred rows, gives the least count
    that leaves few enough words, so tasks send no others.
    """
    size = F.floor(F.log2("n") * 16)
    least, words = None, 0
    for r in counts.groupBy(size.alias("size")).agg(F.min("n").alias("n"), F.count("*").alias("words")).orderBy(
            F.desc("size")).collect():
        words += r["words"]
        if words > AT_HAND:
            break
        least = r["n"]
    chosen = counts.where(F.col("n") >= least).collect() if least else []
    return sorted(chosen, key=lambda r: (-r["n"], bytes(r["word"])))


@dataclass
class Frequent:
    """The most frequent words with their classes and counts."""
    words: list[bytes]
    classes: np.ndarray
    counts: np.ndarray


class Codes:
    """Numbers words: frequent ones by rank, others by their ending's class.

    `classes` and `logs` give the class and log10(count + 1) of each number;
    the logs of other words are 0, as their counts are not at hand.
    """

    def __init__(self, frequent: Frequent):
        self.words = pa.array(frequent.words, pa.binary())
        self.rare = len(self.words)
        self.classes = np.r_[frequent.classes, OWN + np.arange(ENDINGS)].astype(np.int64)
        self.logs = np.r_[np.log10(frequent.counts + 1.0), np.zeros(ENDINGS)]

    def of(self, words: list[bytes]) -> np.ndarray:
        """The number of each word; each distinct word and each distinct ending is looked up once."""
        found = pa.array(words, pa.binary()).dictionary_encode()
        ranks = pc.fill_null(pc.index_in(found.dictionary, self.words), -1).to_numpy()
        endings = pc.binary_slice(found.dictionary, -3).dictionary_encode()
        hashed = np.array([zlib.crc32(e) % ENDINGS for e in endings.dictionary.to_pylist()], np.int64)
        numbers = np.where(ranks < 0, self.rare + hashed[endings.indices.to_numpy()], ranks)
        return numbers[found.indices.to_numpy()]


class Model:
    """Start, transition and emission probabilities; emissions have one row per class."""

    def __init__(self, start: np.ndarray, moves: np.ndarray, emits: np.ndarray):
        self.start, self.moves, self.emits = start, moves, emits

    @classmethod
    def first(cls, shares: np.ndarray) -> Model:
        """States that tend to last and favour different words."""
        random = np.random.default_rng(5)
        moves = np.full((STATES, STATES), 0.1 / max(1, STATES - 1))
        np.fill_diagonal(moves, 0.9)
        emits = shares[:, None] * random.gamma(1.0, 1.0, (len(shares), STATES))
        return cls(np.full(STATES, 1 / STATES), moves, emits / emits.sum(0))

    @classmethod
    def from_counts(cls, start: np.ndarray, moves: np.ndarray, emits: np.ndarray, shares: np.ndarray) -> Model:
        """Expected counts as probabilities, drawn a little towards even moves and the overall shares."""
        start, moves, emits = start + 0.1, moves + 0.1, emits + 10 * shares[:, None]
        return cls(start / start.sum(), moves / moves.sum(1, keepdims=True), emits / emits.sum(0))


def _by_length(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Longest first: the order, where each sequence starts, and how many reach each step."""
    order = np.argsort(-lengths, kind="stable")
    starts = np.cumsum(np.r_[0, lengths[:-1]])[order]
    return order, starts, np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")


def log_likelihoods(model: Model, classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """log10 probability of each class sequence, by the forward recursion scaled at every step."""
    order, starts, active = _by_length(lengths)
    # A row for each state, so that every operation runs over long rows.
    emits, back = np.ascontiguousarray(model.emits.T), np.ascontiguousarray(model.moves.T)
    result = np.zeros(len(lengths))
    state = np.tile(model.start[:, None], len(lengths))
    for step, n in enumerate(active):
        now = state if step == 0 else back @ state[:, :n]
        now = now * emits.take(classes[starts[:n] + step], axis=1)
        scale = now.sum(0)
        state = now / scale
        result[:n] += np.log10(scale)
    out = np.empty(len(lengths))
    out[order] = result
    return out


def expected_counts(model: Model, classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Baum-Welch counts: a row for each class, then one for each state moved from, then one for starts."""
    _, starts, active = _by_length(lengths)
    # Tokens of the same step lie side by side, a row for each state, so that every operation runs over long rows.
    ends = np.cumsum(active)
    spans = [slice(end - n, end) for end, n in zip(ends, active)]
    classes = classes[np.concatenate([starts[:n] + step for step, n in enumerate(active)])]
    emits = np.take(np.ascontiguousarray(model.emits.T), classes, axis=1)
    forward, back = np.empty_like(emits), np.ascontiguousarray(model.moves.T)
    before = np.tile(model.start[:, None], len(lengths))
    for step, (n, at) in enumerate(zip(active, spans)):
        now = (before[:, :n] if step == 0 else back @ before[:, :n]) * emits[:, at]
        scale = now.sum(0)
        before = forward[:, at] = now / scale
        emits[:, at] /= scale
    moves, after = np.zeros((STATES, STATES)), np.ones((STATES, len(lengths)))
    for step in reversed(range(len(active))):
        n, at = active[step], spans[step]
        later = after[:, :n] * emits[:, at]
        # From here on `emits` holds the share of each state in each token.
        emits[:, at] = forward[:, at] * after[:, :n]
        if step:
            earlier = forward[:, spans[step - 1]][:, :n]
            moves += earlier @ later.T
            after[:, :n] = model.moves @ later
    found = [np.bincount(classes, share, CLASSES) for share in emits]
    return np.concatenate([np.stack(found, 1), moves * model.moves, emits[:, :len(lengths)].sum(1)[None]])


def class_sequences(training: DataFrame, text: str, frequent: Broadcast) -> DataFrame:
    """(`classes`): the word classes of all texts, two bytes each, cut into sequences."""
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = Codes(shared(frequent))
        for batch in batches:
            for group in groups_of(batch["text"].tolist(), CHARACTERS_AT_ONCE):
                words = [tokens_of(t) for t in group]
                classes = codes.classes[codes.of(list(chain.from_iterable(words)))].astype(np.uint16)
                ends = np.cumsum([len(ws) for ws in words]).tolist()
                yield pd.DataFrame({"classes": [classes[i:min(i + SEQUENCE, end)].tobytes() for start, end in
                                                zip([0, *ends], ends) for i in range(start, end, SEQUENCE)]})

    return training.select(F.coalesce(text, F.lit("")).alias("text")).mapInPandas(encode, "classes binary")


def train(training: DataFrame, text: str, frequent: Broadcast, shares: np.ndarray) -> Model:
    """Baum-Welch: tasks add up expected counts, Spark sums them, each step makes a new model."""
    spark, model = training.sparkSession, Model.first(shares)
    sequences = class_sequences(training, text, frequent).checkpoint()
    for _ in range(STEPS):
        now = share(spark, model)

        def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total, current = np.zeros((CLASSES + STATES + 1, STATES)), shared(now)
            for batch in batches:
                for i in range(0, len(batch), SEQUENCES_AT_ONCE):
                    group = batch["classes"].iloc[i:i + SEQUENCES_AT_ONCE].tolist()
                    classes = np.frombuffer(b"".join(group), np.uint16).astype(np.int64)
                    total += expected_counts(current, classes, np.array([len(s) // 2 for s in group]))
            out = pd.DataFrame(total, columns=COLUMNS)
            out.insert(0, "row", range(len(total)))
            yield out[total.any(axis=1)]

        summed = (sequences.mapInPandas(expect, "row int, " + ", ".join(f"{c} double" for c in COLUMNS))
                  .groupBy("row").agg(*(F.sum(c).alias(c) for c in COLUMNS)).toPandas())
        counts = np.zeros((CLASSES + STATES + 1, STATES))
        counts[summed["row"]] = summed[COLUMNS]
        model = Model.from_counts(counts[-1], counts[CLASSES:-1] * 1.0, counts[:CLASSES], shares)
    return model


def sequence_scores(docs: DataFrame, training: DataFrame, text: str = "text",
                    columns: Sequence[str] | None = None) -> DataFrame:
    """`docs`, or only the given columns of it, with `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score`.

    `score` is the model's exact log10 probability of the whole text,
    `base_score` that of a unigram model with one added to each count; both
    give one unseen word a share in each of their tables. NULL texts are empty
    and hold the end alone. Without training texts all counts are zero.
    Equal rows get equal scores. Columns of the same names are replaced.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    counts = word_counts(training, text).checkpoint()
    top = frequent_words(counts)
    frequent = share(spark, Frequent(
        [bytes(r["word"]) for r in top], np.array([i if i < OWN else r["class"] for i, r in enumerate(top)], np.int64),
        np.array([r["n"] for r in top], np.int64)))
    # Tokens and distinct words of each class; words with a class of their own leave their ending's.
    n, distinct = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        n[r["class"]], distinct[r["class"]] = r["n"], r["words"]
    total, vocabulary = int(n.sum()), int(distinct.sum())
    for i, r in enumerate(top[:OWN]):
        n[i] = r["n"]
        n[r["class"]] -= r["n"]
        distinct[r["class"]] -= 1
    shares = (n + 1) / (n + 1).sum()
    model = share(spark, train(training, text, frequent, shares))
    rest = np.log10(n + distinct + 1)
    unigram = float(np.log10(total + vocabulary + 1))
    tables = spark.sparkContext.broadcast(rest)

    @F.pandas_udf("n_tokens long, n_near long, near double, near_base double, rare array<binary>")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codes, trained = Codes(shared(frequent)), shared(model)
        within = np.where(codes.classes < OWN, 0.0, codes.logs - tables.value[codes.classes])
        for batch in batches:
            out = []
            for group in groups_of([t or "" for t in batch], CHARACTERS_AT_ONCE):
                words = [tokens_of(t) for t in group]
                lengths = np.array([len(ws) for ws in words])
                starts = np.cumsum(np.r_[0, lengths[:-1]])
                flat = list(chain.from_iterable(words))
                numbers = codes.of(flat)
                scores = log_likelihoods(trained, codes.classes[numbers], lengths)
                scores += np.add.reduceat(within[numbers], starts)
                far = np.flatnonzero(numbers >= codes.rare)
                cuts = np.searchsorted(far, np.r_[starts, len(flat)]).tolist()
                rare = [flat[i] for i in far.tolist()]
                out.append(pd.DataFrame({
                    "n_tokens": lengths, "n_near": lengths - np.diff(cuts), "near": scores,
                    "near_base": np.add.reduceat(codes.logs[numbers], starts),
                    "rare": [rare[a:b] for a, b in zip(cuts, cuts[1:])]}))
            yield pd.concat(out) if out else pd.DataFrame(
                {c: [] for c in ("n_tokens", "n_near", "near", "near_base", "rare")})

    new = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    unwanted = [c for c in docs.columns if columns is not None and c not in columns]
    measured = (docs.drop(*new).withColumn("__row", F.monotonically_increasing_id())
                .withColumn("__near", measure(F.col(text).cast("string"))).drop(*unwanted).checkpoint())
    # Counts of the other words are joined by word.
    rare = measured.select("__row", F.explode("__near.rare").alias("word"))
    far = (rare.join(counts.select("word", "n"), "word").groupBy("__row")
           .agg(F.count("*").alias("__n"), F.sum(F.log10(F.col("n") + 1)).alias("__far")))
    tokens, near = F.col("__near.n_tokens"), F.coalesce("__far", F.lit(0.0))
    return (measured.join(far, "__row", "left")
            .withColumns({"n_tokens": tokens, "n_known": F.col("__near.n_near") + F.coalesce("__n", F.lit(0)),
                          "train_tokens": F.lit(total).cast("long"),
                          "base_score": F.col("__near.near_base") + near - tokens * F.lit(unigram),
                          "score": F.col("__near.near") + near})
            .drop("__row", "__near", "__n", "__far"))
