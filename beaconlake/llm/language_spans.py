"""Languages of mixed texts: scripts narrow the candidates, letter trigrams score
each word, and a Viterbi path with a price for switching labels the spans."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconlake.llm.token_counts import groups_of

# First code points of the ranges of each script; letters between belong to the range before.
SCRIPT_STARTS = ((0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
                 (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "indic"), (0x0E00, "thai"), (0x0E80, "asian"),
                 (0x1100, "hangul"), (0x1200, "asian"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "latin"),
                 (0x2E80, "han"), (0x3040, "kana"), (0x3100, "han"), (0xA000, "asian"), (0xAC00, "hangul"),
                 (0xD7B0, "han"), (0xFB00, "latin"), (0xFB1D, "hebrew"), (0xFB50, "arabic"), (0xFF00, "latin"),
                 (0xFF66, "kana"), (0xFFA0, "hangul"), (0x10000, "asian"), (0x20000, "han"))
STARTS = np.array([start for start, _ in SCRIPT_STARTS])
SCRIPTS = sorted({name for _, name in SCRIPT_STARTS})
SCRIPT_OF = np.array([SCRIPTS.index(name) for _, name in SCRIPT_STARTS])

BUCKETS = 1 << 15
# Documents per language that the model is fitted on, by expectation.
SAMPLE_PER_LANGUAGE = 3000
MAX_LANGUAGES = 500
SWITCH_PRICE = 12.0
CACHED_WORDS = 300_000
CHARACTERS_AT_ONCE = 3_000_000
LETTERS = regex.compile(r"\p{L}+")


def letter_features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the letter trigrams of all words end to end, where each word starts, and its script.

    A trigram is a letter with both neighbours; a space stands at either end of a word.
    """
    codes = np.frombuffer(f" {' '.join(words)} ".lower().encode("utf-32-le"), np.uint32).astype(np.uint64)
    spaces = codes == 32
    hashes = codes[:-2] * np.uint64(0x9E3779B1) + codes[1:-1] * np.uint64(0x85EBCA77) + codes[2:] * np.uint64(0xC2B2AE3D)
    inner = ~spaces[1:-1]
    starts = np.flatnonzero(spaces[:-1])
    scripts = SCRIPT_OF[np.searchsorted(STARTS, codes[starts + 1], "right") - 1]
    return ((hashes >> np.uint64(7)) % np.uint64(BUCKETS)).astype(np.int64)[inner], starts - np.arange(len(starts)), scripts


def learn(docs: DataFrame, text: str, lang: str, key: str) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, log probability of each trigram bucket, and log share of each script.

    The fit takes a sample of bounded size per language, chosen by a hash of
    the key. The counts have one row per bucket and language at most.
    """
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = known.groupBy(lang).count().limit(MAX_LANGUAGES + 1).collect()
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    languages = sorted(r[0] for r in sizes)
    if not languages:
        return [], np.zeros((BUCKETS, 0)), np.zeros((len(SCRIPTS), 0))
    share = F.create_map(*(F.lit(x) for r in sizes for x in (r[0], min(1.0, SAMPLE_PER_LANGUAGE / r[1]))))
    drawn = F.pmod(F.xxhash64(F.lit("language"), key), F.lit(1 << 20)) < share[F.col(lang)] * (1 << 20)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros((BUCKETS + len(SCRIPTS), len(languages)), np.int64)
        for batch in batches:
            for text_, name in zip(batch["text"], batch["lang"]):
                if words := LETTERS.findall(text_):
                    grams, _, scripts = letter_features(words)
                    found[:, languages.index(name)] += np.bincount(np.r_[grams, BUCKETS + scripts], minlength=len(found))
        feature, language = np.nonzero(found)
        yield pd.DataFrame({"feature": feature, "language": language, "n": found[feature, language]})

    counts = (known.where(drawn).select(F.col(text).alias("text"), F.col(lang).alias("lang"))
              .mapInPandas(count, "feature long, language long, n long")
              .groupBy("feature", "language").agg(F.sum("n").alias("n")).toPandas())
    table = np.zeros((BUCKETS + len(SCRIPTS), len(languages)))
    table[counts["feature"], counts["language"]] = counts["n"]
    grams, scripts = table[:BUCKETS] + 0.2, table[BUCKETS:]
    return languages, np.log(grams / grams.sum(0)), scripts / np.maximum(scripts.sum(0), 1)


class SpanLabeller:
    """Labels the words of texts; remembers the scores of recent words."""

    def __init__(self, grams: np.ndarray, scripts: np.ndarray):
        self.grams, self.n = grams, grams.shape[1]
        # A language is no candidate for a script that makes up less than a hundredth of its words.
        self.price = np.where(scripts >= 0.01, 0.0, -50.0)
        self.price[(scripts < 0.01).all(1)] = 0.0
        self.rows: dict[str, int] = {}
        self.scores = np.zeros((0, self.n))

    def _learn_words(self, words: set[str]) -> None:
        if len(self.rows) > CACHED_WORDS:
            self.rows, self.scores = {}, np.zeros((0, self.n))
        new = list(words.difference(self.rows))
        if new:
            grams, starts, scripts = letter_features(new)
            scores = np.add.reduceat(self.grams[grams], starts)
            scores -= scores.max(1, keepdims=True)
            # One word may speak for a language, but not drown a long span.
            scores = np.maximum(scores, -8.0) + self.price[scripts]
            self.rows.update(zip(new, range(len(self.scores), len(self.scores) + len(new))))
            self.scores = np.concatenate([self.scores, scores])

    def label(self, texts: list[str]) -> list[np.ndarray]:
        """For each text the language number of each of its words."""
        words = [LETTERS.findall(t) for t in texts]
        self._learn_words(set(chain.from_iterable(words)))
        lengths = np.array([len(ws) for ws in words])
        order = np.argsort(-lengths, kind="stable")
        starts = np.cumsum(np.r_[0, lengths[:-1]])[order]
        rows = np.fromiter(map(self.rows.__getitem__, chain.from_iterable(words)), np.int64, int(lengths.sum()))
        # All texts advance together, one word a step; shorter ones drop out.
        active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
        best = np.zeros((len(texts), self.n))
        came, stayed = [], []
        for step, n in enumerate(active):
            now = best[:n]
            top = now.argmax(1)
            other = now[np.arange(n), top][:, None] - SWITCH_PRICE
            stays = now >= other
            best[:n] = np.where(stays, now, other) + self.scores[rows[starts[:n] + step]]
            came.append(top.astype(np.int16))
            stayed.append(stays)
        path = np.empty(len(rows), np.int16)
        state = best.argmax(1).astype(np.int16)
        for step in reversed(range(len(active))):
            n = active[step]
            path[starts[:n] + step] = state[:n]
            state[:n] = np.where(stayed[step][np.arange(n), state[:n]], state[:n], came[step])
        return np.split(path, np.cumsum(lengths)[:-1]) if len(texts) else []


def language_spans(docs: DataFrame, training: DataFrame, text: str = "text", lang: str = "lang",
                   key: str = "doc_id") -> DataFrame:
    """`docs` with `lang_pred`, `score` and `spans`.

    `spans` lists (first word, number of words, language), counting runs of
    letters. `lang_pred` labels most words, the first by name on a tie, and
    `score` is its share of them. Texts that are NULL or have no letter, and all
    texts if `training` has no labelled row, give `und`, 0 and no spans.
    Columns of the same names are replaced.
    """
    languages, grams, scripts = learn(training, text, lang, key)
    model = docs.sparkSession.sparkContext.broadcast((grams, scripts))

    def row(path: np.ndarray) -> tuple:
        if not len(path) or not languages:
            return "und", 0.0, []
        votes = np.bincount(path, minlength=len(languages))
        cuts = np.r_[0, np.flatnonzero(np.diff(path)) + 1, len(path)]
        spans = [(int(a), int(b - a), languages[path[a]]) for a, b in zip(cuts, cuts[1:])]
        return languages[votes.argmax()], float(votes.max() / len(path)), spans

    @F.pandas_udf("lang_pred string, score double, spans array<struct<first:int,words:int,lang:string>>")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        labeller = SpanLabeller(*model.value)
        for batch in batches:
            texts = [t or "" for t in batch]
            paths = ([p for group in groups_of(texts, CHARACTERS_AT_ONCE) for p in labeller.label(group)]
                     if languages else [()] * len(texts))
            yield pd.DataFrame([row(p) for p in paths], columns=["lang_pred", "score", "spans"])

    return (docs.withColumn("__language", spans(F.col(text).cast("string")))
            .withColumns({c: F.col(f"__language.{c}") for c in ("lang_pred", "score", "spans")}).drop("__language"))
