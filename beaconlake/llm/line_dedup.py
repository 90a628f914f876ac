"""Lines that many documents share, removed with two Bloom filters.

A first pass marks every line's hash in a filter of lines seen once and, if it
was there already, in a filter of lines seen twice. Only lines in the second
filter can repeat, so only their digests are shuffled and counted exactly.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconlake.fs import ensure_checkpoint_dir

# Filters have 8 to 16 bits a line up to this size (128 MB each). Beyond it they fill up: more lines are
# suspected and shuffled, with the same result.
MAX_FILTER_BITS = 1 << 30
SEGMENT_BITS = 1 << 20
PROBES = 2
# Up to so many repeated lines are sent to every task; more of them are joined by a shuffle.
BROADCAST_LINES = 200_000
# Texts and lines that a third of all rows may share are joined in so many parts.
SALTS = 32


def line_keys(text: str | None) -> tuple[list[str], list[bytes]]:
    """The lines of a text and their keys: without ASCII white space at the ends, A-Z in lower case."""
    lines = (text or "").split("\n")
    return lines, [line.strip(b" \t\n\v\f\r") for line in (text or "").encode().lower().split(b"\n")]


def _hashes(keys: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64)


def _digest(key: bytes) -> bytes:
    return hashlib.blake2b(key, digest_size=16).digest()


def _bits(hashes: np.ndarray, size: int) -> np.ndarray:
    """The PROBES filter bits of each hash, one row per probe."""
    low, high = hashes & np.uint64(0xFFFFFFFF), hashes >> np.uint64(32)
    return np.stack([((low + np.uint64(i) * high) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20)) % np.uint64(size)
                     for i in range(PROBES)])


def _mark(bitmap: np.ndarray, bits: np.ndarray) -> None:
    np.bitwise_or.at(bitmap, (bits >> np.uint64(3)).ravel(), np.left_shift(1, bits & np.uint64(7)).astype(np.uint8).ravel())


def _marked(bitmap: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return (bitmap[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1).all(axis=0)


def _merged_segments(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fold the tasks' filters, sorted by segment: a bit that two tasks set is seen twice."""
    def packed():
        return pd.DataFrame({"segment": [segment], "twice": [zlib.compress(twice.tobytes(), 1)]})

    segment = None
    for batch in rows:
        for number, once_more, twice_more in batch.itertuples(index=False):
            if number != segment:
                if segment is not None:
                    yield packed()
                segment = number
                once, twice = np.zeros((2, SEGMENT_BITS // 8), np.uint8)
            more = np.frombuffer(zlib.decompress(once_more), np.uint8)
            twice |= np.frombuffer(zlib.decompress(twice_more), np.uint8) | (once & more)
            once |= more
    if segment is not None:
        yield packed()


def seen_twice(docs: DataFrame, text: str = "text", min_chars: int = 1) -> np.ndarray:
    """The filter of line keys that two documents or more may share; it holds all that do."""
    breaks = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1
    lines = docs.agg(F.sum(breaks)).first()[0] or 0
    size = min(max(1 << (8 * lines).bit_length(), SEGMENT_BITS), MAX_FILTER_BITS)

    def filters(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        once, twice = np.zeros((2, size // 8), np.uint8)
        for batch in batches:
            for start in range(0, len(batch), 500):
                own = [_hashes({k for k in line_keys(t)[1] if _long_enough(k, min_chars)})
                       for t in batch["text"].iloc[start:start + 500]]
                hashes, counts = np.unique(np.concatenate(own), return_counts=True)
                bits = _bits(hashes, size)
                _mark(twice, bits[:, (counts > 1) | _marked(once, bits)])
                _mark(once, bits)
        for i in range(size // SEGMENT_BITS):
            part = slice(i * SEGMENT_BITS // 8, (i + 1) * SEGMENT_BITS // 8)
            if once[part].any():
                yield pd.DataFrame({"segment": [i], "once": [zlib.compress(once[part].tobytes(), 1)],
                                    "twice": [zlib.compress(twice[part].tobytes(), 1)]})

    parts = docs.select(F.col(text).alias("text")).mapInPandas(filters, "segment int, once binary, twice binary")
    merged = (parts.repartition("segment").sortWithinPartitions("segment")
              .mapInPandas(_merged_segments, "segment int, twice binary"))
    whole = np.zeros(size // 8, np.uint8)
    for row in merged.toLocalIterator():
        whole[row["segment"] * SEGMENT_BITS // 8:][:SEGMENT_BITS // 8] = np.frombuffer(zlib.decompress(row["twice"]), np.uint8)
    return whole


def _long_enough(key: bytes, min_chars: int) -> bool:
    return len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars)


def without_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_documents: int = 10,
                           min_chars: int = 1, keep_first: bool = False,
                           broadcast_lines: int = BROADCAST_LINES) -> DataFrame:
    """`docs` with `text` rid of lines whose key stands in `min_documents` documents or more.

    Also gives `n_lines` (before) and `n_dropped`; columns of these names are
    replaced. Lines compare without ASCII white space at their ends and with
    A-Z in lower case; keys of fewer than `min_chars` code points always stay.
    A line counts once per row, so repeated rows are documents of their own.
    With `keep_first` the document with the smallest key keeps the line's first
    occurrence; rows that share this key all do, and NULL keys come last. NULL
    texts are one empty line and become "".
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    bitmap = spark.sparkContext.broadcast(seen_twice(docs, text, min_chars))

    def suspects(value: str | None) -> tuple[list[str], list[bytes | None]]:
        """The lines of a text, each with its digest if it may repeat."""
        lines, keys = line_keys(value)
        maybe = _marked(bitmap.value, _bits(_hashes(keys), 8 * len(bitmap.value)))
        return lines, [_digest(k) if m and _long_enough(k, min_chars) else None for k, m in zip(keys, maybe)]

    @F.pandas_udf("array<binary>")
    def suspected(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: list(set(suspects(t)[1]) - {None}))

    found = docs.select(F.col(key).alias("key"), F.explode(suspected(F.col(text).cast("string"))).alias("line"))
    repeated = (found.groupBy("line").agg(F.count(F.lit(1)).alias("documents"), F.min("key").alias("first"))
                .where(F.col("documents") >= min_documents)
                .select("line", (F.col("first") if keep_first else F.lit(None)).cast("string").alias("first"))
                .checkpoint())

    def kept(value: str | None, own: str | None, drop: dict[bytes, str | None]) -> tuple[str, int, int]:
        lines, digests = suspects(value)
        stay, met = [], set()
        for line, digest in zip(lines, digests):
            first = keep_first and digest in drop and digest not in met and drop[digest] == own
            met.add(digest)
            if digest not in drop or first:
                stay.append(line)
        return "\n".join(stay), len(lines), len(lines) - len(stay)

    result = "text string, n_lines long, n_dropped long"
    columns = [text, F.col(key).cast("string")]
    few = repeated.limit(broadcast_lines + 1).count() <= broadcast_lines
    if few:
        known = spark.sparkContext.broadcast({bytes(r["line"]): r["first"] for r in repeated.toLocalIterator()})

        @F.pandas_udf(result)
        def clean(texts: pd.Series, keys: pd.Series) -> pd.DataFrame:
            return pd.DataFrame([kept(t, k, known.value) for t, k in zip(texts, keys)], columns=["text", "n_lines", "n_dropped"])

        cleaned = docs.withColumn("__clean", clean(*columns))
    else:
        @F.pandas_udf(result)
        def clean(texts: pd.Series, keys: pd.Series, drops: pd.Series) -> pd.DataFrame:
            return pd.DataFrame([kept(t, k, {bytes(d["line"]): d["first"] for d in (() if drop is None else drop)})
                                 for t, k, drop in zip(texts, keys, drops)], columns=["text", "n_lines", "n_dropped"])

        cleaned = _with_drops(docs, text, suspected, repeated).withColumn("__clean", clean(*columns, "__drops"))
    return cleaned.select(*(F.col("__clean.text").alias(text) if c == text else F.col(c)
                            for c in docs.columns if c not in ("n_lines", "n_dropped")), "__clean.n_lines", "__clean.n_dropped")


def _with_drops(docs: DataFrame, text: str, suspected, repeated: DataFrame) -> DataFrame:
    """`docs` with `__drops`, the repeated lines in each text, found by joins for any number of lines.

    Equal texts are looked up once. Both joins deal their larger side into
    SALTS parts, so a line or a text that many rows share spreads over tasks.
    """
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    marked = docs.withColumn("__text", F.sha2(F.col(text).cast("string"), 256))
    lines = marked.select("__text", F.explode(suspected(F.col(text).cast("string"))).alias("line")).distinct()
    drops = (lines.withColumn("salt", F.pmod(F.xxhash64("__text"), F.lit(SALTS)))
             .join(repeated.withColumn("salt", salts), ["line", "salt"])
             .groupBy("__text").agg(F.collect_list(F.struct("line", "first")).alias("__drops")))
    dealt = marked.withColumn("__salt", F.pmod(F.monotonically_increasing_id(), F.lit(SALTS)))
    return dealt.join(drops.withColumn("__salt", salts), ["__text", "__salt"], "left").drop("__text", "__salt")
