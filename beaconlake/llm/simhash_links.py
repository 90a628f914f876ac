"""SimHash fingerprints and near-duplicate groups of documents.

Fingerprints are linked when few of their 64 bits differ. Two bits can touch
two of the eight bytes at most, so a linked pair shares at least six bytes at
the same positions. An inverted index on positional bytes finds the pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconlake.fs import ensure_checkpoint_dir
from beaconlake.llm.components import connected_components

BYTES = 8
# Postings with more fingerprints than this are linked through shared neighbours instead of pairs.
PAIRED_POSTING = 64
HASHES_AT_ONCE = 1 << 17


def shingle_hashes(text: str | None, words_per_shingle: int) -> list[int]:
    """XXH64 (seed 42) of every word shingle; A-Z in lower case, repeats included."""
    words = (text or "").encode().lower().split()
    n = words_per_shingle
    shingles = zip(*(words[i:] for i in range(n))) if len(words) >= n else [words] if words else []
    digest = xxhash.xxh64_intdigest
    return [digest(b" ".join(s), 42) for s in shingles]


def majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For consecutive groups of hashes: the bits set in over half of each group."""
    out = np.zeros(len(sizes), np.uint64)
    some = np.flatnonzero(sizes)
    if len(some):
        starts = np.cumsum(np.r_[0, sizes[some][:-1]])
        for bit in range(64):
            ones = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), starts)
            out[some] |= (2 * ones > sizes[some].astype(np.uint64)).astype(np.uint64) << np.uint64(bit)
    return out


def fingerprints(docs: DataFrame, text: str = "text", words_per_shingle: int = 3) -> DataFrame:
    """`docs` with `fingerprint` (long): its SimHash. Texts without words get 0."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        done, hashes, sizes = [], [], []

        def flush():
            done.append(majority_bits(np.array(hashes, np.uint64), np.array(sizes, np.int64)))
            hashes.clear()
            sizes.clear()

        for t in texts:
            own = shingle_hashes(t, words_per_shingle)
            hashes += own
            sizes.append(len(own))
            if len(hashes) >= HASHES_AT_ONCE:
                flush()
        flush()
        return pd.Series(np.concatenate(done).view(np.int64))

    return docs.withColumn("fingerprint", simhash(F.col(text).cast("string")))


def _byte(column, i: int):
    return F.shiftrightunsigned(column, 8 * i).bitwiseAND(F.lit(255))


def fingerprint_links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links (`a`, `b`) that join all distinct `fingerprint`s at most `max_distance` bits apart.

    A pair must agree in 8 - `max_distance` bytes. Single bytes have only 256
    values, so a posting is named by several of them: of any 6 positions a pair
    within two bits agrees in 4, and the 15 choices of 4 name the postings.
    Pairs within a posting are tallied over all positions, kept at the guaranteed
    count, and verified by their bits.

    A posting with many fingerprints would give the square of its size in
    pairs. Its members instead meet at the values one bit away from them: two
    fingerprints within two bits share such a value, and two that share one are
    within two bits, so linking each to the smallest one there loses nothing.
    """
    if not 0 <= max_distance <= 2:
        raise ValueError("max_distance must be 0, 1 or 2")
    positions = range(6)
    names = [sum((F.shiftleft(_byte("fingerprint", i), 8 * k) for k, i in enumerate(chosen)), F.lit(n << 32))
             for n, chosen in enumerate(combinations(positions, 4))]
    ensure_checkpoint_dir(prints.sparkSession)
    postings = (prints.select("fingerprint").distinct()
                .select("fingerprint", F.explode(F.array(*names)).alias("posting")))
    sizes = postings.groupBy("posting").agg(F.count("*").alias("size")).where("size > 1")
    shared = postings.join(sizes, "posting").checkpoint()
    small = shared.where(F.col("size") <= PAIRED_POSTING)
    differs = F.col("a").bitwiseXOR(F.col("b"))
    equal_bytes = sum((F.when(_byte(differs, i) == 0, 1).otherwise(0) for i in range(BYTES)), F.lit(0))
    pairs = (small.select("posting", F.col("fingerprint").alias("a"))
             .join(small.select("posting", F.col("fingerprint").alias("b")), "posting").where("a < b")
             .where((equal_bytes >= BYTES - max_distance) & (F.bit_count(differs) <= max_distance))
             .select("a", "b"))
    crowded = shared.where(F.col("size") > PAIRED_POSTING).select("fingerprint").distinct()
    if max_distance < 2:
        # One bit apart: each is the other's neighbour.
        near = crowded.select(F.col("fingerprint").alias("a"), F.explode(_neighbours("fingerprint")).alias("b"))
        met = near.join(crowded.select(F.col("fingerprint").alias("b")), "b", "left_semi") if max_distance else near.limit(0)
        return pairs.union(met.select("a", "b")).distinct()
    met = crowded.select("fingerprint", F.explode(F.concat(F.array("fingerprint"), _neighbours("fingerprint"))).alias("at"))
    least = met.groupBy("at").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n")).where("n > 1")
    stars = met.join(least, "at").where("fingerprint <> b").select(F.col("fingerprint").alias("a"), "b")
    return pairs.union(stars).distinct()


def _neighbours(column: str):
    return F.array(*(F.col(column).bitwiseXOR(F.lit(1 << b if b < 63 else -(1 << 63))) for b in range(64)))


def simhash_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words_per_shingle: int = 3,
                   max_distance: int = 2) -> DataFrame:
    """One row per row of `docs`: its key, `fingerprint` (16 hex digits) and
    `component_id`, the smallest key that links reach, its own included.

    Documents without words share the fingerprint 0 and are linked like any
    other. NULL keys are members without a say in the name; a group of NULL
    keys alone has a NULL component. Equal rows stay. Other columns are not
    read, so their names can't clash.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    slim = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    slim = fingerprints(slim, "text", words_per_shingle).select("key", "fingerprint").checkpoint()
    least = slim.groupBy("fingerprint").agg(F.min("key").alias("least"))
    member = connected_components(fingerprint_links(least, max_distance)).withColumnRenamed("node", "fingerprint")
    named = least.join(member, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    ids = named.groupBy("component").agg(F.min("least").alias("component_id"))
    labels = named.join(ids, "component").select("fingerprint", "component_id")
    return slim.join(labels, "fingerprint").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
