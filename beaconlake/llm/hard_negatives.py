"""Hard negatives for contrastive training, from exact inner products of whole-number vectors.

Scores are sums of integer products, computed in a residue number system:
matrices of remainders modulo small primes are multiplied in float32, which is
exact while sums stay below 2 ** 24, and the signed score is put together from
the remainders (Chinese remainder theorem). No rounding blurs the score window
or the ties.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beaconlake.fs import ensure_checkpoint_dir

# Rows of a block of anchors and of a block of candidates; a task scores one pair of blocks.
ANCHOR_BLOCK = 4096
ROW_BLOCK = 32_768
# Scores held at once while a pair of blocks is worked through.
SCORES_AT_ONCE = 1 << 21
EXACT_FLOAT32 = 1 << 24
# Scores must stay below this, so that a score and a row number fit into one sort key.
MAX_SCORE = 1 << 46


def primes_for(dimensions: int, largest_score: int) -> list[int]:
    """The largest primes whose remainders multiply exactly in float32, as many as scores of that size need."""
    found, product = [], 1
    candidate = 2 * math.isqrt((EXACT_FLOAT32 - 1) // max(dimensions, 1)) + 1
    while product <= 2 * largest_score:
        if candidate < 3:
            raise ValueError(f"vectors of {dimensions} dimensions are too long for exact float32 sums")
        if all(candidate % d for d in range(2, math.isqrt(candidate) + 1)):
            found.append(candidate)
            product *= candidate
        candidate -= 1
    return found or [3]


def residues(rows: np.ndarray, prime: int) -> np.ndarray:
    """Remainders between -prime / 2 and prime / 2, as float32."""
    return ((rows + prime // 2) % prime - prime // 2).astype(np.float32)


def exact_scores(anchors: list[np.ndarray], rows: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Inner products of all anchors with all rows from their residue matrices, one per prime.

    The remainders become the digits of a number in mixed radix: each digit
    takes the score one prime further, and the last ones carry the sign.
    """
    score, radix = None, 1
    for a, r, prime in zip(anchors, rows, primes):
        product = (a @ r.T).astype(np.int64)
        if score is None:
            digit = product
        else:
            digit = (product - score) % prime * pow(radix, -1, prime)
        digit = (digit + prime // 2) % prime - prime // 2
        score = digit if score is None else score + radix * digit
        radix *= prime
    return score


def _largest(scores: np.ndarray, allowed: np.ndarray, count: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each line of `scores` the columns of its `count` largest allowed scores; of equal ones the first columns."""
    width = scores.shape[1]
    keys = np.where(allowed, scores * width - np.arange(width), np.iinfo(np.int64).min)
    if width > count:
        top = np.argpartition(keys, width - count, axis=1)[:, width - count:]
    else:
        top = np.broadcast_to(np.arange(width), scores.shape)
    for i, columns in enumerate(top):
        yield i, columns[allowed[i, columns]]


def _pairs(anchors: DataFrame, rows: DataFrame, n_anchors: int, n_rows: int) -> tuple[DataFrame, DataFrame]:
    """Both tables dealt out so that each pair of blocks meets in one group (`at`, `rt`)."""
    anchor_blocks, row_blocks = -(-n_anchors // ANCHOR_BLOCK), -(-n_rows // ROW_BLOCK)

    def block(blocks: int, seed: int) -> Column:
        return F.pmod(F.xxhash64("id", "label", F.lit(seed)), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    return (anchors.withColumn("at", block(anchor_blocks, 1)).withColumn("rt", every(row_blocks)),
            rows.withColumn("rt", block(row_blocks, 2)).withColumn("at", every(anchor_blocks)))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.int64)


def whole_vectors(df: DataFrame, key: str, label: str, vector: str, scale: float) -> DataFrame:
    """(`id`, `label`, `vector`) of usable rows, components as floor(`scale` * x).

    Rows with a NULL key, label or vector, no components, or a component that is NULL or not finite are left out.
    """
    rows = df.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return (rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & finite)
            .withColumn("vector", F.transform("vector", lambda x: F.floor(x * F.lit(float(scale))))))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, *, key: str = "vec_id", label: str = "label",
                        vector: str = "embedding", positives: int = 5, negatives: int = 5, low: int = 80,
                        high: int = 100, scale: float = 256.0) -> DataFrame:
    """(`anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score`, `negative_score`).

    Anchors are the rows for which `is_anchor`, a condition on `id`, holds. An
    anchor's positives are its best other rows of the same label; the negatives
    for a positive are the best rows of other labels that score between `low`
    and `high` percent of it. Higher scores come first, ties by smaller key.
    All rows are scored against all anchors, block by block, and only the best
    of each block are shuffled. Rows that `whole_vectors` leaves out take no
    part. Rows that share an anchor's key are not its positives; otherwise
    repeated rows are rows of their own. Vectors must have one length.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = whole_vectors(vectors, key, label, vector, scale).checkpoint()
    top = F.max(F.array_max(F.transform("vector", F.abs)))
    n_rows, n_anchors, shortest, length, component = rows.agg(
        F.count("*"), F.count_if(is_anchor), F.min(F.size("vector")), F.max(F.size("vector")), top).first()
    if shortest != length:
        raise ValueError(f"vectors have {shortest} to {length} components")
    largest = (length or 0) * (component or 0) ** 2
    if largest >= MAX_SCORE:
        raise ValueError(f"scores may reach {largest}; use a smaller scale")
    primes = primes_for(length or 1, largest)

    def scored(anchors: pd.DataFrame, others: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
        """The scores of a few anchors at a time with all the other rows."""
        own, every = _matrix(anchors["vector"]), _matrix(others["vector"])
        columns = [residues(every, p) for p in primes]
        step = max(1, SCORES_AT_ONCE // len(others))
        for start in range(0, len(anchors), step):
            lines = [residues(own[start:start + step], p) for p in primes]
            yield anchors.iloc[start:start + step], exact_scores(lines, columns, primes)

    def result(parts: list[tuple], names: list[str]) -> pd.DataFrame:
        return pd.DataFrame({name: np.concatenate([p[i] for p in parts]) if parts else np.array([], np.int64)
                             for i, name in enumerate(names)})

    def near(anchors: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        """The best rows of each anchor's own label in a block."""
        parts, others = [], others.sort_values("id", kind="stable")
        for name, group in anchors.groupby("label"):
            same = others[others["label"] == name]
            if len(same):
                ids = same["id"].to_numpy()
                for some, scores in scored(group, same):
                    mine = some["id"].to_numpy()
                    for i, best in _largest(scores, ids[None, :] != mine[:, None], positives):
                        parts.append((np.full(len(best), mine[i]), ids[best], scores[i, best]))
        return result(parts, ["anchor_id", "positive_id", "positive_score"])

    def hard(anchors: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        """The best rows of other labels in a block that lie in the window of each positive."""
        parts, others = [], others.sort_values("id", kind="stable")
        if len(anchors) and len(others):
            ids, labels = others["id"].to_numpy(), others["label"].to_numpy()
            for some, scores in scored(anchors, others):
                other = labels[None, :] != some["label"].to_numpy()[:, None]
                wanted = some["positives"].to_numpy()
                for n in range(positives):
                    has = np.array([len(w) > n for w in wanted])
                    if not has.any():
                        break
                    bound = np.array([w[n]["positive_score"] for w in wanted[has]], np.int64)[:, None]
                    mine, line = scores[has], np.flatnonzero(has)
                    fits = other[has] & (low * bound <= 100 * mine) & (100 * mine <= high * bound)
                    for i, best in _largest(mine, fits, negatives):
                        row = some.iloc[line[i]]
                        size = len(best)
                        parts.append((np.full(size, row["id"]), np.full(size, wanted[line[i]][n]["positive_id"]),
                                      np.full(size, bound[i, 0]), ids[best], mine[i, best]))
        return result(parts, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    def meet(left: DataFrame, with_rows, schema: str) -> DataFrame:
        # Renamed columns keep the two sides apart, which come from one table.
        a, r = _pairs(left.toDF(*left.columns), rows, max(n_anchors, 1), max(n_rows, 1))
        return a.groupBy("at", "rt").cogroup(r.groupBy("at", "rt")).applyInPandas(with_rows, schema)

    id_type = rows.schema["id"].dataType.simpleString()
    anchors = rows.where(is_anchor)
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = (meet(anchors, near, f"anchor_id {id_type}, positive_id {id_type}, positive_score long")
              .withColumn("n", F.row_number().over(best)).where(F.col("n") <= positives)
              .groupBy(F.col("anchor_id").alias("id"))
              .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")).checkpoint())
    hardest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    found = meet(anchors.join(chosen, "id"), hard, f"anchor_id {id_type}, positive_id {id_type}, positive_score long, "
                 f"negative_id {id_type}, negative_score long")
    return (found.withColumn("rank", F.row_number().over(hardest)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
