"""Mined negatives against plain whole-number products of all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from beaconlake.llm import hard_negatives as hn
from beaconlake.llm import jobs

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain(rows, is_anchor, low=80, high=100, scale=256):
    usable = [(k, lab, [math.floor(scale * x) for x in v]) for k, v, lab in rows
              if None not in (k, lab, v) and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, a_label, a_vec in (r for r in usable if is_anchor(r[0])):
        scores = sorted((-sum(x * y for x, y in zip(a_vec, v)), k, lab) for k, lab, v in usable)
        for p, positive, _ in [s for s in scores if s[2] == a_label and s[1] != a][:5]:
            fits = [s for s in scores if s[2] != a_label and low * -p <= 100 * -s[0] <= high * -p][:5]
            out += [(a, positive, n, k, -p, -s) for n, (s, k, _) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("dimensions,largest", [(3, 10), (64, 64 * 160 ** 2), (64, 1 << 45), (1000, 1 << 40)])
def test_residue_products_are_exact(dimensions, largest):
    rng = np.random.default_rng(1)
    size = math.isqrt(largest // dimensions)
    a, b = rng.integers(-size, size + 1, (2, 40, dimensions))
    a[0], b[0], b[1] = size, size, -size
    primes = hn.primes_for(dimensions, largest)
    assert all(dimensions * (p // 2) ** 2 < 1 << 24 for p in primes)
    scores = hn.exact_scores([hn.residues(a, p) for p in primes], [hn.residues(b, p) for p in primes], primes)
    assert (scores == a @ b.T).all()


@pytest.mark.parametrize("blocks", [(4096, 32_768), (7, 40)])
def test_equals_all_pairs(spark, monkeypatch, blocks):
    monkeypatch.setattr(hn, "ANCHOR_BLOCK", blocks[0])
    monkeypatch.setattr(hn, "ROW_BLOCK", blocks[1])
    monkeypatch.setattr(hn, "SCORES_AT_ONCE", 100)
    rng = np.random.default_rng(2)
    # Few different components give many equal scores.
    rows = [(i, [float(x) for x in rng.integers(0, 3, 6) / 4], int(rng.integers(0, 3))) for i in range(200)]
    nan, inf = float("nan"), float("inf")
    rows += [(300, None, 1), (301, rows[0][1], None), (None, rows[0][1], 1), (303, [nan] * 6, 1), (304, [inf] + [0.0] * 5, 1),
             (305, [None] * 6, 2), (306, [], 2), (307, [0.0] * 6, 9), (308, rows[3][1], rows[3][2])]
    df = spark.createDataFrame(rows, SCHEMA).withColumns({"id": F.lit(1), "at": F.lit(2), "vector": F.lit("x")}).repartition(5)
    out = hn.mine_hard_negatives(df, F.col("id") % 9 == 0)
    got = [(r.anchor_id, r.positive_id, r.rank, r.negative_id, r.positive_score, r.negative_score) for r in out.collect()]
    assert sorted(got) == plain(rows, lambda k: k % 9 == 0) and got
    assert hn.mine_hard_negatives(df.limit(0), F.col("id") % 9 == 0).count() == 0
    assert hn.mine_hard_negatives(df, F.col("id") < 0).count() == 0


def test_unequal_lengths_and_huge_scores_are_refused(spark):
    with pytest.raises(ValueError):
        hn.mine_hard_negatives(spark.createDataFrame([(1, [1.0], 1), (2, [1.0, 2.0], 1)], SCHEMA), F.lit(True))
    with pytest.raises(ValueError):
        hn.mine_hard_negatives(spark.createDataFrame([(1, [1e9], 1)], SCHEMA), F.lit(True))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_over_a_table(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = [(r.vec_id, r.embedding, (r.label + 1) % 10 if r.label is not None and r.vec_id % 7 == 0 else r.label)
            for r in jobs.table(spark, path, "embeddings").collect()]
    out = jobs.embedding_hard_negatives(spark, path)
    assert [(t, n) for n, t in out.dtypes] == [("bigint", "anchor_id"), ("bigint", "positive_id"), ("int", "rank"),
                                               ("bigint", "negative_id"), ("bigint", "positive_score"), ("bigint", "negative_score")]
    assert sorted(map(tuple, out.collect())) == plain(rows, lambda k: k % 100 == 0)
