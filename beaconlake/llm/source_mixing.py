"""Mixing sources to target weights over a tree, such as domain, language, source."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Leaf totals, one row per leaf, are the only data the calling process sees.
MAX_LEAVES = 100_000
# Parts of a leaf's seeded order. Only the part in which a budget ends is sorted.
ORDER_PARTS = 4096
MISSING = "(none)"


def fill(budget: float, children: Sequence[tuple[float, float]]) -> list[float]:
    """Share a budget among (weight, capacity) children.

    What a full child can't take goes to its siblings by weight; only what all
    of them together can't take is left over for the caller.
    """
    shares, open_ = [0.0] * len(children), [i for i, (w, c) in enumerate(children) if w > 0 and c > 0]
    while open_ and budget > 1e-9:
        total = sum(children[i][0] for i in open_)
        full = [i for i in open_ if children[i][1] - shares[i] <= budget * children[i][0] / total]
        if not full:
            for i in open_:
                shares[i] += budget * children[i][0] / total
            break
        for i in full:
            budget -= children[i][1] - shares[i]
            shares[i] = children[i][1]
        open_ = [i for i in open_ if i not in set(full)]
    return shares


def leaf_budgets(tokens: Mapping[tuple, int], weights: Mapping[tuple, float], budget: float,
                 max_epochs: int) -> dict[tuple, float]:
    """The token budget of each leaf, from the root down.

    `weights` holds the weight of a node among its siblings by its path; a node
    without an entry has weight 1. A node's capacity is what its leaves can give
    in `max_epochs` epochs, less the subtrees of weight 0.
    """
    def weight(path: tuple) -> float:
        return float(weights.get(path, 1.0))

    depth = len(next(iter(tokens), ()))
    capacity: dict[tuple, float] = {leaf: float(n * max_epochs) for leaf, n in tokens.items()}
    children: dict[tuple, list[tuple]] = {}
    for level in range(depth, 0, -1):
        for path in sorted(p for p in capacity if len(p) == level):
            children.setdefault(path[:-1], []).append(path)
            capacity[path[:-1]] = capacity.get(path[:-1], 0.0) + (capacity[path] if weight(path) > 0 else 0.0)
    given = {(): min(budget, capacity.get((), 0.0))}
    for level in range(depth):
        for path in [p for p in given if len(p) == level]:
            below = children.get(path, [])
            given.update(zip(below, fill(given[path], [(weight(c), capacity[c]) for c in below])))
    return {leaf: given.get(leaf, 0.0) for leaf in tokens}


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[tuple, float], *,
                tokens: Column | None = None, key: str = "doc_id", budget_share: float = 0.9,
                max_epochs: int = 4, seed: int = 17) -> DataFrame:
    """Rows of `docs`, each once per epoch that takes it, with the columns of
    `levels`, `n_tokens`, `epoch` (from 0) and `leaf_budget`.

    The budget is a share of all tokens. A leaf gives whole epochs first, then
    the prefix of one more epoch, in an order seeded by epoch, up to the
    document in which its budget ends. NULL level values form a leaf of their
    own. Documents without tokens cost nothing; they follow their place in the
    order. Equal rows are drawn separately. An empty table gives an empty
    result. Columns of the same names are replaced.
    """
    spark = docs.sparkSession
    names = list(levels)
    counted = docs.withColumns({n: F.coalesce(c.cast("string"), F.lit(MISSING)) for n, c in levels.items()}
                               | {"n_tokens": word_count() if tokens is None else tokens})
    totals = counted.groupBy(*names).agg(F.sum("n_tokens").alias("n")).limit(MAX_LEAVES + 1).collect()
    if len(totals) > MAX_LEAVES:
        raise ValueError(f"the tree has more than {MAX_LEAVES} leaves; group small sources first")
    leaves = {tuple(r[n] for n in names): int(r["n"] or 0) for r in totals}
    budgets = leaf_budgets(leaves, weights, budget_share * sum(leaves.values()), max_epochs)
    plan = []
    for leaf, n in leaves.items():
        epochs = min(int(budgets[leaf] // n), max_epochs) if n else 0
        plan.append((*leaf, budgets[leaf], epochs, budgets[leaf] - epochs * n))
    schema = ", ".join([*(f"`__{n}` string" for n in names), "leaf_budget double, __epochs int, __rest double"])
    planned = F.broadcast(spark.createDataFrame(plan, schema))  # one row per leaf
    same_leaf = [F.col(n) == F.col(f"__{n}") for n in names]
    order = F.xxhash64(F.lit(seed), "__epochs", F.col(key))
    rows = (counted.drop("leaf_budget", "epoch").join(planned, same_leaf).drop(*(f"__{n}" for n in names))
            .withColumn("__order", order).withColumn("__part", F.pmod("__order", F.lit(ORDER_PARTS))))

    # The part of each leaf's order in which the rest of its budget ends, and the tokens before it.
    before = Window.partitionBy(*names).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    ends = (rows.where("__rest > 0").groupBy(*names, "__part", "__rest").agg(F.sum("n_tokens").alias("n"))
            .withColumn("__before", F.coalesce(F.sum("n").over(before), F.lit(0)))
            .where("__before < __rest").groupBy(*names)
            .agg(F.max("__part").alias("__end"), F.max("__before").alias("__before")))
    ends = F.broadcast(ends.select(*(F.col(n).alias(f"__{n}") for n in names), "__end", "__before"))
    rows = rows.join(ends, same_leaf, "left").drop(*(f"__{n}" for n in names))
    running = (Window.partitionBy(*names).orderBy("__order", key)
               .rowsBetween(Window.unboundedPreceding, -1))
    edge = rows.where("__part = __end").withColumn("__taken", F.coalesce(F.sum("n_tokens").over(running), F.lit(0)))
    partly = F.when(F.col("__before") + F.col("__taken") < F.col("__rest"), 1).otherwise(0)
    whole = rows.where("__end IS NULL OR __part <> __end").withColumn("__taken", F.lit(0).cast("long"))
    drawn = (whole.withColumn("__more", F.when(F.col("__part") < F.col("__end"), 1).otherwise(0))
             .unionByName(edge.withColumn("__more", partly))
             .withColumn("__times", F.col("__epochs") + F.col("__more")).where("__times > 0"))
    kept = [c for c in docs.columns if c not in {*names, "n_tokens", "epoch", "leaf_budget"}]
    return drawn.select(*kept, *names, "n_tokens", "leaf_budget",
                        F.explode(F.sequence(F.lit(0), F.col("__times") - 1)).alias("epoch"))
