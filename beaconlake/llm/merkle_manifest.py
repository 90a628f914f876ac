"""A Merkle manifest of a dataset: one root for all rows, and for each row the proof that it belongs to it.

Rows are leaves of one tree per value of a column (say, a language); the roots
of these trees are the leaves of a last one. Blocks of neighbouring leaves hash
their own subtree. The blocks then swap digests in rounds, as in a butterfly
network: in each, up to `FANOUT` blocks that stand at the same place of sibling
subtrees meet, and all of them compute the parent. So every block ends up with
the root and with its own upper proof, and nothing has to be sent back down.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beaconlake.fs import ensure_checkpoint_dir

FANOUT = 8
# Levels of a block's own subtree: 8 ** 4 leaves.
BLOCK_LEVELS = 4
BLOCK = FANOUT ** BLOCK_LEVELS


def leaf_digest(*columns: Column | str) -> Column:
    """SHA-256 (hex) of the values: each its UTF-8 length, ":" and its text, or "-" for NULL."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def digest_of(parts: Iterable[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def fold(leaf: str, path: Iterable[tuple[str, str]]) -> str:
    """The root that a leaf and its path give: per level, the siblings before and after, concatenated."""
    for before, after in path:
        leaf = digest_of((before, leaf, after))
    return leaf


def _placed(nodes: DataFrame, *order: str) -> DataFrame:
    """`nodes` with `place`, their rank from 0 within `tree` by `order`, and `width`, the number of nodes there.

    The nodes are cut into ranges of this order; a node's place is its row
    number within the range plus the sizes of the earlier ranges.
    """
    tied = nodes.withColumn("__tie", F.monotonically_increasing_id())
    ranged = tied.repartitionByRange("tree", *order, "__tie").sortWithinPartitions("tree", *order, "__tie").drop("__tie")
    numbered = ranged.checkpoint().withColumn("row", F.monotonically_increasing_id())
    numbered = numbered.withColumn("range", F.shiftright("row", 33))
    sizes = numbered.groupBy("tree", "range").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    starts = sizes.select("tree", "range", (F.sum("n").over(tree.orderBy("range")) - F.col("n") - F.col("first")).alias("shift"),
                          F.sum("n").over(tree).alias("width"))
    return numbered.join(starts, ["tree", "range"]).withColumn("place", F.col("row") + F.col("shift")).drop("row", "range", "shift")


def butterfly(nodes: DataFrame) -> DataFrame:
    """(`tree`, `place`, `digest`, `path`) with the root of each node's tree and the path to it.

    `nodes` holds `tree`, `place` (gapless from 0), `width` and `digest`. In
    round r a node holds the root of the 8 ** r nodes around it. It meets those
    at its own offset in the sibling subtrees; a last subtree with fewer nodes
    serves the offsets that it lacks by turns, so each group has one of every sibling.
    """
    state = nodes.select("tree", "place", "width", "digest", F.array().cast("array<struct<before:string,after:string>>").alias("path"))
    widest, span = nodes.agg(F.max("width")).first()[0] or 0, 1
    while span < widest:
        child, own = F.floor(F.col("place") / span), F.col("place") % span
        nodes_below = F.least(F.lit(span), F.col("width") - child * span)
        offsets = F.when(child % FANOUT == 0, F.array(own)).otherwise(F.sequence(own, F.lit(span - 1).cast("long"), nodes_below))
        sent = state.select("*", child.alias("child"), F.explode(offsets).alias("offset"))
        group = Window.partitionBy("tree", F.floor(F.col("child") / FANOUT), "offset")
        met = sent.withColumn("met", F.sort_array(F.collect_list(F.struct("child", "digest")).over(group)))

        def joined(keep) -> Column:
            return F.array_join(F.transform(F.filter("met", keep), lambda m: m["digest"]), "")

        step = F.struct(joined(lambda m: m["child"] < F.col("child")).alias("before"),
                        joined(lambda m: m["child"] > F.col("child")).alias("after"))
        grows = F.col("width") > span
        state = met.where(F.col("offset") == own).select(
            "tree", "place", "width", F.when(grows, F.sha2(joined(lambda m: F.lit(True)), 256)).otherwise(F.col("digest")).alias("digest"),
            F.when(grows, F.array_append("path", step)).otherwise(F.col("path")).alias("path"))
        span *= FANOUT
    return state.drop("width")


def subtree(leaves: list[str], width: int) -> list[list[str]]:
    """The levels of a block's own subtree, up to its root, in a tree of `width` leaves."""
    levels = [leaves]
    while len(levels) <= BLOCK_LEVELS and width > 1:
        below = levels[-1]
        levels.append([digest_of(below[i:i + FANOUT]) for i in range(0, len(below), FANOUT)])
        width = -(-width // FANOUT)
    return levels


def _block_root(block: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values("place")
    width = int(block["width"].iloc[0])
    top = subtree(list(block["leaf"]), width)[-1][0]
    return pd.DataFrame({"tree": [block["tree"].iloc[0]], "place": [int(block["place"].iloc[0]) // BLOCK],
                         "width": [-(-width // BLOCK)], "digest": [top]})


def merkle_manifest(rows: DataFrame, key: str = "doc_id", leaf: str = "leaf", tree: str = "lang",
                    claimed: str | None = None, proofs: bool = False) -> DataFrame:
    """One row per row of `rows`: `key`, `leaf`, `subroot`, `root`, `proof_sha256`, `folded_root`, `verified`.

    `leaf` is a digest such as `leaf_digest` gives. Leaves ascend by `key`
    (NULL first, then by digest) within each value of `tree`; the trees ascend
    by their value's bytes, NULL first. Nodes are hashed in runs of FANOUT until one remains.
    `folded_root` is what the digest in `claimed` (without one: the leaf) gives
    with the leaf's siblings, and `verified` says whether that is the root: a
    row that changed since `leaf` was taken is found out. `proof_sha256` covers
    all siblings, level by level; `proofs` adds them as `proof`, a path for
    `fold`. Equal rows are leaves of their own. An empty table gives no rows.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    named = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    slim = rows.select(named.alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("leaf"),
                       F.col(claimed or leaf).alias("claimed"))
    leaves = _placed(slim, "key", "leaf").withColumn("block", F.floor(F.col("place") / BLOCK))
    blocks = leaves.select("tree", "block", "place", "width", "leaf").groupBy("tree", "block").applyInPandas(
        _block_root, "tree string, place long, width long, digest string")
    in_trees = butterfly(blocks.checkpoint()).checkpoint()
    subroots = in_trees.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    placed = _placed(subroots, "name").checkpoint()
    tops = placed.select("place", "name").join(butterfly(placed), "place").select(
        F.col("name").alias("tree"), F.col("digest").alias("root"), F.col("path").alias("last"))
    paths = in_trees.join(tops, "tree").select("tree", F.col("place").alias("block"), F.col("digest").alias("subroot"),
                                               "root", F.concat("path", "last").alias("path"))

    def proven(block: pd.DataFrame, upper: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        levels = subtree(list(block["leaf"]), int(block["width"].iloc[0]))
        above = [(step["before"], step["after"]) for step in upper["path"].iloc[0]]
        root = upper["root"].iloc[0]
        out = []
        for i, (own, shown) in enumerate(zip(block["leaf"], block["claimed"])):
            path = []
            for level in levels[:-1]:
                start = i - i % FANOUT
                path.append(("".join(level[start:i]), "".join(level[i + 1:start + FANOUT])))
                i //= FANOUT
            path += above
            folded = fold(shown, path)
            out.append((own, upper["subroot"].iloc[0], root, digest_of(s for step in path for s in step), folded,
                        folded == root, path if proofs else None))
        done = pd.DataFrame(out, columns=["leaf", "subroot", "root", "proof_sha256", "folded_root", "verified", "proof"])
        done.insert(0, "key", block["key"].array)
        return done

    key_type = slim.schema["key"].dataType.simpleString()
    done = leaves.groupBy("tree", "block").cogroup(paths.groupBy("tree", "block")).applyInPandas(
        proven, f"key {key_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
        "verified boolean, proof array<struct<before:string,after:string>>")
    return done.withColumnRenamed("key", key) if proofs else done.drop("proof").withColumnRenamed("key", key)
