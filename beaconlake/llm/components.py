"""Connected components of an edge table, labelled by their smallest node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconlake.fs import ensure_checkpoint_dir


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """One star step: link neighbours to the smallest node around each node.

    The large step moves a node's larger neighbours, the small one its smaller
    neighbours and itself. Both keep the components as they are.
    """
    if larger:
        around = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    moved = around.join(least, "a")
    if larger:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    return (moved.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(least.where("a <> low").select("a", F.col("low").alias("b"))).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """(`node`, `component`) for every node of `edges` (`a`, `b`) that has a link to another node.

    Alternates large and small star steps until nothing changes. No step
    gathers a component in one task: minima and links are plain aggregates and
    joins. Each round is checkpointed, so its lineage stays short.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    print_of = (F.count("*"), F.bit_xor(F.xxhash64("a", "b")))
    edges = edges.where("a <> b").select("a", "b").distinct().checkpoint()
    state = None
    while True:
        edges = _stars(_stars(edges, larger=True), larger=False).checkpoint()
        now = tuple(edges.agg(*print_of).first())
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        state = now
