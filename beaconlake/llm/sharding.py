"""Sharding by a consistent-hash ring with virtual nodes and bounded loads."""

from __future__ import annotations

import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Places on the ring. Rows are counted, ranked and moved per place, so the
# driver holds one count per place whatever the number of rows.
PLACES = 1 << 16


def ring_owners(n_shards: int, virtual_nodes: int) -> list[int]:
    """The shard that owns each place: that of the next virtual node clockwise."""
    nodes: dict[int, int] = {}
    for shard in range(n_shards):
        for node in range(virtual_nodes):
            place = xxhash.xxh64_intdigest(f"{shard}/{node}") % PLACES
            nodes[place] = min(shard, nodes.get(place, shard))
    if not nodes:
        raise ValueError("a ring needs at least one shard with one virtual node")
    owners, owner = [0] * PLACES, nodes[min(nodes)]
    for place in reversed(range(PLACES)):
        owner = nodes.get(place, owner)
        owners[place] = owner
    return owners


def capacities(n_rows: int, n_shards: int, load_factor: float) -> list[int]:
    """Rows a shard may hold. A factor of 1 fills all shards to within one row."""
    if load_factor < 1:
        raise ValueError("load_factor must be at least 1")
    if load_factor == 1:
        return [n_rows // n_shards + (s < n_rows % n_shards) for s in range(n_shards)]
    return [int(-(-n_rows * load_factor // n_shards))] * n_shards


def place_runs(counts: dict[int, int], n_shards: int, virtual_nodes: int, load_factor: float) -> list[tuple]:
    """Runs of equal fate: (place, first rank, rows, shard, first slot).

    Every shard first takes rows from its own places, in ring order, until it
    is full. What is left continues clockwise to the next shard with room.
    """
    owners = ring_owners(n_shards, virtual_nodes)
    room = capacities(sum(counts.values()), n_shards, load_factor)
    used, runs, left = [0] * n_shards, [], []

    def put(place: int, rank: int, rows: int, shard: int) -> int:
        taken = min(rows, room[shard] - used[shard])
        if taken:
            runs.append((place, rank, taken, shard, used[shard]))
            used[shard] += taken
        return taken

    for place in sorted(counts):
        taken = put(place, 0, counts[place], owners[place])
        if taken < counts[place]:
            left.append((place, taken, counts[place] - taken))
    # Places where the owner changes: a walk clockwise need only stop there.
    turns = [p for p in range(PLACES) if owners[p] != owners[p - 1]] or [0]
    at = 0
    for place, rank, rows in left:
        while at < len(turns) and turns[at] <= place:
            at += 1
        step = at
        while rows:
            taken = put(place, rank, rows, owners[turns[step % len(turns)]])
            rank, rows, step = rank + taken, rows - taken, step + 1
    return runs


def ring_shards(docs: DataFrame, n_shards: int, key: str = "doc_id", content: str = "text",
                virtual_nodes: int = 128, load_factor: float = 1.0) -> DataFrame:
    """`docs` with `shard` and `slot`, a gapless number from 0 within the shard.

    A row's place on the ring is the hash of its key, or of its content where
    the key is NULL, so rows without a key spread too. With a load factor of 1 the
    shards' row counts differ by one at most. An empty table gives an empty
    result. Equal rows share a place and get neighbouring slots. Columns named
    `shard` or `slot` are replaced.
    """
    spark = docs.sparkSession
    position = F.coalesce(F.when(F.col(key).isNotNull(), F.xxhash64(F.col(key))), F.xxhash64(F.col(content)))
    rows = docs.drop("shard", "slot").withColumn("__position", position).withColumn(
        "__place", F.shiftrightunsigned("__position", 48))
    counts = {r["__place"]: r["count"] for r in rows.groupBy("__place").count().collect()}
    runs = spark.createDataFrame(
        place_runs(counts, n_shards, virtual_nodes, load_factor),
        "__at long, __first long, __rows long, shard int, __slot long")
    within = Window.partitionBy("__place").orderBy("__position", key, F.xxhash64(content))
    ranked = rows.withColumn("__rank", F.row_number().over(within) - 1)
    fits = ((F.col("__place") == F.col("__at")) & (F.col("__rank") >= F.col("__first"))
            & (F.col("__rank") < F.col("__first") + F.col("__rows")))
    # At most one run per place and one more per shard that fills up.
    return (ranked.join(F.broadcast(runs), fits)
            .withColumn("slot", F.col("__slot") + F.col("__rank") - F.col("__first"))
            .select(*[docs[c] for c in docs.columns if c.lower() not in ("shard", "slot")], "shard", "slot"))
