"""Rows a watermarked window count drops, found in batch.

A page view is late when its window has closed before it arrives: its
window end is at most M - delay, M being the largest event time among the
messages that arrived strictly earlier (by `kafka_ts`), whatever their type.

M is a running maximum in arrival order, computed without a global sort in
one task: the rows are range-partitioned by arrival time (the sampled bounds
keep the parts even, and equal times share a part), each part computes its
own running maximum with a window, and the maxima of all earlier parts — one
row per part — are joined back by part number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beaconlake.fs import ensure_checkpoint_dir
from beaconlake.functions.timecols import MINUTE_MS, window_start_ms


def late_rows(events: DataFrame, evt: str = "pv", delay_ms: int = 5000, size_ms: int = MINUTE_MS,
              parts: int | None = None) -> DataFrame:
    """Messages of type `evt` whose window had closed when they arrived.

    `events` holds one row per message with `kafka_ts`, `evt`, `app`, `url`
    and `ts` (epoch ms, NULL when unusable) plus any columns to keep.
    """
    spark = events.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(spark)
    timed = events.where(F.col("ts").isNotNull()).withColumn("arrival", F.unix_micros("kafka_ts"))
    ranged = timed.repartitionByRange(parts, "arrival").sortWithinPartitions("arrival").checkpoint()
    with_part = ranged.withColumn("part", F.spark_partition_id())
    part_max = with_part.groupBy("part").agg(F.max("ts").alias("part_max"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before_part = part_max.select("part", F.max("part_max").over(earlier).alias("parts_before"))
    arrived = Window.partitionBy("part").orderBy("arrival").rangeBetween(Window.unboundedPreceding, -1)
    local = with_part.withColumn("local_before", F.max("ts").over(arrived))
    joined = local.join(F.broadcast(before_part), "part")
    m = F.greatest(F.col("parts_before"), F.col("local_before"))
    window_end = window_start_ms("ts", size_ms) + F.lit(size_ms)
    late = (F.col("evt") == F.lit(evt)) & m.isNotNull() & (window_end <= m - F.lit(delay_ms))
    return (joined.where(late)
            .withColumn("watermark_ms", m - F.lit(delay_ms))
            .drop("part", "parts_before", "local_before", "arrival"))
