"""Landing message topics as tables that later jobs read without sorting messages out again.

A landed table holds each message once. It is bucketed by the message
coordinates, so a later job that keeps each message once needs no shuffle for
it, and partitioned by arrival day, so a job over some days reads only theirs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beaconlake.fs import work_dir
from beaconlake.functions.timecols import wall_clock
from beaconlake.plans.landed import TEXT_COLUMN, ZONE, landed
from beaconlake.schemas import MESSAGE_KEYS

BUCKETS = 64
# Offsets are put in order block by block, so that a partition with most messages spreads over tasks.
OFFSET_BLOCK = 1 << 20


def land_topic(messages: DataFrame, table: str, path: str, buckets: int = BUCKETS, zone: str = ZONE) -> None:
    """Store each message once, verbatim, as the table `table` under `path`.

    The column `arrival_day` is added: the day of `kafka_ts` in `zone`. Sessions
    that share a persistent catalog can read the table by its name.
    """
    day = wall_clock(F.unix_millis("kafka_ts"), zone).cast("date")
    (messages.repartition(buckets, *MESSAGE_KEYS).distinct().withColumn("arrival_day", day)
     .write.mode("overwrite").partitionBy("arrival_day").bucketBy(buckets, *MESSAGE_KEYS).sortBy(*MESSAGE_KEYS)
     .option("path", path).format("parquet").saveAsTable(table))


def offset_ranges(messages: DataFrame) -> DataFrame:
    """The unbroken ranges of delivered offsets in each partition; what lies between two of them is missing.

    `copies` counts the rows beyond one for each message.
    """
    first, last = F.min("kafka_ts").alias("first_arrival"), F.max("kafka_ts").alias("last_arrival")
    once = messages.groupBy(*MESSAGE_KEYS).agg(F.count(F.lit(1)).alias("rows"), first, last)
    once = once.withColumn("block", F.floor(F.col("kafka_offset") / F.lit(OFFSET_BLOCK)))
    in_block = Window.partitionBy("kafka_partition", "block").orderBy("kafka_offset")

    def merged(parts: DataFrame, start: str, end: str, *run: str) -> DataFrame:
        return parts.groupBy("kafka_partition", *run).agg(
            F.min(start).alias("first_offset"), F.max(end).alias("last_offset"), F.sum("rows").alias("rows"),
            F.min("first_arrival").alias("first_arrival"), F.max("last_arrival").alias("last_arrival"))

    pieces = merged(once.withColumn("run", F.col("kafka_offset") - F.row_number().over(in_block)),
                    "kafka_offset", "kafka_offset", "block", "run")
    # Pieces that touch across blocks are one range.
    in_partition = Window.partitionBy("kafka_partition").orderBy("first_offset")
    touches = F.coalesce(F.lag("last_offset").over(in_partition) + 1 == F.col("first_offset"), F.lit(False))
    runs = pieces.withColumn("starts", (~touches).cast("int")).withColumn("run", F.sum("starts").over(in_partition))
    messages_in = F.col("last_offset") - F.col("first_offset") + 1
    return merged(runs, "first_offset", "last_offset", "run").select(
        "kafka_partition", "first_offset", "last_offset", messages_in.alias("messages"),
        (F.col("rows") - messages_in).alias("copies"), "first_arrival", "last_arrival")


def topic_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every topic of a data folder as a table and report the offset ranges delivered."""
    root = work_dir(spark, "landing")
    run = root.rsplit("-", 1)[-1]
    reports = []
    for topic in TEXT_COLUMN:
        messages = landed(spark, data_dir, topic, by_message=False)
        land_topic(messages, f"{topic}_{run}", f"{root}/{topic}")
        reports.append(offset_ranges(messages).select(F.lit(topic).alias("topic"), "*"))
    return reduce(DataFrame.unionByName, reports)
