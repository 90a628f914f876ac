"""Which messages a stream has delivered, at about one bit for each.

A replayed topic export holds copies of messages, some of them far apart. The
offsets of every micro-batch are kept as bitmaps, one for each topic partition
and block of 32,768 offsets, and later batches leave out what is marked there.
A message that arrives late is not marked, so it is delivered however late it comes.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake import fs
from beaconlake.schemas import MESSAGE_KEYS

BITMAPS = "kafka_partition int, block long, bitmap binary"

# Up to so many copied messages of a micro-batch are looked up where its texts lie; for more, the texts are shuffled.
COPIES_TO_BROADCAST = 1_000_000


def _block() -> Column:
    return F.bitmap_bucket_number("kafka_offset")


def _bit() -> Column:
    return F.bitmap_bit_position("kafka_offset")


def offset_bitmaps(messages: DataFrame) -> DataFrame:
    """(`kafka_partition`, `block`, `bitmap`) of the offsets in `messages`, sorted so that readers can skip blocks."""
    return (messages.select("kafka_partition", _block().alias("block"), _bit().alias("bit"))
            .groupBy("kafka_partition", "block").agg(F.bitmap_construct_agg("bit").alias("bitmap"))
            .sortWithinPartitions("kafka_partition", "block"))


def copied_offsets(messages: DataFrame, delivered: DataFrame) -> DataFrame:
    """The coordinates that `messages` hold more than once or that the bitmaps `delivered` mark, the latter as `known`.

    Only coordinates are shuffled for this, no texts.
    """
    marks = (delivered.groupBy(F.col("kafka_partition").alias("__partition"), F.col("block").alias("__block"))
             .agg(F.bitmap_or_agg("bitmap").alias("__bitmap")))
    octet = F.substring("__bitmap", (F.floor(_bit() / 8) + 1).cast("int"), F.lit(1))
    power = F.pow(F.lit(2), _bit() % 8).cast("int")
    known = F.coalesce(F.conv(F.hex(octet), 16, 10).cast("int").bitwiseAND(power) != 0, F.lit(False))
    same = (F.col("kafka_partition") == F.col("__partition")) & (_block() == F.col("__block"))
    held = messages.groupBy(*MESSAGE_KEYS).agg(F.count(F.lit(1)).alias("__times"))
    return (held.join(marks, same, "left").select(*MESSAGE_KEYS, "__times", known.alias("known"))
            .where("known OR __times > 1").drop("__times"))


def without_copies(messages: DataFrame, copied: DataFrame) -> DataFrame:
    """Each of `messages` once, without the `known` ones; those that `copied` does not name pass as they are."""
    again = messages.join(copied.where("NOT known"), list(MESSAGE_KEYS), "left_semi").dropDuplicates(list(MESSAGE_KEYS))
    return messages.join(copied, list(MESSAGE_KEYS), "left_anti").unionByName(again).select(*messages.columns)


def undelivered(messages: DataFrame, delivered: DataFrame) -> DataFrame:
    """Each of `messages` once, without those whose offset is marked in the bitmaps `delivered`."""
    return without_copies(messages, copied_offsets(messages, delivered))


def _delivered_before(spark: SparkSession, folder: str, batch_id: int, messages: DataFrame) -> DataFrame:
    """The bitmaps of earlier batches, from the first block that `messages` touch on."""
    if not fs.exists(spark, folder):
        return spark.createDataFrame([], BITMAPS)
    first = messages.agg(F.min(_block())).first()[0]
    kept = spark.read.schema(f"{BITMAPS}, batch_id long").parquet(folder)
    return kept.where((F.col("batch_id") < batch_id) & (F.col("block") >= F.lit(first))).drop("batch_id")


def once_per_message(write, folder: str):
    """A batch function that hands `write` only messages that no earlier batch held, each once.

    The bitmaps lie in `folder`, by batch. A batch that runs again after a
    failure looks only at those before it and replaces its own, so it gives
    the same rows.
    """
    def write_new(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        before = _delivered_before(batch.sparkSession, folder, batch_id, batch)
        copied = copied_offsets(batch, before).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            few = copied.count() <= COPIES_TO_BROADCAST
            write(without_copies(batch, F.broadcast(copied) if few else copied), batch_id)
            offset_bitmaps(batch).write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")
        finally:
            copied.unpersist()
            batch.unpersist()
    return write_new
