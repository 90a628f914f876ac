"""Topic sources: live Kafka topics and landed topic exports.

Every source yields the message coordinates `kafka_partition`,
`kafka_offset`, the arrival time `kafka_ts` and the message text under a
column the caller names (`log` for raw lines, `value` for JSON records).

Live topics are read with Spark's Kafka source, which must be on the
classpath (spark-sql-kafka); message bytes become text with invalid UTF-8
replaced. A landed export is the same rows as Parquet, read in batch or as a
file stream over its folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.schemas import LANDED_TOPIC_SCHEMA


def _landed_schema(text_col: str):
    from pyspark.sql import types as T

    return T.StructType([f if f.name != "value" else T.StructField(text_col, T.StringType())
                         for f in LANDED_TOPIC_SCHEMA.fields])


def read_landed_topic(spark: SparkSession, path: str, text_col: str = "value") -> DataFrame:
    """A landed topic export (Parquet) as a bounded table."""
    return spark.read.schema(_landed_schema(text_col)).parquet(path)


def read_landed_topic_stream(spark: SparkSession, folder: str, text_col: str = "value",
                             max_files_per_trigger: int | None = None,
                             max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A folder of landed topic files as a stream; each new file is read once.

    A micro-batch takes so many files, or files of so many bytes; all that are there without a limit.
    """
    reader = spark.readStream.schema(_landed_schema(text_col))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(folder)


def read_kafka_topic(spark: SparkSession, servers: str, topic: str, text_col: str = "value",
                     group_id: str | None = None, starting_offsets: str = "earliest",
                     stream: bool = True, options: dict | None = None) -> DataFrame:
    """A Kafka topic as rows of coordinates, arrival time and message text.

    Offsets of a stream are kept in the query's checkpoint, so a restarted
    query resumes where it stopped; `starting_offsets` only applies to the
    first run. `group_id` is passed on for broker-side quotas and ACLs.
    """
    reader = spark.readStream if stream else spark.read
    reader = (reader.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(F.col("partition").alias("kafka_partition"),
                      F.col("offset").alias("kafka_offset"),
                      F.col("timestamp").alias("kafka_ts"),
                      F.make_valid_utf8(F.col("value").cast("binary")).alias(text_col))
