"""The landed topic exports a data folder holds, and the parameters of their replay.

A data folder holds one Parquet file per topic:

* ``access_log_lines``   raw nginx lines (column ``log``);
* ``beacon_records``     beacon events as JSON (column ``value``);
* ``parsed_log_records`` access-log records as JSON (column ``value``).
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession

from beaconlake import fs
from beaconlake.schemas import MESSAGE_KEYS
from beaconlake.sources.topics import read_landed_topic, read_landed_topic_stream

RAW_LOGS = "access_log_lines"
EVENT_RECORDS = "beacon_records"
ACCESS_RECORDS = "parsed_log_records"

TEXT_COLUMN = {RAW_LOGS: "log", EVENT_RECORDS: "value", ACCESS_RECORDS: "value"}

# Zone whose wall clock names days and windows.
ZONE = "Asia/Shanghai"
# Processing time given to placeholders when an export is replayed:
# 2026-03-01 00:00:00 UTC, so placeholders land in the index of 2026-03-01.
REPLAY_FALLBACK_MS = 1772323200000

# Files of a replayed export that one micro-batch reads: its rows are cached while its outputs are written.
BYTES_PER_TRIGGER = 64 << 30

# Bytes of a landed topic's files for each task that keeps messages once: it holds their texts while it looks for copies.
BYTES_PER_TASK = 20 << 20

LOG_INDEX_PREFIX = "nginx-access"
EVENT_INDEX_PREFIX = "collect-evt"
PAGE_VIEW_INDEX_PREFIX = "evt-1m-pv"
PARSED_EVENT_INDEX = "evt-parsed"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def landed(spark: SparkSession, data_dir: str, name: str, by_message: bool = True) -> DataFrame:
    """A landed topic, dealt out by the message coordinates.

    Copies of a message meet in one task here, so jobs that keep each message
    once need no later shuffle, and a file of one row group is parsed by many
    tasks. The plan is the same for any size of input, but a large topic gets
    more tasks than `spark.sql.shuffle.partitions`, so that their memory does not
    grow with it. Jobs whose result copies cannot change read the files as they
    lie, without `by_message`.
    """
    path = table_path(data_dir, name)
    topic = read_landed_topic(spark, path, TEXT_COLUMN[name])
    if not by_message:
        return topic
    tasks = math.ceil(fs.size(spark, path) / BYTES_PER_TASK)
    more = [tasks] if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")) else []
    return topic.repartition(*more, *MESSAGE_KEYS)


def landed_stream(spark: SparkSession, data_dir: str, name: str, bytes_per_trigger: int = BYTES_PER_TRIGGER) -> DataFrame:
    """The export files of a landed topic as a stream, from the earliest message on."""
    return read_landed_topic_stream(spark, os.path.join(data_dir, f"{name}*.parquet"), TEXT_COLUMN[name],
                                    max_bytes_per_trigger=bytes_per_trigger)
