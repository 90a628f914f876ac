"""Batch jobs over the raw log topic: structure lines, report rejects, build documents.

Each function takes a SparkSession and a data folder of landed topics and
returns a DataFrame; nothing is collected. Parsing is a narrow per-row step;
the only shuffle deals the messages out by their coordinates when they are
read, so that copies meet and a large file is parsed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beaconlake.operators import access_logs as al
from beaconlake.operators import events as ev
from beaconlake.operators.messages import once_per_message
from beaconlake.plans.landed import (
    LOG_INDEX_PREFIX, RAW_LOGS, REPLAY_FALLBACK_MS, ZONE, landed,
)
from beaconlake.schemas import MESSAGE_KEYS

KEYS = list(MESSAGE_KEYS)


def parsed_raw_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return al.parse_access_logs(landed(spark, data_dir, RAW_LOGS))


def structured_access_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine access-log columns per message; unmatched lines become placeholders."""
    rows = al.structure_access_logs(parsed_raw_logs(spark, data_dir), keep=KEYS,
                                    fallback_ms=REPLAY_FALLBACK_MS)
    return once_per_message(rows)


def matched_access_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine access-log columns of the lines that match the grammar; no placeholders."""
    rows = al.structure_access_logs(parsed_raw_logs(spark, data_dir), keep=KEYS, keep_unmatched=False)
    return once_per_message(rows)


def normalized_log_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Server time of each matched line at the assumed UTC+8 and at its written offset."""
    return once_per_message(al.log_times(parsed_raw_logs(spark, data_dir), keep=KEYS))


def unmatched_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that cannot be structured, with the reason: null_line, unmatched or bad_time."""
    return once_per_message(al.access_log_rejects(parsed_raw_logs(spark, data_dir), keep=KEYS))


def log_documents(spark: SparkSession, data_dir: str, prefix: str = LOG_INDEX_PREFIX,
                  zone: str = ZONE, fallback_ms: int | None = REPLAY_FALLBACK_MS) -> DataFrame:
    """Log documents routed to daily indices, as the log-to-index job writes them."""
    rows = al.structure_access_logs(parsed_raw_logs(spark, data_dir), keep=KEYS, fallback_ms=fallback_ms)
    docs = ev.with_daily_index(al.access_log_documents(rows, zone, keep=KEYS), prefix, "time_local")
    return once_per_message(docs)
