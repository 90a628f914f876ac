"""Batch jobs that make, type and route beacon events.

Events come from the event topic (JSON messages), from the requests of raw
log lines, or from the requests of parsed access-log records. Every job is a
chain of narrow per-row steps and one shuffle that keeps each message once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.operators import access_logs as al
from beaconlake.operators import events as ev
from beaconlake.operators import records as rec
from beaconlake.operators.messages import once_per_message
from beaconlake.plans.landed import (
    ACCESS_RECORDS, EVENT_INDEX_PREFIX, EVENT_RECORDS, PARSED_EVENT_INDEX, RAW_LOGS,
    REPLAY_FALLBACK_MS, ZONE, landed,
)
from beaconlake.schemas import EVENT_FIELDS, MESSAGE_KEYS

KEYS = list(MESSAGE_KEYS)


# --- the event topic -------------------------------------------------------

def parsed_event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.parse_event_records(landed(spark, data_dir, EVENT_RECORDS))


def tolerant_event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-topic messages with ts as BIGINT (NULL when it does not convert); non-objects skipped."""
    rows = ev.typed_client_time(ev.accepted(parsed_event_records(spark, data_dir), keep=KEYS))
    return once_per_message(rows)


def timed_event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-topic messages whose ts is neither NULL nor ""."""
    rows = ev.drop_untimed(ev.accepted(parsed_event_records(spark, data_dir), keep=KEYS))
    return once_per_message(rows.select(*KEYS, *EVENT_FIELDS))


def typed_event_documents(spark: SparkSession, data_dir: str, zone: str = ZONE) -> DataFrame:
    """Timed events with ts as BIGINT and log_ts, its wall clock in whole seconds."""
    timed = ev.drop_untimed(ev.accepted(parsed_event_records(spark, data_dir), keep=KEYS))
    return once_per_message(ev.event_documents(timed, zone, keep=KEYS))


def event_index_documents(spark: SparkSession, data_dir: str, prefix: str = EVENT_INDEX_PREFIX,
                          zone: str = ZONE) -> DataFrame:
    """Event documents with the daily index each is routed to."""
    timed = ev.drop_untimed(ev.accepted(parsed_event_records(spark, data_dir), keep=KEYS))
    docs = ev.with_daily_index(ev.event_documents(timed, zone, keep=KEYS), prefix, "log_ts")
    return once_per_message(docs)


def event_record_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-topic messages that are not JSON objects, or whose present ts is not an integer."""
    return once_per_message(ev.event_record_rejects(parsed_event_records(spark, data_dir), keep=KEYS))


def selected_events(spark: SparkSession, data_dir: str, evt: str) -> DataFrame:
    rows = ev.select_events(ev.typed_client_time(ev.accepted(parsed_event_records(spark, data_dir),
                                                             keep=KEYS)), evt)
    return once_per_message(rows)


def page_view_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tolerantly read events of type "pv", compared exactly."""
    return selected_events(spark, data_dir, "pv")


def click_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tolerantly read events of type "cli", compared exactly."""
    return selected_events(spark, data_dir, "cli")


def timed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tolerantly read events with their event-time instant `time_ltz`."""
    rows = ev.typed_client_time(ev.accepted(parsed_event_records(spark, data_dir), keep=KEYS))
    return once_per_message(ev.with_event_time(rows))


# --- events from raw log lines ---------------------------------------------

def raw_log_events(spark: SparkSession, data_dir: str, fallback_ms: int | None = REPLAY_FALLBACK_MS) -> DataFrame:
    """Every raw line structured (placeholders kept) and its request turned into an event."""
    return ev.events_from_lines(landed(spark, data_dir, RAW_LOGS), keep=[*KEYS, "kafka_ts"],
                                fallback_ms=fallback_ms)


def log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One event per structured line, with its event-topic message in `value`."""
    events = raw_log_events(spark, data_dir)
    rows = events.where(F.col("event_outcome") == ev.OK).select(*KEYS, *EVENT_FIELDS)
    return once_per_message(ev.event_message(rows))


def log_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyless JSON message the event topic receives for each raw line."""
    return log_events(spark, data_dir).select(*KEYS, "value")


def log_event_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines that cannot become events: null_line, bad_time or bad_escape."""
    events = raw_log_events(spark, data_dir)
    return once_per_message(ev.line_event_rejects(events, keep=KEYS))


def log_event_documents(spark: SparkSession, data_dir: str, prefix: str = EVENT_INDEX_PREFIX,
                        zone: str = ZONE) -> DataFrame:
    """Raw lines to event documents in daily indices: the log-to-event and event-to-index jobs chained."""
    events = raw_log_events(spark, data_dir)
    rows = events.where(F.col("event_outcome") == ev.OK).select(*KEYS, *EVENT_FIELDS)
    docs = ev.with_daily_index(ev.event_documents(ev.drop_untimed(rows), zone, keep=KEYS), prefix, "log_ts")
    return once_per_message(docs)


# --- events from parsed access-log records ---------------------------------

def parsed_access_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.parse_access_records(landed(spark, data_dir, ACCESS_RECORDS))


def tolerant_access_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed-log messages; a time_local that does not convert becomes NULL."""
    return once_per_message(rec.tolerant_records(parsed_access_records(spark, data_dir), keep=KEYS))


def access_record_documents(spark: SparkSession, data_dir: str, zone: str = ZONE) -> DataFrame:
    """Log documents of parsed records: time_local as a wall clock, ts the epoch ms."""
    rows = rec.strict_records(parsed_access_records(spark, data_dir), keep=KEYS)
    return once_per_message(al.access_log_documents(rows, zone, keep=KEYS))


def record_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event of each parsed record's request: `event_outcome` tags NULL requests and bad escapes.

    Only the request matters here: a record whose time_local does not
    convert still gives its event.
    """
    parsed = parsed_access_records(spark, data_dir)
    rows = parsed.where(F.col("outcome").isin(rec.OK, rec.BAD_TIME_LOCAL)).select(*KEYS, "request")
    return ev.extract_events(rows, "request")


def request_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates, request and the six event fields of each parsed record."""
    rows = record_events(spark, data_dir).where(F.col("event_outcome") == ev.OK)
    return once_per_message(rows.select(*KEYS, "request", *EVENT_FIELDS))


def fixed_index_events(spark: SparkSession, data_dir: str, index: str = PARSED_EVENT_INDEX) -> DataFrame:
    """Events of parsed records as rows of one fixed index."""
    rows = record_events(spark, data_dir).where(F.col("event_outcome") == ev.OK)
    return once_per_message(rows.select(F.lit(index).alias("index_name"), *KEYS, *EVENT_FIELDS))
