"""The streaming jobs of the beacon service.

Each takes a source stream (a Kafka topic or a landed-topic folder, see
`beaconlake.sources.topics`), batch functions for its outputs (see
`beaconlake.sinks`) and a checkpoint folder, and returns the running query.

* `logs_to_daily_log_index`     raw lines  -> log documents in daily indices
* `logs_to_event_topic`         raw lines  -> event messages on the event topic
* `events_to_daily_event_index` event topic -> event documents in daily indices
* `events_to_minute_page_views` event topic -> minute page views in daily indices
* `parsed_logs_to_event_index`  parsed-log topic -> events in one fixed index
* `messages_to_table`, `event_messages_to_table`, `access_messages_to_table`
  keep the topics as tables, raw or read into their fields

The stateless jobs make each output row from one message; with
`dedupe` set they leave out export copies of a message (landed
topics only). Rejected messages go to the optional reject output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from beaconlake.operators import access_logs as al
from beaconlake.operators import events as ev
from beaconlake.operators import records as rec
from beaconlake.plans.landed import (
    EVENT_INDEX_PREFIX, LOG_INDEX_PREFIX, PAGE_VIEW_INDEX_PREFIX, PARSED_EVENT_INDEX, ZONE,
)
from beaconlake.schemas import EVENT_FIELDS, MESSAGE_KEYS
from beaconlake.streaming import runner
from beaconlake.streaming.page_views import stream_window_counts

KEYS = list(MESSAGE_KEYS)


def messages_to_table(messages: DataFrame, write_messages, checkpoint: str, dedupe: bool = False) -> StreamingQuery:
    """Keep a topic as it is: every message with its coordinates, arrival time and text."""
    return runner.start(messages, write_messages, checkpoint, dedupe=dedupe)


def event_messages_to_table(records: DataFrame, write_events, checkpoint: str, write_rejects=None,
                            dedupe: bool = False) -> StreamingQuery:
    """Event-topic messages as six string fields; those that are not one JSON object are rejected."""
    write = runner.fan_out(
        (lambda b: ev.accepted(b, keep=KEYS).select(*KEYS, *EVENT_FIELDS), write_events),
        (lambda b: ev.event_record_rejects(b, keep=KEYS).where(F.col("reason") == ev.MALFORMED), write_rejects))
    return runner.start(ev.parse_event_records(records), write, checkpoint, dedupe=dedupe)


def access_messages_to_table(records: DataFrame, write_records, checkpoint: str, write_rejects=None,
                             dedupe: bool = False) -> StreamingQuery:
    """Parsed-log messages as the nine access-log columns; unusable records are rejected with a reason."""
    write = runner.fan_out(
        (lambda b: rec.strict_records(b, keep=KEYS), write_records),
        (lambda b: rec.record_rejects(b, keep=KEYS), write_rejects))
    return runner.start(rec.parse_access_records(records), write, checkpoint, dedupe=dedupe)


def log_documents_of(tagged: DataFrame, prefix: str, zone: str, fallback_ms: int | None, keys=KEYS) -> DataFrame:
    rows = al.structure_access_logs(tagged, keep=keys, fallback_ms=fallback_ms)
    return ev.with_daily_index(al.access_log_documents(rows, zone, keep=keys), prefix, "time_local")


def logs_to_daily_log_index(lines: DataFrame, write_documents, checkpoint: str, prefix: str = LOG_INDEX_PREFIX,
                            zone: str = ZONE, fallback_ms: int | None = None, write_rejects=None,
                            dedupe: bool = False, processing_time: str | None = None,
                            keys=KEYS) -> StreamingQuery:
    """Raw nginx lines to log documents routed by their own day; placeholders for unmatched lines
    carry the processing time (or `fallback_ms`). `keys` are the source columns kept on every
    document (the topic coordinates; none for a folder of log files)."""
    write = runner.fan_out(
        (lambda b: log_documents_of(b, prefix, zone, fallback_ms, list(keys)), write_documents),
        (lambda b: al.access_log_rejects(b, keep=list(keys)), write_rejects), parse=al.parse_access_logs)
    return runner.start(lines, write, checkpoint, processing_time=processing_time, dedupe=dedupe)


def event_messages_of(events: DataFrame) -> DataFrame:
    rows = ev.line_event_rows(events, keep=[*KEYS, "kafka_ts"])
    return ev.event_message(rows)


def logs_to_event_topic(lines: DataFrame, write_messages, checkpoint: str, fallback_ms: int | None = None,
                        write_rejects=None, dedupe: bool = False,
                        processing_time: str | None = None) -> StreamingQuery:
    """Raw nginx lines to one event per line, published as keyless JSON messages.

    Output rows carry the source coordinates and arrival time, the six fields
    and `value`, the message text.
    """
    events = ev.events_from_lines(lines, keep=[*KEYS, "kafka_ts"], fallback_ms=fallback_ms)
    write = runner.fan_out(
        (event_messages_of, write_messages),
        (lambda b: ev.line_event_rejects(b, keep=KEYS), write_rejects))
    return runner.start(events, write, checkpoint, processing_time=processing_time, dedupe=dedupe)


def event_documents_of(parsed: DataFrame, prefix: str, zone: str) -> DataFrame:
    timed = ev.drop_untimed(ev.accepted(parsed, keep=KEYS))
    return ev.with_daily_index(ev.event_documents(timed, zone, keep=KEYS), prefix, "log_ts")


def events_to_daily_event_index(records: DataFrame, write_documents, checkpoint: str,
                                prefix: str = EVENT_INDEX_PREFIX, zone: str = ZONE, write_rejects=None,
                                dedupe: bool = False,
                                processing_time: str | None = None) -> StreamingQuery:
    """Event-topic messages to typed event documents routed by their client day.

    Untimed events (ts NULL or "") are dropped; malformed messages and a ts
    that is not an integer go to the reject output.
    """
    parsed = ev.parse_event_records(records)
    write = runner.fan_out(
        (lambda b: event_documents_of(b, prefix, zone), write_documents),
        (lambda b: ev.event_record_rejects(b, keep=KEYS), write_rejects))
    return runner.start(parsed, write, checkpoint, processing_time=processing_time, dedupe=dedupe)


def timed_event_stream(records: DataFrame, guard_clocks: bool = False) -> DataFrame:
    """Tolerantly read event messages with their event time; malformed messages are skipped."""
    parsed = ev.parse_event_records(records)
    rows = ev.typed_client_time(ev.accepted(parsed, keep=[*KEYS, "kafka_ts"]))
    return ev.with_event_time(ev.clocked_by_arrival(rows) if guard_clocks else rows)


def events_to_minute_page_views(records: DataFrame, write_documents, checkpoint: str,
                                prefix: str = PAGE_VIEW_INDEX_PREFIX, zone: str = ZONE, evt: str = "pv",
                                size: str = "1 minute", delay: str = "5 seconds", dedupe: bool = True,
                                processing_time: str | None = None, guard_clocks: bool = False) -> StreamingQuery:
    """Event-topic messages to page views per event-time minute, app and URL.

    Each window is written once, to the index of its day, after the
    watermark passes its end. Malformed messages and unconvertible times are
    skipped without failing the job. With `guard_clocks` no client time counts
    as later than its message's arrival, so a wrong clock closes no window early.
    """
    counts = stream_window_counts(timed_event_stream(records, guard_clocks), zone, evt=evt, size=size, delay=delay,
                                  dedupe=dedupe)
    docs = ev.with_daily_index(counts, prefix, "wStart")
    return runner.start(docs, runner.fan_out((lambda b: b, write_documents)), checkpoint,
                        processing_time=processing_time)


def fixed_index_events_of(tagged: DataFrame, index: str) -> DataFrame:
    rows = tagged.where(F.col("event_outcome") == ev.OK)
    return rows.select(F.lit(index).alias("index_name"), *KEYS, *EVENT_FIELDS)


def record_event_rejects(tagged: DataFrame) -> DataFrame:
    reason = (F.when(F.col("outcome") == rec.MALFORMED, F.lit(rec.MALFORMED))
              .when(F.col("event_outcome") != ev.OK, F.col("event_outcome")))
    return (tagged.select(*KEYS, F.col("value").alias("raw"), reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def record_events_of(records: DataFrame) -> DataFrame:
    """Parsed-log records with the event of their request; every message keeps a row."""
    parsed = rec.parse_access_records(records)
    usable = F.col("outcome").isin(rec.OK, rec.BAD_TIME_LOCAL)
    staged = parsed.select(*KEYS, "value", "outcome", F.when(usable, F.col("request")).alias("request"))
    tagged = ev.extract_events(staged, "request")
    return tagged.withColumn("event_outcome", F.when(usable, F.col("event_outcome")))


def parsed_logs_to_event_index(records: DataFrame, write_documents, checkpoint: str,
                               index: str = PARSED_EVENT_INDEX, write_rejects=None,
                               dedupe: bool = False,
                               processing_time: str | None = None) -> StreamingQuery:
    """Parsed access-log records to the event of each request, appended to one fixed index.

    Non-object messages, NULL or absent requests and malformed escapes are
    rejected; ts stays a string and requests without a query give six
    empty strings.
    """
    tagged = record_events_of(records)
    write = runner.fan_out(
        (lambda b: fixed_index_events_of(b, index), write_documents),
        (record_event_rejects, write_rejects))
    return runner.start(tagged, write, checkpoint, processing_time=processing_time, dedupe=dedupe)
