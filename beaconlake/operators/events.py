"""Beacon-event operators.

Two ways lead to events: extracting them from the request of an access log
(`extract_events`), and reading them as JSON messages of the event topic
(`parse_event_records`). Both tag rows with an `outcome` so a job can split
good rows from its quarantine in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconlake.functions import jsontext, querystring
from beaconlake.functions.timecols import (
    col_of, day_text, in_instant_range, instant, strict_bigint, wall_clock_seconds,
)
from beaconlake.operators import access_logs as al
from beaconlake.operators.messages import fenced
from beaconlake.schemas import EVENT_FIELDS

OK = "ok"
NULL_REQUEST = "null_request"
BAD_ESCAPE = "bad_escape"
NULL_VALUE = "null_value"
MALFORMED = "malformed"
BAD_TS = "bad_ts"
NO_DAY = "no_day"


def extract_events(df: DataFrame, request_col: str = "request", outcome_col: str = "event_outcome") -> DataFrame:
    """Add the six event fields of each row's request, and an outcome.

    Outcomes: ``ok``; ``null_request`` for a NULL request; ``bad_escape`` for
    a query with a "%" not followed by two hex digits. A request without a
    query gives six empty strings, a query lacking a key gives NULL there.
    """
    keep = list(df.columns)
    request = F.col(request_col)
    staged = fenced(df, keep, [querystring.query_of(request).alias("_q")])
    q = F.col("_q")
    no_query = q == F.lit("")
    bad = querystring.has_bad_escape(q)
    outcome = (F.when(request.isNull(), F.lit(NULL_REQUEST))
               .when(~no_query & bad, F.lit(BAD_ESCAPE))
               .otherwise(F.lit(OK)))
    decoded = F.when(~no_query & ~bad, querystring.decode_query(q))
    staged = fenced(staged, [*keep, "_q"], [outcome.alias(outcome_col), decoded.alias("_d")])
    fields = [F.when(F.col("_q") == F.lit(""), F.lit("")).otherwise(c).alias(name)
              for name, c in zip(EVENT_FIELDS, querystring.event_fields("_d"))]
    return fenced(staged, keep, [F.col(outcome_col), *fields])


def parse_event_records(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Read event JSON messages into six string fields plus an `outcome` and `ts_ms`.

    ``null_value`` for a NULL message, ``malformed`` when it is not one JSON
    object, else ``ok``. Names match exactly, extra keys are ignored, absent
    keys and JSON null give NULL, and a number gives its text. `ts_ms` is the
    client time as BIGINT when its text is an integer, else NULL.
    """
    keep = list(df.columns)
    value = F.col(value_col)
    staged = fenced(df, keep, [jsontext.parse_object(value, EVENT_FIELDS).alias("_j")])
    parsed = F.col("_j")
    outcome = (F.when(value.isNull(), F.lit(NULL_VALUE))
               .when(~jsontext.is_object(parsed), F.lit(MALFORMED))
               .otherwise(F.lit(OK)))
    return fenced(staged, keep, [outcome.alias("outcome"), *[parsed[f].alias(f) for f in EVENT_FIELDS],
                                 strict_bigint(parsed["ts"]).alias("ts_ms")])


def accepted(parsed: DataFrame, keep=(), outcome_col: str = "outcome") -> DataFrame:
    """JSON-object messages with their six fields (and `ts_ms` when parsed here)."""
    extra = ["ts_ms"] if "ts_ms" in parsed.columns else []
    return parsed.where(F.col(outcome_col) == OK).select(*keep, *EVENT_FIELDS, *extra)


def typed_client_time(df: DataFrame) -> DataFrame:
    """Events with `ts` as BIGINT: integer text converts, anything else gives NULL."""
    if "ts_ms" in df.columns:
        return df.withColumn("ts", F.col("ts_ms")).drop("ts_ms")
    return df.withColumn("ts", strict_bigint("ts"))


def drop_untimed(df: DataFrame) -> DataFrame:
    """Keep events whose client time is neither NULL nor the empty string."""
    return df.where(F.col("ts").isNotNull() & (F.col("ts") != F.lit("")))


def event_documents(timed: DataFrame, zone: str, keep=()) -> DataFrame:
    """Event documents: `ts` as BIGINT and `log_ts`, the wall clock in `zone` of its whole seconds.

    Input rows are timed events (ts neither NULL nor ""); rows whose ts does
    not convert are dropped here and reported by `event_record_rejects`.
    """
    typed = typed_client_time(timed).select(*keep, *EVENT_FIELDS)
    return (typed.where(F.col("ts").isNotNull())
            .withColumn("log_ts", wall_clock_seconds("ts", zone)))


def event_record_rejects(parsed: DataFrame, keep=(), value_col: str = "value") -> DataFrame:
    """Messages an index job cannot use: not a JSON object (``malformed``), or a
    present client time that is not an integer (``bad_ts``) or lies outside the
    years 0001-9999, for which there is no daily index (``no_day``)."""
    ts = F.col("ts")
    timed = ts.isNotNull() & (ts != F.lit(""))
    reason = (F.when(F.col("outcome") == MALFORMED, F.lit(MALFORMED))
              .when((F.col("outcome") == OK) & timed & F.col("ts_ms").isNull(), F.lit(BAD_TS))
              .when((F.col("outcome") == OK) & timed & ~in_instant_range("ts_ms"), F.lit(NO_DAY)))
    return (parsed.select(*keep, F.col(value_col).alias("raw"), reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def select_events(df: DataFrame, evt: str) -> DataFrame:
    """Keep one event type, compared exactly (case and white space count)."""
    return df.where(F.col("evt") == F.lit(evt))


def with_event_time(df: DataFrame, ts_col: str = "ts", out_col: str = "time_ltz") -> DataFrame:
    """Add the event-time instant of the client's epoch milliseconds.

    NULL when ts is NULL or outside the years 0001-9999, so such rows never
    advance a watermark or enter a window.
    """
    return df.withColumn(out_col, instant(col_of(ts_col)))


def clocked_by_arrival(df: DataFrame, ts_col: str = "ts", arrival_col: str = "kafka_ts") -> DataFrame:
    """Events whose client time may not run ahead of their arrival: `ts` becomes the smaller of the two.

    One client clock far in the future would otherwise close every window of a
    stream. Times outside the years 0001-9999 become NULL.
    """
    ts = F.col(ts_col)
    return df.withColumn(ts_col, F.when(in_instant_range(ts), F.least(ts, F.unix_millis(arrival_col))))


def event_message(df: DataFrame, out_col: str = "value") -> DataFrame:
    """Add the event as the keyless JSON message of the event topic."""
    return df.withColumn(out_col, jsontext.render_object(*[F.col(f) for f in EVENT_FIELDS]))


def with_daily_index(df: DataFrame, prefix: str, wall_col: str) -> DataFrame:
    """Add `index_name`, the index of the row's day; rows without a wall clock belong to none and are left out."""
    df = df.where(F.col(wall_col).isNotNull())
    name = F.concat(F.lit(prefix + "-"), day_text(wall_col)).alias("index_name")
    return df.select(name, *df.columns)


def events_from_lines(lines: DataFrame, keep=(), log_col: str = "log", fallback_ms: int | None = None) -> DataFrame:
    """Structure raw lines (placeholders kept) and extract the event of each request.

    Every line keeps a row: `outcome` tags the line (see `parse_access_logs`)
    and `event_outcome` its request, so one pass feeds both the events
    (`line_event_rows`) and the reject output (`line_event_rejects`).
    Placeholders carry an empty request and so give six empty strings.
    """
    parsed = al.parse_access_logs(lines, log_col)
    unmatched = F.col("outcome") == al.UNMATCHED
    fallback = F.lit(fallback_ms).cast("bigint") if fallback_ms is not None else al.processing_time_ms()
    usable = F.col("outcome").isin(al.OK, al.UNMATCHED)
    staged = parsed.select(*keep, F.col(log_col).alias("log"), "outcome",
                           F.when(unmatched, F.lit("")).when(usable, F.col("request")).alias("request"),
                           F.when(unmatched, fallback).otherwise(F.col("time_local")).alias("time_local"))
    events = extract_events(staged, "request")
    return events.withColumn("event_outcome", F.when(usable, F.col("event_outcome")))


def line_event_rows(events: DataFrame, keep=()) -> DataFrame:
    """The events of lines that structured and whose request decoded."""
    return events.where(F.col("event_outcome") == OK).select(*keep, *EVENT_FIELDS)


def line_event_rejects(events: DataFrame, keep=()) -> DataFrame:
    """Lines that give no event: ``null_line``, ``bad_time`` or ``bad_escape``; `raw` is the line."""
    reason = (F.when(F.col("outcome").isin(al.NULL_LINE, al.BAD_TIME), F.col("outcome"))
              .when(F.col("event_outcome") == BAD_ESCAPE, F.lit(BAD_ESCAPE)))
    return (events.select(*keep, F.col("log").alias("raw"), reason.alias("reason"))
            .where(F.col("reason").isNotNull()))
