"""Column names and fixed schemas of the tables the jobs read and write.

Schemas are declared, never inferred: a message either fits them or is
rejected with a reason.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Coordinates of a message on its topic: together they name the message.
MESSAGE_KEYS = ("kafka_partition", "kafka_offset")
ARRIVAL_TIME = "kafka_ts"

# Nine columns of a structured access-log line (time_local in epoch ms).
ACCESS_LOG_FIELDS = (
    "remote_addr",
    "remote_user",
    "time_local",
    "request",
    "status",
    "body_bytes_sent",
    "http_referer",
    "http_user_agent",
    "http_x_forwarded_for",
)
ACCESS_LOG_TEXT_FIELDS = tuple(f for f in ACCESS_LOG_FIELDS if f != "time_local")

# Six fields of a beacon event, in message order.
EVENT_FIELDS = ("evt", "app", "uid", "ts", "url", "action")

# Columns of one per-window page-view count.
WINDOW_COUNT_FIELDS = ("wStart", "app", "url", "count", "ts")

LANDED_TOPIC_SCHEMA = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

ACCESS_LOG_SCHEMA = T.StructType(
    [T.StructField(f, T.LongType() if f == "time_local" else T.StringType()) for f in ACCESS_LOG_FIELDS])
EVENT_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in EVENT_FIELDS])
TIMED_EVENT_SCHEMA = T.StructType(
    [T.StructField(f, T.LongType() if f == "ts" else T.StringType()) for f in EVENT_FIELDS])

# Documents as the folder indices hold them.
_ROUTE = [T.StructField("index_name", T.StringType()), *LANDED_TOPIC_SCHEMA.fields[:2]]
LOG_DOC_SCHEMA = T.StructType([
    *_ROUTE,
    *[T.StructField(f, T.TimestampNTZType() if f == "time_local" else T.StringType()) for f in ACCESS_LOG_FIELDS],
    T.StructField("ts", T.LongType()),
])
EVENT_DOC_SCHEMA = T.StructType([*_ROUTE, *TIMED_EVENT_SCHEMA.fields, T.StructField("log_ts", T.TimestampNTZType())])
FIXED_DOC_SCHEMA = T.StructType([*_ROUTE, *EVENT_SCHEMA.fields])
PAGE_VIEW_DOC_SCHEMA = T.StructType([
    T.StructField("index_name", T.StringType()),
    T.StructField("wStart", T.TimestampNTZType()),
    T.StructField("app", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("ts", T.LongType()),
])

REJECT_COLUMNS = ("raw", "reason")
