"""Log parsing for SQL users: the raw lines as a view, and two SQL functions.

`parse_log_line(line)` gives the nine access-log fields and
`parse_request(request)` the six event fields. Both follow the rules of
`operators.access_logs` and `operators.events`, and give NULL for what those
reject. They are plain SQL, so statements that use them run without Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beaconlake.functions import logline, querystring
from beaconlake.operators.messages import once_per_message
from beaconlake.plans.landed import RAW_LOGS, landed
from beaconlake.schemas import ACCESS_LOG_FIELDS, EVENT_FIELDS

RAW_LOG_VIEW = "raw_log_lines"

# A value that is used more than once becomes the argument of a lambda over a one-element array.
_ASSUMED_OFFSET = "{:+03d}{:02d}".format(*divmod(logline.DEFAULT_ASSUMED_OFFSET_MINUTES, 60))
_TIME = f"unix_millis(to_timestamp(concat(left(g[3], 20), ' {_ASSUMED_OFFSET}'), '{logline.LOG_TIME_FORMAT}'))"
_NOW = "unix_millis(current_timestamp())"


def _struct(fields: dict[str, str]) -> str:
    return f"named_struct({', '.join(f"'{name}', {value}" for name, value in fields.items())})"


def _function(name: str, argument: str, fields: dict[str, str], comment: str, body: str) -> str:
    columns = ", ".join(f"{field}: {kind}" for field, kind in fields.items())
    return (f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({argument} STRING) RETURNS STRUCT<{columns}> "
            f"COMMENT '{comment}' RETURN {body}")


PARSE_LOG_LINE = _function(
    "parse_log_line", "line", {f: "BIGINT" if f == "time_local" else "STRING" for f in ACCESS_LOG_FIELDS},
    "Fields of an nginx log line; placeholders if it does not match, NULL without text or a valid time",
    f"""transform(array(CASE
        WHEN instr(line, '\\n') = 0
        THEN split(regexp_replace(line, r'{logline.REWRITE_PATTERN}', '{logline.REWRITE_TO.replace(chr(10), chr(92) + "n")}'), '\\n')
        WHEN line RLIKE r'{logline.SEARCH_PATTERN}'
        THEN array('', {", ".join(f"regexp_extract(line, r'{logline.SEARCH_PATTERN}', {i})" for i in range(1, 10))})
        WHEN line IS NOT NULL THEN array('') END), g -> CASE
      WHEN size(g) <> 10 THEN {_struct({f: _NOW if f == "time_local" else "''" for f in ACCESS_LOG_FIELDS})}
      WHEN g[3] RLIKE r'{logline.WELL_FORMED_TIME}' AND try_to_timestamp(g[3], '{logline.LOG_TIME_FORMAT}') IS NOT NULL
      THEN {_struct({f: _TIME if f == "time_local" else f"g[{i}]" for i, f in enumerate(ACCESS_LOG_FIELDS, 1)})}
    END)[0]""")


def _last_value(key: str) -> str:
    found = f"regexp_replace(d, r'{querystring.key_pattern(key)}', '\\u0001$1')"
    return f"transform(array({found}), v -> IF(startswith(v, '\\u0001'), substr(v, 2), NULL))[0]"


PARSE_REQUEST = _function(
    "parse_request", "request", dict.fromkeys(EVENT_FIELDS, "STRING"),
    "Event in the query string of a request; empty strings without a query, NULL if it cannot be decoded",
    f"""transform(array(regexp_extract(request, r'{querystring.QUERY_PATTERN}', 1)), q -> CASE
      WHEN q = '' THEN {_struct(dict.fromkeys(EVENT_FIELDS, "''"))}
      WHEN NOT q RLIKE r'{querystring.BAD_ESCAPE_PATTERN}'
      THEN transform(array(concat('&', try_url_decode(q))), d -> {_struct({f: _last_value(f) for f in EVENT_FIELDS})})[0]
    END)[0]""")

# Events by app, type and the status the server answered.
EVENT_STATUS_REPORT = f"""
SELECT event.app, event.evt, status, count(*) AS events
FROM (SELECT line.status, parse_request(line.request) AS event
      FROM (SELECT parse_log_line(log) AS line FROM {RAW_LOG_VIEW})
      WHERE line IS NOT NULL)
WHERE event IS NOT NULL
GROUP BY event.app, event.evt, status
"""


def register_log_sql(spark: SparkSession, lines: DataFrame) -> None:
    """Offer `lines`, landed raw log messages, as the view `raw_log_lines`, each once, and the two functions."""
    once_per_message(lines).createOrReplaceTempView(RAW_LOG_VIEW)
    spark.sql(PARSE_LOG_LINE)
    spark.sql(PARSE_REQUEST)


def event_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of the raw log topic by app, type and status, as one SQL statement."""
    register_log_sql(spark, landed(spark, data_dir, RAW_LOGS))
    return spark.sql(EVENT_STATUS_REPORT)
