"""Expressions that read one nginx `main`-format access-log line.

The format is the combined format plus a quoted X-Forwarded-For field:

    addr - user [dd/Mon/yyyy:HH:mm:ss +zzzz] "METHOD target PROTO" status bytes "referer" "agent" "xff"

A line matches if an unanchored search finds LOG_PATTERN; syslog prefixes and
trailing fields are thus ignored. All work is done by JVM regular
expressions, so a whole scan stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from beaconlake.functions.timecols import col_of

# The nine groups are remote_addr, remote_user, time text, request (method and
# target, without the protocol), status, body_bytes_sent, http_referer,
# http_user_agent and http_x_forwarded_for.
LOG_PATTERN = r'(\S+) - (\S+) \[(\S+\s\S+)\] "(\S+\s\S+)\s\S+" (\d+) (\d+) "(\S+)" "([^"]*)" "(\S+)"'

# The leftmost match always starts at the beginning of a run of non-space
# characters, so the look-behind only skips start positions that cannot win;
# it keeps a search over 16,000 junk characters linear.
SEARCH_PATTERN = r"(?<!\S)" + LOG_PATTERN

# Server time of a log line: English month names, numeric offset.
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

# English month abbreviations as a log writes them; the month is matched
# case-sensitively, as a strict date parser does.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
WELL_FORMED_TIME = (r"\A[0-9]{2}/(?:" + "|".join(MONTHS) + r")/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\z")

# Offset the wall clock of a log line is read at when the written offset is ignored.
DEFAULT_ASSUMED_OFFSET_MINUTES = 8 * 60

FIELDS = (
    "remote_addr",
    "remote_user",
    "time_text",
    "request",
    "status",
    "body_bytes_sent",
    "http_referer",
    "http_user_agent",
    "http_x_forwarded_for",
)

_SEP = "\n"
# One regexp_replace that rewrites a matching line to its nine groups joined
# by newlines (with a leading newline as the "matched" mark). It is only used
# for lines without a newline, where the split is unambiguous.
REWRITE_PATTERN = r"(?s)\A.*?" + SEARCH_PATTERN + r".*\z"
REWRITE_TO = "".join(_SEP + f"${i}" for i in range(1, 10))


def log_groups(log: Column | str) -> Column:
    """ARRAY of ['', g1, ..., g9] for a matching line; shorter (or NULL) otherwise."""
    log = col_of(log)
    fast = F.split(F.regexp_replace(log, REWRITE_PATTERN, REWRITE_TO), _SEP)
    slow = F.when(
        log.rlike(SEARCH_PATTERN),
        F.array(F.lit(""), *[F.regexp_extract(log, SEARCH_PATTERN, i) for i in range(1, 10)]),
    )
    return F.when(F.instr(log, _SEP) == 0, fast).otherwise(slow)


def log_time_honoured_ms(time_text: Column | str) -> Column:
    """Epoch ms of a log time text at its written offset; NULL if it is no valid time."""
    time_text = col_of(time_text)
    well_formed = time_text.rlike(WELL_FORMED_TIME)
    return F.when(well_formed, F.unix_millis(F.try_to_timestamp(time_text, F.lit(LOG_TIME_FORMAT))))


def written_offset_minutes(time_text: Column | str) -> Column:
    """The +HHMM / -HHMM offset at the end of a well-formed log time text, in minutes."""
    time_text = col_of(time_text)
    minutes = F.substring(time_text, -4, 2).cast("int") * 60 + F.substring(time_text, -2, 2).cast("int")
    return F.when(F.substring(time_text, -5, 1) == "-", -minutes).otherwise(minutes)


def log_time_assumed_ms(time_text: Column | str, honoured_ms: Column,
                        assumed_offset_minutes: int | None = DEFAULT_ASSUMED_OFFSET_MINUTES) -> Column:
    """Epoch ms of the wall clock of a log time text read at a fixed offset.

    The written offset must be present and well formed, but is ignored; with
    `assumed_offset_minutes=None` the written offset is honoured instead.
    """
    if assumed_offset_minutes is None:
        return honoured_ms
    shift = (written_offset_minutes(time_text) - F.lit(assumed_offset_minutes)) * F.lit(60_000)
    return honoured_ms + shift.cast("bigint")
