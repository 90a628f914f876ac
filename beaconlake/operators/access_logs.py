"""Access-log operators: nginx lines to typed rows, and typed rows to documents.

`parse_access_logs` does all regex and date work once per line and tags every
line with an outcome:

* ``ok``        the line matches the grammar and its time is a valid date;
* ``unmatched`` the line does not match (empty, junk, truncated, a forwarded-for
  list with a space, no forwarded-for, an empty referer, "-" as byte count...);
* ``bad_time``  the line matches but its time text is no valid date;
* ``null_line`` the message has no text.

The other operators only select from that result, so one scan can feed the
structured table, its reject output and any later step without reparsing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconlake.functions import logline
from beaconlake.functions.timecols import wall_clock_seconds
from beaconlake.operators.messages import fenced
from beaconlake.schemas import ACCESS_LOG_FIELDS

OK = "ok"
UNMATCHED = "unmatched"
BAD_TIME = "bad_time"
NULL_LINE = "null_line"


def parse_access_logs(df: DataFrame, log_col: str = "log",
                      assumed_offset_minutes: int | None = logline.DEFAULT_ASSUMED_OFFSET_MINUTES) -> DataFrame:
    """Add `outcome`, the nine fields, `time_text` and `time_local_honoured` to a table of lines.

    `time_local` is the epoch ms of the line's wall clock read at the assumed
    offset (UTC+8 by default; the written offset must be present but is
    ignored). `time_local_honoured` reads it at the written offset.
    """
    log = F.col(log_col)
    keep = list(df.columns)
    first = fenced(df, keep, [logline.log_groups(log).alias("_g")])
    g = F.col("_g")
    matched = F.coalesce(F.size(g), F.lit(0)) == 10
    time_text = F.when(matched, g[3])
    honoured = logline.log_time_honoured_ms(time_text)
    outcome = (F.when(log.isNull(), F.lit(NULL_LINE))
               .when(~matched, F.lit(UNMATCHED))
               .when(honoured.isNull(), F.lit(BAD_TIME))
               .otherwise(F.lit(OK)))
    fields = [F.when(matched, g[i]).alias(name) for i, name in enumerate(logline.FIELDS, start=1)]
    second = fenced(first, keep, [outcome.alias("outcome"), *fields, honoured.alias("time_local_honoured")])
    assumed = logline.log_time_assumed_ms(F.col("time_text"), F.col("time_local_honoured"),
                                          assumed_offset_minutes)
    return second.withColumn("time_local", assumed)


def processing_time_ms() -> Column:
    return F.unix_millis(F.current_timestamp())


def structure_access_logs(parsed: DataFrame, keep=(), fallback_ms: int | None = None,
                          keep_unmatched: bool = True) -> DataFrame:
    """The nine access-log columns of every usable line.

    Matching lines give their fields verbatim. With `keep_unmatched` an
    unmatched line gives a placeholder: eight empty strings and
    `time_local = fallback_ms` (the processing time when not given), so it
    still lands in some index; otherwise it gives no row. Lines with a bad
    time or no text never give a row; see `access_log_rejects`.
    """
    fallback = processing_time_ms() if fallback_ms is None else F.lit(fallback_ms).cast("bigint")
    usable = [OK, UNMATCHED] if keep_unmatched else [OK]
    placeholder = F.col("outcome") == UNMATCHED
    cols = []
    for name in ACCESS_LOG_FIELDS:
        if name == "time_local":
            cols.append(F.when(placeholder, fallback).otherwise(F.col("time_local")).alias(name))
        else:
            cols.append(F.when(placeholder, F.lit("")).otherwise(F.col(name)).alias(name))
    return parsed.where(F.col("outcome").isin(usable)).select(*keep, *cols)


def access_log_rejects(parsed: DataFrame, keep=(), log_col: str = "log",
                       reasons=(NULL_LINE, UNMATCHED, BAD_TIME)) -> DataFrame:
    """One row per line that cannot be structured: `raw` (the line verbatim) and `reason`."""
    return (parsed.where(F.col("outcome").isin(list(reasons)))
            .select(*keep, F.col(log_col).alias("raw"), F.col("outcome").alias("reason")))


def log_times(parsed: DataFrame, keep=()) -> DataFrame:
    """Server time of each matched line, at the assumed UTC+8 and at its written offset."""
    return (parsed.where(F.col("outcome") == OK)
            .select(*keep, "time_text", "time_local", "time_local_honoured"))


def access_log_documents(df: DataFrame, zone: str, keep=()) -> DataFrame:
    """Log documents: `time_local` becomes the wall clock in `zone` of its whole seconds
    (TIMESTAMP_NTZ) and `ts` keeps the epoch milliseconds."""
    cols = [wall_clock_seconds("time_local", zone).alias(f) if f == "time_local" else F.col(f)
            for f in ACCESS_LOG_FIELDS]
    return df.select(*keep, *cols, F.col("time_local").alias("ts"))
