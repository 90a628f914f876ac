"""Raw log lines turned into events, with counts of what became of each day's messages.

The counts come from the run that writes the events: they are observed on the
rows as they pass to the output, so nothing is read or parsed a second time.
"""

from __future__ import annotations

import datetime
from collections import Counter

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from beaconlake.fs import work_dir
from beaconlake.functions.querystring import query_of
from beaconlake.functions.timecols import wall_clock
from beaconlake.operators import access_logs as al
from beaconlake.operators import events as ev
from beaconlake.operators.messages import once_per_message
from beaconlake.plans.landed import RAW_LOGS, REPLAY_FALLBACK_MS, ZONE, landed
from beaconlake.schemas import EVENT_FIELDS, MESSAGE_KEYS

EVENT, NO_QUERY = "event", "no_query"
OUTCOMES = (EVENT, NO_QUERY, al.UNMATCHED, al.NULL_LINE, al.BAD_TIME, ev.BAD_ESCAPE)
# Pairs of a day and an outcome that one load can tell apart.
MAX_COUNTS = 20_000


def with_result(events: DataFrame) -> DataFrame:
    """Lines tagged by `events_from_lines`, with their one `result` among OUTCOMES."""
    empty = F.lit(True)
    for field in EVENT_FIELDS:
        empty = empty & F.coalesce(F.col(field) == "", F.lit(False))
    return events.withColumn("result", F.when(F.col("outcome") != al.OK, F.col("outcome"))
                             .when(F.col("event_outcome") != ev.OK, F.col("event_outcome"))
                             .when(empty & (query_of("request") == ""), NO_QUERY).otherwise(EVENT))


def load_log_events(lines: DataFrame, path: str, zone: str = ZONE,
                    fallback_ms: int | None = None) -> Counter[tuple[datetime.date, str]]:
    """Write the event of each raw line, set aside lines that give none, and return the messages by day and outcome.

    `path` is partitioned by `result`. Events, also those of unmatched lines and
    of requests without a query, carry their six fields and the topic message
    in `value`; rejected lines carry the line in `raw`. The day is that of the
    message's arrival in `zone`.
    """
    tagged = with_result(ev.events_from_lines(once_per_message(lines), keep=[*MESSAGE_KEYS, "kafka_ts"], fallback_ms=fallback_ms))
    rejected = F.col("result").isin(al.NULL_LINE, al.BAD_TIME, ev.BAD_ESCAPE)
    rows = ev.event_message(tagged).select(
        *MESSAGE_KEYS, "kafka_ts", *EVENT_FIELDS, F.when(~rejected, F.col("value")).alias("value"),
        F.when(rejected, F.col("log")).alias("raw"), "result")
    # A histogram with a bin for every value counts days and outcomes that are not known beforehand.
    day = F.unix_date(wall_clock(F.unix_millis("kafka_ts"), zone).cast("date"))
    code = day * len(OUTCOMES) + F.array_position(F.array(*map(F.lit, OUTCOMES)), F.col("result")) - 1
    seen = Observation()
    (rows.observe(seen, F.histogram_numeric(code.cast("double"), F.lit(MAX_COUNTS)).alias("counts"))
     .write.mode("overwrite").partitionBy("result").parquet(path))
    counts: Counter = Counter()
    for code, messages in seen.get["counts"] or ():
        if code != int(code):
            raise ValueError(f"more than {MAX_COUNTS} pairs of days and outcomes; load fewer days at once")
        days, outcome = divmod(int(code), len(OUTCOMES))
        counts[datetime.date(1970, 1, 1) + datetime.timedelta(days), OUTCOMES[outcome]] += int(messages)
    return counts


def log_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the events of the raw log topic and report the messages of each day by outcome."""
    counts = load_log_events(landed(spark, data_dir, RAW_LOGS), f"{work_dir(spark, 'log-load')}/events",
                             fallback_ms=REPLAY_FALLBACK_MS)
    return spark.createDataFrame([(*key, n) for key, n in sorted(counts.items())], "day date, outcome string, messages long")
