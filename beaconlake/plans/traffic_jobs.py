"""Server reports over the raw log topic: traffic by endpoint, and how far client clocks trail."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beaconlake.functions.timecols import in_instant_range, strict_bigint, wall_clock_seconds
from beaconlake.operators import access_logs as al
from beaconlake.operators import events as ev
from beaconlake.operators.messages import once_per_message
from beaconlake.operators.visits import count_of
from beaconlake.plans.access_log_jobs import matched_access_logs, parsed_raw_logs
from beaconlake.plans.landed import ZONE
from beaconlake.schemas import MESSAGE_KEYS

KEYS = list(MESSAGE_KEYS)

# Delay of the page-view stream's watermark.
WATERMARK_DELAY_MS = 5000
# Lags are first counted in bins of 2^20 ms, about 17 minutes.
LAG_BIN_BITS = 20


def _full_hour(wall: Column) -> Column:
    past = F.minute(wall) * F.lit(60) + F.second(wall)
    return F.timestamp_add("SECOND", -past, wall)


def hourly_endpoint_traffic(spark: SparkSession, data_dir: str, zone: str = ZONE) -> DataFrame:
    """Requests, errors, bytes and clients per hour, method and path of the lines that match the log grammar.

    Rows are summed per client first, so clients are counted exactly without
    keeping a set of them.
    """
    request = F.split("request", r"\s", 2)
    status = F.col("status").try_cast("bigint")
    lines = matched_access_logs(spark, data_dir).select(
        _full_hour(wall_clock_seconds("time_local", zone)).alias("hour"), request[0].alias("method"),
        F.substring_index(request[1], "?", 1).alias("path"), "remote_addr", status.alias("status"),
        F.col("body_bytes_sent").try_cast("bigint").cast("decimal(20,0)").alias("bytes"))
    endpoint = ["hour", "method", "path"]
    per_client = lines.groupBy(*endpoint, "remote_addr").agg(
        F.count(F.lit(1)).alias("requests"), count_of(F.col("status").between(400, 499)).alias("client_errors"),
        count_of(F.col("status").between(500, 599)).alias("server_errors"), F.sum("bytes").alias("bytes"))
    return per_client.groupBy(*endpoint).agg(
        F.sum("requests").alias("requests"), F.sum("client_errors").alias("client_errors"),
        F.sum("server_errors").alias("server_errors"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("decimal(38,0)").alias("bytes"),
        F.count(F.lit(1)).alias("clients"))


def lag_percentiles(lags: DataFrame, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Exact percentiles of `lag` (BIGINT) per `app`, and the lags above `delay_ms`.

    An app may hold most rows, so its lags are never sorted in one task:
    counts per bin tell in which bins the percentiles lie, and only the
    distinct lags of those bins, 2^20 each at most, are put in order.
    """
    ranks = {"lag_p50": 50, "lag_p95": 95, "lag_p99": 99}
    counts = (lags.groupBy("app", "lag").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("bin", F.shiftright("lag", LAG_BIN_BITS)))
    bins = counts.groupBy("app", "bin").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("lag") > delay_ms, F.col("n")).otherwise(0)).alias("beyond"))
    app = Window.partitionBy("app")
    upto = app.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    placed = (bins.withColumn("upto", F.sum("n").over(upto)).withColumn("before", F.col("upto") - F.col("n"))
              .withColumn("events", F.sum("n").over(app)).withColumn("beyond_delay", F.sum("beyond").over(app)))

    def reaches(count: str, rank: int) -> Column:
        return F.col(count) * 100 >= F.col("events") * rank

    holds_one = F.lit(False)
    for rank in ranks.values():
        holds_one = holds_one | (reaches("upto", rank) & ~reaches("before", rank))
    chosen = placed.where(holds_one).select(
        F.col("app").alias("of_app"), F.col("bin").alias("of_bin"), "before", "events", "beyond_delay")
    near = counts.join(chosen, F.col("app").eqNullSafe(F.col("of_app")) & (F.col("bin") == F.col("of_bin")))
    in_bin = Window.partitionBy("app", "bin").orderBy("lag").rowsBetween(Window.unboundedPreceding, 0)
    ordered = near.withColumn("rank", F.col("before") + F.sum("n").over(in_bin))
    return ordered.groupBy("app", "events", "beyond_delay").agg(
        *[F.min(F.when(reaches("rank", rank), F.col("lag"))).alias(name) for name, rank in ranks.items()]
    ).select("app", "events", *ranks, "beyond_delay")


def client_clock_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far event times trail the server's log time, per app: percentiles to choose a watermark delay by."""
    lines = parsed_raw_logs(spark, data_dir).where(F.col("outcome") == al.OK)
    events = ev.extract_events(lines.select(*KEYS, "time_local_honoured", "request"))
    timed = (events.where(F.col("event_outcome") == ev.OK)
             .select(*KEYS, "app", "time_local_honoured", strict_bigint("ts").alias("ts"))
             .where(in_instant_range("ts")))
    return lag_percentiles(once_per_message(
        timed.select(*KEYS, "app", (F.col("time_local_honoured") - F.col("ts")).alias("lag"))))
