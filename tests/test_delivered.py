"""Replays deliver each message once, whatever its arrival, across micro-batches, restarts and failures."""

import datetime

import pytest
from pyspark.sql import functions as F

from beaconlake.sources.topics import read_landed_topic_stream
from beaconlake.streaming.delivered import offset_bitmaps, once_per_message, undelivered
from beaconlake.streaming.runner import drain, start

BASE = datetime.datetime(2026, 3, 6, 12)
SCHEMA = "kafka_partition int, kafka_offset long, kafka_ts timestamp, value string"


def land(spark, src, name, offsets, hours=0):
    rows = [(o % 2, o, BASE + datetime.timedelta(hours=hours), "x") for o in offsets]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{src}/slice-{name}")


def run(spark, src, out, write=None):
    stream = read_landed_topic_stream(spark, f"{src}/slice-*/*.parquet", "value", max_files_per_trigger=1)
    drain(start(stream, write or (lambda df, i: df.write.mode("overwrite").parquet(f"{out}/batch={i}")), f"{out}-checkpoint", dedupe=True))


def delivered(spark, out):
    return sorted((r.kafka_offset, r.n) for r in spark.read.parquet(out).groupBy("kafka_offset").agg(F.count("*").alias("n")).collect())


def test_each_message_once_whatever_its_arrival(spark, tmp_path):
    src, out = f"file://{tmp_path}/src", f"file://{tmp_path}/out"
    # The second slice is hours behind the first, the last repeats the second and itself.
    for part, (offsets, hours) in enumerate([(range(0, 10), 5), (range(10, 20), 0), (range(20, 30), 3), ([*range(10, 20)] * 2, 0)]):
        land(spark, src, part, offsets, hours)
    run(spark, src, out)
    assert delivered(spark, out) == [(i, 1) for i in range(30)]


def test_copies_across_restarts_and_failed_batches(spark, tmp_path):
    src, out = f"file://{tmp_path}/src", f"file://{tmp_path}/out"
    far = [0, 32766, 32767, 32768, 32769, 1 << 40]
    land(spark, src, 0, far)
    run(spark, src, out)
    land(spark, src, 1, [*far, 5, 5, 32770])

    def broken(df, i):
        df.write.mode("overwrite").parquet(f"{out}/batch={i}")
        raise RuntimeError("lost after the write")

    with pytest.raises(Exception, match="lost after the write"):
        run(spark, src, out, broken)
    run(spark, src, out)
    land(spark, src, 2, [5, 6, 1 << 40])
    run(spark, src, out)
    assert delivered(spark, out) == [(i, 1) for i in sorted([*far, 5, 6, 32770])]


def test_state_is_a_bit_for_each_message(spark):
    messages = spark.range(200_000).selectExpr("0 AS kafka_partition", "id AS kafka_offset")
    marks = offset_bitmaps(messages)
    assert marks.agg(F.sum(F.length("bitmap"))).first()[0] <= 200_000 / 8 + 2 * 4096
    assert undelivered(messages, marks).isEmpty()
    assert undelivered(messages, marks.limit(0)).count() == 200_000


def test_messages_without_copies_stay_where_they_lie(spark, tmp_path):
    messages = spark.range(0, 4000, 1, 8).selectExpr("0 AS kafka_partition", "id AS kafka_offset", "spark_partition_id() AS place")
    seen = []

    def write(df, i):
        seen.append((df.count(), df.where("place != spark_partition_id()").count()))

    once_per_message(write, f"file://{tmp_path}/delivered")(messages, 0)
    assert seen == [(4000, 0)]
