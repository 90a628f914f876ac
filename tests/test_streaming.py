"""Scripted micro-batches: watermarks, late rows, restarts and stream-equals-batch."""

import json
import os
import tempfile

from beaconlake.plans import stream_jobs
from beaconlake.sinks.index import index_folder_writer, read_index_folder
from beaconlake.sources.topics import read_landed_topic_stream
from beaconlake.streaming.runner import drain
from pyspark.sql import types as T

T0 = 1704153600000  # a minute boundary
DOC = T.StructType([T.StructField("index_name", T.StringType()), T.StructField("wStart", T.TimestampNTZType()),
                    T.StructField("app", T.StringType()), T.StructField("url", T.StringType()),
                    T.StructField("count", T.LongType()), T.StructField("ts", T.LongType())])


class Feed:
    """A landed-topic folder fed one file per micro-batch."""

    def __init__(self, spark):
        self.spark = spark
        self.root = tempfile.mkdtemp(prefix="stream-")
        self.src = os.path.join(self.root, "src")
        os.makedirs(self.src)
        self.n = 0
        self.offset = 0

    def add(self, batch):
        rows = []
        for evt, sec in batch:
            ts = "" if sec is None else str(int(round(T0 + sec * 1000)))
            value = json.dumps({"evt": evt, "app": "a", "uid": "u", "ts": ts, "url": "/x", "action": None})
            rows.append((0, self.offset, value))
            self.offset += 1
        df = self.spark.createDataFrame(rows, "kafka_partition int, kafka_offset bigint, value string")
        df = df.selectExpr("kafka_partition", "kafka_offset", "TIMESTAMP'2024-01-02 00:00:00' AS kafka_ts", "value")
        df.coalesce(1).write.parquet(os.path.join(self.src, f"batch-{self.n:03d}"))
        self.n += 1

    def run(self):
        stream = read_landed_topic_stream(self.spark, f"{self.src}/batch-*/*.parquet", max_files_per_trigger=1)
        drain(stream_jobs.events_to_minute_page_views(stream, index_folder_writer(f"{self.root}/index"),
                                                      f"{self.root}/ck"))

    def emitted(self):
        if not os.path.exists(f"{self.root}/index"):
            return []
        return sorted((r.ts - T0, r["count"]) for r in read_index_folder(self.spark, f"{self.root}/index", DOC).collect())


def test_window_closes_after_watermark(spark):
    f = Feed(spark)
    f.add([("pv", 10), ("pv", 64.998)])
    f.add([("pv", 65)])
    f.run()
    assert f.emitted() == [(0, 1)]


def test_other_events_close_windows(spark):
    f = Feed(spark)
    f.add([("pv", 10)])
    f.add([("cli", 70)])
    f.run()
    assert f.emitted() == [(0, 1)]


def test_late_rows_are_dropped(spark):
    f = Feed(spark)
    f.add([("pv", 10), ("pv", 66)])
    f.add([("pv", 20)])
    f.add([("pv", 30)])
    f.run()
    assert f.emitted() == [(0, 2)]


def test_restart_after_each_batch(spark):
    f = Feed(spark)
    for batch in ([("pv", 10), ("pv", 20), ("pv", None), ("pv", 61)],
                  [("pv", 30), ("cli", 70)],
                  [("pv", 40), ("pv", 90), ("cli", 600)]):
        f.add(batch)
        f.run()
    assert f.emitted() == [(0, 3), (60000, 2)]


def test_copies_count_once(spark):
    f = Feed(spark)
    f.add([("pv", 10), ("pv", 20)])
    f.offset -= 2
    f.add([("pv", 10), ("pv", 20), ("cli", 70)])
    f.run()
    assert f.emitted() == [(0, 2)]


def test_log_lines_are_parsed_after_their_copies_are_left_out(spark, monkeypatch):
    started = []
    monkeypatch.setattr(stream_jobs.runner, "start", lambda df, *_, **__: started.append(df.columns))
    lines = spark.createDataFrame([], "kafka_partition int, kafka_offset long, kafka_ts timestamp, log string")
    stream_jobs.logs_to_daily_log_index(lines, None, "no-checkpoint", dedupe=True)
    assert started == [lines.columns]
