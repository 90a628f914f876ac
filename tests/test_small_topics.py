"""Jobs over a small data folder, with the values that they must return."""

import datetime
import json

import pytest
from pyspark.sql import functions as F

from beaconlake.plans import event_jobs, landed

AT = datetime.datetime(2026, 3, 6, 12, tzinfo=datetime.timezone.utc)
NOON = 1772798400000
LOG = '1.2.3.4 - - [{}/2026:20:00:01 +0800] "{} HTTP/1.1" 200 12 "-" "x" "-"'
# Made-up messages: (offset, text).
LINES = [(1, LOG.format("06/Mar", "GET /c?evt=pv")), (2, None), (3, LOG.format("31/Feb", "GET /c?evt=pv")), (4, "-- MARK --"),
         (5, LOG.format("06/Mar", "GET /c?evt=%z1&app=a")), (5, LOG.format("06/Mar", "GET /c?evt=%z1&app=a"))]
EVENTS = [(1, {"evt": "pv", "app": "a", "uid": "u", "ts": str(NOON + 1234), "url": "/é", "action": None}), (2, {"evt": "cli", "ts": -1}),
          (3, {"ts": "12x"}), (4, {"ts": ""}), (5, {"ts": 99 * NOON * 1000}), (1, {"evt": "pv", "app": "a", "uid": "u",
                                                                                  "ts": str(NOON + 1234), "url": "/é", "action": None})]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("topics"))
    schema = "kafka_partition int, kafka_offset long, kafka_ts timestamp, "
    spark.createDataFrame([(0, o, AT, t) for o, t in LINES], schema + "log string").write.parquet(f"{root}/access_log_lines.parquet")
    values = [(0, o, AT, json.dumps(v, ensure_ascii=False)) for o, v in EVENTS] + [(0, 9, AT, '{"ts":"1"}]')]
    spark.createDataFrame(values, schema + "value string").write.parquet(f"{root}/beacon_records.parquet")
    return root


def test_event_times(spark, folder):
    rows = {r.kafka_offset: r.time_ms for r in event_jobs.timed_events(spark, folder).selectExpr(
        "kafka_offset", "unix_millis(time_ltz) AS time_ms").collect()}
    assert rows == {1: NOON + 1234, 2: -1, 3: None, 4: None, 5: None}


def test_lines_that_give_no_event(spark, folder):
    rejects = event_jobs.log_event_rejects(spark, folder).collect()
    assert sorted((r.kafka_offset, r.reason) for r in rejects) == [(2, "null_line"), (3, "bad_time"), (5, "bad_escape")]
    assert {r.kafka_offset: r.raw for r in rejects} == {o: t for o, t in LINES if o in (2, 3, 5)}


def test_records_that_give_no_document(spark, folder):
    rejects = event_jobs.event_record_rejects(spark, folder).collect()
    assert sorted((r.kafka_offset, r.reason) for r in rejects) == [(3, "bad_ts"), (5, "no_day"), (9, "malformed")]


def test_large_topics_get_more_tasks(spark, tmp_path, monkeypatch):
    topic = spark.range(4000).selectExpr("0 AS kafka_partition", "id AS kafka_offset", "timestamp_seconds(id) AS kafka_ts",
                                         "sha2(string(id), 256) AS log")
    topic.union(topic).coalesce(1).write.parquet(f"{tmp_path}/access_log_lines.parquet")
    size = sum(f.stat().st_size for f in tmp_path.glob("*/*.parquet"))
    monkeypatch.setattr(landed, "BYTES_PER_TASK", size // 40)
    lines = landed.landed(spark, str(tmp_path), landed.RAW_LOGS).withColumn("task", F.spark_partition_id())
    held = [r["count"] for r in lines.groupBy("task").count().collect()]
    assert len(held) >= 40 and max(held) < 2 * 8000 / 40
    assert lines.distinct().count() == 4000
