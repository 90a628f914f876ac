"""Landing, load report and SQL functions."""

import datetime
import io
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from beaconlake.operators import access_logs as al
from beaconlake.operators import events as ev
from beaconlake.plans import event_jobs, landing, load_report, sql_functions
from beaconlake.plans.landed import REPLAY_FALLBACK_MS
from beaconlake.schemas import ACCESS_LOG_FIELDS, EVENT_FIELDS

RAW = "kafka_partition int, kafka_offset long, kafka_ts timestamp, log string"
UTC = datetime.timezone.utc


def line(request="GET /c?evt=pv&app=a HTTP/1.1", time="06/Mar/2026:20:00:01 +0000", status=200, agent="x"):
    return f'1.2.3.4 - - [{time}] "{request}" {status} 12 "-" "{agent}" "-"'


# Made-up lines, one or more for each outcome.
LINES = [line(), line("GET /c?x=1 HTTP/1.1"), line("GET /c?evt=&app=&uid=&ts=&url=&action= HTTP/1.1", status=404), line("GET / HTTP/1.1"),
         "-- MARK --", "", None, line(time="31/Feb/2026:20:00:01 +0800"), line("GET /c?evt=%zz HTTP/1.1"), line(agent="two\nlines"),
         "Mar  6 web: " + line("GET /c?evt=cli&evt=pv%26app=b+c&url HTTP/2.0") + " rt=1", line(time="06/mar/2026:20:00:01 +0800")]


@pytest.fixture(scope="module")
def lines(spark):
    at = datetime.datetime(2026, 3, 6, 15, 59, tzinfo=UTC)
    rows = [(0, i, at + datetime.timedelta(minutes=i % 2), text) for i, text in enumerate(LINES)]
    return spark.createDataFrame(rows + rows[:3], RAW)


def test_load_counts_come_with_the_events(spark, lines, tmp_path):
    counts = load_report.load_log_events(lines, f"{tmp_path}/out", fallback_ms=0)
    total = {}
    for (_, outcome), n in counts.items():
        total[outcome] = total.get(outcome, 0) + n
    assert total == {"event": 5, "no_query": 1, "unmatched": 2, "null_line": 1, "bad_time": 2, "bad_escape": 1}
    assert counts[datetime.date(2026, 3, 6), "event"] == 3 and counts[datetime.date(2026, 3, 7), "event"] == 2
    out = spark.read.parquet(f"{tmp_path}/out")
    assert {r.result: r["count"] for r in out.groupBy("result").count().collect()} == total
    assert out.where("result IN ('bad_time', 'bad_escape')").select("raw").distinct().count() == 3
    assert out.where("value IS NOT NULL").count() == 8
    assert not load_report.load_log_events(lines.limit(0), f"{tmp_path}/none")


def test_load_report_adds_up(spark, odd):
    report = load_report.log_load_report(spark, odd)
    made = report.where("outcome IN ('event', 'no_query', 'unmatched')").agg(F.sum("messages")).first()[0]
    assert made == event_jobs.log_events(spark, odd).count()
    rejects = {r.reason: r["count"] for r in event_jobs.log_event_rejects(spark, odd).groupBy("reason").count().collect()}
    found = report.groupBy("outcome").agg(F.sum("messages").alias("n")).where("outcome IN ('null_line', 'bad_time', 'bad_escape')")
    assert {r.outcome: r.n for r in found.collect()} == rejects


def test_sql_functions_equal_the_operators(spark, lines, odd):
    for table in (lines, spark.read.parquet(f"{odd}/access_log_lines.parquet")):
        sql_functions.register_log_sql(spark, table)
        parsed = al.parse_access_logs(spark.table("raw_log_lines"))
        want = al.structure_access_logs(parsed, keep=["kafka_partition", "kafka_offset"], fallback_ms=REPLAY_FALLBACK_MS)
        now = F.when(F.col("l.remote_addr") == "", REPLAY_FALLBACK_MS).otherwise(F.col("l.time_local")).alias("time_local")
        got = spark.sql("SELECT *, parse_log_line(log) AS l FROM raw_log_lines").where("l IS NOT NULL").select(
            "kafka_partition", "kafka_offset", *(now if f == "time_local" else f"l.{f}" for f in ACCESS_LOG_FIELDS))
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
        requests = want.select("request").union(spark.createDataFrame([(None,)], "request string"))
        events = ev.extract_events(requests).where("event_outcome = 'ok'").select("request", *EVENT_FIELDS)
        requests.createOrReplaceTempView("requests")
        got = spark.sql("SELECT request, parse_request(request) AS e FROM requests").where("e IS NOT NULL").select("request", "e.*")
        assert got.exceptAll(events).isEmpty() and events.exceptAll(got).isEmpty()


def test_sql_report(spark, lines):
    sql_functions.register_log_sql(spark, lines)
    got = spark.sql(sql_functions.EVENT_STATUS_REPORT)
    assert {(r.app, r.evt, r.status): r.events for r in got.collect()} == {
        ("a", "pv", "200"): 2, (None, None, "200"): 1, ("", "", "404"): 1, ("", "", "200"): 1, ("", "", ""): 2, ("b c", "pv", "200"): 1}


def test_offset_ranges_show_gaps_and_copies(spark, monkeypatch):
    monkeypatch.setattr(landing, "OFFSET_BLOCK", 4)
    at = lambda o: datetime.datetime(2026, 3, 6, 12, 0, o % 60, tzinfo=UTC)
    rows = [(p, o, at(o), "x") for p, offsets in {0: [*range(3, 14), 5, 5, 15, 16, 17], 1: [7], 2: [0, 8, 4, 12]}.items() for o in offsets]
    got = landing.offset_ranges(spark.createDataFrame(rows, RAW).repartition(3)).collect()
    assert sorted((r.kafka_partition, r.first_offset, r.last_offset, r.messages, r.copies) for r in got) == [
        (0, 3, 13, 11, 2), (0, 15, 17, 3, 0), (1, 7, 7, 1, 0), (2, 0, 0, 1, 0), (2, 4, 4, 1, 0), (2, 8, 8, 1, 0), (2, 12, 12, 1, 0)]
    long = next(r for r in got if r.first_offset == 3)
    assert (long.first_arrival.second, long.last_arrival.second) == (3, 13)


def plan(df):
    with redirect_stdout(io.StringIO()) as text:
        df.explain()
    return text.getvalue()


def test_landed_tables_need_no_shuffle_and_prune_days(spark, lines, tmp_path):
    landing.land_topic(lines, "landed_lines", f"{tmp_path}/lines", buckets=4)
    table = spark.table("landed_lines")
    assert table.count() == len(LINES) and table.drop("arrival_day").exceptAll(lines.distinct()).isEmpty()
    assert "Exchange" not in plan(table.distinct())
    one_day = table.where("arrival_day = DATE'2026-03-07'")
    assert "PartitionFilters: [isnotnull(arrival_day" in plan(one_day) and one_day.count() == len(LINES) // 2
    spark.sql("DROP TABLE landed_lines")
