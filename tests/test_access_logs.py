"""Structuring nginx lines: matches, placeholders, rejects and the two clocks."""

import pytest
from pyspark.sql import Row

from beaconlake.operators import access_logs as al

BASE = ('192.0.2.1 - - [02/Jan/2024:08:00:05 +0800] "GET /c?evt=pv HTTP/1.1" 200 12 "-" '
        '"probe/1.0 (test)" "198.51.100.1"')
PARSED = ("192.0.2.1", "-", 1704153605000, "GET /c?evt=pv", "200", "12", "-", "probe/1.0 (test)", "198.51.100.1")
FALLBACK = 1772323200000

CASES = [
    ("base", BASE, "ok"),
    ("syslog prefix", "Jan  2 08:00:05 web1 nginx: " + BASE, "ok"),
    ("trailing fields", BASE + " rt=0.1", "ok"),
    ("utc offset", BASE.replace("+0800", "+0000"), "ok"),
    ("empty agent", BASE.replace('"probe/1.0 (test)"', '""'), "ok_empty_agent"),
    ("two-hop forwarded-for", BASE.replace('"198.51.100.1"', '"198.51.100.1, 203.0.113.9"'), "unmatched"),
    ("no forwarded-for", BASE[: BASE.rindex(' "198')], "unmatched"),
    ("empty referer", BASE.replace('"-" "probe', '"" "probe'), "unmatched"),
    ("dash bytes", BASE.replace(" 12 ", " - "), "unmatched"),
    ("dash request", BASE.replace('"GET /c?evt=pv HTTP/1.1"', '"-"'), "unmatched"),
    ("empty line", "", "unmatched"),
    ("tab only", "\t", "unmatched"),
    ("junk", "x" * 16000, "unmatched"),
    ("bad month", BASE.replace("Jan", "Foo"), "bad_time"),
    ("lower-case month", BASE.replace("Jan", "jan"), "bad_time"),
    ("30 February", BASE.replace("02/Jan", "30/Feb"), "bad_time"),
    ("null line", None, "null_line"),
    ("newline inside", BASE.replace("probe/1.0 (test)", "probe\n1.0"), "ok_newline"),
]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [Row(kafka_partition=0, kafka_offset=i, log=log) for i, (_, log, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "kafka_partition int, kafka_offset bigint, log string")
    return {r.kafka_offset: r for r in al.parse_access_logs(df).collect()}, df


@pytest.mark.parametrize("i", range(len(CASES)))
def test_outcomes(parsed, i):
    name, _, expected = CASES[i]
    row = parsed[0][i]
    assert row.outcome == ("ok" if expected.startswith("ok") else expected), name
    if expected == "ok":
        got = (row.remote_addr, row.remote_user, row.time_local, row.request, row.status,
               row.body_bytes_sent, row.http_referer, row.http_user_agent, row.http_x_forwarded_for)
        assert got == PARSED, name
    if expected == "ok_empty_agent":
        assert row.http_user_agent == ""
    if expected == "ok_newline":
        assert row.http_user_agent == "probe\n1.0"


def test_offset_is_ignored_unless_honoured(parsed):
    row = parsed[0][3]
    assert row.time_local == 1704153605000
    assert row.time_local_honoured == 1704182405000


def test_structure_and_rejects_partition_every_line(spark, parsed):
    _, df = parsed
    tagged = al.parse_access_logs(df)
    rows = {r.kafka_offset: r for r in al.structure_access_logs(tagged, keep=["kafka_offset"],
                                                                  fallback_ms=FALLBACK).collect()}
    rejects = {r.kafka_offset: r.reason for r in al.access_log_rejects(tagged, keep=["kafka_offset"]).collect()}
    for i, (name, _, expected) in enumerate(CASES):
        if expected in ("bad_time", "null_line"):
            assert i not in rows and rejects[i] == expected, name
        elif expected == "unmatched":
            r = rows[i]
            assert (r.remote_addr, r.request, r.http_x_forwarded_for, r.time_local) == ("", "", "", FALLBACK), name
            assert rejects[i] == "unmatched"
        else:
            assert i in rows and i not in rejects, name
    matched = al.structure_access_logs(tagged, keep=["kafka_offset"], keep_unmatched=False).collect()
    assert all(r.remote_addr != "" for r in matched)


def test_documents_use_wall_clock_of_the_zone(spark):
    df = spark.createDataFrame([(1704153605999,), (-1500,)], "time_local bigint")
    for f in ("remote_addr", "remote_user", "request", "status", "body_bytes_sent", "http_referer",
              "http_user_agent", "http_x_forwarded_for"):
        df = df.withColumn(f, df.time_local.cast("string"))
    docs = al.access_log_documents(df, "Asia/Shanghai").collect()
    assert str(docs[0].time_local) == "2024-01-02 08:00:05" and docs[0].ts == 1704153605999
    assert str(docs[1].time_local) == "1970-01-01 07:59:59"
