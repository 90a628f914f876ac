"""Events from request query strings and from event-topic JSON messages."""

import pytest
from pyspark.sql import Row

from beaconlake.operators import events as ev

E = ("evt", "app", "uid", "ts", "url", "action")
EMPTY = dict.fromkeys(E, "")
NULLS = dict.fromkeys(E)

REQUESTS = [
    ("POST /collect?app=shop&uid=u1&ts=1704153605000&url=pages%2Fhome&evt=pv",
     dict(NULLS, evt="pv", app="shop", uid="u1", ts="1704153605000", url="pages/home")),
    ("POST /collect?app=shop&uid=u1&ts=1704153606000&action=tapBuy&evt=cli",
     dict(NULLS, evt="cli", app="shop", uid="u1", ts="1704153606000", action="tapBuy")),
    ("POST /collect", EMPTY),
    ("GET /?evt=pv", EMPTY),
    ("GET /c?", EMPTY),
    ("", EMPTY),
    ("GET /other?x=1", NULLS),
    ("GET /c?EVT=pv", NULLS),
    ("GET /c?evt=a&evt=b", dict(NULLS, evt="b")),
    ("GET /c?evt&app=", dict(NULLS, evt="", app="")),
    ("GET /c?url=a=b", dict(NULLS, url="a")),
    ("GET /c?url=p%3Fid%3D7%26app%3Dx", dict(NULLS, url="p?id", app="x")),
    ("GET /c?action=a+b%E4%B8%AD", dict(NULLS, action="a b中")),
    ("GET /c?evt=pv&url=p?app=x", dict(NULLS, app="x")),
    ("GET /c?evt=pv&=", dict(NULLS, evt="pv")),
    ("GET /c?url=%E4%B8", dict(NULLS, url="�")),
    ("GET /c?url=%2B1+2", dict(NULLS, url="+1 2")),
]
REJECTED = [("GET /c?evt=pv&url=%zz", "bad_escape"), ("GET /c?evt=pv&url=%+1", "bad_escape"),
            ("GET /c?url=%4", "bad_escape"), (None, "null_request")]


@pytest.fixture(scope="module")
def extracted(spark):
    reqs = [r for r, _ in REQUESTS] + [r for r, _ in REJECTED]
    df = spark.createDataFrame([Row(i=i, request=r) for i, r in enumerate(reqs)], "i int, request string")
    return {r.i: r for r in ev.extract_events(df, "request").collect()}


@pytest.mark.parametrize("i", range(len(REQUESTS)))
def test_request_fields(extracted, i):
    request, expected = REQUESTS[i]
    row = extracted[i]
    assert row.event_outcome == "ok", request
    assert {k: row[k] for k in E} == expected, request


@pytest.mark.parametrize("j", range(len(REJECTED)))
def test_request_rejects(extracted, j):
    request, reason = REJECTED[j]
    assert extracted[len(REQUESTS) + j].event_outcome == reason, request


RECORDS = [
    ('{"evt":"pv","ts":"1704153605999"}', "ok", "1704153605999", 1704153605999),
    ('{"evt":"pv","ts":1704153605999,"x":1}', "ok", "1704153605999", 1704153605999),
    ('{"evt":"","ts":""}', "ok", "", None),
    ('{"evt":"pv"}', "ok", None, None),
    ('{"evt":"pv","ts":"12x"}', "ok", "12x", None),
    ('{"evt":"pv","ts":" 12"}', "ok", " 12", None),
    ('{"evt":"pv","ts":"1.7726e12"}', "ok", "1.7726e12", None),
    ('{"evt":"pv","ts":"99999999999999999999"}', "ok", "99999999999999999999", None),
    ('{"evt":"pv","ts":"-1"}', "ok", "-1", -1),
    ('{"evt":"pv","ts":"999999999999999"}', "ok", "999999999999999", 999999999999999),
    ('{oops', "malformed", None, None),
    ('[]', "malformed", None, None),
    ('"pv"', "malformed", None, None),
    ('', "malformed", None, None),
    (None, "null_value", None, None),
]


def test_event_records(spark):
    df = spark.createDataFrame([Row(kafka_partition=0, kafka_offset=i, value=v) for i, (v, *_) in enumerate(RECORDS)],
                               "kafka_partition int, kafka_offset bigint, value string")
    got = {r.kafka_offset: r for r in ev.parse_event_records(df).collect()}
    for i, (value, outcome, ts, ts_ms) in enumerate(RECORDS):
        assert (got[i].outcome, got[i].ts, got[i].ts_ms) == (outcome, ts, ts_ms), value
    rejects = {r.kafka_offset: r.reason
               for r in ev.event_record_rejects(ev.parse_event_records(df), keep=["kafka_offset"]).collect()}
    assert rejects == {4: "bad_ts", 5: "bad_ts", 6: "bad_ts", 7: "bad_ts", 9: "no_day",
                       10: "malformed", 11: "malformed", 12: "malformed", 13: "malformed"}


def test_event_documents_day_and_seconds(spark):
    df = spark.createDataFrame([("pv", "1704153605999"), ("pv", "1704124799999"), ("pv", ""), ("pv", "12x"),
                                ("pv", "999999999999999")],
                               "evt string, ts string")
    for f in ("app", "uid", "url", "action"):
        df = df.withColumn(f, df.evt)
    docs = ev.with_daily_index(ev.event_documents(ev.drop_untimed(df), "Asia/Shanghai"), "collect-evt", "log_ts")
    got = sorted((r.index_name, str(r.log_ts)) for r in docs.collect())
    assert got == [("collect-evt-2024-01-01", "2024-01-01 23:59:59"), ("collect-evt-2024-01-02", "2024-01-02 08:00:05")]


def test_event_message_round_trip(spark):
    # Made-up field values with quotes, control characters and non-ASCII text.
    values = [("pv", 'a"b\\c', "u\n1", "1", None, "中\t\u0001")]
    df = spark.createDataFrame(values, ", ".join(f"{f} string" for f in E))
    msg = ev.event_message(df).collect()[0].value
    assert msg == '{"evt":"pv","app":"a\\"b\\\\c","uid":"u\\n1","ts":"1","url":null,"action":"中\\t\\u0001"}'
    import json
    assert tuple(json.loads(msg).values()) == values[0]
