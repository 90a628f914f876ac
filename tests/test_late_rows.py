"""Late page views found in batch equal a brute-force scan in arrival order."""

import datetime
import random

from beaconlake.streaming.late_rows import late_rows


def brute(rows, delay=5000):
    rows = sorted(rows, key=lambda r: r[1])
    late, m, i = set(), None, 0
    while i < len(rows):
        j = i
        while j < len(rows) and rows[j][1] == rows[i][1]:
            j += 1
        for off, _, evt, ts in rows[i:j]:
            if evt == "pv" and ts is not None and m is not None and ts - ts % 60000 + 60000 <= m - delay:
                late.add(off)
        for _, _, _, ts in rows[i:j]:
            if ts is not None:
                m = ts if m is None else max(m, ts)
        i = j
    return late


def test_late_rows_match_brute_force(spark):
    rnd = random.Random(7)
    base = datetime.datetime(2026, 3, 6, 12, 0, 0)
    rows = []
    for off in range(3000):
        arrival = base + datetime.timedelta(seconds=rnd.randint(0, 600))  # many ties
        ts = 1772798400000 + rnd.randint(-120000, 600000)
        if off % 97 == 0:
            ts = None
        if off % 503 == 0:
            ts = 1772798400000 + 10 ** 9  # a client clock far ahead
        rows.append((off, arrival, rnd.choice(["pv", "pv", "cli", "PV"]), ts))
    df = spark.createDataFrame([(0, o, a, e, "app", "/x", t) for o, a, e, t in rows],
                               "kafka_partition int, kafka_offset bigint, kafka_ts timestamp_ntz, evt string, "
                               "app string, url string, ts bigint")
    df = df.withColumn("kafka_ts", df.kafka_ts.cast("timestamp"))
    got = {r.kafka_offset for r in late_rows(df, parts=2).collect()}
    assert got == brute(rows) and got
