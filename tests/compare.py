"""Compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import collections
import datetime
import os

import duckdb

TABLES = ("access_log_lines", "beacon_records", "parsed_log_records")


def _norm(v):
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def spark_rows(df):
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def diff(expected, actual, limit=5):
    e, a = collections.Counter(expected), collections.Counter(actual)
    missing, extra = list((e - a).elements()), list((a - e).elements())
    return missing[:limit], extra[:limit], len(missing), len(extra)
