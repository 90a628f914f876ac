"""Sinks: JSON-lines format, idempotent batches and keyed upserts."""

import json
import os
import tempfile

import pytest
from pyspark.sql import types as T

from beaconlake.functions.jsontext import WALL_CLOCK_FORMAT
from beaconlake.sinks.files import write_json_lines
from beaconlake.sinks import index
from beaconlake.sinks.index import (
    document_folder_writer, elasticsearch_writer, index_folder_writer, read_documents, read_index_folder,
    upsert_index_folder,
)

SCHEMA = T.StructType([T.StructField("index_name", T.StringType()), T.StructField("ts", T.LongType()),
                       T.StructField("app", T.StringType()), T.StructField("count", T.LongType())])


def test_json_lines_keep_nulls_and_wall_clocks(spark):
    path = os.path.join(tempfile.mkdtemp(), "out")
    df = spark.sql("SELECT 'pv' AS evt, CAST(NULL AS STRING) AS url, 5L AS ts, "
                   "TIMESTAMP_NTZ'2026-03-02 08:00:00' AS log_ts")
    write_json_lines(df, path)
    lines = [r.value for r in spark.read.text(path).collect()]
    assert lines == ['{"evt":"pv","url":null,"ts":5,"log_ts":"2026-03-02 08:00:00"}']
    assert WALL_CLOCK_FORMAT == "yyyy-MM-dd HH:mm:ss" and json.loads(lines[0])["url"] is None


def test_replayed_batch_overwrites(spark):
    root = tempfile.mkdtemp()
    write = index_folder_writer(root)
    batch = spark.createDataFrame([("i-1", 1, "a", 1)], SCHEMA)
    write(batch, 0)
    write(batch, 0)
    write(spark.createDataFrame([("i-2", 2, None, 3)], SCHEMA), 1)
    got = sorted((tuple(r) for r in read_index_folder(spark, root, SCHEMA).collect()), key=repr)
    assert got == [("i-1", 1, "a", 1), ("i-2", 2, None, 3)]


KEYS = ["index_name", "ts", "app"]


def held(spark, root):
    return sorted((tuple(r) for r in read_index_folder(spark, root, SCHEMA).collect()), key=repr)


def test_upsert_replaces_by_key_with_null_keys(spark):
    root = tempfile.mkdtemp()
    first = spark.createDataFrame([("i", 1, "a", 1), ("i", 1, None, 1), ("i", 2, "a", 5), ("j", 1, "a", 4)], SCHEMA)
    second = spark.createDataFrame([("i", 1, "a", 2), ("i", 1, None, 7), ("k", 1, "a", 9)], SCHEMA)
    upsert_index_folder(spark, root, first, KEYS, SCHEMA)
    untouched = sorted(os.listdir(f"{root}/index_name=j"))
    upsert_index_folder(spark, root, second, KEYS, SCHEMA)
    expected = sorted([("i", 1, "a", 2), ("i", 1, None, 7), ("i", 2, "a", 5), ("j", 1, "a", 4), ("k", 1, "a", 9)], key=repr)
    assert held(spark, root) == expected
    assert sorted(os.listdir(f"{root}/index_name=j")) == untouched
    upsert_index_folder(spark, root, second, KEYS, SCHEMA)
    upsert_index_folder(spark, root, second.limit(0), KEYS, SCHEMA)
    assert held(spark, root) == expected


def test_broken_upsert_changes_nothing(spark, monkeypatch):
    root = tempfile.mkdtemp()
    upsert_index_folder(spark, root, spark.createDataFrame([("i", 1, "a", 1)], SCHEMA), KEYS, SCHEMA)

    def crash(docs, path):
        if path.endswith("/merged"):
            raise OSError("lost before the merged documents were complete")
        return write_indices(docs, path)
    write_indices = index.write_indices
    with monkeypatch.context() as broken:
        broken.setattr(index, "write_indices", crash)
        with pytest.raises(OSError):
            upsert_index_folder(spark, root, spark.createDataFrame([("i", 1, "a", 2)], SCHEMA), KEYS, SCHEMA)
    assert held(spark, root) == [("i", 1, "a", 1)]
    upsert_index_folder(spark, root, spark.createDataFrame([("i", 2, "a", 3)], SCHEMA), KEYS, SCHEMA)
    assert held(spark, root) == [("i", 1, "a", 1), ("i", 2, "a", 3)]


def test_documents_hold_their_source_and_nothing_else(spark):
    root = tempfile.mkdtemp()
    write = document_folder_writer(root, ["part", "offset"])
    batch = spark.sql("""SELECT 'evts' AS index_name, 3 AS part, 7L AS offset, 'pv' AS evt, CAST(NULL AS STRING) AS url, 'é"\\n' AS app""")
    write(batch, 0)
    write(batch, 0)
    source = json.dumps({"evt": "pv", "url": None, "app": 'é"\n'}, ensure_ascii=False, separators=(",", ":"))
    assert [r.value for r in spark.read.text(root).collect()] == ['{"_index":"evts","_id":"3-7","_source":' + source + "}"]
    assert [tuple(r) for r in read_documents(spark, root).collect()] == [("evts", "3-7", source)]


def test_empty_index_reads_as_no_rows(spark):
    assert held(spark, tempfile.mkdtemp()) == []


class Recorder:
    """Stands in for a batch: keeps what a connector would be told, since none is installed."""

    def __init__(self, df):
        self.df, self.told = df, {}

    def select(self, *cols):
        self.df = self.df.select(*cols)
        return self

    def withColumn(self, name, col):
        self.df = self.df.withColumn(name, col)
        return self

    @property
    def write(self):
        return self

    def format(self, name):
        self.told["format"] = name
        return self

    def mode(self, name):
        return self

    def options(self, **options):
        self.told |= options
        return self

    def save(self):
        self.told["saved"] = True


def test_elasticsearch_ids_follow_from_their_columns(spark):
    rows = spark.createDataFrame([("i", 1, "a", 1), ("i", 1, "a", 2), ("i", 1, None, 2)], SCHEMA)
    batch = Recorder(rows)
    elasticsearch_writer("es:9200", id_cols=("ts", "app"))(batch, 0)
    ids = [r.document_id for r in batch.df.collect()]
    assert ids[0] == ids[1] != ids[2]
    assert batch.told["es.mapping.id"] == "document_id"
    assert batch.told["es.mapping.exclude"] == "index_name,document_id"
    plain = Recorder(rows)
    elasticsearch_writer("es:9200")(plain, 0)
    hidden = Recorder(rows)
    elasticsearch_writer("es:9200", hidden=("ts",))(hidden, 0)
    assert hidden.told["es.mapping.exclude"] == "index_name,ts"
    assert "es.mapping.id" not in plain.told and "document_id" not in plain.df.columns
