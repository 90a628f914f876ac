"""Index sinks: one document per row, routed to the index named in `index_name`.

Two back ends share one calling convention, a function of a micro-batch (or
a bounded DataFrame) and its batch id:

* `index_folder_writer` writes bulk JSON-lines documents into
  `<root>/batch_id=<id>/index_name=<name>/`. A replayed micro-batch
  overwrites its own folder, so delivery is idempotent.
* `elasticsearch_writer` sends the rows to Elasticsearch through the
  elasticsearch-hadoop connector, which must be on the classpath; the index
  comes from each row's `index_name`, and ids made from key columns let
  replays overwrite instead of append.

`upsert_index_folder` merges a delivery into daily indices by key, so a
replay replaces documents instead of duplicating them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beaconlake import fs
from beaconlake.fs import work_dir
from beaconlake.functions.jsontext import WALL_CLOCK_FORMAT, WRITE_OPTIONS

ES_FORMAT = "org.elasticsearch.spark.sql"


def index_folder_writer(root: str):
    """foreachBatch function writing each micro-batch to its own folder of index documents."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.write.mode("overwrite").partitionBy("index_name").options(**WRITE_OPTIONS)
         .json(os.path.join(root, f"batch_id={batch_id}")))
    return write


def read_index_folder(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Every document written under `root`, with its `index_name`, in the column order of `schema`; none before the first."""
    if not fs.exists(spark, root):
        return spark.createDataFrame([], schema)
    doc_schema = T.StructType([f for f in schema.fields if f.name != "index_name"])
    df = spark.read.schema(doc_schema).option("timestampNTZFormat", WALL_CLOCK_FORMAT).json(root)
    if "index_name" not in df.columns:  # no document has been written yet
        df = df.withColumn("index_name", F.lit(None))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def elasticsearch_writer(hosts: str, username: str | None = None, password: str | None = None,
                         id_cols=(), options: dict | None = None, hidden=()):
    """foreachBatch function bulk-writing rows to the Elasticsearch index named by `index_name`.

    With `id_cols` a document's id follows from those columns, so a replayed
    batch overwrites its documents; without them it appends them again. Page
    views are named by ts, app and url, other documents by their message.
    `hidden` columns stay out of the documents.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        excluded = ["index_name", *hidden]
        named = {}
        if id_cols:
            batch = batch.withColumn("document_id", document_id(*id_cols))
            excluded.append("document_id")
            named = {"es.mapping.id": "document_id"}
        login = {"es.net.http.auth.user": username, "es.net.http.auth.pass": password or ""} if username else {}
        (batch.write.format(ES_FORMAT).mode("append")
         .options(**{"es.nodes": hosts, "es.resource": "{index_name}", "es.mapping.exclude": ",".join(excluded),
                     "es.mapping.date.rich": "false"} | named | login | (options or {}))
         .save())
    return write


def document_id(*cols: str):
    """A stable document id from key columns; NULL is a key value of its own."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"}), 256)


def document_folder_writer(root: str, id_cols):
    """foreachBatch function writing each micro-batch as index documents with their metadata.

    A line is `{"_index":...,"_id":...,"_source":{...}}`, as search engines dump
    an index: the id comes from `id_cols`, the source has all other columns.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        source = F.struct(*[c for c in batch.columns if c != "index_name" and c not in id_cols])
        line = F.struct(F.col("index_name").alias("_index"), F.concat_ws("-", *id_cols).alias("_id"), source.alias("_source"))
        batch.select(F.to_json(line, WRITE_OPTIONS)).write.mode("overwrite").text(os.path.join(root, f"batch_id={batch_id}"))
    return write


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """(`index_name`, `id`, `doc`) of the documents that `document_folder_writer` wrote; `doc` is the source's text."""
    lines = spark.read.schema("_index string, _id string, _source string").json(root)
    return lines.select(F.col("_index").alias("index_name"), F.col("_id").alias("id"), F.col("_source").alias("doc"))


def upsert_index_folder(spark: SparkSession, root: str, delivery: DataFrame, keys, schema: T.StructType) -> None:
    """Merge `delivery` into the daily indices under `root`, folders named `index_name=<name>`.

    A later document replaces an earlier one with the same key (NULL equals
    NULL); `keys` include `index_name`. Only the indices that the delivery
    touches are read and replaced. The merged documents are first written to a
    work folder, so a run that breaks off before they are complete changes nothing.
    """
    work = work_dir(spark, "upsert")
    write_indices(delivery.select(*schema.fieldNames()), f"{work}/new")
    new = read_index_folder(spark, f"{work}/new", schema)
    touched = [f.removeprefix("index_name=") for f in fs.folder_names(spark, f"{work}/new") if f.startswith("index_name=")]
    if not touched:
        return
    later = new.select(*[F.col(k).alias(f"new_{k}") for k in keys])
    same = [F.col(k).eqNullSafe(F.col(f"new_{k}")) for k in keys]
    held = read_index_folder(spark, root, schema).where(F.col("index_name").isin(touched))
    write_indices(new.unionByName(held.join(later, same, "left_anti")), f"{work}/merged")
    write_indices(read_index_folder(spark, f"{work}/merged", schema), root)


def write_indices(docs: DataFrame, root: str) -> None:
    """Write documents to the folders of their indices; an index that gets some is replaced as a whole, others stay."""
    (docs.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("index_name")
     .options(**WRITE_OPTIONS).json(root))


def keyed_index_writer(root: str, keys, schema: T.StructType):
    """foreachBatch function merging each micro-batch into the daily indices under `root` (see `upsert_index_folder`)."""
    return lambda batch, batch_id: upsert_index_folder(batch.sparkSession, root, batch, keys, schema)
