"""From raw documents to shards: quality rules, near-copy removal, benchmark
decontamination, mixing of sources, sharding.

Every stage takes the documents that the one before it kept and gives those
it keeps. `run` writes each stage's result as Parquet and reads it again, so a
lost executor costs no more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.fs import work_dir
from beaconlake.llm.compression_quality import compression_quality
from beaconlake.llm.jobs import SHARDS, mix_documents, table
from beaconlake.llm.sharding import ring_shards
from beaconlake.llm.simhash_links import simhash_groups
from beaconlake.llm.template_decontamination import without_leaks


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the compression bands keep."""
    return compression_quality(docs).where("kept").select(*docs.columns)


def first_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id.

    Rows without an id take one from their text, above all others, so they
    stay only where no copy has an id. Rows that share an id but hold unrelated
    texts all stay.
    """
    from_text = F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64("text"), 2)
    keyed = docs.withColumn("__key", F.struct(F.coalesce("doc_id", from_text).alias("id"), F.xxhash64("text").alias("text")))
    groups = simhash_groups(keyed, "__key", words_per_shingle=3, max_distance=2)
    first = groups.where("__key = component_id").select("__key").distinct()
    return keyed.join(first, "__key", "left_semi").dropDuplicates(["__key"]).select(*docs.columns)


def unseen_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_leaks(docs, table(spark, data_dir, "benchmark")).select(*docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents drawn to the target weights, again for each epoch that takes them."""
    return mix_documents(docs).select(*docs.columns)


def sharded_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their shard and slot."""
    return ring_shards(docs, SHARDS)


STAGES = [
    ("quality rules", good_documents),
    ("near copies", first_copies),
    ("benchmark decontamination", unseen_documents),
    ("source mixing", mixed_documents),
    ("sharding", sharded_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table of a data folder."""
    docs = table(spark, data_dir, "documents")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
