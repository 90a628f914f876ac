"""Corpus jobs over a data folder that holds `documents`, `pages`, `benchmark` and `labels`
as Parquet tables. Each applies one operator to the whole of its table."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.fs import work_dir
from beaconlake.llm.compression_quality import compression_quality
from beaconlake.llm.hard_negatives import mine_hard_negatives
from beaconlake.llm.hidden_markov import sequence_scores
from beaconlake.llm.language_spans import language_spans
from beaconlake.llm.line_dedup import without_repeated_lines
from beaconlake.llm.merkle_manifest import leaf_digest, merkle_manifest
from beaconlake.llm.quality_classifier import quality_scores
from beaconlake.llm.sharding import ring_shards
from beaconlake.llm.simhash_links import simhash_groups
from beaconlake.llm.source_mixing import mix_sources
from beaconlake.llm.template_decontamination import leaked_items
from beaconlake.llm.token_counts import count_tokens
from beaconlake.llm.web_archives import read_archives, write_archives

SHARDS = 24
TOKENIZER = "byte_bpe_50k.json"

# The mixing tree: sources form domains; sources without one are web crawls.
DOMAINS = {"reference": ("src1", "src2", "src3"), "forums": ("src4", "src5", "src6", "src7")}
MIX_WEIGHTS = {("web",): 6.0, ("reference",): 2.0, ("forums",): 2.0,
               ("web", "en"): 3.0, ("reference", "en"): 3.0, ("forums", "en"): 3.0}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and line counts of each document and whether compression bands keep it."""
    judged = compression_quality(table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                         "zstd_ratio", "n_chunks", "n_bad_chunks")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or with other numbers, names or units."""
    return leaked_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """`docs` drawn to the weights above, up to nine tenths of their tokens."""
    domain = F.lit("web")
    for name, sources in DOMAINS.items():
        domain = F.when(F.col("source").isin(*sources), name).otherwise(domain)
    return mix_sources(docs, {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}, MIX_WEIGHTS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a weighted mix, one row for each epoch that draws them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    return mix_documents(docs).drop("text")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and the slot of each document, on a ring that fills all shards alike."""
    whole = F.coalesce("text", F.lit(""))
    docs = table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(whole) + F.lit(8)).cast("long").alias("size"), F.crc32(whole).alias("text_crc32"))
    return ring_shards(docs, SHARDS, content="text_crc32").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash of each document and the smallest id among its near copies."""
    return simhash_groups(table(spark, data_dir, "documents"), words_per_shingle=3, max_distance=2)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and BPE tokens of each document; `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, os.path.join(folder, TOKENIZER)).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def held_out(parts: int, part: int) -> Column:
    """Whether the checksum of a document's id puts it into the part kept for tests."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is of good quality, learned from four fifths of the labels."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    labels = table(spark, data_dir, "labels").where(~held_out(5, 0))
    return quality_scores(docs, labels).select("doc_id", held_out(5, 0).alias("held_out"), "score", "predicted")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to web archives and read back: what each record says of its payload."""
    folder = work_dir(spark, "archives")
    write_archives(table(spark, data_dir, "pages"), folder)
    records = read_archives(spark, folder, payloads=False)
    sound = F.when(F.col("problem").isNull(), F.col("page_id")).otherwise(
        F.raise_error(F.concat_ws(" ", "archive", "offset", "problem")).cast("long"))
    return records.select(sound.alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language and the language spans of each document, learned from two thirds of them."""
    docs = table(spark, data_dir, "documents")
    return language_spans(docs.select("doc_id", "text"), docs.where(~held_out(3, 1))).select(
        "doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score", "spans")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of each document under a hidden Markov and a unigram model of six sevenths of them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return sequence_scores(docs, docs.where(~held_out(7, 2)), columns=["doc_id"]).select(
        "doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def lines_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without the lines that ten documents or more share."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeated_lines(docs, min_documents=10).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Merkle manifest of all documents, and whether it finds out texts whose case was folded.

    A third of the documents, by the checksum of their id, is presented with A-Z in lower case.
    """
    docs = table(spark, data_dir, "documents")
    folded = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    shown = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, folded).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "lang", leaf_digest("doc_id", "source", "lang", "n_chars", "text").alias("leaf"),
                         leaf_digest("doc_id", "source", "lang", "n_chars", shown).alias("claimed"))
    return merkle_manifest(leaves, claimed="claimed")


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector; every seventh has its label moved on, as wrong labels would be."""
    vectors = table(spark, data_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(vectors.withColumn("label", moved), F.col("id") % 100 == 0)
