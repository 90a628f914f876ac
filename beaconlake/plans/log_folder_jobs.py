"""Log folders that a stream indexes for months: each file once, then moved to an archive."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from beaconlake import fs
from beaconlake.plans import stream_jobs
from beaconlake.plans.landed import LOG_INDEX_PREFIX, ZONE
from beaconlake.sources.files import read_log_folder
from beaconlake.streaming.runner import drain


def index_log_folder(spark: SparkSession, folder: str, archive: str, write_documents, write_counts, checkpoint: str, *,
                     write_rejects=None, prefix: str = LOG_INDEX_PREFIX, zone: str = ZONE, fallback_ms: int | None = None,
                     bytes_per_trigger: int | None = None, processing_time: str | None = None) -> StreamingQuery:
    """Write each line of the folder's files as a document of its day's index, and archive finished files.

    `write_counts` gets the documents per `file` and `index_name` of each
    micro-batch. A file moves to `archive` once a batch after its own is done,
    so a stopped job can always run its last batch again.
    """
    def write(documents: DataFrame, batch_id: int) -> None:
        write_documents(documents.drop("file"), batch_id)
        write_counts(documents.groupBy("file", "index_name").agg(F.count(F.lit(1)).alias("documents")), batch_id)

    lines = read_log_folder(spark, folder, archive, bytes_per_trigger)
    return stream_jobs.logs_to_daily_log_index(lines, write, checkpoint, prefix=prefix, zone=zone, fallback_ms=fallback_ms,
                                               write_rejects=write_rejects, keys=("file",), processing_time=processing_time)


def finish_log_folder(spark: SparkSession, query: StreamingQuery, folder: str) -> None:
    """Index all files there are, archive the last of them too, and stop.

    An empty file is put after the last one, so that a later batch follows it. It stays until the job runs again.
    """
    query.processAllAvailable()
    fs.create_empty(spark, f"{folder}/end-of-run-{uuid.uuid4().hex[:12]}.log")
    drain(query)


def documents_per_file(counts: DataFrame) -> DataFrame:
    """The documents that each file gave each index, over all micro-batches."""
    return counts.groupBy("file", "index_name").agg(F.sum("documents").alias("documents"))
