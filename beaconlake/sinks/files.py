"""File sinks: JSON lines (null fields kept, wall clocks as yyyy-MM-dd HH:mm:ss) and Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beaconlake.functions.jsontext import WRITE_OPTIONS


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write one JSON object per row, keys in column order, no white space between tokens."""
    df.write.mode(mode).options(**WRITE_OPTIONS).json(path)


def json_folder_writer(root: str, partition_by: str | None = None):
    """foreachBatch function writing each micro-batch as JSON lines into `<root>/batch_id=<id>`.

    A replayed batch overwrites its own folder, so the output holds every
    batch once. Used for reject outputs, partitioned by reason.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        w = batch.write.mode("overwrite").options(**WRITE_OPTIONS)
        if partition_by:
            w = w.partitionBy(partition_by)
        w.json(f"{root.rstrip('/')}/batch_id={batch_id}")
    return write


def table_folder_writer(root: str):
    """foreachBatch function writing each micro-batch as Parquet into `<root>/batch_id=<id>`."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch_id={batch_id}")
    return write


def read_table_folder(spark: SparkSession, root: str) -> DataFrame:
    """The rows of every micro-batch that `table_folder_writer` wrote under `root`."""
    return spark.read.parquet(root).drop("batch_id")
