"""Starting, draining and restarting Structured Streaming jobs.

Every job writes through `foreachBatch`: the batch function receives the
micro-batch and its id, and the sinks in `beaconlake.sinks` make a replayed
batch overwrite what it wrote before. Offsets, open windows and the bitmaps
of delivered messages live in the checkpoint folder, so a restarted query
resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from beaconlake.streaming.delivered import once_per_message


def start(df: DataFrame, write_batch, checkpoint: str, output_mode: str = "append",
          processing_time: str | None = None, query_name: str | None = None, dedupe: bool = False) -> StreamingQuery:
    """Start `df` writing each micro-batch with `write_batch(batch_df, batch_id)`.

    With `dedupe`, for replays of a landed topic, copies of a message are left
    out however far apart they arrive; `df` must carry the message coordinates.
    A live Kafka source yields each offset once and needs no such step.
    """
    if dedupe:
        write_batch = once_per_message(write_batch, f"{checkpoint}/delivered")
    w = (df.writeStream.outputMode(output_mode)
         .option("checkpointLocation", checkpoint)
         .foreachBatch(write_batch))
    if processing_time is not None:
        w = w.trigger(processingTime=processing_time)
    if query_name:
        w = w.queryName(query_name)
    return w.start()


def drain(query: StreamingQuery) -> StreamingQuery:
    """Process everything available, including the batch that applies the final
    watermark, then stop. Used for backfills and replays of a bounded input."""
    query.processAllAvailable()
    query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query


def fan_out(*outputs, parse=None):
    """One batch function writing several outputs of the same micro-batch, read by `parse` first if given.

    Each output is `(select, write)`: `select(batch)` makes the rows and
    `write(rows, batch_id)` stores them; outputs whose `write` is None are
    left out. A batch with several outputs is cached, so its input is read and
    parsed once.
    """
    wanted = [(select, sink) for select, sink in outputs if sink is not None]

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = parse(batch) if parse else batch
        if len(wanted) > 1:
            batch.persist()
        try:
            for select, sink in wanted:
                sink(select(batch), batch_id)
        finally:
            batch.unpersist()
    return write
