"""Message identity on landed topics.

A topic export is at-least-once: a message can appear twice as identical rows.
`(kafka_partition, kafka_offset)` names a message, so keeping one row per pair
counts every message once. Payloads resent by a producer sit at new offsets
and stay separate messages.

Deduplication is a shuffle on the message coordinates, which spread evenly
over the cluster whatever the payload skew. Callers apply it after their
filters and projections so that only the columns they keep move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconlake.schemas import MESSAGE_KEYS


def once_per_message(df: DataFrame, keys=MESSAGE_KEYS) -> DataFrame:
    """One row per message; `df` must carry the message coordinates `keys`.

    Copies of a message are identical rows, and every column here is a
    deterministic function of the row, so a whole-row DISTINCT keeps exactly
    one row per coordinate pair. It plans as a hash aggregate on the row;
    dropping duplicates on the keys alone would plan a sort aggregate, because
    first() over strings has no fixed-width buffer.
    """
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"message coordinates {missing} are not among the columns {df.columns}")
    return df.distinct()


def fenced(df: DataFrame, keep, cols) -> DataFrame:
    """Project `cols` once per row behind an optimizer fence.

    Spark inlines projected expressions into later filters and projections.
    For regex-heavy columns that means matching the same text several times;
    generating the columns from a one-row array keeps each expression
    evaluated once per input row while staying a narrow, codegen'd step.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*cols))))
