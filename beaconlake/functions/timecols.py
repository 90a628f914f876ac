"""Column expressions for the two clocks of the beacon data.

Everything here is arithmetic on epoch milliseconds or on zone-less wall
clocks, so no result depends on the session or JVM time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch milliseconds of 0001-01-01T00:00:00Z and of 10000-01-01T00:00:00Z:
# the span a Spark timestamp can hold.
MIN_INSTANT_MS = -62135596800000
END_INSTANT_MS = 253402300800000

MINUTE_MS = 60_000
HOUR_MS = 3_600_000

UTC_ZONES = ("UTC", "Etc/UTC", "Z", "+00:00")


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_bigint(text: Column | str) -> Column:
    """BIGINT of a text that is an optional "-" and ASCII digits, else NULL.

    Blanks, "+" signs, decimals, exponents and values beyond the BIGINT range
    give NULL instead of an error.
    """
    text = col_of(text)
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))


def in_instant_range(ms: Column | str) -> Column:
    ms = col_of(ms)
    return (ms >= F.lit(MIN_INSTANT_MS)) & (ms < F.lit(END_INSTANT_MS))


def instant(ms: Column | str) -> Column:
    """The instant `ms` milliseconds after the epoch (TIMESTAMP), or NULL outside 0001-9999."""
    ms = col_of(ms)
    return F.when(in_instant_range(ms), F.timestamp_millis(ms))


def utc_wall_clock(ms: Column | str) -> Column:
    """UTC wall clock (TIMESTAMP_NTZ) of epoch milliseconds, NULL outside 0001-9999."""
    ms = col_of(ms)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.when(in_instant_range(ms), F.timestamp_add("MILLISECOND", ms, epoch))


def wall_clock(ms: Column | str, zone: str) -> Column:
    """Wall clock in `zone` (TIMESTAMP_NTZ) of epoch milliseconds."""
    utc = utc_wall_clock(ms)
    if zone in UTC_ZONES:
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def truncate_to_seconds(ms: Column | str) -> Column:
    """`ms div 1000 * 1000`: the JVM remainder keeps the sign, so this truncates toward zero."""
    ms = col_of(ms)
    return ms - (ms % F.lit(1000))


def wall_clock_seconds(ms: Column | str, zone: str) -> Column:
    """Wall clock in `zone` of `ms div 1000` whole seconds."""
    return wall_clock(truncate_to_seconds(ms), zone)


def window_start_ms(ms: Column | str, size_ms: int) -> Column:
    """Start of the epoch-aligned window of `size_ms` holding `ms` (floor, also below zero)."""
    ms = col_of(ms)
    return ms - F.pmod(ms, F.lit(size_ms))


def day_text(wall: Column | str) -> Column:
    """yyyy-MM-dd of a wall clock; on TIMESTAMP_NTZ this is zone independent."""
    return F.date_format(col_of(wall), "yyyy-MM-dd")
