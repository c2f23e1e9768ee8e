"""Epoch-second helpers that never fail on impossible values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z, the range a
# Spark timestamp can hold.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_epoch(c: Column | str) -> Column:
    """True when the epoch-second value can be a timestamp; null input gives false.

    Written as plain comparisons so a filter on it reaches the Parquet scan.
    """
    c = _col(c)
    return c.isNotNull() & (c >= F.lit(MIN_EPOCH_SECONDS)) & (c <= F.lit(MAX_EPOCH_SECONDS))


def epoch_to_timestamp(c: Column | str) -> Column:
    """UTC instant ``c`` seconds after the epoch, or null when out of range.

    Uses ``timestamp_seconds`` so the result never goes through a local-time
    string and does not depend on the session time zone.
    """
    c = _col(c)
    return F.timestamp_seconds(F.when(valid_epoch(c), c))


def minute_start(c: Column | str) -> Column:
    """Start of the minute holding an epoch-second value, as epoch seconds."""
    c = _col(c)
    return F.floor(c / F.lit(60)).cast("long") * F.lit(60)


def valid_click(ip: Column | str = "ip", event_time: Column | str = "event_time") -> Column:
    """A usable click has an address and an event time a timestamp can hold."""
    return _col(ip).isNotNull() & valid_epoch(event_time)
