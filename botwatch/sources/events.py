"""Adapter from a generic product-events table to clicks.

Raw product events are far too sparse for a 20-clicks-in-10-seconds rule. The
adapter compresses time (sixteen hours of event time become one second) and
turns each user into an address, staggering users by whole minutes, so the
bot rules have dense bursts to find.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Anchor of the click time line, 2020-02-11T14:44:00Z, in epoch seconds.
CLICK_EPOCH_ANCHOR = 1581432240
# Start of the events time line, 2024-01-01T00:00:00Z, in epoch seconds.
EVENTS_EPOCH_START = 1704067200
# Seconds of event time that become one click second (sixteen hours).
SECONDS_PER_CLICK_SECOND = 57600
# Users are staggered by whole minutes over this many slots.
USER_STAGGER_SLOTS = 30


def _epoch_micros(df: DataFrame, name: str) -> Column:
    """Epoch microseconds of a timestamp column, reading a zone-less timestamp as UTC."""
    if isinstance(df.schema[name].dataType, T.TimestampNTZType):
        return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{name}`)")
    return F.unix_micros(F.col(name))


def events_as_clicks(events: DataFrame) -> DataFrame:
    """One click per events row: event_id, type, ip, url, event_time.

    event_id is the id's decimal text zero-padded to 12 characters; ip is
    ``10.0.<user div 256>.<user mod 256>``; url names the event type; event_time
    compresses time and staggers users. Nulls propagate to the derived column.
    """
    user = F.col("user_id").cast("long")
    seconds = F.floor(_epoch_micros(events, "ts") / F.lit(1_000_000))
    compressed = F.floor((seconds - F.lit(EVENTS_EPOCH_START)) / F.lit(SECONDS_PER_CLICK_SECOND)).cast("long")
    return events.select(
        F.lpad(F.col("event_id").cast("string"), 12, "0").alias("event_id"),
        F.col("event_type").cast("string").alias("type"),
        F.concat(F.lit("10.0."), F.expr("cast(user_id AS BIGINT) div 256").cast("string"), F.lit("."),
                 (user % F.lit(256)).cast("string")).alias("ip"),
        F.concat(F.lit("https://example.com/"), F.col("event_type").cast("string")).alias("url"),
        (F.lit(CLICK_EPOCH_ANCHOR) + (user % F.lit(USER_STAGGER_SLOTS)) * F.lit(60) + compressed).alias("event_time"),
    )
