"""Synthetic click tables built on Spark, for load tests and demos.

Each row draws its address uniformly from a pool of ``users`` addresses whose
four octets lie in 4..253; time advances one second every
``events_per_second`` rows. Draws are hashes of
(seed, row id), so the table is the same for any partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.functions.ids import stable_event_id

# Octets of generated addresses are drawn from 4..253.
OCTET_LOW = 4
OCTET_COUNT = 250


def generate_clicks(spark: SparkSession, rows: int, start: int, seed: int = 0, users: int = 1,
                    events_per_second: int = 1, click_type: str = "click",
                    url: str = "https://example.com/") -> DataFrame:
    """A click table of ``rows`` rows: event_id, type, ip, url, event_time, datetime."""
    if users < 1 or events_per_second < 1:
        raise ValueError("users and events_per_second must be positive")
    ids = spark.range(rows)
    user = F.pmod(F.xxhash64(F.lit(seed), F.lit("user"), F.col("id")), F.lit(users))
    octets = [(F.pmod(F.xxhash64(F.lit(seed), F.lit("octet"), user, F.lit(k)), F.lit(OCTET_COUNT))
               + F.lit(OCTET_LOW)).cast("string") for k in range(4)]
    event_time = F.lit(int(start)) + F.floor(F.col("id") / F.lit(events_per_second)).cast("long")
    return ids.select(
        stable_event_id(F.lit(seed), F.col("id")).alias("event_id"),
        F.lit(click_type).alias("type"),
        F.concat_ws(".", *octets).alias("ip"),
        F.lit(url).alias("url"),
        event_time.alias("event_time"),
        F.timestamp_seconds(event_time).alias("datetime"),
    )
