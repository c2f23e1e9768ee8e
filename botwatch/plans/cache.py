"""Jobs over the bot cache's writes and over labelled clicks bound for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.operators import cache
from botwatch.sources.tables import read_cache_writes, read_store_writes


def _default_as_of(writes: DataFrame):
    return writes.select(F.max("written_at")).scalar()


def active_bots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cached bots at the latest write, expired by event time."""
    writes = read_cache_writes(spark, tables_dir)
    return cache.active_bots(writes, _default_as_of(writes), 10, "event_time").select("ip", "last_bot_activity")


def active_bots_write_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cached bots at the latest write, each write restarting the expiry."""
    writes = read_cache_writes(spark, tables_dir)
    return cache.active_bots(writes, _default_as_of(writes), 10, "write_time")


def active_bots_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active cached addresses at the end of every minute, with event-time expiry."""
    return cache.active_bots_timeline(read_cache_writes(spark, tables_dir), 10)


def cache_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per address, each stretch it stayed in the bot cache, with entry and eviction times."""
    return cache.cache_episodes(read_cache_writes(spark, tables_dir), 10)


def bot_cache_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cache entries one write of the labelled clicks would make, now = latest event time."""
    labelled = read_store_writes(spark, tables_dir)
    now = labelled.select(F.max("event_time")).scalar()
    return cache.bot_cache_update(labelled, now, 10)


def fresh_bot_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bot clicks still younger than the cache TTL at the latest event time."""
    labelled = read_store_writes(spark, tables_dir)
    now = labelled.select(F.max("event_time")).scalar()
    return cache.fresh_bot_clicks(labelled, now, 10).select("batch_id", "ip", "event_time", "event_id")


def cache_write_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cache batch: entries and the delay from bot activity to the cache write."""
    return cache.cache_write_delay(read_cache_writes(spark, tables_dir))
