"""Jobs over the event store's write log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.config import DEFAULT
from botwatch.operators import repair, store, windows
from botwatch.operators.decode import decode_valid_clicks
from botwatch.session import new_work_dir
from botwatch.sources.tables import read_click_events, read_store_writes, read_topic_records

# The busiest address of the sample data, the default subject of a history lookup.
DEFAULT_HISTORY_IP = "203.0.113.77"


def merge_event_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event store read back from its write log: one row per click key, bot if any write said so."""
    return store.merge_event_store(read_store_writes(spark, tables_dir))


def merge_event_store_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event store as overwrites leave it: the latest batch's verdict per key."""
    return store.merge_event_store_last(read_store_writes(spark, tables_dir))


def compact_event_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the merged log as one compacted table clustered by (ip, event_time, event_id)."""
    compacted = store.compact_event_store(read_store_writes(spark, tables_dir))
    path = new_work_dir(spark, "compacted_store")
    store.write_compacted_store(compacted, path)
    return spark.read.parquet(path).select(*store.STORE_KEY, "type", "url", "is_bot", "last_batch_id")


def store_verdict_reversals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored clicks whose verdict was true once and later overwritten by false."""
    return store.store_verdict_reversals(read_store_writes(spark, tables_dir))


def sink_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per micro-batch of the store log: rows for the store, bot rows and addresses for the cache."""
    return store.sink_row_counts(read_store_writes(spark, tables_dir))


def store_ip_history(spark: SparkSession, tables_dir: str, ip: str = DEFAULT_HISTORY_IP,
                     from_time: int | None = None, to_time: int | None = None) -> DataFrame:
    """All stored clicks of one address in [from_time, to_time) with merged verdicts."""
    return store.store_ip_history(read_store_writes(spark, tables_dir), ip, from_time, to_time)


def backfill_event_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label the click table by the window rule and upsert it into the event store.

    The store reads the existing write log in place; the merged store is returned.
    """
    es = store.EventStore(spark, new_work_dir(spark, "event_store"), read_store_writes(spark, tables_dir))
    return backfill(es, read_click_events(spark, tables_dir), "click_table")


def backfill(es: store.EventStore, clicks: DataFrame, name: str) -> DataFrame:
    """Write window-rule labels of ``clicks`` as the segment ``name``; return the merged store.

    Labels count only the given clicks. A stream may go on writing batches to the
    same store; a repeated run replaces its own segment and nothing else.
    """
    labelled = windows.detect_bots_windowed(clicks, DEFAULT)
    es.write_segment(labelled.withColumn("batch_id", F.lit(es.last_batch() + 1)), name)
    return es.read("any")


def store_write_amplification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store batch: keys written, first-time keys and rewritten keys."""
    return store.store_write_amplification(read_store_writes(spark, tables_dir))


def _taken_over(spark: SparkSession, tables_dir: str) -> store.EventStore:
    """A store that reads the existing write log in place and keeps its own writes beside it."""
    return store.EventStore(spark, new_work_dir(spark, "event_store"), read_store_writes(spark, tables_dir))


def restore_lost_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the topic's clicks that the event store lacks; returns what was missing, with labels."""
    clicks = decode_valid_clicks(read_topic_records(spark, tables_dir))
    return repair.restore_lost_clicks(_taken_over(spark, tables_dir), clicks, DEFAULT)


def relabel_event_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correct stored verdicts that differ from the window rule over the whole store; returns the corrections."""
    return repair.relabel(_taken_over(spark, tables_dir), DEFAULT)
