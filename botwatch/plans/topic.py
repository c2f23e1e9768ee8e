"""Jobs over the raw click topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.operators import decode, reports, windows
from botwatch.session import new_work_dir
from botwatch.sources.tables import read_store_writes, read_topic_producers, read_topic_records


def decode_topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic record as a typed click; bad records keep nulls."""
    return decode.decode_topic_records(read_topic_records(spark, tables_dir))


def unwrap_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The click text inside each record's envelope."""
    records = read_topic_records(spark, tables_dir).select("partition", "offset", "value")
    return decode.unwrap_envelope(records).select("partition", "offset", "payload")


def assign_event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stable click id per record from (topic, partition, offset)."""
    records = read_topic_records(spark, tables_dir).select("topic", "partition", "offset")
    return decode.with_event_id(records).select("partition", "offset", "event_id")


def conform_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that can be clicks, as the six typed click columns."""
    return decode.conform_clicks(decode.decode_topic_records(read_topic_records(spark, tables_dir)))


def quarantine_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records yielding no usable click, with the first failing test, written to their own table."""
    bad = decode.quarantine_bad_records(read_topic_records(spark, tables_dir))
    path = new_work_dir(spark, "quarantine")
    bad.write.parquet(path)
    return spark.read.parquet(path).select("partition", "offset", "reason", "value")


def arrival_lag_by_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per broker minute: records, valid clicks, clicks over ten minutes late and clicks from the future."""
    return reports.arrival_lag_by_minute(read_topic_records(spark, tables_dir))


def lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic click, how far it trails the watermark on arrival and how many windows that closes."""
    return reports.lateness_profile(read_topic_records(spark, tables_dir))


def reconcile_store_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records ingested against distinct keys in the event store, the loss check."""
    return reports.reconcile_store_counts(read_topic_records(spark, tables_dir),
                                          read_store_writes(spark, tables_dir))


def late_clicks_by_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per address: topic clicks, clicks over ten minutes late on arrival, largest lag."""
    return reports.late_clicks_by_ip(read_topic_records(spark, tables_dir))


def bot_label_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each bot click, when enough clicks had arrived to recognise it."""
    clicks = decode.decode_valid_clicks(read_topic_records(spark, tables_dir), ["partition", "offset", "timestamp"])
    delays = windows.bot_label_delay(clicks.select("partition", "offset", "ip", "event_time", F.col("timestamp").alias("arrived_at")))
    return delays.select("partition", "offset", "ip", "event_time", "arrived_at", "recognisable_at")


def late_clicks_by_producer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sending client: clicks, late and early ones, median and largest lag on arrival."""
    return reports.late_clicks_by_producer(read_topic_records(spark, tables_dir), read_topic_producers(spark, tables_dir))
