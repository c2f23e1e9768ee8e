"""Read the pipeline's tables from a folder of Parquet files, one per table.

Each reader selects and casts to the fixed schema, so the scan reads only the
columns a job uses and the jobs never depend on how a file was typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_topic_records(spark: SparkSession, folder: str) -> DataFrame:
    """Click topic records: topic, partition, offset, timestamp, timestamp_type, key, value."""
    df = read_table(spark, folder, "topic_records")
    return df.select(
        F.col("topic").cast("string"),
        F.col("partition").cast("int"),
        F.col("offset").cast("long"),
        F.col("timestamp").cast("timestamp"),
        F.col("timestamp_type").cast("int"),
        F.col("key").cast("binary"),
        F.col("value").cast("binary"),
    )


def read_click_events(spark: SparkSession, folder: str) -> DataFrame:
    """The bounded typed click table: event_id, type, ip, url, event_time, datetime."""
    df = read_table(spark, folder, "click_events")
    return df.select(
        F.col("event_id").cast("string"),
        F.col("type").cast("string"),
        F.col("ip").cast("string"),
        F.col("url").cast("string"),
        F.col("event_time").cast("long"),
        F.col("datetime").cast("timestamp"),
    )


def read_click_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed click log lines: log_file, line_no, line."""
    df = read_table(spark, folder, "click_log_lines")
    return df.select(
        F.col("log_file").cast("string"),
        F.col("line_no").cast("long"),
        F.col("line").cast("string"),
    )


def read_store_writes(spark: SparkSession, folder: str) -> DataFrame:
    """The event store's micro-batch write log."""
    df = read_table(spark, folder, "store_writes")
    return df.select(
        F.col("batch_id").cast("long"),
        F.col("ip").cast("string"),
        F.col("event_time").cast("long"),
        F.col("event_id").cast("string"),
        F.col("type").cast("string"),
        F.col("url").cast("string"),
        F.col("is_bot").cast("boolean"),
    )


def read_cache_writes(spark: SparkSession, folder: str) -> DataFrame:
    """Writes to the bot cache: batch_id, written_at, ip, last_bot_activity."""
    df = read_table(spark, folder, "cache_writes")
    return df.select(
        F.col("batch_id").cast("long"),
        F.col("written_at").cast("timestamp"),
        F.col("ip").cast("string"),
        F.col("last_bot_activity").cast("timestamp"),
    )


def read_events(spark: SparkSession, folder: str) -> DataFrame:
    """The generic product-events table (event_id, ts, user_id, event_type, ...)."""
    return read_table(spark, folder, "events")


def read_topic_producers(spark: SparkSession, folder: str) -> DataFrame:
    """Which client sent each message of the click topic: topic, partition, offset, client_id."""
    return read_table(spark, folder, "topic_producers").select("topic", "partition", "offset", "client_id")
