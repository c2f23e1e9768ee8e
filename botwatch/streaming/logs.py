"""Streaming ingest of landed click log files: typed clicks, quarantine, envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from botwatch.operators.ingest import LOG_CLICK_COLUMNS, parse_log_lines, wrap_envelope
from botwatch.streaming.detector import write_batch


def start_log_ingest(lines: DataFrame, clicks_path: str, quarantine_path: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Append valid clicks of each batch of landed lines to a typed table; set bad lines aside."""
    parsed = parse_log_lines(lines)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(batch.filter("is_valid").select(*LOG_CLICK_COLUMNS), clicks_path, batch_id)
            write_batch(batch.filter(~F.col("is_valid")).select("log_file", "line_no", "line"),
                        quarantine_path, batch_id)
        finally:
            batch.unpersist()

    writer = parsed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_line_capture(lines: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep every landed line as read (log_file, line_no, value), one folder per batch."""
    out = lines.select("log_file", "line_no", F.col("line").alias("value"))
    writer = (out.writeStream.foreachBatch(lambda b, i: write_batch(b, path, i))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_envelope_publisher(lines: DataFrame, topic_path: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Publish every new landed line to a topic-shaped folder wrapped in the connector envelope.

    Records of one file stay in line order within the batch that publishes them.
    """
    records = lines.select("log_file", "line_no", F.lit(None).cast("binary").alias("key"),
                           wrap_envelope(F.col("line")).alias("value"))

    def write(batch: DataFrame, batch_id: int) -> None:
        # As many ranges as parts read: their bounds come from a sample of keys that grows with the number of ranges.
        parts = max(batch.rdd.getNumPartitions(), 1)
        write_batch(batch.repartitionByRange(parts, "log_file", "line_no").sortWithinPartitions("log_file", "line_no"), topic_path, batch_id)

    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_batches(spark, path: str) -> DataFrame:
    """All batch folders of a sink written with ``write_batch``."""
    return spark.read.option("basePath", path).parquet(path)
