"""Jobs over landed click log lines and the click log format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.operators import ingest, reports
from botwatch.session import new_work_dir
from botwatch.sources.tables import read_click_events, read_click_log_lines


def click_log_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed log file: lines, valid and invalid lines, rows landed twice, CRLF lines."""
    return reports.click_log_validation_report(read_click_log_lines(spark, tables_dir))


def ingest_click_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse landed lines; write valid clicks to a typed table and bad lines aside.

    Both outputs are keyed by (log_file, line_no) and written with overwrite
    semantics, so running the same files again adds no rows.
    """
    parsed = ingest.parse_log_lines(ingest.distinct_lines(read_click_log_lines(spark, tables_dir)))
    base = new_work_dir(spark, "ingest_click_log")
    parsed = parsed.persist()
    try:
        parsed.filter("is_valid").select(*ingest.LOG_CLICK_COLUMNS).write.mode("overwrite").parquet(f"{base}/clicks")
        (parsed.filter(~F.col("is_valid")).select("log_file", "line_no", "line")
         .write.mode("overwrite").parquet(f"{base}/quarantine"))
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{base}/clicks").select(*ingest.LOG_CLICK_COLUMNS)


def publish_click_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wrap every distinct landed line in the connector envelope and publish it.

    Records go to a topic-shaped folder in ranges of lines, in order within each, and
    the published records are returned.
    """
    lines = ingest.distinct_lines(read_click_log_lines(spark, tables_dir))
    records = lines.select("log_file", "line_no", ingest.wrap_envelope(F.col("line")).alias("value"))
    path = new_work_dir(spark, "published")
    (records.repartitionByRange("log_file", "line_no").sortWithinPartitions("log_file", "line_no")
     .write.parquet(path))
    return spark.read.parquet(path).select("log_file", "line_no", "value")


def write_click_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every click as a JSON line in the generator's format; return id and line.

    The lines are appended as text files to a new folder of this run, so files of
    earlier runs are never rewritten.
    """
    clicks = read_click_events(spark, tables_dir)
    out = clicks.select("event_id", ingest.click_json_line().alias("line"))
    ingest.write_click_lines(clicks, new_work_dir(spark, "click_log"))
    return out
