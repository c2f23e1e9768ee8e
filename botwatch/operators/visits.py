"""What people did on the site: clicks without bots, grouped into visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botwatch.config import DEFAULT, DetectorConfig
from botwatch.functions.time import epoch_to_timestamp
from botwatch.operators.windows import detect_bots_windowed

VISIT_GAP_SECONDS = 1800


def _grouped(parts: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    """Join neighbouring parts (start, end, clicks, first, last) of each key that are at most the gap apart."""
    in_order = Window.partitionBy(*keys).orderBy("start")
    begins = F.coalesce((F.col("start") - F.lag("end").over(in_order) > gap_seconds).cast("int"), F.lit(1))
    numbered = parts.withColumn("_begins", begins).withColumn("_visit", F.sum("_begins").over(in_order))
    return numbered.groupBy(*keys, "_visit").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("clicks").alias("clicks"),
        F.min("first").alias("first"), F.max("last").alias("last")).drop("_visit")


def visits_without_bots(clicks: DataFrame, cfg: DetectorConfig = DEFAULT, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Visits of each address once bot clicks are removed.

    Columns: ip, visit_start, visit_end, clicks, entry_url, exit_url. A visit ends
    where more than ``gap_seconds`` pass without a click. Clicks of one second are
    ordered by id. Clicks are reduced to seconds first, seconds to visits within a time
    bucket, and these to whole visits, so no task holds an address's history.
    """
    people = detect_bots_windowed(clicks, cfg).where(~F.col("is_bot"))
    at = F.struct("event_time", "event_id", "url")
    seconds = people.groupBy("ip", "event_time").agg(F.count("*").alias("clicks"), F.min(at).alias("first"), F.max(at).alias("last"))
    seconds = seconds.select("ip", F.floor(F.col("event_time") / F.lit(cfg.bucket_seconds)).alias("bucket"),
                             F.col("event_time").alias("start"), F.col("event_time").alias("end"), "clicks", "first", "last")
    visits = _grouped(_grouped(seconds, ["ip", "bucket"], gap_seconds).drop("bucket"), ["ip"], gap_seconds)
    return visits.select("ip", epoch_to_timestamp("start").alias("visit_start"), epoch_to_timestamp("end").alias("visit_end"),
                         "clicks", F.col("first.url").alias("entry_url"), F.col("last.url").alias("exit_url"))
