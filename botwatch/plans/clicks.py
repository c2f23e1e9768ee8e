"""Jobs over the bounded click table: both detectors and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.config import DEFAULT
from botwatch.functions.time import epoch_to_timestamp, valid_click
from botwatch.operators import reports, sessions, visits, windows
from botwatch.session import new_work_dir
from botwatch.sources.tables import read_click_events


def click_datetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each click row's event time as a UTC timestamp (null when impossible)."""
    clicks = read_click_events(spark, tables_dir)
    return clicks.select("event_id", "event_time", epoch_to_timestamp("event_time").alias("datetime"))


def dedupe_click_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The click table with redelivered copies removed, written out and read back."""
    clicks = read_click_events(spark, tables_dir)
    deduped = clicks.dropDuplicates(["event_id"])
    path = new_work_dir(spark, "dedupe_click_events")
    deduped.write.parquet(path)
    return spark.read.parquet(path).select("event_id", "type", "ip", "url", "event_time", "datetime")


def per_second_click_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per address per second."""
    return windows.per_second_counts(windows.valid_clicks(read_click_events(spark, tables_dir)))


def sliding_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per address in every 10-second window sliding by one second."""
    return windows.sliding_window_counts(read_click_events(spark, tables_dir), DEFAULT)


def window_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every click paired with each window holding it and that window's verdict."""
    return windows.window_verdicts(read_click_events(spark, tables_dir), DEFAULT)


def batch_bot_detection_windowed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every click labelled by the sliding-window rule, one row per click id."""
    return windows.detect_bots_windowed(read_click_events(spark, tables_dir), DEFAULT)


def batch_bot_detection_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every click labelled by the burst-session rule, one row per click id."""
    return sessions.detect_bots_sessions(read_click_events(spark, tables_dir), DEFAULT)


def peak_window_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per address, its busiest 10-second window."""
    return windows.peak_window_rate(read_click_events(spark, tables_dir), DEFAULT)


def click_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per click, seconds since its address's click 19 places earlier, the burst rule's measure."""
    return sessions.click_span(read_click_events(spark, tables_dir), DEFAULT)


def flag_bot_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per click, whether it ends 20 clicks of its address within 10 seconds."""
    return sessions.flag_bot_activity(read_click_events(spark, tables_dir), DEFAULT)


def bot_session_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per click, 1 where an address's burst activity switches on, else 0."""
    return sessions.bot_session_starts(read_click_events(spark, tables_dir), DEFAULT)


def bot_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per click, its bot session number: 0 before the first burst, then one more per burst."""
    return sessions.bot_sessions(read_click_events(spark, tables_dir), DEFAULT)


def session_last_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per click, its session and the session's latest burst-active time."""
    return sessions.session_last_activity(read_click_events(spark, tables_dir), DEFAULT)


def ban_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ban per bot session: first burst-active click to five seconds after the last."""
    return sessions.ban_intervals(read_click_events(spark, tables_dir), DEFAULT)


def bans_active_at(spark: SparkSession, tables_dir: str, as_of: int | None = None) -> DataFrame:
    """Addresses banned at ``as_of`` (epoch seconds; default the latest valid click time)."""
    clicks = read_click_events(spark, tables_dir)
    if as_of is None:
        instant = F.timestamp_seconds(clicks.filter(valid_click()).select(F.max("event_time")).scalar())
    else:
        instant = F.timestamp_seconds(F.lit(int(as_of)))
    return sessions.bans_active_at(sessions.ban_intervals(clicks, DEFAULT), instant)


def session_bot_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per address with a bot click: sessions found, bot clicks and clicks (burst rule)."""
    return sessions.session_bot_ips(read_click_events(spark, tables_dir), DEFAULT)


def top_clicking_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty addresses with the most clicks and their share, to spot hot keys and proxies."""
    return reports.top_clicking_ips(read_click_events(spark, tables_dir), 20)


def top_bot_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty addresses with the most bot clicks under the window rule."""
    return reports.top_bot_ips(read_click_events(spark, tables_dir), DEFAULT, 20)


def bot_ips_windowed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bot address: clicks, bot clicks and the span of its bot activity (window rule)."""
    return reports.bot_ips_windowed(read_click_events(spark, tables_dir), DEFAULT)


def bot_traffic_by_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event-time minute: clicks, bot clicks, addresses and bot addresses."""
    return reports.bot_traffic_by_minute(read_click_events(spark, tables_dir), DEFAULT)


def bot_clicks_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks and bot clicks per stored click type; every type counts toward detection."""
    return reports.bot_clicks_by_type(read_click_events(spark, tables_dir), DEFAULT)


def approx_distinct_ips_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per minute, distinct addresses and distinct bot addresses for a live dashboard."""
    return reports.approx_distinct_ips_per_minute(read_click_events(spark, tables_dir), DEFAULT)


def approx_peak_rate_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantiles over addresses of each one's busiest 10-second count, to place the threshold."""
    return reports.approx_peak_rate_quantiles(read_click_events(spark, tables_dir), DEFAULT)


def threshold_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bot clicks and addresses flagged at thresholds 5 to 50 (and 21), to choose the threshold."""
    return reports.threshold_sensitivity(read_click_events(spark, tables_dir), DEFAULT)


def detector_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct clicks per (window rule, burst rule) verdict pair, where the detectors disagree."""
    return reports.detector_agreement(read_click_events(spark, tables_dir), DEFAULT)


def bot_session_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bot session of the burst rule: ban interval, active seconds, clicks and bot clicks."""
    return sessions.bot_session_lengths(read_click_events(spark, tables_dir), DEFAULT)


def visits_without_bots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of each address with entry and exit page, bot clicks removed."""
    return visits.visits_without_bots(read_click_events(spark, tables_dir))
