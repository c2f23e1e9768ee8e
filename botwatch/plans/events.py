"""Jobs over the generic product-events table, mapped to clicks by the adapter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botwatch.config import DEFAULT
from botwatch.operators import sessions, windows
from botwatch.sources.events import events_as_clicks as adapt
from botwatch.sources.tables import read_events


def events_as_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The events table as clicks: event_id, type, ip, url, event_time."""
    return adapt(read_events(spark, tables_dir))


def events_bot_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window rule over the adapted events, one row per kept events row."""
    labelled = windows.label_clicks_windowed(adapt(read_events(spark, tables_dir)), DEFAULT)
    return labelled.select("event_id", "ip", "event_time", "type", "url", "is_bot")


def events_session_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Burst-session rule over the adapted events, one row per kept events row."""
    labelled = sessions.label_clicks_sessions(adapt(read_events(spark, tables_dir)), DEFAULT)
    return labelled.select("event_id", "ip", "event_time", "is_bot")
