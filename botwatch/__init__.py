"""Clickstream bot detection on Spark.

Decode click messages, label each click as bot or human by its address's click
rate (sliding event-time windows, or burst sessions with a cool-down), keep a
keyed store of labelled clicks and an expiring cache of active bots. Every job is
a DataFrame or Structured Streaming plan built from Spark's own functions.
"""

from botwatch.config import DetectorConfig

__all__ = ["DetectorConfig"]
