"""Jobs whose output SQL cannot pin down, checked by their laws on the sample tables."""

import json
import os

import pytest
from pyspark.sql import functions as F
from botwatch.plans import clicks, logs
from botwatch.schemas import RAW_CLICK
from botwatch.sources.tables import read_click_events
from tests.conftest import data_root


@pytest.fixture(scope="module")
def tables():
    return os.path.join(data_root(), "odd")


def test_written_click_log_parses_back(spark, tables):
    out = logs.write_click_log(spark, tables)
    parsed = out.select("event_id", F.from_json("line", RAW_CLICK).alias("c"))
    src = read_click_events(spark, tables)
    assert out.count() == src.count()
    mismatched = (parsed.join(src.distinct(), "event_id")
                  .filter(~(F.col("c.type").eqNullSafe(F.col("type")) & F.col("c.ip").eqNullSafe(F.col("ip"))
                            & F.col("c.event_time").eqNullSafe(F.col("event_time"))
                            & F.col("c.url").eqNullSafe(F.col("url")))))
    assert mismatched.count() == 0


def test_bot_session_lengths_cover_the_bans(spark, tables):
    bans = clicks.ban_intervals(spark, tables).count()
    lengths = clicks.bot_session_lengths(spark, tables)
    assert lengths.count() == bans
    assert lengths.filter((F.col("bot_clicks") > F.col("clicks")) | (F.col("active_seconds") < 0)).count() == 0
