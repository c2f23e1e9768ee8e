"""Bring the event store back in line with the click topic and with itself.

``restore_lost_clicks`` adds the clicks that an outage kept out of the store;
``relabel`` then recounts every window over what is stored and corrects the verdicts
that micro-batches could not know better. Both can be repeated: a second run finds
nothing left to do.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botwatch.config import DEFAULT, DetectorConfig
from botwatch.operators.store import EventStore
from botwatch.operators.windows import bot_seconds, label_clicks_windowed
from botwatch.schemas import STORE_KEY
from botwatch.session import written

#: What a click says; stored ids need not name the record that a click came from.
CONTENT = ["ip", "event_time", "type", "url"]


def missing_clicks(clicks: DataFrame, writes: DataFrame) -> DataFrame:
    """How many of the clicks with equal ``CONTENT`` the store lacks: CONTENT, missing.

    The multiset difference between ``clicks`` and the distinct ids of ``writes``, as
    one aggregation over both, so equal clicks are counted before they are shuffled.
    """
    stored = writes.select(*CONTENT, "event_id").distinct()
    both = clicks.select(*CONTENT, F.lit(1).alias("n")).unionByName(stored.select(*CONTENT, F.lit(-1).alias("n")))
    return both.groupBy(*CONTENT).agg(F.sum("n").alias("missing")).where("missing > 0")


def restore_lost_clicks(store: EventStore, clicks: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Add to the store what it lacks of ``clicks``, labelled by the window rule.

    ``clicks`` are all valid clicks of the topic (``event_id`` and CONTENT). Returns
    CONTENT, missing and is_bot for what was lacking. Of equal clicks those with the
    smallest ids are added, each under its own id, and none that is stored already; so
    a run that was cut short is completed by the next.
    """
    clicks, writes = written(clicks.select("event_id", *CONTENT), "topic_clicks"), store.writes()
    lost = missing_clicks(clicks, writes).join(bot_seconds(clicks, cfg), ["ip", "event_time"], "left")
    lost = written(lost.select(*CONTENT, "missing", F.coalesce("_bot", F.lit(False)).alias("is_bot")), "lost_clicks")
    if lost.isEmpty():
        return lost
    wanted = lost.select("ip", "event_time", F.col("type").alias("_type"), F.col("url").alias("_url"), "missing", "is_bot")
    equal = clicks.join(wanted, ["ip", "event_time"]).where(F.col("type").eqNullSafe(F.col("_type")) & F.col("url").eqNullSafe(F.col("_url")))
    place = F.row_number().over(Window.partitionBy(*CONTENT).orderBy("event_id"))
    added = equal.join(writes.select(*STORE_KEY), STORE_KEY, "left_anti").withColumn("_place", place).where("_place <= missing")
    store.write_segment(added.withColumn("batch_id", F.lit(store.last_batch())), f"restored-{uuid.uuid4().hex}")
    return lost


def relabel(store: EventStore, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Recount every window over the stored clicks and correct the verdicts that differ.

    Returns the key, was_bot and is_bot of clicks whose latest verdict was wrong.
    Clicks that only the ``any`` reading has wrong, as an earlier batch said bot, are
    corrected as well. Clicks without a usable time keep their verdict.
    """
    counted = label_clicks_windowed(store.verdicts().select(*STORE_KEY, F.col("batch_id").alias("after_batch"), "any_bot", F.col("last_bot").alias("was_bot")), cfg)
    wrong = counted.where((F.col("is_bot") != F.col("was_bot")) | (F.col("is_bot") != F.col("any_bot")))
    return store.correct(wrong).where("is_bot <> was_bot").select(*STORE_KEY, "was_bot", "is_bot")
