"""The burst-session rule on a live stream, with keyed state that forgets old clicks.

A second is active when it has clicks and, with the ``max_span_seconds`` before it, at
least ``min_clicks`` of one address. Clicks are bot clicks from an active second until
``block_seconds`` after it. So a label depends on a few seconds before a click only, and
state is kept for an address and time bucket; clicks at the end of a bucket are also
told to the next one. Labels are given at once. If a late click changes earlier ones,
these are written again and the latest row counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from botwatch.config import DEFAULT, DetectorConfig
from botwatch.operators.decode import decode_records
from botwatch.streaming.detector import trigger_of, with_lateness, write_batch
from botwatch.streaming.logs import read_batches

#: A click in state: where it was read, its second, whether this bucket labels it, and its label so far.
HELD = {"partition": "int", "offset": "bigint", "event_time": "bigint", "own": "boolean", "is_bot": "boolean"}
LABELLED = "partition int, offset bigint, ip string, event_time bigint, is_bot boolean"


def burst_labels(seconds: np.ndarray, cfg: DetectorConfig = DEFAULT) -> np.ndarray:
    """Bot or not for each click of one address, given by its second in any order."""
    ordered = np.sort(seconds)
    distinct = np.unique(ordered)
    reach = np.searchsorted(ordered, distinct, "right") - np.searchsorted(ordered, distinct - cfg.max_span_seconds, "left")
    active = distinct[reach >= cfg.min_clicks]
    if not len(active):
        return np.zeros(len(seconds), bool)
    last = np.searchsorted(active, seconds, "right") - 1
    return (last >= 0) & (seconds - active[np.maximum(last, 0)] <= cfg.block_seconds)


def label_bursts(clicks: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Label a stream of clicks (partition, offset, ip, event_time, datetime); a click may be given again with a new label."""
    reach = cfg.max_span_seconds + cfg.block_seconds
    bucket = F.floor(F.col("event_time") / F.lit(cfg.bucket_seconds))
    ends = F.pmod("event_time", F.lit(cfg.bucket_seconds)) >= cfg.bucket_seconds - reach
    both = F.array_compact(F.array(F.struct(bucket.alias("bucket"), F.lit(True).alias("own")),
                                   F.when(ends, F.struct((bucket + 1).alias("bucket"), F.lit(False).alias("own")))))

    def label(key: tuple, arrived: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        parts = list(arrived)
        new = {c: np.concatenate([part[c].to_numpy() for part in parts]) for c in ("partition", "offset", "event_time", "own")}
        is_new = np.ones(len(new["own"]), bool)
        new["is_bot"] = ~is_new
        if state.exists:
            before = dict(zip(HELD, state.get))
            new = {c: np.concatenate([np.array(before[c]), new[c]]) for c in HELD}
            is_new = np.arange(len(new["own"])) >= len(before["own"])
        labels = burst_labels(new["event_time"], cfg)
        told = new["own"] & (is_new | (labels != new["is_bot"]))
        new["is_bot"] = labels
        # A click matters until no open second can lie within the rule's reach.
        held = new["event_time"] > state.getCurrentWatermarkMs() // 1000 - reach - 1
        if held.any():
            state.update(tuple(new[c][held].tolist() for c in HELD))
            state.setTimeoutTimestamp((int(new["event_time"][held].max()) + reach + 2) * 1000)
        elif state.exists:
            state.remove()
        yield pd.DataFrame({"partition": new["partition"][told], "offset": new["offset"][told], "ip": key[0],
                            "event_time": new["event_time"][told], "is_bot": labels[told]})

    shape = ", ".join(f"{name} array<{kind}>" for name, kind in HELD.items())
    placed = with_lateness(clicks, cfg.lateness).select("*", F.inline(both))
    return placed.groupBy("ip", "bucket").applyInPandasWithState(label, LABELLED, shape, "update", GroupStateTimeout.EventTimeTimeout)


def start_burst_detection(records: DataFrame, path: str, checkpoint: str, cfg: DetectorConfig = DEFAULT,
                          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Label the valid clicks of a topic stream by the burst rule and write them to ``path``.

    Clicks behind the watermark (``cfg.lateness``) are left out. A batch that runs again
    after a restart replaces its rows. Read the result with ``read_burst_labels``.
    """
    clicks = decode_records(records).where("reason is null").select("partition", "offset", "ip", "event_time", "datetime")
    writer = (label_bursts(clicks, cfg).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: write_batch(batch, path, batch_id)))
    return trigger_of(writer, available_now, processing_time).start()


def read_burst_labels(spark, path: str) -> DataFrame:
    """Each click once, with its latest label."""
    latest = F.max(F.struct("batch_id", "is_bot")).alias("latest")
    return read_batches(spark, path).groupBy("partition", "offset", "ip", "event_time").agg(latest).select(
        "partition", "offset", "ip", "event_time", F.col("latest.is_bot").alias("is_bot"))
