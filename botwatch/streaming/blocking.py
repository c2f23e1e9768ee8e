"""Look up arriving clicks in the bot cache, so that known bots can be turned away."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from botwatch.operators.cache import cached_on_arrival
from botwatch.operators.decode import decode_records
from botwatch.streaming.detector import trigger_of, write_batch


def start_blocking(records: DataFrame, cache_writes: Callable[[], DataFrame], path: str, checkpoint: str,
                   ttl_minutes: int = 10, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Write each valid click of a topic stream with ``blocked`` and ``last_bot_activity`` to ``path``.

    ``cache_writes`` gives the cache's writes so far, such as ``BotCache.writes``. Of
    these a batch reads only entries that can still block one of its clicks. A click is
    judged by the writes made before it arrived, so neither later writes nor the way the
    stream is cut into batches change its row. A batch that runs again replaces its rows.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        clicks = (batch.where("reason is null")
                  .select("partition", "offset", "ip", "event_time", F.col("timestamp").alias("arrived_at"))).persist()
        try:
            span = clicks.agg(F.min(F.unix_micros("arrived_at")).alias("start"), F.max(F.unix_micros("arrived_at")).alias("end")).first()
            expired = None if span.start is None else span.start - ttl_minutes * 60_000_000
            at = lambda micros: F.timestamp_micros(F.lit(micros).cast("long"))
            live = cache_writes().where((F.col("written_at") <= at(span.end)) & (F.col("last_bot_activity") > at(expired)))
            write_batch(cached_on_arrival(clicks, live, ttl_minutes).drop("arrived_at"), path, batch_id)
        finally:
            clicks.unpersist()

    writer = decode_records(records).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return trigger_of(writer, available_now, processing_time).start()
