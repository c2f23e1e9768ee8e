"""The bot cache: addresses caught by the detector, each expiring after a TTL.

The cache is kept as a log of writes (batch_id, written_at, ip,
last_bot_activity) and read at any instant. Two expiry rules are offered:

* ``event_time`` (default): an address stays until ``ttl`` after its latest bot
  activity, the stated requirement;
* ``write_time``: the last write wins and each write restarts the TTL, as a
  key-value store with per-key expiry behaves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botwatch.functions.time import epoch_to_timestamp
from botwatch.schemas import CACHE_WRITE

_MINUTE_US = 60_000_000


def _floor_div(x: Column, d: int) -> Column:
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("long")


def _ttl(ttl_minutes: int) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(int(ttl_minutes)))


def fresh_bot_clicks(labelled: DataFrame, now: Column, ttl_minutes: int = 10) -> DataFrame:
    """Bot clicks still younger than the TTL at ``now`` (epoch seconds, strict)."""
    return labelled.filter(F.col("is_bot") & (F.col("event_time") + F.lit(60 * ttl_minutes) > now))


def last_bot_activity(labelled: DataFrame) -> DataFrame:
    """Latest bot click per address: ip, last_bot_activity (timestamp)."""
    bots = labelled.filter(F.col("is_bot"))
    return bots.groupBy("ip").agg(epoch_to_timestamp(F.max("event_time")).alias("last_bot_activity"))


def bot_cache_update(labelled: DataFrame, now: Column, ttl_minutes: int = 10) -> DataFrame:
    """The entries one cache write makes: ip and its latest fresh bot click as a timestamp."""
    return last_bot_activity(fresh_bot_clicks(labelled, now, ttl_minutes))


def active_bots(writes: DataFrame, as_of: Column, ttl_minutes: int = 10, expiry: str = "event_time") -> DataFrame:
    """The cache's contents at ``as_of`` (a timestamp): one row per active address.

    ``expiry="event_time"``: ip, last_bot_activity = its largest written activity,
    active while that + ttl > as_of. ``expiry="write_time"``: the latest write
    (ties: larger activity) wins and is active while written_at + ttl > as_of; the
    row also carries written_at.
    """
    seen = writes.filter(F.col("written_at") <= as_of)
    if expiry == "event_time":
        latest = seen.groupBy("ip").agg(F.max("last_bot_activity").alias("last_bot_activity"))
        return latest.filter(F.col("last_bot_activity") + _ttl(ttl_minutes) > as_of)
    if expiry == "write_time":
        latest = seen.groupBy("ip").agg(F.max(F.struct("written_at", "last_bot_activity")).alias("_w"))
        out = latest.select("ip", F.col("_w.last_bot_activity").alias("last_bot_activity"),
                            F.col("_w.written_at").alias("written_at"))
        return out.filter(F.col("written_at") + _ttl(ttl_minutes) > as_of)
    raise ValueError("expiry must be 'event_time' or 'write_time'")


def cached_on_arrival(clicks: DataFrame, writes: DataFrame, ttl_minutes: int = 10) -> DataFrame:
    """Add to each click whether its address was cached when it arrived: blocked, last_bot_activity.

    ``clicks`` have ``ip`` and ``arrived_at``. Only writes made by then count, with the
    event-time expiry: the latest activity they tell of plus the TTL must be after the
    arrival. An as-of join without a join of clicks and writes: both lie in one time line
    for each address and minute, and what earlier minutes knew is carried into it, so a
    busy address is spread over many tasks.
    """
    minute = _floor_div(F.unix_micros("at"), _MINUTE_US).alias("minute")
    line = (clicks.withColumn("at", F.col("arrived_at")).withColumn("is_click", F.lit(True))
            .unionByName(writes.select("ip", F.col("written_at").alias("at"), F.col("last_bot_activity").alias("told"),
                                       F.lit(False).alias("is_click")), allowMissingColumns=True)).select("*", minute)
    earlier = Window.partitionBy("ip").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = line.groupBy("ip", "minute").agg(F.max("told").alias("told")).select("ip", "minute", F.max("told").over(earlier).alias("carried"))
    so_far = Window.partitionBy("ip", "minute").orderBy("at", "is_click").rowsBetween(Window.unboundedPreceding, 0)
    known = F.greatest(F.max("told").over(so_far), "carried")
    seen = line.join(carried, ["ip", "minute"]).withColumn("_known", known).where("is_click")
    blocked = F.coalesce(F.col("_known") + _ttl(ttl_minutes) > F.col("arrived_at"), F.lit(False))
    return seen.select(*clicks.columns, blocked.alias("blocked"), F.when(blocked, F.col("_known")).alias("last_bot_activity"))


def cache_write_delay(writes: DataFrame) -> DataFrame:
    """Per cache batch: entries written and the delay from bot activity to the write, in seconds."""
    delay = (F.unix_micros("written_at") - F.unix_micros("last_bot_activity")) / F.lit(1_000_000)
    return writes.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.min(delay).alias("min_delay_seconds"),
        F.avg(delay).alias("avg_delay_seconds"),
        F.max(delay).alias("max_delay_seconds"),
    )


def _write_points(writes: DataFrame) -> DataFrame:
    """Distinct writes reduced per (ip, written_at): best activity and number of writes."""
    return (writes.select("batch_id", "written_at", "ip", "last_bot_activity").distinct()
            .groupBy("ip", "written_at")
            .agg(F.max("last_bot_activity").alias("lba"), F.count(F.lit(1)).alias("n_writes")))


def active_bots_timeline(writes: DataFrame, ttl_minutes: int = 10) -> DataFrame:
    """Active addresses at the end of every minute from the first write to the last.

    Between two consecutive writes of an address its best activity R is fixed, so
    it is active at minute ends x with w_i < x <= w_next and x < R + ttl. Each such
    stretch adds +1/-1 at its first/after-last minute end; a running sum over the
    minutes (a series bounded by the time span) turns them into counts.
    """
    spec = Window.partitionBy("ip").orderBy("written_at")
    p = _write_points(writes)
    p = p.withColumn("_r", F.max("lba").over(spec.rowsBetween(Window.unboundedPreceding, 0)))
    p = p.withColumn("_next", F.lead("written_at").over(spec))
    w_us = F.unix_micros("written_at")
    first_end = (_floor_div(w_us, _MINUTE_US) + 1) * F.lit(_MINUTE_US)
    end_by_next = _floor_div(F.unix_micros("_next"), _MINUTE_US) * F.lit(_MINUTE_US)
    expire_us = F.unix_micros("_r") + F.lit(ttl_minutes * _MINUTE_US)
    end_by_ttl = (_floor_div(expire_us + F.lit(_MINUTE_US - 1), _MINUTE_US) - 1) * F.lit(_MINUTE_US)
    last_end = F.least(end_by_next, end_by_ttl)
    spans = p.select(first_end.alias("first_end"), last_end.alias("last_end")).filter("last_end >= first_end")
    deltas = spans.select(F.explode(F.array(
        F.struct((F.col("first_end") - F.lit(_MINUTE_US)).alias("m"), F.lit(1).alias("d")),
        F.struct(F.col("last_end").alias("m"), F.lit(-1).alias("d")),
    )).alias("x")).groupBy(F.col("x.m").alias("m_us")).agg(F.sum("x.d").alias("delta"))
    bounds = writes.agg(F.min("written_at").alias("lo"), F.max("written_at").alias("hi"))
    minutes = bounds.select(F.explode(F.sequence(
        _floor_div(F.unix_micros("lo"), _MINUTE_US) * F.lit(_MINUTE_US),
        _floor_div(F.unix_micros("hi"), _MINUTE_US) * F.lit(_MINUTE_US),
        F.lit(_MINUTE_US).cast("long"))).alias("m_us"))
    running = Window.orderBy("m_us").rowsBetween(Window.unboundedPreceding, 0)
    counted = (minutes.join(deltas, "m_us", "left")
               .withColumn("active_ips", F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(running)))
    return counted.select(F.timestamp_micros("m_us").alias("minute_start"),
                          F.col("active_ips").cast("long").alias("active_ips"))


def cache_episodes(writes: DataFrame, ttl_minutes: int = 10) -> DataFrame:
    """Per address, each maximal stretch it stayed cached under event-time expiry.

    Columns: ip, entered_at, evicted_at, writes (distinct writes in the stretch).
    An address is cached at x when its best activity among writes up to x, plus
    ttl, is after x; stretches that touch are one episode.
    """
    spec = Window.partitionBy("ip").orderBy("written_at")
    p = _write_points(writes)
    p = p.withColumn("_end", F.max("lba").over(spec.rowsBetween(Window.unboundedPreceding, 0)) + _ttl(ttl_minutes))
    p = p.withColumn("_on", F.col("_end") > F.col("written_at"))
    cont = F.coalesce(F.lag("_end").over(spec) >= F.col("written_at"), F.lit(False))
    p = p.withColumn("_new", (F.col("_on") & ~cont).cast("long"))
    p = p.withColumn("_ep", F.sum("_new").over(spec.rowsBetween(Window.unboundedPreceding, 0)))
    eps = p.filter(F.col("_on") & (F.col("_ep") > 0)).groupBy("ip", "_ep").agg(
        F.min("written_at").alias("entered_at"),
        F.max("_end").alias("evicted_at"),
        F.sum("n_writes").alias("writes"),
    )
    return eps.select("ip", "entered_at", "evicted_at", F.col("writes").cast("long").alias("writes"))


class BotCache:
    """A bot cache kept as Parquet, one ``batch_id=N`` folder of writes per micro-batch.

    Rewriting a batch id replaces its folder, so a replayed batch is idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, ttl_minutes: int = 10):
        self.spark = spark
        self.path = path.rstrip("/")
        self.ttl_minutes = ttl_minutes

    def write_batch(self, entries: DataFrame, batch_id: int, written_at: Column) -> None:
        rows = entries.select(written_at.cast("timestamp").alias("written_at"), "ip", "last_bot_activity")
        rows.write.mode("overwrite").parquet(f"{self.path}/batch_id={int(batch_id)}")

    def writes(self) -> DataFrame:
        return (self.spark.read.schema(CACHE_WRITE).option("basePath", self.path).parquet(self.path)
                .select("batch_id", "written_at", "ip", "last_bot_activity"))

    def active(self, as_of: Column, expiry: str = "event_time") -> DataFrame:
        return active_bots(self.writes(), as_of, self.ttl_minutes, expiry)
