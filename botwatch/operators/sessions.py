"""The burst-session bot rule on bounded click tables.

Per address, clicks are ordered by (event_time, event_id). A click is *burst
activity* when it and the ``min_clicks - 1`` clicks before it span at most
``max_span_seconds``. A bot session starts where activity switches on; every
click of that second joins the session. A click is a bot click when its
session's last burst click is at most ``block_seconds`` before it.

Everything except a click's position inside its own second depends only on
per-second counts, so the rule runs on per-second series (bounded by the time
span, not by how many clicks an address sends). With ``P`` = clicks in the
``max_span_seconds`` before second ``t`` and ``k = max(0, min_clicks - 1 - P)``,
the first ``k`` clicks of second ``t`` are inactive and the rest are active.
The series is cut into time buckets per address (see ``_starts_by_bucket``), so
no task holds one address's whole history. Positions inside a second are only
needed for the row-level reports, and only the first ``min_clicks - 1`` matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botwatch.config import DEFAULT, DetectorConfig
from botwatch.functions.time import epoch_to_timestamp
from botwatch.operators.windows import per_second_counts, valid_clicks


def _by_ip():
    return Window.partitionBy("ip").orderBy("event_time")


def session_seconds(per_sec: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Per (ip, second) session features from per-second counts.

    Adds: inactive_lead (clicks of the second before activity switches on),
    any_active, session_start (0/1), session, last_bot_activity (epoch seconds of
    the session's latest active second, null in session 0) and is_bot.
    """
    if cfg.min_clicks >= 2 and cfg.bucket_seconds > 2 * cfg.max_span_seconds:
        starts = _starts_by_bucket(per_sec, cfg)
    else:
        starts = _starts_by_address(per_sec, cfg)
    return _sessions_from_starts(starts, cfg)


def _activity(df: DataFrame, spec, cfg: DetectorConfig) -> DataFrame:
    prior = F.coalesce(F.sum("clicks").over(spec.rangeBetween(-cfg.max_span_seconds, -1)), F.lit(0))
    df = df.withColumn("inactive_lead", F.greatest(F.lit(cfg.min_clicks - 1) - prior, F.lit(0)))
    df = df.withColumn("any_active", F.col("clicks") > F.col("inactive_lead"))
    prev_active = F.lag("any_active", 1, False).over(spec)
    return df.withColumn("session_start",
                         (F.col("any_active") & ((F.col("inactive_lead") > 0) | ~prev_active)).cast("long"))


def _starts_by_address(per_sec: DataFrame, cfg: DetectorConfig) -> DataFrame:
    """Activity and starts over each address's whole per-second series."""
    s = _activity(per_sec, _by_ip(), cfg)
    return s.withColumn("_local", F.sum("session_start").over(_by_ip().rowsBetween(Window.unboundedPreceding, 0))
                        ).withColumn("_offset", F.lit(0).cast("long"))


def _starts_by_bucket(per_sec: DataFrame, cfg: DetectorConfig) -> DataFrame:
    """Activity and starts per (address, time bucket), with a halo of twice the span.

    The previous click-second only decides a start when at least
    ``min_clicks - 1`` clicks lie in the span before the second, so it is never
    more than ``max_span_seconds`` earlier; its own activity needs another span
    of history. Session numbers are then a running sum inside the bucket plus the
    starts of the address's earlier buckets (a series of one row per bucket).
    """
    size, halo = cfg.bucket_seconds, 2 * cfg.max_span_seconds
    bucket = F.floor(F.col("event_time") / F.lit(size)).cast("long")
    offset = F.col("event_time") - bucket * F.lit(size)
    copies = F.array(
        F.struct(bucket.alias("bucket"), F.lit(True).alias("core")),
        F.when(offset >= F.lit(size - halo), F.struct((bucket + 1).alias("bucket"), F.lit(False).alias("core"))),
    )
    b = per_sec.select("*", F.inline(F.filter(copies, lambda x: x.isNotNull())))
    spec = Window.partitionBy("ip", "bucket").orderBy("event_time")
    core = _activity(b, spec, cfg).filter("core").drop("core")
    core = core.withColumn("_local", F.sum("session_start").over(spec.rowsBetween(Window.unboundedPreceding, 0)))
    per_bucket = core.groupBy("ip", "bucket").agg(F.sum("session_start").alias("_n"))
    earlier = Window.partitionBy("ip").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select("ip", "bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return core.join(offsets, ["ip", "bucket"]).drop("bucket")


def _sessions_from_starts(starts: DataFrame, cfg: DetectorConfig) -> DataFrame:
    s = starts.withColumn("session", (F.col("_offset") + F.col("_local")).cast("long")).drop("_offset", "_local")
    last = (s.filter(F.col("any_active") & (F.col("session") > 0)).groupBy("ip", "session")
            .agg(F.max("event_time").alias("last_bot_activity")))
    s = s.join(last, ["ip", "session"], "left")
    return s.withColumn("is_bot", F.coalesce(
        F.col("event_time") - F.col("last_bot_activity") <= F.lit(cfg.block_seconds), F.lit(False)))


def click_session_seconds(clicks: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Session features for every (ip, second) holding valid clicks."""
    return session_seconds(per_second_counts(valid_clicks(clicks)), cfg)


def _with_position(valid: DataFrame, cap: int, salts: int = 16) -> DataFrame:
    """Add ``pos``: each row's 0-based place among its address's rows of the same second.

    Only places below ``cap`` matter to the rule; larger ones are reported as
    ``cap``. A busy (address, second) is split into ``salts`` sub-groups by click
    id: a row outside the first ``cap`` of its sub-group cannot be among the
    first ``cap`` of the second, so only the sub-groups' leaders are ranked
    together. No task ever sorts a whole busy second.
    """
    salt = F.pmod(F.xxhash64("event_id"), F.lit(salts))
    sub = Window.partitionBy("ip", "event_time", "_salt").orderBy("event_id")
    ranked = valid.withColumn("_salt", salt).withColumn("_sub", F.row_number().over(sub))
    leaders = ranked.filter(F.col("_sub") <= F.lit(cap))
    whole = Window.partitionBy("ip", "event_time").orderBy("event_id")
    leaders = leaders.withColumn("pos", F.least(F.row_number().over(whole) - 1, F.lit(cap)))
    rest = ranked.filter(F.col("_sub") > F.lit(cap)).withColumn("pos", F.lit(cap))
    return leaders.unionByName(rest).drop("_salt", "_sub")


def _rows_with_seconds(clicks: DataFrame, cfg: DetectorConfig, extra=None) -> DataFrame:
    valid = valid_clicks(clicks)
    seconds = session_seconds(per_second_counts(valid), cfg)
    if extra is not None:
        seconds = extra(seconds)
    return _with_position(valid, cfg.min_clicks).join(seconds.drop("clicks"), ["ip", "event_time"])


def _recent_seconds(per_sec: DataFrame, back: int, cfg: DetectorConfig) -> DataFrame:
    """Per (ip, second): ``_hist``, the last ``back`` earlier click-seconds as (event_time, clicks).

    Each time bucket contributes its last ``back`` click-seconds as a tail; the
    tails of an address's ``back`` previous non-empty buckets (a series of one
    row per bucket) cover everything a second can need from before its bucket.
    """
    size = cfg.bucket_seconds
    b = per_sec.withColumn("bucket", F.floor(F.col("event_time") / F.lit(size)).cast("long"))
    in_bucket = Window.partitionBy("ip", "bucket").orderBy("event_time")
    point = F.struct("event_time", "clicks")
    b = b.withColumn("_local", F.collect_list(point).over(in_bucket.rowsBetween(-back, -1)))
    newest_first = Window.partitionBy("ip", "bucket").orderBy(F.col("event_time").desc())
    tails = (b.withColumn("_rank", F.row_number().over(newest_first)).filter(F.col("_rank") <= back)
             .groupBy("ip", "bucket").agg(F.sort_array(F.collect_list(point)).alias("_tail")))
    earlier = Window.partitionBy("ip").orderBy("bucket").rowsBetween(-back, -1)
    carried = tails.select("ip", "bucket", F.flatten(F.collect_list("_tail").over(earlier)).alias("_prior"))
    joined = b.join(carried, ["ip", "bucket"])
    hist = F.concat(F.col("_prior"), F.col("_local"))
    last = F.slice(hist, F.greatest(F.size(hist) - F.lit(back) + 1, F.lit(1)), back)
    return joined.select("ip", "event_time", "clicks", last.alias("_hist"))


def click_span(clicks: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Seconds since the click ``min_clicks - 1`` places earlier in the address's order.

    Columns: event_id, ip, event_time, diff_in_seconds (null with too few earlier clicks).
    """
    back = cfg.min_clicks - 1
    valid = valid_clicks(clicks)
    if back == 0:
        return valid.select("event_id", "ip", "event_time", F.lit(0).cast("long").alias("diff_in_seconds"))
    seconds = _recent_seconds(per_second_counts(valid), back, cfg)
    rows = _with_position(valid, back).join(seconds.select("ip", "event_time", "_hist"), ["ip", "event_time"])
    need = F.lit(back) - F.col("pos")
    init = F.struct(F.lit(0).cast("long").alias("acc"), F.lit(None).cast("long").alias("sec"))

    def step(st, x):
        acc = st["acc"] + x["clicks"]
        found = st["sec"].isNull() & (acc >= need)
        return F.struct(acc.alias("acc"), F.when(found, x["event_time"]).otherwise(st["sec"]).alias("sec"))

    earlier = F.aggregate(F.reverse(F.col("_hist")), init, step)["sec"]
    diff = F.when(F.col("pos") >= F.lit(back), F.lit(0).cast("long")).otherwise(F.col("event_time") - earlier)
    return rows.select("event_id", "ip", "event_time", diff.alias("diff_in_seconds"))


def flag_bot_activity(clicks: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Each valid row with ``is_bot_activity``: it ends a burst of ``min_clicks`` in the span."""
    rows = _rows_with_seconds(clicks, cfg)
    return rows.select("event_id", "ip", "event_time",
                       (F.col("pos") >= F.col("inactive_lead")).alias("is_bot_activity"))


def bot_session_starts(clicks: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Each valid row with ``start`` = 1 where burst activity switches on, else 0."""
    rows = _rows_with_seconds(clicks, cfg)
    start = ((F.col("session_start") == 1) & (F.col("pos") == F.col("inactive_lead"))).cast("long")
    return rows.select("event_id", "ip", "event_time", start.alias("start"))


def _per_row(clicks: DataFrame, cfg: DetectorConfig) -> DataFrame:
    """Valid rows joined to their second's session features (no position needed)."""
    valid = valid_clicks(clicks)
    seconds = session_seconds(per_second_counts(valid), cfg).drop("clicks")
    return valid.join(seconds, ["ip", "event_time"])


def bot_sessions(clicks: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Each valid row with its bot session number (0 before the address's first burst)."""
    return _per_row(clicks, cfg).select("event_id", "ip", "event_time", "session")


def session_last_activity(clicks: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Each valid row with its session and the session's latest burst-active time."""
    return _per_row(clicks, cfg).select(
        "event_id", "ip", "event_time", "session",
        epoch_to_timestamp("last_bot_activity").alias("last_bot_activity"))


def label_clicks_sessions(clicks: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Every valid row (repeats included) with ``is_bot`` by the burst-session rule."""
    return _per_row(clicks, cfg)


def detect_bots_sessions(clicks: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Label a bounded click table by the burst-session rule, one row per click id.

    Columns: event_id, type, ip, url, event_time, is_bot.
    """
    labelled = label_clicks_sessions(clicks, cfg).select("event_id", "type", "ip", "url", "event_time", "is_bot")
    return labelled.distinct()


def ban_intervals(clicks: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """One ban per bot session: bot_ip, banned_since, banned_due (last activity + block)."""
    active = click_session_seconds(clicks, cfg).filter("any_active")
    bans = active.groupBy("ip", "session").agg(F.min("event_time").alias("_since"),
                                               F.max("event_time").alias("_last"))
    return bans.select(F.col("ip").alias("bot_ip"),
                       epoch_to_timestamp("_since").alias("banned_since"),
                       epoch_to_timestamp(F.col("_last") + F.lit(cfg.block_seconds)).alias("banned_due"))


def bans_active_at(bans: DataFrame, as_of) -> DataFrame:
    """Addresses banned at ``as_of`` (a timestamp Column), each with its latest such ban."""
    holding = bans.filter((F.col("banned_since") <= as_of) & (as_of <= F.col("banned_due")))
    latest = holding.groupBy("bot_ip").agg(F.max(F.struct("banned_since", "banned_due")).alias("_b"))
    return latest.select("bot_ip", F.col("_b.banned_since").alias("banned_since"),
                         F.col("_b.banned_due").alias("banned_due"))


def session_bot_ips(clicks: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Per address with a bot click: sessions found, distinct bot clicks, distinct clicks."""
    labelled = label_clicks_sessions(clicks, cfg).select("ip", "event_time", "event_id", "session", "is_bot").distinct()
    per_ip = labelled.groupBy("ip").agg(
        F.max("session").alias("sessions"),
        F.count_if(F.col("is_bot")).alias("bot_clicks"),
        F.count(F.lit(1)).alias("clicks"),
    )
    return per_ip.filter(F.col("bot_clicks") > 0)


def bot_session_lengths(clicks: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Per bot session: its ban interval, seconds of burst activity, clicks and bot clicks.

    Shows how long bursts last and how much of each session the cool-down labels,
    to tune ``block_seconds``.
    """
    labelled = (label_clicks_sessions(clicks, cfg)
                .select("ip", "event_time", "event_id", "session", "any_active", "is_bot").distinct())
    per_session = labelled.filter(F.col("session") > 0).groupBy("ip", "session").agg(
        F.min(F.when(F.col("any_active"), F.col("event_time"))).alias("_first"),
        F.max(F.when(F.col("any_active"), F.col("event_time"))).alias("_last"),
        F.count(F.lit(1)).alias("clicks"),
        F.count_if(F.col("is_bot")).alias("bot_clicks"),
    )
    return per_session.filter(F.col("_first").isNotNull()).select(
        F.col("ip").alias("bot_ip"), "session",
        epoch_to_timestamp("_first").alias("banned_since"),
        epoch_to_timestamp(F.col("_last") + F.lit(cfg.block_seconds)).alias("banned_due"),
        (F.col("_last") - F.col("_first")).alias("active_seconds"), "clicks", "bot_clicks")
