"""The sliding-window bot rule on bounded click tables.

A click is a bot click when some window ``[s, s + window_seconds)`` holding its
event time has at least ``min_clicks`` clicks of its address. Windows start at
every multiple of ``slide_seconds``.

Scale plan: clicks are first reduced to per-second counts per address
(map-side partial aggregation, so one very hot address ships counts, not
clicks). Window arithmetic then runs on that per-second series, partitioned by
(address, time bucket) with a halo of ``window_seconds - 1`` seconds copied from
each neighbouring bucket, so no task ever holds more than one bucket of one
address. Labels return to clicks through an equi-join on (ip, event_time)
against only the bot seconds, which adaptive execution broadcasts when it turns
out small and splits when it is skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botwatch.config import DEFAULT, DetectorConfig
from botwatch.functions.time import valid_click


def valid_clicks(clicks: DataFrame) -> DataFrame:
    """Rows with an address and an event time a timestamp can hold."""
    return clicks.filter(valid_click())


def per_second_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (ip, event_time second): ip, event_time, clicks. Repeated rows count."""
    return clicks.groupBy("ip", "event_time").agg(F.count(F.lit(1)).alias("clicks"))


def window_starts(t: Column, cfg: DetectorConfig) -> Column:
    """Array of the starts of every window ``[s, s + w)`` with ``s % slide == 0`` holding ``t``."""
    w, slide = cfg.window_seconds, cfg.slide_seconds
    last = t - F.pmod(t, F.lit(slide))
    n = -(-w // slide)
    first = last - F.lit((n - 1) * slide)
    return F.filter(F.sequence(first, last, F.lit(slide)), lambda s: s + F.lit(w) > t)


def sliding_window_counts(clicks: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Clicks per address and window: ip, window_start, window_end, request_num.

    One row per window holding at least one click. Built from per-second counts,
    so the expansion is over distinct seconds, not over clicks.
    """
    per_sec = per_second_counts(valid_clicks(clicks))
    exploded = per_sec.select("ip", "clicks", F.explode(window_starts(F.col("event_time"), cfg)).alias("window_start"))
    return (exploded.groupBy("ip", "window_start").agg(F.sum("clicks").alias("request_num"))
            .select("ip", "window_start", (F.col("window_start") + F.lit(cfg.window_seconds)).alias("window_end"),
                    "request_num"))


def window_verdicts(clicks: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Every valid click paired with each window holding it and that window's verdict.

    Columns: event_id, ip, event_time, window_start, request_num, is_bot.
    Before collapsing, a click has one row per window, so a repeated row gives its
    windows once per copy.
    """
    valid = valid_clicks(clicks)
    seconds = per_second_counts(valid).select("ip", "event_time", F.explode(window_starts(F.col("event_time"), cfg))
                                              .alias("window_start"))
    # At most one entry per window of a second; clicks meet them once and are multiplied last.
    held = (seconds.join(sliding_window_counts(valid, cfg), ["ip", "window_start"]).groupBy("ip", "event_time")
            .agg(F.collect_list(F.struct("window_start", "request_num")).alias("windows")))
    return (valid.select("event_id", "ip", "event_time").join(held, ["ip", "event_time"])
            .select("event_id", "ip", "event_time", F.inline("windows"))
            .withColumn("is_bot", F.col("request_num") >= F.lit(cfg.min_clicks)))


def distinct_verdicts(verdicts: DataFrame) -> DataFrame:
    """Repeated (click, verdict) rows once: at most one true and one false row per click remain."""
    return verdicts.select("event_id", "ip", "event_time", "is_bot").distinct()


def collapse_verdicts(verdicts: DataFrame) -> DataFrame:
    """One row per click, bot when any of its windows said so."""
    return verdicts.groupBy("event_id", "ip", "event_time").agg(F.max("is_bot").alias("is_bot"))


def with_buckets(per_sec: DataFrame, cfg: DetectorConfig) -> DataFrame:
    """Assign each per-second row to its time bucket and, near an edge, to the neighbour.

    ``core`` marks the copy in the row's own bucket; halo copies let the range
    frames see ``window_seconds - 1`` seconds beyond each bucket edge.
    """
    size = cfg.bucket_seconds
    halo = cfg.window_seconds - 1
    bucket = F.floor(F.col("event_time") / F.lit(size)).cast("long")
    offset = F.col("event_time") - bucket * F.lit(size)
    copies = F.array(
        F.struct(bucket.alias("bucket"), F.lit(True).alias("core")),
        F.when(offset < F.lit(halo), F.struct((bucket - 1).alias("bucket"), F.lit(False).alias("core"))),
        F.when(offset >= F.lit(size - halo), F.struct((bucket + 1).alias("bucket"), F.lit(False).alias("core"))),
    )
    return per_sec.select("*", F.inline(F.filter(copies, lambda x: x.isNotNull())))


def peak_window_counts(per_sec: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """For each (ip, second) with clicks, ``peak``: the largest count of a window holding it.

    Input: ip, event_time, clicks (per-second counts). Output adds ``peak``.
    A click is a bot click exactly when ``peak >= min_clicks``.
    """
    if cfg.slide_seconds == 1:
        return _peak_by_range_frames(per_sec, cfg)
    return _peak_by_window_expansion(per_sec, cfg)


def _peak_by_range_frames(per_sec: DataFrame, cfg: DetectorConfig) -> DataFrame:
    # With a one-second slide every window over the threshold can be slid right
    # until it starts on a click second without losing members, so testing the
    # windows that start on click seconds is enough: W(u) counts [u, u + w), and
    # the peak at t is the largest W(u) for click seconds u in [t - w + 1, t].
    w = cfg.window_seconds
    spec = Window.partitionBy("ip", "bucket").orderBy("event_time")
    b = with_buckets(per_sec, cfg)
    b = b.withColumn("_w", F.sum("clicks").over(spec.rangeBetween(0, w - 1)))
    b = b.withColumn("peak", F.max("_w").over(spec.rangeBetween(-(w - 1), 0)))
    return b.filter("core").select("ip", "event_time", "clicks", "peak")


def _peak_by_window_expansion(per_sec: DataFrame, cfg: DetectorConfig) -> DataFrame:
    w = cfg.window_seconds
    starts = per_sec.select("ip", "clicks", F.explode(window_starts(F.col("event_time"), cfg)).alias("window_start"))
    counts = starts.groupBy("ip", "window_start").agg(F.sum("clicks").alias("n"))
    covered = counts.select("ip", "n", F.explode(F.sequence(F.col("window_start"),
                                                         F.col("window_start") + F.lit(w - 1))).alias("event_time"))
    peaks = covered.groupBy("ip", "event_time").agg(F.max("n").alias("peak"))
    return per_sec.join(peaks, ["ip", "event_time"]).select("ip", "event_time", "clicks", "peak")


def click_peaks(clicks: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Per (ip, second) with valid clicks: ip, event_time, clicks, peak."""
    return peak_window_counts(per_second_counts(valid_clicks(clicks)), cfg)


def bot_seconds(clicks: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """The (ip, event_time) seconds whose clicks the window rule labels bot."""
    return (click_peaks(clicks, cfg).filter(F.col("peak") >= F.lit(cfg.min_clicks))
            .select("ip", "event_time", F.lit(True).alias("_bot")))


def label_clicks_windowed(clicks: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Every valid row (repeats included) with ``is_bot`` by the window rule."""
    valid = valid_clicks(clicks)
    return (valid.join(bot_seconds(valid, cfg), ["ip", "event_time"], "left")
            .withColumn("is_bot", F.coalesce(F.col("_bot"), F.lit(False))).drop("_bot"))


def distinct_clicks(labelled: DataFrame) -> DataFrame:
    """One row per click id.

    Copies of a click are identical in every column, so a distinct over the rows
    is the same as one over click ids, and plans as a hash aggregation with
    map-side de-duplication.
    """
    return labelled.distinct()


def detect_bots_windowed(clicks: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Label a bounded click table by the streaming rule, one row per click id.

    Columns: event_id, type, ip, url, event_time, is_bot. Rows without an address
    or a usable time are ignored; repeated rows count in windows but appear once.
    """
    labelled = label_clicks_windowed(clicks, cfg).select("event_id", "type", "ip", "url", "event_time", "is_bot")
    return distinct_clicks(labelled)


def peak_window_rate(clicks: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Per address: clicks, its busiest window's count and that window's smallest start.

    With a one-second slide, any window can be slid right to start on a click
    second ``u`` without losing members; the windows with the same members as
    ``[u, u + w)`` start anywhere after the previous click second and no earlier
    than the last click of ``[u, u + w)`` minus ``w - 1``. So the busiest window
    and its smallest start come from the same bucketed range frames as the
    detector. Other slides enumerate windows from per-second counts.
    """
    valid = valid_clicks(clicks)
    if cfg.slide_seconds != 1:
        totals = valid.groupBy("ip").agg(F.count(F.lit(1)).alias("clicks"))
        windows = sliding_window_counts(valid, cfg)
        best = windows.groupBy("ip").agg(F.min(F.struct((-F.col("request_num")).alias("neg"),
                                                        F.col("window_start").alias("start"))).alias("_b"))
        return (totals.join(best, "ip")
                .select("ip", "clicks", (-F.col("_b.neg")).alias("peak_clicks"),
                        F.col("_b.start").alias("peak_window_start")))
    w = cfg.window_seconds
    spec = Window.partitionBy("ip", "bucket").orderBy("event_time")
    b = with_buckets(per_second_counts(valid), cfg)
    b = (b.withColumn("_w", F.sum("clicks").over(spec.rangeBetween(0, w - 1)))
         .withColumn("_last", F.max("event_time").over(spec.rangeBetween(0, w - 1)))
         .withColumn("_prev", F.lag("event_time", 1).over(spec)))
    start = F.greatest(F.coalesce(F.col("_prev") + 1, F.col("event_time") - F.lit(w - 1)),
                       F.col("_last") - F.lit(w - 1))
    core = b.filter("core").select("ip", "clicks", "_w", start.alias("_start"))
    best = core.groupBy("ip").agg(
        F.sum("clicks").alias("clicks"),
        F.min(F.struct((-F.col("_w")).alias("neg"), F.col("_start").alias("start"))).alias("_b"))
    return best.select("ip", "clicks", (-F.col("_b.neg")).alias("peak_clicks"),
                       F.col("_b.start").alias("peak_window_start"))


def bot_label_delay(clicks: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Bot clicks with ``recognisable_at``: when a window holding them first had enough clicks.

    ``clicks`` have ``arrived_at`` beside ip and event_time; repeated rows count. A click
    is recognisable once ``min_clicks`` clicks of one of its windows have arrived, itself
    included. A window's first arrivals are among the first arrivals of its seconds, so
    no more than ``min_clicks`` a second are passed on, however busy an address is.
    """
    clicks = valid_clicks(clicks)

    def first(rows: DataFrame, *keys: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*keys).orderBy("arrived_at"))
        return rows.withColumn("_place", place).where(F.col("_place") <= cfg.min_clicks)

    arrivals = first(clicks.select("ip", "event_time", "arrived_at"), "ip", "event_time")
    held = arrivals.select("ip", "arrived_at", F.explode(window_starts(F.col("event_time"), cfg)).alias("start"))
    known = first(held, "ip", "start").where(F.col("_place") == cfg.min_clicks)
    seconds = F.sequence(F.col("start"), F.col("start") + F.lit(cfg.window_seconds - 1))
    known = (known.select("ip", "arrived_at", F.explode(seconds).alias("event_time"))
             .groupBy("ip", "event_time").agg(F.min("arrived_at").alias("_known")))
    return (clicks.join(known, ["ip", "event_time"])
            .withColumn("recognisable_at", F.greatest("arrived_at", "_known")).drop("_known"))
