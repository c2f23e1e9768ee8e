"""Reports over labelled clicks and raw records: rankings, dashboards, audits.

Counts are taken per click id unless a report says otherwise; copies of a click
share its address and second, so de-duplicating on (ip, event_time, event_id)
is a local step after any shuffle on (ip, event_time). Per-minute and
per-address figures are computed in two aggregation steps with map-side
partial aggregation, so a hot address or a busy minute ships partial counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botwatch.config import DEFAULT, DetectorConfig
from botwatch.functions.json import clean_log_line, has_integer_field, has_string_field, is_object, parse_json_text
from botwatch.functions.json import field as json_field
from botwatch.functions.time import minute_start, valid_epoch
from botwatch.operators.decode import parse_clicks
from botwatch.operators.sessions import click_session_seconds
from botwatch.operators.windows import (
    click_peaks,
    distinct_clicks,
    label_clicks_windowed,
    per_second_counts,
    sliding_window_counts,
    valid_clicks,
)


def top_k(df: DataFrame, k: int, order: list[Column], value_cols: list[str]) -> DataFrame:
    """The first ``k`` rows by ``order`` with ``rank`` 1..k (a bounded global top-k)."""
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *value_cols)


def top_clicking_ips(clicks: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` addresses with the most valid rows: rank, ip, clicks, share of all valid rows."""
    valid = valid_clicks(clicks)
    total = valid.select(F.count(F.lit(1))).scalar()
    per_ip = valid.groupBy("ip").agg(F.count(F.lit(1)).alias("clicks"))
    ranked = top_k(per_ip, k, [F.col("clicks").desc(), F.col("ip").asc()], ["ip", "clicks"])
    return ranked.withColumn("share", F.col("clicks") / total)


def top_bot_ips(clicks: DataFrame, cfg: DetectorConfig = DEFAULT, k: int = 20) -> DataFrame:
    """The ``k`` addresses with the most distinct bot clicks under the window rule."""
    labelled = distinct_clicks(label_clicks_windowed(clicks, cfg).select("ip", "event_time", "event_id", "is_bot"))
    per_ip = labelled.filter("is_bot").groupBy("ip").agg(F.count(F.lit(1)).alias("bot_clicks"))
    return top_k(per_ip, k, [F.col("bot_clicks").desc(), F.col("ip").asc()], ["ip", "bot_clicks"])


def bot_ips_windowed(clicks: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Per bot address: clicks, bot_clicks and the first/last bot click as timestamps."""
    labelled = distinct_clicks(label_clicks_windowed(clicks, cfg).select("ip", "event_time", "event_id", "is_bot"))
    bot_t = F.when(F.col("is_bot"), F.col("event_time"))
    per_ip = labelled.groupBy("ip").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_if(F.col("is_bot")).alias("bot_clicks"),
        F.min(bot_t).alias("_first"),
        F.max(bot_t).alias("_last"),
    )
    return per_ip.filter(F.col("bot_clicks") > 0).select(
        "ip", "clicks", "bot_clicks", F.timestamp_seconds("_first").alias("first_bot_activity"),
        F.timestamp_seconds("_last").alias("last_bot_activity"))


def bot_traffic_by_minute(clicks: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Per event-time minute: clicks, bot_clicks, ips and bot_ips."""
    labelled = distinct_clicks(label_clicks_windowed(clicks, cfg).select("ip", "event_time", "event_id", "is_bot"))
    per_ip_minute = labelled.groupBy(minute_start("event_time").alias("minute_start"), "ip").agg(
        F.count(F.lit(1)).alias("c"), F.count_if(F.col("is_bot")).alias("b"))
    return per_ip_minute.groupBy("minute_start").agg(
        F.sum("c").alias("clicks"), F.sum("b").alias("bot_clicks"),
        F.count(F.lit(1)).alias("ips"), F.count_if(F.col("b") > 0).alias("bot_ips"))


def bot_clicks_by_type(clicks: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Per click type as stored (null is its own row): clicks and bot_clicks."""
    labelled = distinct_clicks(label_clicks_windowed(clicks, cfg).select("type", "ip", "event_time", "event_id",
                                                                        "is_bot"))
    return labelled.groupBy("type").agg(F.count(F.lit(1)).alias("clicks"),
                                        F.count_if(F.col("is_bot")).alias("bot_clicks"))


def approx_distinct_ips_per_minute(clicks: DataFrame, cfg: DetectorConfig = DEFAULT,
                                   sketch_rsd: float | None = None) -> DataFrame:
    """Per event-time minute: distinct addresses and distinct bot addresses, for a live dashboard.

    By default the counts come from distinct (minute, address) pairs: two
    map-side-combined aggregations, as cheap as a sketch at this grain, with no
    estimation error. A HyperLogLog sketch cannot promise a small relative error
    for quiet minutes (one register collision among 16 addresses is already 6%);
    pass ``sketch_rsd`` to use one anyway when minutes hold millions of addresses.
    """
    labelled = label_clicks_windowed(clicks, cfg).select(minute_start("event_time").alias("minute_start"),
                                                         "ip", "is_bot")
    if sketch_rsd is not None:
        return labelled.groupBy("minute_start").agg(
            F.approx_count_distinct("ip", sketch_rsd).cast("double").alias("ips_estimate"),
            F.approx_count_distinct(F.when(F.col("is_bot"), F.col("ip")), sketch_rsd).cast("double")
            .alias("bot_ips_estimate"))
    pairs = labelled.groupBy("minute_start", "ip").agg(F.max("is_bot").alias("bot"))
    return pairs.groupBy("minute_start").agg(F.count(F.lit(1)).cast("double").alias("ips_estimate"),
                                             F.count_if(F.col("bot")).cast("double").alias("bot_ips_estimate"))


def approx_peak_rate_quantiles(clicks: DataFrame, cfg: DetectorConfig = DEFAULT,
                               quantiles=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles over addresses of each address's busiest window count."""
    peaks = click_peaks(clicks, cfg).groupBy("ip").agg(F.max("peak").alias("peak"))
    qs = list(quantiles)
    agg = peaks.agg(F.percentile_approx("peak", qs, accuracy).alias("_v"))
    return agg.select(F.inline(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"),
                                            F.col("_v").alias("peak_clicks")))).select(
        F.col("q").cast("double"), F.col("peak_clicks").cast("long"))


THRESHOLDS = [5, 10, 15, 20, 21, 25, 30, 35, 40, 45, 50]


def threshold_sensitivity(clicks: DataFrame, cfg: DetectorConfig = DEFAULT,
                          thresholds: list[int] | None = None) -> DataFrame:
    """Bot clicks and bot addresses the window rule flags at each click threshold.

    One pass computes each second's peak window count; a click is flagged at
    threshold m exactly when that peak is at least m.
    """
    thresholds = thresholds or THRESHOLDS
    valid = valid_clicks(clicks)
    peaks = click_peaks(valid, cfg).select("ip", "event_time", "peak")
    distinct_per_second = per_second_counts(valid.select("ip", "event_time", "event_id").distinct())
    seconds = distinct_per_second.join(peaks, ["ip", "event_time"])
    ms = F.array(*[F.lit(int(m)) for m in thresholds])
    flagged = (seconds.select("ip", "clicks", "peak", F.explode(ms).alias("min_clicks"))
               .filter(F.col("peak") >= F.col("min_clicks"))
               .groupBy("min_clicks", "ip").agg(F.sum("clicks").alias("c"))
               .groupBy("min_clicks").agg(F.sum("c").alias("bot_clicks"), F.count(F.lit(1)).alias("bot_ips")))
    all_m = valid.sparkSession.createDataFrame([(int(m),) for m in thresholds], "min_clicks int")
    out = all_m.join(flagged, "min_clicks", "left")
    return out.select(F.col("min_clicks").cast("long"),
                      F.coalesce(F.col("bot_clicks"), F.lit(0)).cast("long").alias("bot_clicks"),
                      F.coalesce(F.col("bot_ips"), F.lit(0)).cast("long").alias("bot_ips"))


def detector_agreement(clicks: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Distinct clicks per (windowed, session) verdict pair over the same valid clicks."""
    windowed = label_clicks_windowed(clicks, cfg).select("ip", "event_time", "event_id",
                                                         F.col("is_bot").alias("windowed"))
    sessions = click_session_seconds(clicks, cfg).select("ip", "event_time", F.col("is_bot").alias("session"))
    both = distinct_clicks(windowed).join(sessions, ["ip", "event_time"])
    return both.groupBy("windowed", "session").agg(F.count(F.lit(1)).alias("clicks"))


def arrival_lag_by_minute(records: DataFrame) -> DataFrame:
    """Per broker minute: records, valid clicks, clicks over ten minutes late, clicks from the future."""
    decoded = parse_clicks(records.select("timestamp", "value"))
    arrival = F.floor(F.unix_micros("timestamp") / F.lit(1_000_000)).cast("long")
    valid = F.col("ip").isNotNull() & valid_epoch("event_time")
    lag = arrival - F.col("event_time")
    return decoded.groupBy(minute_start(arrival).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(valid).alias("valid"),
        F.count_if(valid & (lag > F.lit(600))).alias("late"),
        F.count_if(valid & (lag < F.lit(0))).alias("ahead"),
    )


def late_clicks_by_ip(records: DataFrame, lateness_seconds: int = 600) -> DataFrame:
    """Per address: topic clicks, clicks arriving more than the lateness after their event
    time, and the largest arrival lag, to find clients whose clocks or buffers skew detection."""
    decoded = parse_clicks(records.select("timestamp", "value"))
    valid = decoded.filter(F.col("ip").isNotNull() & valid_epoch("event_time"))
    lag = F.floor(F.unix_micros("timestamp") / F.lit(1_000_000)).cast("long") - F.col("event_time")
    return valid.groupBy("ip").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_if(lag > F.lit(lateness_seconds)).alias("late_clicks"),
        F.max(lag).alias("max_lag_seconds"),
    )


def late_clicks_by_producer(records: DataFrame, producers: DataFrame, lateness_seconds: int = 600) -> DataFrame:
    """Per sending client, how late its clicks reach the topic: clicks, late, ahead, median_lag, max_lag.

    ``producers`` names the ``client_id`` of a record; clicks that it doesn't know count
    under null. Lags are counted per client and second first, so the median, the smallest
    lag that half of the clicks don't exceed, needs no client's clicks in one place.
    """
    place = ["topic", "partition", "offset"]
    decoded = parse_clicks(records.select(*place, "timestamp", "value"))
    lag = F.floor(F.unix_micros("timestamp") / F.lit(1_000_000)).cast("long") - F.col("event_time")
    valid = decoded.filter(F.col("ip").isNotNull() & valid_epoch("event_time")).select(*place, lag.alias("lag"))
    counts = (valid.join(producers.select(*place, "client_id").distinct(), place, "left")
              .groupBy("client_id", "lag").agg(F.count(F.lit(1)).alias("n")))
    by_client = Window.partitionBy("client_id")
    counts = counts.withColumn("_up_to", F.sum("n").over(by_client.orderBy("lag"))).withColumn("_all", F.sum("n").over(by_client))
    return counts.groupBy("client_id").agg(
        F.sum("n").alias("clicks"),
        F.coalesce(F.sum(F.when(F.col("lag") > lateness_seconds, F.col("n"))), F.lit(0)).alias("late"),
        F.coalesce(F.sum(F.when(F.col("lag") < 0, F.col("n"))), F.lit(0)).alias("ahead"),
        F.min(F.when(2 * F.col("_up_to") >= F.col("_all"), F.col("lag"))).alias("median_lag"),
        F.max("lag").alias("max_lag"))


def lateness_profile(records: DataFrame, lateness_seconds: int = 600,
                     cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """How far each valid topic click trails the event-time watermark when it arrives.

    The watermark before a record is the largest event time of the valid records
    that arrived before it (in (timestamp, partition, offset) order), minus the
    lateness. That running maximum over the whole topic is computed in three
    levels so that no task holds more than one millisecond of arrivals: the
    maximum of all earlier seconds (a series of one row per second), of earlier
    milliseconds within the second (at most 1000 rows per second), and of earlier
    records within the millisecond.
    """
    decoded = parse_clicks(records.select("partition", "offset", "timestamp", "value"))
    valid = decoded.filter(F.col("ip").isNotNull() & valid_epoch("event_time")).select(
        "partition", "offset", "timestamp", "event_time")
    arrival_us = F.unix_micros("timestamp")
    valid = (valid.withColumn("_sec", _floor_div_col(arrival_us, 1_000_000))
             .withColumn("_ms", _floor_div_col(arrival_us, 1_000)))
    per_ms = valid.groupBy("_sec", "_ms").agg(F.max("event_time").alias("_mmax"))
    per_sec = per_ms.groupBy("_sec").agg(F.max("_mmax").alias("_smax"))
    sec_prior = per_sec.select("_sec", F.max("_smax").over(
        Window.orderBy("_sec").rowsBetween(Window.unboundedPreceding, -1)).alias("_p_sec"))
    ms_prior = per_ms.select("_sec", "_ms", F.max("_mmax").over(
        Window.partitionBy("_sec").orderBy("_ms").rowsBetween(Window.unboundedPreceding, -1)).alias("_p_ms"))
    within = (Window.partitionBy("_sec", "_ms").orderBy("timestamp", "partition", "offset")
              .rowsBetween(Window.unboundedPreceding, -1))
    v = (valid.withColumn("_local", F.max("event_time").over(within))
         .join(ms_prior, ["_sec", "_ms"]).join(sec_prior, "_sec"))
    v = v.withColumn("watermark", F.greatest("_local", "_p_ms", "_p_sec") - F.lit(lateness_seconds))
    dropped = F.coalesce(F.least(F.greatest(F.col("watermark") - F.col("event_time"), F.lit(0)),
                                 F.lit(cfg.window_seconds)), F.lit(0)).cast("long")
    return v.select("partition", "offset", "event_time", "watermark", dropped.alias("dropped_windows"),
                    (dropped == F.lit(cfg.window_seconds)).alias("lost"))


def _floor_div_col(x: Column, d: int) -> Column:
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("long")


def click_log_validation_report(lines: DataFrame) -> DataFrame:
    """Per log file: distinct lines, valid and invalid ones, repeated rows and CRLF lines."""
    distinct = lines.groupBy("log_file", "line_no").agg(F.count(F.lit(1)).alias("_rows"),
                                                        F.first("line").alias("line"))
    obj = parse_json_text(clean_log_line(F.col("line")))
    et = F.variant_get(json_field(obj, "event_time"), "$", "bigint")
    valid = (is_object(obj) & has_string_field(obj, "ip") & has_integer_field(obj, "event_time")
             & valid_epoch(F.when(has_integer_field(obj, "event_time"), et)))
    flagged = distinct.select("log_file", "_rows", valid.alias("_valid"),
                              F.col("line").endswith("\r").alias("_crlf"))
    return flagged.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("_valid").alias("valid_lines"),
        F.count_if(~F.col("_valid")).alias("invalid_lines"),
        F.sum(F.col("_rows") - 1).cast("long").alias("repeated_rows"),
        F.count_if("_crlf").alias("crlf_lines"),
    )


def reconcile_store_counts(records: DataFrame, writes: DataFrame) -> DataFrame:
    """Records ingested from the topic against distinct keys stored, the loss check."""
    per_partition = records.groupBy("partition").agg(
        F.count(F.lit(1)).alias("n"), (F.max("offset") - F.min("offset") + 1).alias("span"))
    ingested = per_partition.agg(F.sum("n").cast("long").alias("ingested"),
                                 F.sum("span").cast("long").alias("offset_total"))
    stored = writes.select("ip", "event_time", "event_id").distinct().select(F.count(F.lit(1))).scalar()
    return ingested.select("ingested", "offset_total", stored.alias("stored"),
                           (F.col("ingested") - stored).alias("missing"))
