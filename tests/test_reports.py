"""Approximate reports stay within their error bounds; orderings and laws hold."""

import os

from pyspark.sql import functions as F

from botwatch.operators import reports, windows
from botwatch.sources.tables import read_click_events
from tests.conftest import data_root


def clicks(spark):
    return read_click_events(spark, os.path.join(data_root(), "sf0.01"))


def test_distinct_estimates_within_five_percent(spark):
    c = clicks(spark)
    est = {r.minute_start: (r.ips_estimate, r.bot_ips_estimate)
           for r in reports.approx_distinct_ips_per_minute(c).collect()}
    labelled = windows.label_clicks_windowed(c)
    exact = {r.m: (r.ips, r.bots) for r in labelled.groupBy(
        (F.floor(F.col("event_time") / 60) * 60).cast("long").alias("m")).agg(
        F.countDistinct("ip").alias("ips"), F.countDistinct(F.when(F.col("is_bot"), F.col("ip"))).alias("bots")
    ).collect()}
    assert est.keys() == exact.keys()
    for m, (ips, bots) in exact.items():
        e_ips, e_bots = est[m]
        assert abs(e_ips - ips) <= 0.05 * ips
        assert abs(e_bots - bots) <= 0.05 * bots
        assert (e_bots == 0) == (bots == 0)


def test_peak_quantiles_rank_condition(spark):
    c = clicks(spark)
    peaks = [r.peak_clicks for r in windows.peak_window_rate(c).collect()]
    n = len(peaks)
    rows = sorted((r.q, r.peak_clicks) for r in reports.approx_peak_rate_quantiles(c).collect())
    assert [q for q, _ in rows] == [0.5, 0.9, 0.99, 0.999]
    assert [v for _, v in rows] == sorted(v for _, v in rows)
    for q, v in rows:
        assert v in peaks
        assert sum(p <= v for p in peaks) >= (q - 0.01) * n
        assert sum(p < v for p in peaks) <= (q + 0.01) * n


def test_threshold_sensitivity_never_grows(spark):
    rows = sorted(reports.threshold_sensitivity(clicks(spark)).collect())
    assert [r.min_clicks for r in rows] == [5, 10, 15, 20, 21, 25, 30, 35, 40, 45, 50]
    for a, b in zip(rows, rows[1:]):
        assert b.bot_clicks <= a.bot_clicks and b.bot_ips <= a.bot_ips


def test_sketch_option_runs(spark):
    out = reports.approx_distinct_ips_per_minute(clicks(spark), sketch_rsd=0.05)
    assert out.count() > 0 and out.columns == ["minute_start", "ips_estimate", "bot_ips_estimate"]
