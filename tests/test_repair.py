"""Store repairs, cache lookups, label delays and visits against plain statements of their rules, on made-up clicks."""

import datetime as dt
import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from botwatch.config import DetectorConfig
from botwatch.operators import cache, repair, store, visits, windows
from botwatch.schemas import CACHE_WRITE, STORE_WRITE
from botwatch.session import new_work_dir

T0 = 1581432240


def at(seconds):
    return dt.datetime.fromtimestamp(T0 + seconds, dt.timezone.utc)


def click(n, batch=0, bot=False, second=0, ip="a"):
    return (batch, ip, T0 + second, n, "click", "u", bot)


def opened(spark, rows=()):
    return store.EventStore(spark, new_work_dir(spark, "repair"), spark.createDataFrame(list(rows), STORE_WRITE))


def verdicts(es, merge="any"):
    return {r.event_id: r.is_bot for r in es.read(merge).collect()}


def test_compaction_keeps_unfinished_batches_and_both_readings(spark, monkeypatch):
    es = opened(spark)
    frame = lambda *rows: spark.createDataFrame(list(rows), STORE_WRITE)
    es.write_batch(frame(click("k1", 0, True), click("k3", 0)), 0)
    es.write_batch(frame(click("k1", 1)), 1)
    # Batch 2 fails when a part of it is written, and is repeated after a compaction.
    es.log.write(frame(click("k4", 2)), 2)
    es.compact()
    assert es.last_finished() == 1
    assert verdicts(es, "last")["k1"] is False and verdicts(es)["k1"] is True
    es.write_batch(frame(click("k4", 2), click("k2", 2, True)), 2)
    want = {"k1": True, "k2": True, "k3": False, "k4": False}
    assert verdicts(es) == want and verdicts(es, "last") == {**want, "k1": False}
    es.compact()
    assert verdicts(es) == want and verdicts(es, "last") == {**want, "k1": False}


def test_corrections_outrank_earlier_writes_only(spark):
    # Ten seconds hold 20 stored clicks, which single batches couldn't see; k0 was called a bot too early.
    rows = [click(f"b{i}", i % 4, second=i % 10) for i in range(20)] + [click("k0", 1, True, 500), click("k1", 1, True, 600), click("k1", 2, False, 600)]
    es = opened(spark, rows)
    got = {r.event_id: (r.was_bot, r.is_bot) for r in repair.relabel(es).collect()}
    assert got == {**{f"b{i}": (False, True) for i in range(20)}, "k0": (True, False)}
    for merge in ("any", "last"):
        assert verdicts(es, merge) == {**{f"b{i}": True for i in range(20)}, "k0": False, "k1": False}
    assert repair.relabel(es).count() == 0
    es.write_batch(spark.createDataFrame([click("k0", 9, True, 500)], STORE_WRITE), 9)
    assert verdicts(es)["k0"] is verdicts(es, "last")["k0"] is True
    assert {r.event_id for r in repair.relabel(es).collect()} == {"k0"} and verdicts(es)["k0"] is False


def test_lost_clicks_are_restored_once(spark):
    kinds = [("a", T0, "click", "u")] * 25 + [("b", T0, None, None)] * 3 + [("b", T0, "view", None)] * 2 + [("c", T0, "click", "u")]
    topic = [(f"t{i:02}", *k) for i, k in enumerate(kinds)]
    clicks = spark.createDataFrame(topic, "event_id string, ip string, event_time bigint, type string, url string")
    kept = [(0, ip, t, f"s{i}", kind, url, False) for i, (_, ip, t, kind, url) in enumerate(topic) if i not in (3, 4, 25, 26, 29, 30)]
    es = opened(spark, kept + kept[:5] + [(1, *kept[0][1:])])
    got = {(r.ip, r.type, r.url): (r.missing, r.is_bot) for r in repair.restore_lost_clicks(es, clicks).collect()}
    assert got == {("a", "click", "u"): (2, True), ("b", None, None): (2, False), ("b", "view", None): (1, False), ("c", "click", "u"): (1, False)}
    held = es.read().collect()
    assert Counter((r.ip, r.event_time, r.type, r.url) for r in held) == Counter(kinds)
    assert {r.event_id for r in held if r.is_bot} == {"t00", "t01"}
    assert repair.restore_lost_clicks(es, clicks).count() == 0 and es.read().count() == len(kinds)


def test_clicks_meet_the_cache_as_it_was(spark):
    rng = random.Random(1)
    writes = [(0, at(w := rng.randrange(4000)), rng.choice("ab"), at(w - rng.randrange(-900, 1200))) for _ in range(60)]
    clicks = [(i, rng.choice("abc"), at(rng.randrange(5000))) for i in range(400)] + [(400 + i, w[2], w[1]) for i, w in enumerate(writes)]
    frame = spark.createDataFrame(clicks, "n int, ip string, arrived_at timestamp")
    got = {r.n: r for r in cache.cached_on_arrival(frame, spark.createDataFrame(writes + writes[:9], CACHE_WRITE)).select(
        "n", "blocked", F.unix_seconds("last_bot_activity").alias("known")).collect()}
    ttl = dt.timedelta(minutes=10)
    for n, ip, x in clicks:
        known = max((told for _, w, other, told in writes if other == ip and w <= x), default=None)
        blocked = known is not None and known + ttl > x
        assert (got[n].blocked, got[n].known) == (blocked, int(known.timestamp()) if blocked else None)
    assert len(got) == len(clicks) and 50 < sum(r.blocked for r in got.values()) < 400


def test_bots_are_recognised_with_the_last_click_needed(spark):
    rng = random.Random(2)
    cfg = DetectorConfig(min_clicks=4)
    rows = [(i, rng.choice("ab"), T0 + rng.randrange(150), at(rng.randrange(400))) for i in range(120)]
    frame = spark.createDataFrame([*rows, (-1, None, T0, at(0)), (-2, "a", None, at(0))], "n int, ip string, event_time bigint, arrived_at timestamp")
    got = {r.n: r.known for r in windows.bot_label_delay(frame, cfg).select("n", F.unix_seconds("recognisable_at").alias("known")).collect()}
    want = {}
    for n, ip, t, x in rows:
        full = [sorted(y for _, o, u, y in rows if o == ip and s <= u < s + 10) for s in range(t - 9, t + 1)]
        if known := [arrivals[3] for arrivals in full if len(arrivals) >= 4]:
            want[n] = int(max(x, min(known)).timestamp())
    assert got == want and 20 < len(want) < 120


@pytest.mark.parametrize("gap", [1800, 40])
def test_visits_span_time_buckets(spark, gap):
    rng = random.Random(3)
    rows = [(f"e{i:04}", "click", rng.choice("aaaab"), rng.choice(["p", "q", None]), T0 + rng.randrange(60_000)) for i in range(500)]
    rows += [(f"x{i}", "click", "a", "bot", T0 + 30_000) for i in range(20)]
    frame = spark.createDataFrame(rows + rows[:50], "event_id string, type string, ip string, url string, event_time bigint")
    near = lambda t: sum(r[2] == "a" and abs(r[4] - t) < 10 for r in rows + rows[:50])
    want = []
    for ip in "ab":
        mine = sorted((r[4], r[0], r[3]) for r in rows if r[2] == ip and not (ip == "a" and abs(r[4] - T0 - 30_000) < 10))
        start = 0
        for i in range(1, len(mine) + 1):
            if i == len(mine) or mine[i][0] - mine[i - 1][0] > gap:
                want.append((ip, mine[start][0], mine[i - 1][0], i - start, mine[start][2], mine[i - 1][2]))
                start = i
    assert max(near(r[4]) for r in rows if r[3] != "bot" and abs(r[4] - T0 - 30_000) >= 10) < 20
    got = visits.visits_without_bots(frame, gap_seconds=gap).select("ip", F.unix_seconds("visit_start"), F.unix_seconds("visit_end"), "clicks", "entry_url", "exit_url")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
