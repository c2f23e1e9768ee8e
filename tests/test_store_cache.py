"""Event store merges and the bot cache's expiry rules."""

import datetime as dt
import random

from pyspark.sql import functions as F

from botwatch.operators import cache, store
from botwatch.plans.store import backfill
from botwatch.schemas import CACHE_WRITE, STORE_WRITE
from botwatch.session import new_work_dir

UTC = dt.timezone.utc
T0 = 1581432240


def ts(seconds):
    return dt.datetime.fromtimestamp(T0 + seconds, UTC)


def utc(d):
    """A collected timestamp as an aware UTC datetime (naive values are in local time)."""
    return d.astimezone(UTC) if d is not None else None


def writes_df(spark, rows):
    return spark.createDataFrame(rows, STORE_WRITE)


def test_merge_rules_and_reversals(spark):
    rows = [
        (0, "a", 1, "k1", "click", "u", True),
        (1, "a", 1, "k1", "view", "u2", False),   # reverted by a later batch
        (0, "a", 2, "k2", "click", "u", False),
        (1, "a", 2, "k2", "click", "u", True),
        (1, "a", 2, "k2", "click", "u", False),  # a re-run batch disagreeing with itself
        (2, "b", 3, "k3", None, None, False),
        (2, "b", 3, "k3", None, None, False),    # a repeated row
    ]
    w = writes_df(spark, rows)
    anym = {r.event_id: (r.is_bot, r.type) for r in store.merge_event_store(w).collect()}
    assert anym == {"k1": (True, "view"), "k2": (True, "click"), "k3": (False, None)}
    last = {r.event_id: (r.is_bot, r.batch_id) for r in store.merge_event_store_last(w).collect()}
    assert last == {"k1": (False, 1), "k2": (True, 1), "k3": (False, 2)}
    rev = [(r.event_id, r.first_true_batch, r.last_batch) for r in store.store_verdict_reversals(w).collect()]
    assert rev == [("k1", 0, 1)]
    counts = {r.batch_id: (r.store_rows, r.bot_rows, r.cache_ips) for r in store.sink_row_counts(w).collect()}
    assert counts == {0: (2, 1, 1), 1: (2, 1, 1), 2: (1, 0, 0)}


def test_merge_ignores_order_batching_and_replays(spark):
    rng = random.Random(7)
    rows = [(rng.randrange(6), rng.choice("ab"), rng.randrange(5), f"k{rng.randrange(8)}", "click", "u",
             rng.random() < 0.4) for _ in range(60)]
    w = writes_df(spark, rows)
    base = sorted(store.merge_event_store(w).collect())
    shuffled = writes_df(spark, rows[::-1] + rows[:10])
    assert sorted(store.merge_event_store(shuffled.repartition(4)).collect()) == base
    compacted = store.compact_event_store(writes_df(spark, [r for r in rows if r[0] < 3]))
    later = writes_df(spark, [r for r in rows if r[0] >= 3])
    merged = store.merge_event_store(store.compacted_as_writes(compacted).unionByName(later))
    assert sorted(merged.collect()) == base


def test_batches_backfills_and_compaction_keep_every_key(spark):
    taken_over = writes_df(spark, [(0, "a", 1, "k1", "click", "u", True)])
    es = store.EventStore(spark, new_work_dir(spark, "test_store"), taken_over)
    keys = lambda: {r.event_id: r.is_bot for r in es.read().collect()}
    batch = lambda n, bot=False: writes_df(spark, [(n, "a", n, f"s{n}", "click", "u", bot)])
    clicks = spark.createDataFrame([(f"c{i}", "click", "b", "u", T0) for i in range(20)],
                                   "event_id string, type string, ip string, url string, event_time bigint")
    es.write_batch(batch(1), 1)
    es.write_batch(batch(1), 1)
    assert es.writes().count() == 2
    backfill(es, clicks, "clicks")
    es.write_batch(batch(2, True), 2)
    backfill(es, clicks, "clicks")
    want = {"k1": True, "s1": False, "s2": True, **{f"c{i}": True for i in range(20)}}
    assert keys() == want and es.writes().count() == 23
    es.compact()
    assert keys() == want and es.writes().count() == 23
    es.write_batch(batch(3), 3)
    assert keys() == {**want, "s3": False}


def labelled(spark, rows):
    return spark.createDataFrame(rows, "ip string, event_time bigint, is_bot boolean")


def cache_log(spark, writes):
    return spark.createDataFrame([(i, w, ip, lba) for i, (w, ip, lba) in enumerate(writes)], CACHE_WRITE)


def active_ips(writes_df_, at, expiry):
    return {r.ip: utc(r.last_bot_activity) for r in cache.active_bots(writes_df_, F.lit(ts(at)), 10, expiry).collect()}


def test_cache_expiry_by_event_time_and_write_time(spark):
    entry = cache.bot_cache_update(labelled(spark, [("x", T0, True)]), F.lit(T0 + 599), 10).collect()
    assert [(r.ip, utc(r.last_bot_activity)) for r in entry] == [("x", ts(0))]
    assert cache.bot_cache_update(labelled(spark, [("x", T0, True)]), F.lit(T0 + 600), 10).count() == 0
    log = cache_log(spark, [(ts(599), "x", ts(0))])
    assert "x" in active_ips(log, 599, "event_time") and "x" not in active_ips(log, 600, "event_time")
    assert "x" in active_ips(log, 1198, "write_time") and "x" not in active_ips(log, 1199, "write_time")
    log = cache_log(spark, [(ts(101), "y", ts(100)), (ts(200), "y", ts(50))])
    assert active_ips(log, 699, "event_time") == {"y": ts(100)}
    assert active_ips(log, 700, "event_time") == {}
    assert active_ips(log, 799, "write_time") == {"y": ts(50)}
    assert active_ips(log, 800, "write_time") == {}


def brute_episodes(writes, ttl=600):
    """Episodes by checking every second (inputs are whole seconds, so status only changes on them)."""
    out = []
    for ip in sorted({w[1] for w in writes}):
        mine = sorted({w for w in writes if w[1] == ip})
        lo, hi = min(w[0] for w in mine), max(w[2] for w in mine) + ttl + 2
        run = None
        for x in range(lo, hi):
            seen = [w[2] for w in mine if w[0] <= x]
            on = bool(seen) and max(seen) + ttl > x
            if on and run is None:
                run = x
            if not on and run is not None:
                out.append((ip, run, x, len([w for w in mine if run <= w[0] < x])))
                run = None
    return sorted(out)


def test_cache_episodes_match_brute_force(spark):
    rng = random.Random(3)
    writes = [(rng.randrange(0, 3000), rng.choice("pq"), rng.randrange(-700, 3000)) for _ in range(40)]
    writes = [(w, ip, min(lba, w)) for w, ip, lba in writes]
    rows = [(0, ts(w), ip, ts(lba)) for w, ip, lba in writes]
    df = spark.createDataFrame(rows + rows[:5], CACHE_WRITE)
    got = sorted((r.ip, int(utc(r.entered_at).timestamp()) - T0, int(utc(r.evicted_at).timestamp()) - T0, r.writes)
                 for r in cache.cache_episodes(df, 10).collect())
    assert got == brute_episodes(writes)
