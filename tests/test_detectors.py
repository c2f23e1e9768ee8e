"""Both bot rules on hand-made clicks: the 70-click example, boundaries and random data."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from botwatch.config import DetectorConfig
from botwatch.operators import sessions, windows
from tests import brute

T0 = 1581432240
SCHEMA = "event_id string, type string, ip string, url string, event_time bigint"


def clicks_df(spark, rows):
    return spark.createDataFrame(
        [(r["event_id"], r.get("type", "click"), r["ip"], r.get("url", "url"), r["event_time"]) for r in rows], SCHEMA)


def two_bursts():
    """70 clicks of one address: slow, a burst, slow, a burst, slow."""
    offsets = ([0, 1] + [o for o in range(2, 6) for _ in range(5)] + list(range(6, 21))
               + [o for o in range(24, 28) for _ in range(5)] + list(range(31, 44)))
    return [{"event_id": f"{i + 1:02d}", "ip": "1.1.1.1", "event_time": T0 + o} for i, o in enumerate(offsets)]


def bot_ids(df):
    return sorted(r.event_id for r in df.filter("is_bot").collect())


def test_two_bursts_window_rule(spark):
    df = windows.detect_bots_windowed(clicks_df(spark, two_bursts()))
    ids = [f"{i:02d}" for i in list(range(1, 30)) + list(range(35, 61))]
    assert df.count() == 70
    assert bot_ids(df) == ids


def test_two_bursts_window_rule_more_than_20_flags_the_same(spark):
    df = windows.detect_bots_windowed(clicks_df(spark, two_bursts()), DetectorConfig(min_clicks=21))
    assert len(bot_ids(df)) == 55


def test_two_bursts_sliding_window_counts(spark):
    counts = windows.sliding_window_counts(clicks_df(spark, two_bursts()))
    rows = {r.window_start - T0: r.request_num for r in counts.collect()}
    assert len(rows) == 53
    assert sum(rows.values()) == 700
    over = {s: n for s, n in rows.items() if n >= 20}
    assert over == {-4: 22, -3: 23, -2: 24, -1: 25, 0: 26, 1: 26, 2: 26, 3: 22, 18: 23, 19: 22, 20: 21,
                    21: 20, 22: 21, 23: 22, 24: 23}


def test_two_bursts_session_rule(spark):
    df = sessions.detect_bots_sessions(clicks_df(spark, two_bursts()))
    ids = [f"{i:02d}" for i in list(range(18, 36)) + list(range(48, 68))]
    assert bot_ids(df) == ids
    bans = sorted((r.banned_since.timestamp() - T0, r.banned_due.timestamp() - T0)
                  for r in sessions.ban_intervals(clicks_df(spark, two_bursts())).collect())
    assert bans == [(5, 18), (26, 40)]


def test_two_bursts_session_numbers_and_activity(spark):
    df = clicks_df(spark, two_bursts())
    sess = {r.event_id: r.session for r in sessions.bot_sessions(df).collect()}
    assert {sess[f"{i:02d}"] for i in range(1, 18)} == {0}
    assert {sess[f"{i:02d}"] for i in range(18, 48)} == {1}
    assert {sess[f"{i:02d}"] for i in range(48, 71)} == {2}
    active = sorted(r.event_id for r in sessions.flag_bot_activity(df).collect() if r.is_bot_activity)
    assert active == [f"{i:02d}" for i in list(range(20, 31)) + list(range(52, 63))]


def boundary_case(spec):
    rows = []
    for i, (n, off) in enumerate(spec):
        rows += [{"event_id": f"{i}-{j:02d}", "ip": "9.9.9.9", "event_time": T0 + off} for j in range(n)]
    return rows


BOUNDARIES = [
    ([(19, 0)], 0, 0),
    ([(20, 0)], 20, 20),
    ([(19, 0), (1, 9)], 20, 1),
    ([(19, 0), (1, 10)], 0, 1),
    ([(19, 0), (1, 11)], 0, 0),
    ([(20, 0), (1, 15)], 20, 20),
    ([(20, 0), (1, 10), (1, 15), (1, 16)], 20, 22),
]


def test_boundaries(spark):
    for spec, want_window, want_session in BOUNDARIES:
        df = clicks_df(spark, boundary_case(spec))
        assert len(bot_ids(windows.detect_bots_windowed(df))) == want_window, spec
        assert len(bot_ids(sessions.detect_bots_sessions(df))) == want_session, spec
    df = clicks_df(spark, boundary_case([(20, 0)]))
    assert bot_ids(windows.detect_bots_windowed(df, DetectorConfig(min_clicks=21))) == []


def test_invalid_rows_are_ignored(spark):
    rows = boundary_case([(20, 0)]) + [
        {"event_id": "no-ip", "ip": None, "event_time": T0},
        {"event_id": "no-time", "ip": "9.9.9.9", "event_time": None},
        {"event_id": "ms", "ip": "9.9.9.9", "event_time": T0 * 1000},
        {"event_id": "huge", "ip": "9.9.9.9", "event_time": 9000000000000000000},
    ]
    df = clicks_df(spark, rows)
    out = windows.detect_bots_windowed(df)
    assert out.count() == 20
    assert sessions.detect_bots_sessions(df).count() == 20


# Random clicks: a few addresses, dense bursts, repeated rows and invalid rows.
click_rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", " a", None]), st.integers(0, 60),
              st.integers(0, 3), st.booleans()),
    min_size=1, max_size=160)


def make_rows(spec):
    rows = []
    for i, (ip, off, copies, far) in enumerate(spec):
        t = T0 + off if not far or off % 7 else 10 ** 15
        for _ in range(1 + (copies == 3)):
            rows.append({"event_id": f"e{i:04d}", "ip": ip, "event_time": t})
    return rows


@settings(max_examples=12, deadline=None)
@given(click_rows, st.sampled_from([3, 5, 8]))
def test_window_rule_matches_brute_force(spark, spec, min_clicks):
    rows = make_rows(spec)
    df = clicks_df(spark, rows)
    for cfg in [DetectorConfig(min_clicks=min_clicks, bucket_seconds=20),
                DetectorConfig(min_clicks=min_clicks),
                DetectorConfig(min_clicks=min_clicks, slide_seconds=3, bucket_seconds=20)]:
        want = brute.windowed(rows, cfg.window_seconds, cfg.slide_seconds, cfg.min_clicks)
        got = {r.event_id: r.is_bot for r in windows.detect_bots_windowed(df, cfg).collect()}
        assert got == want, cfg


@settings(max_examples=12, deadline=None)
@given(click_rows, st.sampled_from([1, 3, 5]))
def test_session_rule_matches_brute_force(spark, spec, min_clicks):
    rows = make_rows(spec)
    df = clicks_df(spark, rows)
    for bucket in (20, 3600):
        cfg = DetectorConfig(min_clicks=min_clicks, max_span_seconds=4, block_seconds=2, bucket_seconds=bucket)
        want = brute.sessions(rows, cfg.min_clicks, cfg.max_span_seconds, cfg.block_seconds)
        got = {r.event_id: r.is_bot for r in sessions.detect_bots_sessions(df, cfg).collect()}
        assert got == {r["event_id"]: r["is_bot"] for r in want}
        span = Counter((r.event_id, r.diff_in_seconds) for r in sessions.click_span(df, cfg).collect())
        assert span == Counter((r["event_id"], r["diff"]) for r in want)
        act = Counter((r.event_id, r.is_bot_activity) for r in sessions.flag_bot_activity(df, cfg).collect())
        assert act == Counter((r["event_id"], r["act"]) for r in want)
        starts = Counter((r.event_id, r.start) for r in sessions.bot_session_starts(df, cfg).collect())
        assert starts == Counter((r["event_id"], r["start"]) for r in want)
        sess = Counter((r.event_id, r.session) for r in sessions.bot_sessions(df, cfg).collect())
        assert sess == Counter((r["event_id"], r["session"]) for r in want)


def test_window_verdicts_collapse_to_the_fast_rule(spark):
    rows = make_rows([("a", t // 2, 0, False) for t in range(70)] + [("b", 3, 3, False)])
    df = clicks_df(spark, rows)
    collapsed = {r.event_id: r.is_bot for r in windows.collapse_verdicts(windows.window_verdicts(df)).collect()}
    fast = {r.event_id: r.is_bot for r in windows.detect_bots_windowed(df).collect()}
    assert collapsed == fast
    assert windows.distinct_verdicts(windows.window_verdicts(df)).groupBy("event_id").count().agg(
        {"count": "max"}).first()[0] <= 2


def test_generated_clicks_do_not_depend_on_partitioning(spark):
    from botwatch.sources.generator import generate_clicks
    a = generate_clicks(spark, 500, T0, seed=3, users=7, events_per_second=25)
    b = generate_clicks(spark, 500, T0, seed=3, users=7, events_per_second=25).repartition(5)
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.select("ip").distinct().count() <= 7
    octets = [int(o) for r in a.select("ip").distinct().collect() for o in r.ip.split(".")]
    assert min(octets) >= 4 and max(octets) <= 253
    assert a.agg({"event_time": "max"}).first()[0] == T0 + 19
    assert windows.detect_bots_windowed(a).filter("is_bot").count() > 0


def test_busy_second_positions_match_brute_force(spark):
    # One address fires 700 clicks (with repeated rows) in one second amid slower traffic.
    rows = [{"event_id": f"s{i:03d}", "ip": "h", "event_time": T0 + (i % 9)} for i in range(30)]
    rows += [{"event_id": f"b{i:04d}", "ip": "h", "event_time": T0 + 9} for i in range(700)]
    rows += [{"event_id": f"b{i:04d}", "ip": "h", "event_time": T0 + 9} for i in range(0, 700, 50)]
    rows += [{"event_id": f"t{i:03d}", "ip": "h", "event_time": T0 + 10 + i} for i in range(15)]
    rows += [{"event_id": f"g{i:04d}", "ip": "g", "event_time": T0 + 5} for i in range(400)]
    df = clicks_df(spark, rows)
    want = brute.sessions(rows)
    act = Counter((r.event_id, r.is_bot_activity) for r in sessions.flag_bot_activity(df).collect())
    assert act == Counter((r["event_id"], r["act"]) for r in want)
    span = Counter((r.event_id, r.diff_in_seconds) for r in sessions.click_span(df).collect())
    assert span == Counter((r["event_id"], r["diff"]) for r in want)
    starts = Counter((r.event_id, r.start) for r in sessions.bot_session_starts(df).collect())
    assert starts == Counter((r["event_id"], r["start"]) for r in want)


@settings(max_examples=8, deadline=None)
@given(click_rows)
def test_session_bot_exactly_inside_a_ban(spark, spec):
    rows = make_rows(spec)
    df = clicks_df(spark, rows)
    cfg = DetectorConfig(min_clicks=4, max_span_seconds=3, block_seconds=2, bucket_seconds=20)
    bans = {}
    for r in sessions.ban_intervals(df, cfg).collect():
        bans.setdefault(r.bot_ip, []).append((r.banned_since.timestamp(), r.banned_due.timestamp()))
    for r in sessions.detect_bots_sessions(df, cfg).collect():
        t = r.event_time - T0 + 0.0
        inside = any(lo - T0 <= t <= hi - T0 for lo, hi in bans.get(r.ip, []))
        assert r.is_bot == inside, r


@settings(max_examples=10, deadline=None)
@given(click_rows)
def test_peak_window_rate_matches_brute_force(spark, spec):
    rows = make_rows(spec)
    df = clicks_df(spark, rows)
    want = {}
    for ip in {r["ip"] for r in brute.valid(rows)}:
        times = [r["event_time"] for r in brute.valid(rows) if r["ip"] == ip]
        counts = {s: sum(s <= t < s + 10 for t in times) for s in range(min(times) - 9, max(times) + 1)}
        peak = max(counts.values())
        want[ip] = (len(times), peak, min(s for s, n in counts.items() if n == peak))
    for cfg in (DetectorConfig(bucket_seconds=20), DetectorConfig()):
        got = {r.ip: (r.clicks, r.peak_clicks, r.peak_window_start) for r in windows.peak_window_rate(df, cfg).collect()}
        assert got == want
