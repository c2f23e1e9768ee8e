"""Plain-Python statements of the bot rules, row by row, for property tests."""

from __future__ import annotations

from collections import defaultdict

MIN_T, MAX_T = -62135596800, 253402300799


def valid(rows):
    return [r for r in rows if r["ip"] is not None and r["event_time"] is not None
            and MIN_T <= r["event_time"] <= MAX_T]


def windowed(rows, window=10, slide=1, min_clicks=20):
    """event_id -> is_bot by the sliding-window rule (repeated rows count)."""
    v = valid(rows)
    counts = defaultdict(int)
    for r in v:
        t = r["event_time"]
        s = t - (t % slide)
        while s + window > t:
            counts[(r["ip"], s)] += 1
            s -= slide
    out = {}
    for r in v:
        t = r["event_time"]
        s = t - (t % slide)
        bot = False
        while s + window > t:
            bot = bot or counts[(r["ip"], s)] >= min_clicks
            s -= slide
        out[r["event_id"]] = bot
    return out


def sessions(rows, min_clicks=20, span=10, block=5):
    """List of per-row dicts (in a valid order) with act, start, session, lba, is_bot, diff."""
    by_ip = defaultdict(list)
    for r in valid(rows):
        by_ip[r["ip"]].append(r)
    out = []
    for ip, rs in by_ip.items():
        rs = sorted(rs, key=lambda r: (r["event_time"], r["event_id"]))
        n = len(rs)
        diff = [rs[i]["event_time"] - rs[i - (min_clicks - 1)]["event_time"] if i >= min_clicks - 1 else None
                for i in range(n)]
        act = [d is not None and d <= span for d in diff]
        start = [1 if act[i] and not (act[i - 1] if i > 0 else False) else 0 for i in range(n)]
        session = [sum(start[j] for j in range(n) if rs[j]["event_time"] <= rs[i]["event_time"]) for i in range(n)]
        lba = {}
        for i in range(n):
            if act[i]:
                lba[session[i]] = max(lba.get(session[i], rs[i]["event_time"]), rs[i]["event_time"])
        for i in range(n):
            L = lba.get(session[i])
            out.append(dict(rs[i], diff=diff[i], act=act[i], start=start[i], session=session[i], lba=L,
                            is_bot=L is not None and rs[i]["event_time"] - L <= block))
    return out
