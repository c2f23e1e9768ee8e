"""The streaming burst rule against the plain statement of the rule, on made-up clicks."""

import json
import random

import numpy as np
from botwatch.streaming.bursts import burst_labels
from tests.brute import sessions

T0 = 1581433200 - 60  # a minute before a full hour


def made(rng, n):
    """Clicks (ip, second) with bursts, some across the hour."""
    times = [rng.choice([rng.randrange(300), 55 + rng.randrange(12), 200 + rng.randrange(9)]) for _ in range(n)]
    return [(rng.choice("aab"), T0 + t) for t in times]


def expected(clicks):
    rows = [{"ip": ip, "event_time": t, "event_id": i} for i, (ip, t) in enumerate(clicks)]
    return {r["event_id"]: r["is_bot"] for r in sessions(rows)}


def test_labels_follow_from_a_few_seconds_before():
    rng = random.Random(8)
    for n in (0, 1, 19, 20, 60, 150, 400):
        clicks = [("a", t) for _, t in made(rng, n)]
        want = expected(clicks)
        assert burst_labels(np.array([t for _, t in clicks], np.int64)).tolist() == [want[i] for i in range(n)]
