"""The streaming detector and file ingest: late data, reversals, restarts, round trips."""

import datetime as dt
import json

from pyspark.sql import functions as F
from botwatch.operators import ingest
from botwatch.schemas import ENVELOPE

T0 = 1581432240


def topic_rows(clicks, first_offset=0, partition=0):
    """Topic records carrying made-up clicks (ip, event_time) in the connector envelope."""
    rows = []
    for i, (ip, t) in enumerate(clicks):
        line = json.dumps({"type": "click", "ip": ip, "event_time": T0 + t, "url": "u"})
        value = json.dumps({"schema": {"type": "string", "optional": False}, "payload": line}).encode()
        rows.append(("click-stream", partition, first_offset + i, None, 0, None, bytearray(value)))
    return rows


def expected(clicks):
    """Bot or not per click, by counting every window that holds it."""
    clicks = list(clicks)
    return {i: any(sum(o == ip and s <= u < s + 10 for o, u in clicks) >= 20 for s in range(t - 9, t + 1))
            for i, (ip, t) in enumerate(clicks)}


def log_lines(spark):
    # Made-up landed log lines: a byte-order mark, CRLF endings, an empty line, junk and non-ASCII text.
    rows = [
        ("/logs/w0/a.txt", 1, '﻿{"type":"click","ip":"1.1.1.1","event_time":%d,"url":"u"}' % T0),
        ("/logs/w0/a.txt", 2, '{"type":"view","ip":"1.1.1.2","event_time":%d,"url":"café"}\r' % T0),
        ("/logs/w0/a.txt", 3, ""),
        ("/logs/w0/a.txt", 4, "junk"),
        ("/logs/w0/a.txt", 4, "junk"),
        ("/logs/w1/b.txt", 1, '{"type":"click","event_time":%d}' % T0),
        ("/logs/w1/b.txt", 2, '{"ip":"1.1.1.3","event_time":"%d"}' % T0),
        ("/logs/w1/b.txt", 3, "null"),
    ]
    return spark.createDataFrame(rows, "log_file string, line_no bigint, line string")


def test_envelopes_round_trip_lines_exactly(spark):
    lines = log_lines(spark)
    wrapped = ingest.distinct_lines(lines).select("line", ingest.wrap_envelope(F.col("line")).alias("value"))
    back = wrapped.select("line", F.from_json("value", ENVELOPE).alias("e")).collect()
    assert back and all(r.line == r.e.payload for r in back)
    for r in wrapped.collect():
        assert json.loads(r.value) == {"schema": {"type": "string", "optional": False}, "payload": r.line}


def test_click_log_lines_round_trip(spark):
    rows = [("1", "click", "1.1.1.1", "café кофе", T0), ("2", None, "1.1.1.2", None, None),
            ("3", " View", None, "u", T0 * 1000)]
    df = spark.createDataFrame(rows, "event_id string, type string, ip string, url string, event_time bigint")
    out = df.select("event_id", "type", "ip", "url", "event_time", ingest.click_json_line().alias("line"))
    for r in out.collect():
        obj = json.loads(r.line)
        assert list(obj) == [k for k in ["type", "ip", "event_time", "url"] if getattr(r, k) is not None]
        assert (obj.get("type"), obj.get("ip"), obj.get("event_time"), obj.get("url")) == (r.type, r.ip, r.event_time,
                                                                                          r.url)
    parsed = ingest.parse_log_lines(out).collect()
    assert [(r.type, r.ip, r.url, r.event_time) for r in sorted(parsed, key=lambda r: r.event_id)] == \
        [(t, i, u, e) for _, t, i, u, e in rows]
