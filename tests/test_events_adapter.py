"""The events-to-clicks adapter: padding, addresses, time compression and nulls."""

import datetime as dt

from botwatch.sources.events import events_as_clicks


def test_adapter_maps_and_propagates_nulls(spark):
    rows = [
        (7, dt.datetime(2024, 1, 1, 16, 0, 0), 300, "click"),
        (8, None, 31, "view"),
        (9, dt.datetime(2024, 1, 2, 0, 0, 0), None, None),
    ]
    events = spark.createDataFrame(rows, "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string")
    out = {r.event_id: r for r in events_as_clicks(events).collect()}
    a = out["000000000007"]
    assert (a.type, a.ip, a.url) == ("click", "10.0.1.44", "https://example.com/click")
    assert a.event_time == 1581432240 + (300 % 30) * 60 + 1
    b = out["000000000008"]
    assert b.ip == "10.0.0.31" and b.event_time is None
    c = out["000000000009"]
    assert c.ip is None and c.type is None and c.url is None and c.event_time is None
