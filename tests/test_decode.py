"""Decoding of topic records: envelopes, click fields, ids and the quarantine."""

import json
import re

from botwatch.operators import decode
from botwatch.schemas import TOPIC_RECORD

T0 = 1581432240
HEADER = {"type": "string", "optional": False}


def envelope(payload):
    return json.dumps({"schema": HEADER, "payload": payload}).encode()


def click(**fields):
    base = {"type": "click", "ip": "1.1.1.1", "event_time": T0, "url": "url"}
    base.update(fields)
    return {k: v for k, v in base.items() if v is not ...}


# Made-up topic messages, malformed on purpose to exercise every failure path.
CASES = [
    ("well_formed", envelope(json.dumps(click())), ("click", "1.1.1.1", "url", T0), None),
    ("null_value", None, (None,) * 4, "null_value"),
    ("not_json", b"{not json", (None,) * 4, "bad_envelope"),
    ("bare_click", json.dumps(click()).encode(), (None,) * 4, "bad_envelope"),
    ("array_value", b"[1, 2]", (None,) * 4, "bad_envelope"),
    ("payload_number", json.dumps({"schema": HEADER, "payload": 5}).encode(), (None,) * 4, "bad_envelope"),
    ("payload_null", json.dumps({"schema": HEADER, "payload": None}).encode(), (None,) * 4, "bad_envelope"),
    ("payload_not_json", envelope('{"type":"click","ip"'), (None,) * 4, "bad_payload"),
    ("payload_array", envelope("[]"), (None,) * 4, "bad_payload"),
    ("no_ip", envelope(json.dumps(click(ip=...))), ("click", None, "url", T0), "missing_ip"),
    ("ip_number", envelope(json.dumps(click(ip=5))), ("click", None, "url", T0), "missing_ip"),
    ("time_text", envelope(json.dumps(click(event_time="x"))), ("click", "1.1.1.1", "url", None), "bad_event_time"),
    ("time_quoted", envelope(json.dumps(click(event_time=str(T0)))), ("click", "1.1.1.1", "url", None),
     "bad_event_time"),
    ("time_float", envelope(json.dumps(click(event_time=1.5))), ("click", "1.1.1.1", "url", None), "bad_event_time"),
    ("time_too_big", envelope('{"type":"click","ip":"1.1.1.1","event_time":99999999999999999999,"url":"url"}'),
     ("click", "1.1.1.1", "url", None), "bad_event_time"),
    ("time_absurd", envelope(json.dumps(click(event_time=9000000000000000000))),
     ("click", "1.1.1.1", "url", 9000000000000000000), "bad_event_time"),
    ("time_millis", envelope(json.dumps(click(event_time=T0 * 1000))),
     ("click", "1.1.1.1", "url", T0 * 1000), "bad_event_time"),
    ("extra_fields", envelope(json.dumps(click(user_agent="ua", referrer="r"))), ("click", "1.1.1.1", "url", T0),
     None),
    ("payload_object", json.dumps({"schema": HEADER, "payload": click()}).encode(), ("click", "1.1.1.1", "url", T0),
     None),
    ("spaces_kept", envelope(json.dumps(click(type=" Click", ip=" 1.1.1.1"))), (" Click", " 1.1.1.1", "url", T0),
     None),
    ("text_after_envelope", envelope(json.dumps(click())) + b" junk", (None,) * 4, "bad_envelope"),
    ("brace_after_envelope", envelope(json.dumps(click())) + b"}", (None,) * 4, "bad_envelope"),
    ("two_envelopes", envelope(json.dumps(click())) * 2, (None,) * 4, "bad_envelope"),
    ("text_after_payload", envelope(json.dumps(click()) + " junk"), (None,) * 4, "bad_payload"),
    ("two_payloads", envelope(json.dumps(click()) * 2), (None,) * 4, "bad_payload"),
    ("value_after_payload", envelope(json.dumps(click()) + ',"end-of-text"'), (None,) * 4, "bad_payload"),
    ("bad_utf8", b'{"schema":{},"payload":"\xff"}', (None,) * 4, "bad_envelope"),
]


def records(spark):
    rows = [("click-stream", 0, i, None, 0, None, bytearray(v) if v is not None else None)
            for i, (_, v, _, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, TOPIC_RECORD)


def test_decode_fields_and_datetime(spark):
    out = {r.offset: r for r in decode.decode_topic_records(records(spark)).collect()}
    for i, (name, _, want, _) in enumerate(CASES):
        r = out[i]
        assert (r.type, r.ip, r.url, r.event_time) == want, name
        has_time = want[3] is not None and -62135596800 <= want[3] <= 253402300799
        assert (r.datetime is not None) == has_time, name


def test_quarantine_reasons(spark):
    got = {r.offset: r.reason for r in decode.quarantine_bad_records(records(spark)).collect()}
    want = {i: reason for i, (_, _, _, reason) in enumerate(CASES) if reason is not None}
    assert got == want
    both = {r.offset: r.reason for r in decode.decode_records(records(spark)).collect()}
    assert {k: v for k, v in both.items() if v is not None} == want


def test_unwrap_envelope(spark):
    out = {r.offset: r.payload for r in decode.unwrap_envelope(records(spark)).collect()}
    names = [c[0] for c in CASES]
    assert out[names.index("well_formed")] == json.dumps(click())
    assert out[names.index("payload_not_json")] == '{"type":"click","ip"'
    assert json.loads(out[names.index("payload_object")]) == click()
    assert list(json.loads(out[names.index("payload_object")])) == ["type", "ip", "event_time", "url"]
    for name in ["null_value", "not_json", "bare_click", "array_value", "payload_number", "payload_null"]:
        assert out[names.index(name)] is None, name


def test_event_ids_stable_unique_and_shaped(spark):
    recs = records(spark)
    a = {r.offset: r.event_id for r in decode.with_event_id(recs).collect()}
    b = {r.offset: r.event_id for r in decode.with_event_id(recs.repartition(3)).collect()}
    assert a == b
    assert len(set(a.values())) == len(a)
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", v) for v in a.values())
    same_value = spark.createDataFrame(
        [("click-stream", 0, 1, None, 0, None, bytearray(CASES[0][1])),
         ("click-stream", 0, 2, None, 0, None, bytearray(CASES[0][1]))], TOPIC_RECORD)
    assert decode.with_event_id(same_value).select("event_id").distinct().count() == 2


def test_each_json_text_is_parsed_once(spark):
    records = spark.createDataFrame([("t", 0, 1, None, 0, None, None)], TOPIC_RECORD)
    plan = decode.decode_records(records)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 2  # the envelope and the click in it
