"""From raw topic records to typed clicks.

A topic record's ``value`` is UTF-8 JSON ``{"schema": ..., "payload": P}``, where
``P`` is the click line as a JSON string (or, from some producers, the click
object itself). The click line is a JSON object with ``type``, ``ip``,
``event_time`` (epoch seconds) and ``url``. Decoding is permissive: a record
that fails at any level yields nulls rather than an error, and nothing is
trimmed or re-cased.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botwatch.functions.ids import stable_event_id
from botwatch.functions.json import (
    click_fields,
    field,
    has_integer_field,
    with_decoded,
    has_string_field,
    is_object,
    json_kind,
    with_parsed,
)
from botwatch.functions.time import epoch_to_timestamp, valid_click, valid_epoch

CLICK_COLUMNS = ["event_id", "type", "ip", "url", "event_time", "datetime"]


def _with_envelope(df: DataFrame, column: str = "value") -> DataFrame:
    """Add ``_text``, ``_env`` and the payload's JSON kind ``_pkind``."""
    df = df.withColumn("_text", F.col(column).cast("string"))
    df = with_parsed(df, "_text", "_env")
    return df.withColumn("_pkind", json_kind(field(F.col("_env"), "payload")))


def _payload_is_string() -> Column:
    return F.coalesce(F.col("_pkind") == "STRING", F.lit(False))


def _payload_is_object() -> Column:
    return F.coalesce(F.col("_pkind").startswith("OBJECT"), F.lit(False))


def unwrap_envelope(df: DataFrame, column: str = "value") -> DataFrame:
    """Add ``payload``: the click text inside each record's envelope, or null.

    A string payload gives its decoded text; an object payload gives that object
    as compact JSON with its fields in their original order. A null value,
    invalid JSON, a value that is not an object, or a payload that is missing,
    null or of another kind gives null. The envelope's ``schema`` is ignored.
    """
    env = _with_envelope(df, column)
    payload = (
        F.when(_payload_is_string(), F.variant_get(field(F.col("_env"), "payload"), "$", "string"))
        .when(_payload_is_object(), F.from_json(F.col("_text"), "payload STRING").getField("payload"))
    )
    return env.withColumn("payload", payload).drop("_text", "_env", "_pkind")


def _with_click_variant(df: DataFrame, column: str = "value") -> DataFrame:
    """Add ``_click``: the click object as a VARIANT, or null when any level fails."""
    env = _with_envelope(df, column)
    payload_v = field(F.col("_env"), "payload")
    env = env.withColumn("_line", F.when(_payload_is_string(), F.variant_get(payload_v, "$", "string")))
    click = F.when(_payload_is_string(), F.col("_parsed")).when(_payload_is_object(), payload_v)
    return with_parsed(env, "_line", "_parsed").withColumn("_click", click).drop("_line", "_parsed")


def parse_clicks(df: DataFrame, column: str = "value") -> DataFrame:
    """Add the four click fields decoded from each record; bad input gives nulls."""
    decoded = _with_click_variant(df, column)
    return with_decoded(decoded, click_fields(F.col("_click")), ["_text", "_env", "_pkind", "_click"])


def with_datetime(df: DataFrame) -> DataFrame:
    """Add ``datetime``: ``event_time`` as a UTC timestamp, null when out of range."""
    return df.withColumn("datetime", epoch_to_timestamp("event_time"))


def with_event_id(df: DataFrame, identity: list[str] | None = None) -> DataFrame:
    """Add ``event_id``: stable from the identity columns (topic, partition, offset)."""
    identity = identity or ["topic", "partition", "offset"]
    return df.withColumn("event_id", stable_event_id(*identity))


def decode_topic_records(records: DataFrame) -> DataFrame:
    """One typed click row per topic record, bad records included as nulls.

    Columns: partition, offset, event_id, type, ip, url, event_time, datetime.
    """
    out = with_datetime(parse_clicks(with_event_id(records)))
    return out.select("partition", "offset", "event_id", "type", "ip", "url", "event_time", "datetime")


def conform_clicks(decoded: DataFrame) -> DataFrame:
    """Keep records that can be clicks and project the six typed click columns."""
    return decoded.filter(valid_click()).select(*CLICK_COLUMNS)


def decode_valid_clicks(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decoded clicks with an address and a usable time, plus any ``keep`` columns."""
    keep = keep or []
    decoded = with_datetime(parse_clicks(with_event_id(records)))
    return decoded.filter(valid_click()).select(*keep, *CLICK_COLUMNS)


# Reasons a record is set aside, in the order they are tested.
QUARANTINE_REASONS = ["null_value", "bad_envelope", "bad_payload", "missing_ip", "bad_event_time"]


def quarantine_reason(df: DataFrame, column: str = "value") -> DataFrame:
    """Add ``reason``: the first test a record fails, or null for a usable click."""
    d = _with_click_variant(df, column)
    click = F.col("_click")
    event_time_ok = has_integer_field(click, "event_time") & valid_epoch(
        F.variant_get(field(click, "event_time"), "$", "bigint"))
    reason = (
        F.when(F.col(column).isNull(), F.lit("null_value"))
        .when(~(is_object(F.col("_env")) & (_payload_is_string() | _payload_is_object())), F.lit("bad_envelope"))
        .when(~is_object(click), F.lit("bad_payload"))
        .when(~has_string_field(click, "ip"), F.lit("missing_ip"))
        .when(~event_time_ok, F.lit("bad_event_time"))
    )
    return with_decoded(d, {"reason": reason}, ["_text", "_env", "_pkind", "_click"])


def decode_records(records: DataFrame, column: str = "value") -> DataFrame:
    """Each record with its click id, the four click fields, ``datetime`` and ``reason``.

    One parse serves both outputs: valid clicks (``reason`` is null) and the
    quarantine (the first failing test).
    """
    d = _with_click_variant(with_event_id(records), column)
    click = F.col("_click")
    envelope_ok = is_object(F.col("_env")) & (_payload_is_string() | _payload_is_object())
    decoded = {**click_fields(click), "_envelope_ok": envelope_ok, "_click_ok": is_object(click)}
    d = with_decoded(d, decoded, ["_text", "_env", "_pkind", "_click"])
    reason = (
        F.when(F.col(column).isNull(), F.lit("null_value"))
        .when(~F.col("_envelope_ok"), F.lit("bad_envelope"))
        .when(~F.col("_click_ok"), F.lit("bad_payload"))
        .when(F.col("ip").isNull(), F.lit("missing_ip"))
        .when(~valid_epoch("event_time"), F.lit("bad_event_time"))
    )
    d = d.withColumn("reason", reason).drop("_envelope_ok", "_click_ok")
    return with_datetime(d)


def quarantine_bad_records(records: DataFrame) -> DataFrame:
    """Records that yield no usable click: partition, offset, reason, value."""
    return (quarantine_reason(records).filter(F.col("reason").isNotNull())
            .select("partition", "offset", "reason", "value"))
