"""Fixed schemas of the click pipeline; nothing is inferred on read."""

from pyspark.sql import types as T

# Connector envelope around each click line: {"schema": ..., "payload": "<line>"}.
ENVELOPE = T.StructType([
    T.StructField("schema", T.StringType()),
    T.StructField("payload", T.StringType()),
])

# Envelope header the file connector writes for a string payload.
ENVELOPE_SCHEMA_JSON = '{"type":"string","optional":false}'

# One click line as the generator writes it.
RAW_CLICK = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("event_time", T.LongType()),
    T.StructField("url", T.StringType()),
])

CLICK = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("event_time", T.LongType()),
    T.StructField("datetime", T.TimestampType()),
])

# Topic record as a Kafka-style source exposes it.
TOPIC_RECORD = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# Event store row; (ip, event_time, event_id) is the key.
STORE_ROW = T.StructType([
    T.StructField("ip", T.StringType()),
    T.StructField("event_time", T.LongType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("is_bot", T.BooleanType()),
])
STORE_KEY = ["ip", "event_time", "event_id"]

# One write of the event store's micro-batch log.
STORE_WRITE = T.StructType([T.StructField("batch_id", T.LongType())] + STORE_ROW.fields)

# A verdict that replaces those written up to ``after_batch``; ``batch_id`` counts the corrections of a store.
CORRECTION = T.StructType([T.StructField("batch_id", T.LongType())] + STORE_ROW.fields[:3] + [
    T.StructField("after_batch", T.LongType()),
    T.StructField("was_bot", T.BooleanType()),
    T.StructField("is_bot", T.BooleanType()),
])

# One write to the bot cache; ip is the key.
CACHE_WRITE = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("ip", T.StringType()),
    T.StructField("last_bot_activity", T.TimestampType()),
])

# Ban record of the burst-session rule.
BAN = T.StructType([
    T.StructField("bot_ip", T.StringType()),
    T.StructField("banned_since", T.TimestampType()),
    T.StructField("banned_due", T.TimestampType()),
])

CLICK_LOG_LINE = T.StructType([
    T.StructField("log_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# What the streaming detector's event store keeps of a topic record besides the click.
RECORD_FIELDS = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
])

# Clicks that a micro-batch added to one second of an address.
SECOND_COUNTS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("ip", T.StringType()),
    T.StructField("event_time", T.LongType()),
    T.StructField("clicks", T.LongType()),
])

# Records a micro-batch read, and rows it sent to each sink.
SINK_COUNTS = T.StructType([T.StructField(name, T.LongType())
                            for name in ["batch_id", "records", "store_rows", "bot_rows", "cache_rows"]])
