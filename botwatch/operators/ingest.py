"""Click log lines: parse, validate, wrap in the connector envelope, write as JSON lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botwatch.functions.json import clean_log_line, click_fields, parse_json_text, with_decoded
from botwatch.functions.time import epoch_to_timestamp, valid_click
from botwatch.schemas import ENVELOPE_SCHEMA_JSON

LOG_CLICK_COLUMNS = ["log_file", "line_no", "type", "ip", "url", "event_time", "datetime"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (log_file, line_no); a re-read line landed twice is kept once.

    Rows sharing (log_file, line_no) are copies, so a plain distinct (a hash
    aggregation) de-duplicates them.
    """
    return lines.select("log_file", "line_no", "line").distinct()


def parse_log_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Add the click fields parsed from each line, ``datetime`` and ``is_valid``.

    The line loses one leading byte-order mark and trailing carriage returns, then
    must be a JSON object; fields of the wrong JSON type are null, extra fields are
    ignored. A line is valid when it has an address and a usable event time.
    """
    parsed = lines.withColumn("_obj", parse_json_text(clean_log_line(F.col(column))))
    parsed = with_decoded(parsed, click_fields(F.col("_obj")), ["_obj"])
    return parsed.withColumn("datetime", epoch_to_timestamp("event_time")).withColumn("is_valid", valid_click())


def wrap_envelope(line: Column) -> Column:
    """The connector's envelope around a line: ``{"schema":{...},"payload":"<line>"}``.

    The payload is the line as a JSON string, so parsing the value and reading
    ``payload`` gives the line back byte for byte.
    """
    as_array = F.to_json(F.array(line))
    quoted = F.substring(as_array, F.lit(2), F.length(as_array) - F.lit(2))
    return F.concat(F.lit('{"schema":' + ENVELOPE_SCHEMA_JSON + ',"payload":'), quoted, F.lit("}"))


def click_json_line() -> Column:
    """The generator's JSON line for a click: fields type, ip, event_time, url; nulls omitted."""
    return F.to_json(F.struct("type", "ip", "event_time", "url"))


def write_click_lines(clicks: DataFrame, path: str) -> None:
    """Append clicks as JSON lines in the generator's format to text files in ``path``.

    Each run adds new files; files already in the folder are never rewritten.
    """
    clicks.select(click_json_line().alias("value")).write.mode("append").text(path)
