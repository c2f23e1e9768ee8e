"""Strict, never-failing JSON decoding of envelopes and click objects.

Text is parsed once into a Spark VARIANT (``try_parse_json``), which keeps each
value's JSON type. That lets a field count only when it has the declared JSON
type (a string ``ip``, an integer ``event_time``) instead of being coerced, and
every failure becomes null instead of an error. All of it runs JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Variant type names reported by schema_of_variant for a JSON string and for a
# JSON integer that fits in 64 bits.
_STRING = "STRING"
_INTEGER = "BIGINT"
_END = "end-of-text"


def _marked(text: Column) -> Column:
    """VARIANT of the text as the first of two array elements.

    Spark's parser stops after the first value and ignores what follows. Only a text
    that is one whole value leaves the mark in second and last place.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))


def _whole_value(pair: Column, text: Column) -> Column:
    whole = (F.try_variant_get(pair, "$[1]", "string") == _END) & F.variant_get(pair, "$[2]", "variant").isNull()
    return F.when(F.is_valid_utf8(text) & whole, F.variant_get(pair, "$[0]", "variant"))


def parse_json_text(text: Column) -> Column:
    """VARIANT of a UTF-8 JSON text; null for null, invalid UTF-8 or invalid JSON."""
    return _whole_value(_marked(text), text)


def with_parsed(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: column ``text`` as by ``parse_json_text``, but each text is parsed only once.

    The parsed pair is a column of its own, as an expression that is used three times
    would be computed three times.
    """
    pair = f"_pair{name}"
    return df.withColumn(pair, _marked(F.col(text))).withColumn(name, _whole_value(F.col(pair), F.col(text))).drop(pair)


def json_kind(v: Column) -> Column:
    """Type name of a VARIANT value (``STRING``, ``BIGINT``, ``OBJECT<...>`` ...)."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    # Only objects become structs. This costs less than to name the kinds of all that they hold.
    return F.try_variant_get(v, "$", "struct<_:variant>").isNotNull()


def field(v: Column, name: str) -> Column:
    """The VARIANT value of a top-level field, null when absent or not an object."""
    return F.variant_get(v, f"$.{name}", "variant")


def string_field(v: Column, name: str) -> Column:
    """A field's text when it is a JSON string, else null."""
    f = field(v, name)
    return F.when(json_kind(f) == _STRING, F.variant_get(f, "$", "string"))


def integer_field(v: Column, name: str) -> Column:
    """A field's value when it is a JSON integer in the signed 64-bit range, else null."""
    f = field(v, name)
    return F.when(json_kind(f) == _INTEGER, F.variant_get(f, "$", "bigint"))


def has_string_field(v: Column, name: str) -> Column:
    return F.coalesce(json_kind(field(v, name)) == _STRING, F.lit(False))


def has_integer_field(v: Column, name: str) -> Column:
    return F.coalesce(json_kind(field(v, name)) == _INTEGER, F.lit(False))


def click_fields(v: Column) -> dict[str, Column]:
    """The four click fields of a click object, each null unless well typed."""
    return {
        "type": string_field(v, "type"),
        "ip": string_field(v, "ip"),
        "event_time": integer_field(v, "event_time"),
        "url": string_field(v, "url"),
    }


def clean_log_line(line: Column) -> Column:
    """A landed log line without one leading byte-order mark and trailing carriage returns."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), "\r+$", "")


def with_decoded(df: DataFrame, exprs: dict[str, Column], drop: list[str] | None = None) -> DataFrame:
    """Add columns decoded once per row, even when later filters test them.

    Catalyst pushes a filter below the projection that computes its columns and
    inlines their expressions, which would re-run JSON parsing inside the filter.
    Producing the decoded values through a one-row ``inline`` generator keeps
    filters above it, so each row is parsed once.
    """
    drop = set(drop or []) | set(exprs)
    keep = [c for c in df.columns if c not in drop]
    return df.select(*keep, F.inline(F.array(F.struct(*[e.alias(n) for n, e in exprs.items()]))))
