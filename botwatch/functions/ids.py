"""Stable click ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uuid_from_hex(hex32: Column) -> Column:
    """Format 32 hex digits as lower-case 8-4-4-4-12 UUID text."""
    return F.concat_ws(
        "-",
        F.substring(hex32, 1, 8),
        F.substring(hex32, 9, 4),
        F.substring(hex32, 13, 4),
        F.substring(hex32, 17, 4),
        F.substring(hex32, 21, 12),
    )


def stable_event_id(*identity: Column | str) -> Column:
    """A UUID that depends only on the identity columns.

    For topic records the identity is (topic, partition, offset), so a replay or
    restart derives the same id and overwrites instead of duplicating, while two
    identical clicks at different offsets keep different ids. Null parts are
    encoded distinctly from empty text.
    """
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"), F.lit("\u0000"))
             for c in identity]
    return uuid_from_hex(F.lower(F.md5(F.concat_ws("\u0001", *parts))))


def random_event_id() -> Column:
    """A fresh UUID per row, for input that carries no identity of its own."""
    return F.expr("uuid()")
