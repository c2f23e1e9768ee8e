"""Find credentials in texts: known shapes, and strings too random to be words.

Known shapes are assignments to password-like names, cloud access keys and long
hexadecimal runs. Other candidates are judged by Shannon entropy in a sliding
window, per character class, with counts updated as the window moves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.llm.tables import map_batches

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
_NAMES = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
#: Bits a character from which a window looks random, by character class.
THRESHOLDS = {"hex": 3.0, "alphanumeric": 3.7, "base64": 3.8}
#: What looks random but is no secret: whole UUIDs, and parts between separators that hold a placeholder or sequence.
ALLOWED = (r"\A[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\Z",
           r"(?i)(?<![a-z0-9])[a-z0-9]*(example|abcdefgh|01234567|12345678)[a-z0-9]*")
MASK = "[SECRET]"

_TERMS = [0.0] + [n * log2(n) for n in range(1, WINDOW + 1)]


def character_class(text: str) -> str | None:
    """The narrowest class that holds the text; none for words without digits."""
    if not any(c.isdigit() for c in text) or not any(c.isalpha() for c in text):
        return None
    if re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", text):
        return "hex"
    return "alphanumeric" if text.isalnum() else "base64"


def random_span(text: str, threshold: float, window: int = WINDOW) -> tuple[int, int] | None:
    """First start and last end of the windows whose entropy reaches the threshold."""
    counts: dict[str, int] = {}
    terms, first, last = 0.0, None, 0
    for i, c in enumerate(text):
        n = counts.get(c, 0)
        terms += _TERMS[n + 1] - _TERMS[n]
        counts[c] = n + 1
        if i >= window - 1:
            if log2(window) - terms / window >= threshold:
                first, last = i - window + 1 if first is None else first, i + 1
            old = text[i - window + 1]
            n = counts[old]
            terms += _TERMS[n - 1] - _TERMS[n]
            counts[old] = n - 1
    return None if first is None else (first, last)


def unlisted(text: str, allowed: list[re.Pattern]) -> Iterator[tuple[int, str]]:
    """Stretches of a candidate that no allowed pattern matches, with their offsets."""
    at = 0
    for start, end in sorted(m.span() for a in allowed for m in a.finditer(text)):
        if start > at:
            yield at, text[at:start]
        at = max(at, end)
    yield at, text[at:]


def find(text: str, allowed: list[re.Pattern]) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every secret, in order."""
    spans = []
    lower = text.lower()
    if any(n in lower for n in _NAMES):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    for m in CANDIDATE.finditer(text):
        for at, part in unlisted(m[0], allowed) if character_class(m[0]) else ():
            kind = character_class(part)
            if kind and (found := random_span(part, THRESHOLDS[kind])):
                spans.append((m.start() + at + found[0], 3, m.start() + at + found[1]))
    return sorted(spans)


def mask(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with each run of covered characters replaced by one mark."""
    out, at = [], 0
    for start, _, end in spans:
        if start >= at:
            out += [text[at:start], MASK]
        at = max(at, end)
    return "".join(out + [text[at:]])


def scan(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """One row per document (doc_id, text): its secrets and the text without them.

    ``spans`` lists kind, start and end (code points, end exclusive). What an
    ``allowed`` pattern matches isn't judged by entropy, the rest of the string is.
    A null text has no secrets and stays null; repeated rows each give a row.
    """
    def task(batches):
        rules = [re.compile(a) for a in allowed]
        for batch in batches:
            ids, texts = (c.to_pylist() for c in batch.columns)
            found = [find(t, rules) if t else [] for t in texts]
            yield {"doc_id": ids,
                   "spans": [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in f] for f in found],
                   "clean_text": [mask(t, f) if f else t for t, f in zip(texts, found)]}

    return map_batches(docs.select("doc_id", "text"), task,
                       "doc_id long, spans array<struct<kind:string,start:long,`end`:long>>, clean_text string")


def digest(found: DataFrame) -> DataFrame:
    """Counts by kind and the spans as text, for a report that holds no secret."""
    known = F.filter("spans", lambda s: s["kind"] != "entropy")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(k) for k in KINDS], F.sha2(joined(known), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def redact(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """The same rows and columns, with every secret in ``text`` replaced by a mark."""
    names = docs.columns

    def task(batches):
        rules = [re.compile(a) for a in allowed]
        for batch in batches:
            columns = dict(zip(names, batch.columns))
            texts = columns["text"].to_pylist()
            columns["text"] = [mask(t, s) if t and (s := find(t, rules)) else t for t in texts]
            yield columns

    return map_batches(docs, task, docs.schema)
