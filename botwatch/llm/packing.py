"""Pack documents into fixed-length token sequences with a controlled source mixture.

Every source is a queue of documents. Windows of ``window_sequences`` sequences
are filled by deficit round-robin: in each window a queue is due its share of the
window's tokens, and whatever it could not be given in whole tokens is carried to
its next turn. Because the carried deficit is what keeps a queue's total at
``floor(windows * share)``, the tokens served up to any window follow from the
queue's length alone. So each document finds its own place once it knows how many
tokens its queue holds before it, and partitions need no common counter.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from botwatch.llm.tables import map_batches, saved

SEQUENCE_TOKENS = 2048
WINDOW_SEQUENCES = 64
END_ID = 1
#: Queues of their own, unless more sources have weights; the sources with the fewest tokens share one more.
MAX_QUEUES = 512
#: Tokens of the shared queue that are put in order at once, about.
SLICE_TOKENS = 1 << 20

#: How byte-level BPE vocabularies of this family split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PLAIN = re.compile(r"[ \n!-~À-ÖØ-öø-ſ]*").fullmatch
#: Words that a worker remembers, about 200 bytes each.
_CACHED_WORDS = 200_000


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WordTokenizer:
    """Token ids of whole texts as little-endian uint32 bytes, remembering words.

    A byte-level BPE never merges across a space that follows a visible character,
    so a text's ids are those of its words in a row. New words of plain Latin text
    go to a faster encoder that holds the same vocabulary.
    """

    def __init__(self, path: str):
        import json

        import tiktoken
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        pre = spec.get("pre_tokenizer") or {}
        self.by_word = (spec["model"]["type"] == "BPE" and pre.get("type") == "ByteLevel"
                        and not pre.get("add_prefix_space") and not spec.get("normalizer"))
        self.words: dict[str, bytes] = {}
        if self.by_word:
            letters = _byte_letters()
            ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                     if token not in self.special}
            self.plain = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def ids_of(self, text: str) -> bytes:
        return np.asarray(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if not self.by_word or any(s in text for s in self.special):
            return self.ids_of(text)
        if _PLAIN(text) and not ("  " in text or "\n " in text or " \n" in text):
            words = text.replace(" ", "\0 ").split("\0")
        else:
            words = re.split(r"(?<=\S)(?= \S)", text)
        known = self.words
        try:
            return b"".join([known[w] for w in words])
        except KeyError:
            return b"".join([known.get(w) or self.learn(w) for w in words])

    def learn(self, word: str) -> bytes:
        ids = np.asarray(self.plain.encode_ordinary(word), "<u4").tobytes() if _PLAIN(word) else self.ids_of(word)
        if len(word) <= 200:
            if len(self.words) >= _CACHED_WORDS:
                self.words.clear()
            self.words[word] = ids
        return ids


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def tokenized(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per document: its ids with the end id, its queue name, and where it lies in its task's share of the queue."""

    def task(batches):
        part, served = TaskContext.get().partitionId(), {}
        encode = _tokenizer(tokenizer).encode
        end = np.asarray([END_ID], "<u4").tobytes()
        for batch in batches:
            keys, texts, sources = (c.to_pylist() for c in batch.columns)
            ids = [encode(t) + end if t else end for t in texts]
            before = []
            for source, i in zip(sources, ids):
                before.append(served.get(source, 0))
                served[source] = before[-1] + len(i) // 4
            yield {"doc_id": keys, "source": sources, "part": [part] * len(ids), "before": before,
                   "doc_tokens": [len(i) // 4 for i in ids], "ids": [_narrow(i) for i in ids]}

    rows = docs.select("doc_id", "text", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"))
    return map_batches(rows, task, "doc_id long, source string, part int, before long, doc_tokens long, ids binary")


def _narrow(ids: bytes) -> bytes:
    """Two bytes an id, after a marker byte, where all ids fit; else four."""
    wide = np.frombuffer(ids, "<u4")
    return b"2" + wide.astype("<u2").tobytes() if wide.max() < 65536 else b"4" + ids


def _wide(stored: bytes) -> np.ndarray:
    return np.frombuffer(stored, "<u2" if stored[:1] == b"2" else "<u4", offset=1).astype("<u4")


class Schedule:
    """Where each queue's tokens go, given every queue's length and target weight.

    While all queues last, each window holds their target proportions. When one
    runs dry, a new phase shares its part among the rest. Boundaries between
    queues are floors of exact cumulative shares, so what rounding keeps from a
    queue in one window is its deficit, and it is served in a later one.
    """

    def __init__(self, totals: list[int], weights: list[float], window: int):
        self.window, self.phases = window, []
        left, served, start = list(totals), [0] * len(totals), 0
        while any(left):
            active = [q for q, n in enumerate(left) if n and weights[q] > 0] or [q for q, n in enumerate(left) if n]
            share = {q: weights[q] if weights[q] > 0 else 1 for q in active}
            dry = min(active, key=lambda q: left[q] / share[q])
            rounds = left[dry] / share[dry]
            given = [0] * len(left)
            for q in active:
                given[q] = left[q] if q == dry or left[q] - rounds * share[q] < 1 else int(rounds * share[q])
            edges = [0]
            for n in given:
                edges.append(edges[-1] + n)
            self.phases.append((start, list(served), given, edges))
            start += edges[-1]
            left = [n - g for n, g in zip(left, given)]
            served = [n + g for n, g in zip(served, given)]

    def runs(self, queue: int, first: int, count: int):
        """(place, length) runs that hold tokens ``first`` to ``first + count`` of a queue, in order."""
        for start, served, given, edges in self.phases:
            at, stop = max(first - served[queue], 0), min(first + count - served[queue], given[queue])
            if at >= stop:
                continue
            total, low, high = edges[-1], edges[queue], edges[queue + 1]

            def filled(w: int) -> tuple[int, int]:
                tokens = min(w * self.window, total)
                return tokens * low // total, tokens * high // total

            w = max(at * total // (given[queue] * self.window) - 1, 0)
            while at < stop:
                (low0, high0), (low1, high1) = filled(w), filled(w + 1)
                until = min(stop, high1 - low1)
                if until > at:
                    yield start + min(w * self.window, total) + (low1 - low0) + at - (high0 - low0), until - at
                    at = until
                w += 1


def _spread(rows: DataFrame, total: int) -> DataFrame:
    """Documents of the sources that share a queue, with ``first`` counted over the whole queue.

    Each document comes where it lies within its own source, relative to that source's
    ``source_tokens``, so every stretch of the queue holds the sources in proportion.
    """
    # Sources of one document would all lie at the start without a shift of their own.
    shift = F.pmod(F.xxhash64("source"), F.lit(1 << 20)) / F.lit(1 << 20)
    rows = (rows.withColumn("at", (F.col("first") + shift * F.col("doc_tokens")) / F.col("source_tokens"))
            .withColumn("slice", F.floor(F.col("at") * (total // SLICE_TOKENS + 1))))

    def before(tokens: str, order: WindowSpec) -> Column:
        return F.coalesce(F.sum(tokens).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    starts = (rows.groupBy("slice").agg(F.sum("doc_tokens").alias("n"))
              .select("slice", before("n", Window.orderBy("slice")).alias("start")))
    within = before("doc_tokens", Window.partitionBy("slice").orderBy("at", "source", "first"))
    return rows.withColumn("first", within).join(starts, "slice").withColumn("first", F.col("start") + F.col("first"))


def pack(docs: DataFrame, tokenizer: str, weights: dict[str, float] | None = None,
         sequence_tokens: int = SEQUENCE_TOKENS, window_sequences: int = WINDOW_SEQUENCES) -> DataFrame:
    """Pieces of documents (doc_id, text, source) laid into full token sequences.

    ``weights`` gives the target token proportion of each source; by default each
    source has its own share of all tokens, so that every window looks like the
    whole corpus. Every token is packed once; only the last sequence can be short.
    A null or empty text is the end id alone, sources that are null form one
    queue, repeated rows are packed as often as they occur, and no rows give no
    pieces. Returns doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset, ids (int array) and source.
    """
    import zlib

    tokens = saved(tokenized(docs, tokenizer), "tokens")
    shares = saved(tokens.groupBy("part", "source").agg(F.sum("doc_tokens").alias("n")), "token-shares")
    sources = shares.groupBy("source").agg(F.sum("n").alias("n"))
    total = sources.agg(F.sum("n")).first()[0] or 0
    # A queue needs a token in every window; smaller sources share the last queue.
    least = total // (sequence_tokens * window_sequences) + 1
    weighted = F.col("source").isin(*(weights or {}))
    own = (sources.where((F.col("n") >= least) | weighted)
           .orderBy(weighted.desc(), F.desc("n"), "source").limit(max(MAX_QUEUES, len(weights or {}))).collect())
    queue_of = {r.source: i for i, r in enumerate(own)}
    totals = [r.n for r in own] + [total - sum(r.n for r in own)]
    target = [(weights or {}).get(r.source, 0.0) if weights else float(r.n) for r in own]
    schedule = Schedule(totals, target + [0.0 if weights else float(totals[-1])], sequence_tokens * window_sequences)
    names = F.create_map(*[F.lit(x) for kv in queue_of.items() for x in kv]) if queue_of else None
    queue = F.coalesce(names[F.col("source")], F.lit(len(own))) if queue_of else F.lit(0)
    of_source = Window.partitionBy("source")
    order = of_source.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = shares.select("part", "source", queue.alias("queue"), F.coalesce(F.sum("n").over(order), F.lit(0)).alias("base"),
                          F.sum("n").over(of_source).alias("source_tokens"))
    rows = tokens.join(bases, ["part", "source"]).withColumn("first", F.col("base") + F.col("before"))
    columns = ["doc_id", "source", "queue", "first", "doc_tokens", "ids"]
    if totals[-1]:
        shared = _spread(rows.where(F.col("queue") == len(own)), totals[-1])
        rows = rows.where(F.col("queue") < len(own)).select(columns).union(shared.select(columns))
    rows = rows.select(columns)

    def task(batches):
        for batch in batches:
            out = {k: [] for k in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset",
                                   "ids", "source")}
            for doc_id, source, q, first, count, stored in zip(*(c.to_pylist() for c in batch.columns)):
                ids, at = _wide(stored), 0
                for place, length in schedule.runs(q, first, count):
                    while length:
                        n = min(length, sequence_tokens - place % sequence_tokens)
                        piece = ids[at:at + n]
                        for k, v in zip(out, (doc_id, at, n, zlib.crc32(piece.tobytes()), count,
                                              place // sequence_tokens, place % sequence_tokens,
                                              piece.astype("int32"), source)):
                            out[k].append(v)
                        at, place, length = at + n, place + n, length - n
            yield out

    return map_batches(rows, task, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                                   "sequence_id long, offset long, ids array<int>, source string")
