"""Remove passages that occur more than once in a corpus, byte for byte.

Texts are sampled at the positions of a difference cover: a few residues of a
period whose differences give every number. Two equal strings, wherever they
start, therefore hold a pair of samples at the same distance from their starts.
Samples are named after the bytes that follow and sorted by name, and only
strings around names that occur twice go on. Three rounds decide about them:

1. which samples share their name with another;
2. which of those also share all bytes of every string around them, so that these
   strings are repeated as a whole;
3. which of the strings left, at the edges of copies, occur elsewhere.

Texts stay where they are. A round sends packed names to the tasks that sort
them and gets one bit back for each, so little is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.llm.tables import arrow_schema, map_batches, saved, saved_in_buckets

LENGTH = 200
#: Bytes of text that are judged at once, and bytes of text for each range of names.
BLOCK = 1 << 22
RANGE = 1 << 23
#: Bytes of a name in each round. The range it falls in adds to them, so they needn't grow with the corpus.
NAME_BYTES = (4, 8, 8)
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def cover(length: int) -> tuple[int, np.ndarray]:
    """A period and its sampled residues: powers of two, which form a difference cover modulo 7 and 73."""
    period = 73 if length >= 146 else 7
    return period, np.isin(np.arange(period), [pow(2, i, period) for i in range(9)])


@lru_cache(maxsize=4)
def _powers(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of a hash base and of its inverse, modulo 2**64."""
    steps = np.full((2, count), base, np.uint64)
    steps[1] = pow(base, -1, 1 << 64)
    steps[:, 0] = 1
    return tuple(np.multiply.accumulate(steps, axis=1))


def string_hashes(data: np.ndarray) -> Callable[[np.ndarray, int], list[np.ndarray]]:
    """A function of (starts, length) that gives two independent 64-bit hashes of those strings."""
    sums = []
    for base in _BASES:
        up, down = _powers(base, 1 << max(len(data).bit_length(), 16))
        sums.append((np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * up[:len(data)], dtype=np.uint64)]), down))

    def of(starts: np.ndarray, length: int) -> list[np.ndarray]:
        found = []
        for total, down in sums:
            h = (total[starts + length] - total[starts]) * down[starts]
            h = (h ^ (h >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
            found.append(h ^ (h >> np.uint64(32)))
        return found

    return of


class Names:
    """The distinct names of some strings of a block, in the order in which they are sent."""

    def __init__(self, hashes: list[np.ndarray], ranges: int, width: int):
        name = hashes[0].astype(f"u{width}")
        self.order = np.lexsort((name, where := hashes[1] % np.uint64(ranges)))
        name, where = name[self.order], where[self.order]
        self.first = np.ones(len(name), bool)
        self.first[1:] = (name[1:] != name[:-1]) | (where[1:] != where[:-1])
        self.names, self.where = name[self.first], where[self.first]

    def sent(self) -> Iterator[tuple[int, bytes]]:
        """(range, packed names) for each range that has any."""
        edges = np.concatenate([[0], np.nonzero(np.diff(self.where))[0] + 1, [len(self.where)]])
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            if b > a:
                yield int(self.where[a]), self.names[a:b].tobytes()

    def told(self, answers: list[dict]) -> tuple[np.ndarray, np.ndarray]:
        """For each string: whether its name occurs again, and whether it stands for all of that name."""
        sizes = np.unique(self.where, return_counts=True)[1]
        bits = [np.concatenate([np.zeros(0, bool), *(
            np.unpackbits(np.frombuffer(a[kind], np.uint8), count=n).astype(bool)
            for a, n in zip(sorted(answers, key=lambda a: a["range"]), sizes))]) for kind in ("again", "chosen")]
        which = np.cumsum(self.first) - 1
        again, chosen = np.empty((2, len(which)), bool)
        again[self.order] = (bits[0] | (np.bincount(which, minlength=len(bits[0])) > 1))[which]
        chosen[self.order] = bits[1][which] & self.first
        return again, chosen


def judge(text: bytes, ends: np.ndarray, length: int, ranges: int, answers: list[list[dict]]) -> Names | np.ndarray:
    """The names to ask for after the rounds in ``answers``; after the last, which positions start a repeated string."""
    data = np.frombuffer(text, np.uint8)
    hashes = string_hashes(data)
    sizes = np.diff(ends, prepend=0)
    left = np.repeat(ends, sizes) - np.arange(len(data))
    period, residues = cover(length)
    reach = period - 1

    def around(samples: np.ndarray) -> np.ndarray:
        """Starts of the strings in which one of ``samples`` may be the common one."""
        edges = np.bincount(np.maximum(samples - reach, 0), minlength=len(data) + 1) - np.bincount(samples + 1, minlength=len(data) + 1)
        return (np.cumsum(edges)[:-1] > 0) & (left >= length)

    samples = np.nonzero(np.resize(residues, len(data)) & (left >= length - reach))[0]
    names = Names(hashes(samples, length - reach), ranges, NAME_BYTES[0])
    if not answers:
        return names
    samples = samples[names.told(answers[0])[0]]
    inside = samples[(np.repeat(sizes, sizes)[samples] - left[samples] >= reach) & (left[samples] >= length)]
    names = Names(hashes(inside - reach, reach + length), ranges, NAME_BYTES[1])
    if len(answers) == 1:
        return names
    again, chosen = names.told(answers[1])
    repeated = around(inside[again])
    # One copy of each repeated stretch takes part, as a string at an edge may equal one within it.
    single = np.nonzero((around(samples) & ~repeated) | around(inside[again & chosen]))[0]
    names = Names(hashes(single, length), ranges, NAME_BYTES[2])
    if len(answers) == 2:
        return names
    repeated[single[names.told(answers[2])[0]]] = True
    return repeated


def blocks_of(docs: DataFrame) -> DataFrame:
    """Texts as UTF-8 bytes, many to a row: (part, block, ids, ends, data)."""

    def join(batches):
        part, block, ids, texts, size = TaskContext.get().partitionId(), 0, [], [], 0

        def row():
            return {"part": [part], "block": [block], "ids": [ids], "ends": [np.cumsum([len(t) for t in texts])], "data": [b"".join(texts)]}

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                data = (text or "").encode("utf-8", "surrogatepass")
                if texts and size + len(data) > BLOCK:
                    yield row()
                    block, ids, texts, size = block + 1, [], [], 0
                ids.append(doc_id)
                texts.append(data)
                size += len(data)
        if texts:
            yield row()

    return map_batches(docs.select("doc_id", "text"), join, "part int, block int, ids array<long>, ends array<long>, data binary")


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per document row (doc_id, text) with what is left of it.

    Each byte goes that lies in a string of ``length`` bytes (16 at least) that also
    starts anywhere else, in the same document or another. All strings are judged on
    the texts as given. Null texts are empty, and texts shorter than ``length`` are left
    whole. Rows that repeat, also with one doc_id, are copies of each other, so both lose
    their text. Other columns are ignored. Returns doc_id, n_bytes, n_removed, n_spans
    and kept (binary). A task holds some 60 bytes for each byte of a block or of a
    single longer text.
    """
    if length < 16:
        raise ValueError("length must be 16 at least")
    blocks = saved_in_buckets(blocks_of(docs), "texts", "part")
    ranges = 1 + (blocks.agg(F.sum(F.element_at("ends", -1))).first()[0] or 0) // RANGE
    rounds: list[DataFrame] = []

    def with_answers() -> DataFrame:
        if not rounds:
            return blocks.withColumn("answers", F.expr("cast(array() as array<struct<round int, range long, again binary, chosen binary>>)"))
        told = rounds[0]
        for more in rounds[1:]:
            told = told.union(more)
        told = told.groupBy(F.col("part").alias("_part"), F.col("block").alias("_block")).agg(
            F.collect_list(F.struct("round", "range", "again", "chosen")).alias("answers"))
        # Equality of parts alone decides where rows go, so the texts needn't move.
        return blocks.join(told, (F.col("part") == F.col("_part")) & (F.col("block") - F.col("_block") == 0), "left").drop("_part", "_block")

    def judged(row: dict, done: int) -> Names | np.ndarray:
        answers = [[a for a in row["answers"] or () if a["round"] == n] for n in range(done)]
        return judge(row["data"], np.array(row["ends"], np.int64), length, ranges, answers)

    def rows_of(batches) -> Iterator[dict]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield batch.slice(i, 1).to_pylist()[0]

    told = "part int, block int, round int, range long, again binary, chosen binary"
    out = arrow_schema(told)
    for number, width in enumerate(NAME_BYTES):
        def ask(batches):
            for row in rows_of(batches):
                sent = list(judged(row, number).sent())
                yield {"part": [row["part"]] * len(sent), "block": [row["block"]] * len(sent),
                       "range": [r for r, _ in sent], "names": [n for _, n in sent]}

        def answer(group):
            lists = [np.frombuffer(n, f"u{width}") for n in group["names"].to_pylist()]
            names = np.concatenate(lists)
            order = np.argsort(names, kind="stable")
            same = np.diff(names[order]) == 0
            again, chosen = np.zeros(len(names), bool), np.ones(len(names), bool)
            again[order[1:][same]] = again[order[:-1][same]] = True
            chosen[order[1:][same]] = False
            cuts = np.cumsum([len(n) for n in lists])[:-1]
            packed = [[np.packbits(b).tobytes() for b in np.split(bits, cuts)] for bits in (again, chosen)]
            columns = [group["part"], group["block"], [number] * len(lists), group["range"], *packed]
            return pa.table([pa.array(c.to_pylist() if isinstance(c, pa.ChunkedArray) else c, f.type) for c, f in zip(columns, out)], schema=out)

        asked = map_batches(with_answers(), ask, "part int, block int, range long, names binary")
        rounds.append(saved(asked.groupBy("range").applyInArrow(answer, told), "answers"))

    def strip(batches):
        for row in rows_of(batches):
            data, ends = np.frombuffer(row["data"], np.uint8), np.array(row["ends"], np.int64)
            starts = np.nonzero(judged(row, len(NAME_BYTES)))[0]
            edges = np.bincount(starts, minlength=len(data) + 1) - np.bincount(starts + length, minlength=len(data) + 1)
            gone = np.cumsum(edges)[:-1] > 0
            out = {k: [] for k in ("doc_id", "n_bytes", "n_removed", "n_spans", "kept")}
            for doc_id, a, b in zip(row["ids"], [0, *ends[:-1].tolist()], ends.tolist()):
                own = gone[a:b]
                spans = int(own[:1].sum() + (own[1:] & ~own[:-1]).sum())
                for k, v in zip(out, (doc_id, b - a, int(own.sum()), spans, data[a:b][~own].tobytes())):
                    out[k].append(v)
            yield out

    return map_batches(with_answers(), strip, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
