"""Byte-level BPE ids of whole texts, and back, from a file of ranks.

Merges take place in order of rank, the leftmost first among equals. Pairs of neighbours
wait in one bucket for each rank, and a tree of bitmaps says which buckets have any: three
find-first-set steps lead to the next rank, however many there are. A pair that a merge
has changed stays in its bucket and is skipped when its turn comes. All new words of
many texts share one queue, and what a bucket holds is merged at once, so neither rare
words nor a run of a million letters without a space need a step for each merge.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from botwatch.llm.packing import SPLIT_PATTERN
from botwatch.llm.tables import map_batches

_WORD_BITS = 64
#: Words of up to so many letters are remembered by a task, and about how many of them.
_SHORT, _REMEMBERED = 40, 250_000
#: Characters of text that are encoded at once, and bytes of words that are merged at once, about.
_TEXTS, _MERGED = 1 << 23, 1 << 21
_WIDE_SPACE, _WORD_START = re.compile(r" \s|\s ").search, re.compile(r"(?<=\S)(?= \S)").split


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a ``.tiktoken`` file with their ranks, which are their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class RankQueue:
    """Positions by rank; gives back all those of the lowest rank, from left to right."""

    def __init__(self, size: int):
        self.buckets = [array("i") for _ in range(size)]
        self.bits: list[list[int]] = []  # from the buckets up to one word
        while size > 1 or not self.bits:
            size = -(-size // _WORD_BITS)
            self.bits.append([0] * size)

    def add(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order].astype(np.int32)
        cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
        for at, start, end in zip(ranks[cuts[:-1]].tolist() if len(ranks) else (), cuts, cuts[1:]):
            self.buckets[at].frombytes(positions[start:end].tobytes())
            for words in self.bits:
                at, bit = divmod(at, _WORD_BITS)
                was = words[at]
                words[at] = was | 1 << bit
                if was:
                    break

    def take(self) -> tuple[int, np.ndarray] | None:
        rank = 0
        for words in reversed(self.bits):
            word = words[rank]
            if not word:
                return None
            rank = rank * _WORD_BITS + (word & -word).bit_length() - 1
        positions, self.buckets[rank] = np.sort(np.frombuffer(self.buckets[rank], np.int32)), array("i")
        at = rank
        for words in self.bits:
            at, bit = divmod(at, _WORD_BITS)
            words[at] &= ~(1 << bit)
            if words[at]:
                break
        return rank, positions


class Merges:
    """Which two tokens make which one, as sorted arrays."""

    def __init__(self, ranks: dict[bytes, int]):
        made = [(left << 32 | right, rank) for token, rank in ranks.items() for i in range(1, len(token))
                if (left := ranks.get(token[:i])) is not None and (right := ranks.get(token[i:])) is not None]
        table = np.array(sorted(made) or [(0, 0)], np.int64)
        self.pairs, self.made, self.size = table[:, 0].copy(), table[:, 1].copy(), max(ranks.values()) + 1
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])
        # Tokens that can at once go into one of a lower rank, which then comes before others of their own.
        parts = np.concatenate([self.pairs >> 32, self.pairs & 0xFFFFFFFF])
        self.hasty = np.zeros(self.size, bool)
        self.hasty[parts[np.tile(self.made, 2) < parts]] = True

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair makes, or -1."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.made[at], -1)

    def merged(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece, merged from single bytes, as little-endian uint32 bytes."""
        sizes = np.array([len(p) for p in pieces])
        n, ends = int(sizes.sum()), np.cumsum(sizes)
        # A token is known by where it starts. The last place stands for what lies beyond a piece.
        token = np.append(self.bytes[np.frombuffer(b"".join(pieces), np.uint8)], -1)
        after, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
        after[ends - 1], before[ends - sizes] = n, n
        rank = np.full(n + 1, -1, np.int32)
        owner = np.repeat(np.arange(len(pieces), dtype=np.int32), sizes)
        queue = RankQueue(self.size)

        def look(places: np.ndarray) -> None:
            right = after[places]
            rank[places] = found = np.where(right < n, self.ranks_of(token[places], token[right]), -1)
            queue.add(found[found >= 0], places[found >= 0])

        for start in range(0, n, 1 << 18):
            look(np.arange(start, min(start + (1 << 18), n)))
        while taken := queue.take():
            made, places = taken
            places = places[rank[places] == made]
            if len(places) > 1 and self.hasty[made]:
                first = np.append(True, owner[places[1:]] != owner[places[:-1]])
                queue.add(np.full((~first).sum(), made), places[~first])
                places = places[first]
            elif len(places) > 1:  # of pairs that overlap, every other one
                starts = np.append(True, after[places[:-1]] != places[1:])
                index = np.arange(len(places))
                places = places[(index - np.maximum.accumulate(np.where(starts, index, 0))) % 2 == 0]
            if not len(places):
                continue
            gone = after[places]
            token[places], token[gone], rank[gone] = made, -1, -1
            right = after[places] = after[gone]
            before[right] = places
            left = before[places]
            look(np.unique(np.concatenate([places, left[left < n]])))
        kept = np.flatnonzero(token[:n] >= 0)
        ids = token[kept].astype("<u4").tobytes()
        cuts = [0, *(np.searchsorted(kept, ends) * 4).tolist()]
        return [ids[start:end] for start, end in zip(cuts, cuts[1:])]


def words_of(text: str) -> list[str]:
    """A text cut before each space between visible characters."""
    if "\0" in text or _WIDE_SPACE(text):
        return _WORD_START(text)
    return text.replace(" ", "\0 ").split("\0")


class Encoder:
    """Ids of texts as little-endian uint32 bytes; remembers words.

    The pattern never matches across a space that follows a visible character, so a
    text's ids are those of its words in a row.
    """

    def __init__(self, ranks: dict[bytes, int], merges: Merges, pattern: str):
        self.ranks, self.merges, self.pattern = ranks, merges, regex.compile(pattern)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        new = set()
        for text in texts:
            new.update(words_of(text))
        new.difference_update(self.known)
        self.learn(new)
        ids = [b"".join(map(self.known.__getitem__, words_of(text))) for text in texts]
        for word in new:
            if len(word) > _SHORT:
                del self.known[word]
        return ids

    def learn(self, words: Iterable[str]) -> None:
        pieces: dict[str, bytes | None] = {}
        cut = {word: self.pattern.findall(word) for word in words}
        open_pieces, size = [], 0
        for piece in {piece for found in cut.values() for piece in found}:
            data = piece.encode("utf-8", "replace")
            if (whole := self.ranks.get(data)) is not None:
                pieces[piece] = whole.to_bytes(4, "little")
                continue
            open_pieces.append((piece, data))
            size += len(data)
            if size > _MERGED:
                pieces.update(self._merged(open_pieces))
                open_pieces, size = [], 0
        pieces.update(self._merged(open_pieces))
        for word, found in cut.items():
            self.known[word] = b"".join([pieces[piece] for piece in found])

    def _merged(self, pieces: list[tuple[str, bytes]]) -> Iterable[tuple[str, bytes]]:
        return zip([p for p, _ in pieces], self.merges.merged([data for _, data in pieces])) if pieces else ()


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in parts of about ``_TEXTS`` characters."""
    start, size = 0, 0
    for i, text in enumerate(batch["text"]):
        size += len(text.as_py() or "")
        if size > _TEXTS:
            yield batch.slice(start, i + 1 - start)
            start, size = i + 1, 0
    yield batch.slice(start)


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """One row per document (doc_id, text): doc_id, n_tokens and ids, as little-endian uint32 bytes.

    ``pattern`` splits a text into pieces that are encoded by themselves, and must not match
    across a space that follows a visible character; a piece that is a token is not merged. Text that looks like a special token is
    ordinary text. Null and empty texts have no ids; repeated rows are encoded each time.
    """

    merges = Merges(ranks)

    def task(batches):
        encoder = Encoder(ranks, merges, pattern)
        for batch in (part for whole in batches for part in _slices(whole)):
            ids = encoder.encode([t or "" for t in batch["text"].to_pylist()])
            yield {"doc_id": batch["doc_id"], "n_tokens": [len(i) // 4 for i in ids], "ids": ids}

    return map_batches(docs.select("doc_id", "text"), task, "doc_id long, n_tokens long, ids binary")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``data``, the bytes that the ``ids`` of each row (doc_id, n_tokens, ids) stand for."""

    def task(batches):
        tokens = {rank: token for token, rank in ranks.items()}
        for batch in batches:
            data = [b"".join(map(tokens.__getitem__, np.frombuffer(i.as_py(), "<u4").tolist())) for i in batch["ids"]]
            yield {**{c: batch[c] for c in ("doc_id", "n_tokens", "ids")}, "data": data}

    return map_batches(encoded.select("doc_id", "n_tokens", "ids"), task, "doc_id long, n_tokens long, ids binary, data binary")
