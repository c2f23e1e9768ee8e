"""Find benchmark items that leaked into training documents.

The items form an inverted index with BM25 weights, in blocks that know their
largest weight. Every passage of every document queries it: passages whose words
can't reach any item's threshold are skipped on upper bounds alone, the rest are
scored block by block, and retrieved items are confirmed by the overlap of their
question and answer with the document.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.llm.tables import map_batches

#: Share of an item's own score that a passage must reach, and of its word runs that must occur.
THRESHOLD, OVERLAP = 0.7, 0.8
SHINGLE_WORDS = 5
BLOCK = 16
K1, B = 1.2, 0.75
#: Items are indexed in each task's memory, this many characters at most.
MAX_INDEX_CHARS = 200_000_000
_MARKS = string.punctuation.encode()


def words_of(text: str) -> list[bytes]:
    """Lower-case words in UTF-8, without ASCII punctuation."""
    return text.lower().encode("utf-8", "replace").translate(None, _MARKS).split()


def question_and_answer(words: list[bytes]) -> tuple[list[bytes], list[bytes]]:
    """An item's text as its question and, in the last quarter, its answer."""
    at = len(words) - max(len(words) // 4, 1)
    return words[:at], words[at:]


class ItemIndex:
    """BM25 postings of benchmark items, blocked by item number, with each block's bound."""

    def __init__(self, items: list[tuple[int, str]], threshold: float):
        self.items = [(i, w) for i, t in sorted(items) if (w := words_of(t or ""))]
        held = Counter(w for _, words in self.items for w in set(words))
        mean = np.mean([len(w) for _, w in self.items]) if self.items else 1
        postings: dict[bytes, list[tuple[int, float]]] = defaultdict(list)
        own = np.zeros(len(self.items))
        for n, (_, words) in enumerate(self.items):
            for word, count in Counter(words).items():
                rare = np.log(1 + (len(self.items) - held[word] + 0.5) / (held[word] + 0.5))
                weight = rare * count * (K1 + 1) / (count + K1 * (1 - B + B * len(words) / mean))
                postings[word].append((n, weight))
                own[n] += weight
        self.needed = threshold * own
        starts = np.arange(0, len(own), BLOCK)
        self.block_needs = np.minimum.reduceat(self.needed, starts) if len(own) else self.needed
        self.postings, self.bounds, self.most = {}, {}, {}
        for word, found in postings.items():
            n, weights = np.array([i for i, _ in found]), np.array([x for _, x in found])
            blocks, first = np.unique(n // BLOCK, return_index=True)
            self.postings[word] = n, weights
            self.bounds[word] = blocks, np.maximum.reduceat(weights, first)
            self.most[word] = weights.max()
        self.least_needed = self.needed.min() if len(own) else np.inf
        self.window = max((len(w) for _, w in self.items), default=1)

    def retrieve(self, words: set[bytes]) -> dict[int, float]:
        """Items whose score over the passage's words reaches their threshold."""
        def summed(lists: dict, size: int, keep: np.ndarray | None = None) -> np.ndarray:
            keys, values = (np.concatenate(x) for x in zip(*[lists[w] for w in words]))
            if keep is not None:
                on = keep[keys // BLOCK]
                keys, values = keys[on], values[on]
            return np.bincount(keys, values, size)

        open_blocks = summed(self.bounds, len(self.block_needs)) >= self.block_needs - 1e-9
        if not open_blocks.any():
            return {}
        scores = summed(self.postings, len(self.items), open_blocks)
        return {int(n): float(scores[n]) for n in np.nonzero(scores >= self.needed - 1e-9)[0]}

    def search(self, words: list[bytes]) -> dict[int, list[tuple[float, int]]]:
        """For each item retrieved: the score and the first word of every passage that retrieves it."""
        # No passage scores higher than the whole text.
        known = {w for w in words if w in self.most}
        if not known or not self.retrieve(known):
            return {}
        most = np.array([self.most.get(w, 0.0) for w in words])
        # Passages are as long as two items and overlap by half, so each item lies whole in one.
        size, found = 2 * self.window, defaultdict(list)
        sums = np.concatenate([[0], np.cumsum(most)])
        for at in range(0, max(len(words) - self.window, 1), self.window):
            if sums[min(at + size, len(words))] - sums[at] < self.least_needed - 1e-6:
                continue
            passage = {w for w in words[at:at + size] if w in self.most}
            if sum(self.most[w] for w in passage) >= self.least_needed - 1e-9:
                for n, s in self.retrieve(passage).items():
                    found[n].append((s, at))
        return found

    def overlap(self, n: int, held: set[tuple[bytes, ...]]) -> tuple[float, float]:
        """Shares of the item's question and answer whose word runs are among those held."""
        item = self.items[n][1]
        size = min(SHINGLE_WORDS, len(item))
        covered = np.zeros(len(item), bool)
        for i in range(len(item) - size + 1):
            if tuple(item[i:i + size]) in held:
                covered[i:i + size] = True
        cut = len(question_and_answer(item)[0])
        return float(covered[:cut].mean()) if cut else 1.0, float(covered[cut:].mean())

    def confirmed(self, text: str, overlap: float) -> Iterator[tuple[int, float, float, float]]:
        """Item number, score, question and answer overlap of each item that some passage confirms.

        The score counts words in any order, so a passage can outscore the one that
        holds the item: passages are tried from the best score down.
        """
        words, runs = words_of(text), {}
        for n, passages in self.search(words).items():
            size = min(SHINGLE_WORDS, len(self.items[n][1]))
            for score, at in sorted(passages, key=lambda p: (-p[0], p[1])):
                if (at, size) not in runs:
                    passage = words[at:at + 2 * self.window]
                    runs[at, size] = set(zip(*(passage[i:] for i in range(size))))
                question, answer = self.overlap(n, runs[at, size])
                if min(question, answer) >= overlap:
                    yield n, score, question, answer
                    break


def find(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD, overlap: float = OVERLAP) -> DataFrame:
    """One row per document (doc_id, text) and leaked item (item_id, text).

    Returns doc_id, item_id, score, question_overlap and answer_overlap. An item has
    leaked when a passage reaches ``threshold`` of the item's own BM25 score and holds
    ``overlap`` of its question and of its answer; the best such passage counts.
    Null or wordless texts and items match nothing.
    The items must fit in memory; a larger benchmark raises an error.
    """
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    if size > MAX_INDEX_CHARS:
        raise ValueError(f"the benchmark has {size} characters; search it in parts of {MAX_INDEX_CHARS}")
    items = [(r.item_id, r.text) for r in benchmark.select("item_id", "text").where("item_id is not null and text is not null").collect()]
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def task(batches):
        index = ItemIndex(shared.value, threshold)
        for batch in batches:
            out = {k: [] for k in ("doc_id", "item_id", "score", "question_overlap", "answer_overlap")}
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                for n, *found in index.confirmed(text, overlap) if text else ():
                    for k, v in zip(out, (doc_id, index.items[n][0], *found)):
                        out[k].append(v)
            yield out

    return map_batches(docs.select("doc_id", "text"), task,
                       "doc_id long, item_id long, score double, question_overlap double, answer_overlap double")
