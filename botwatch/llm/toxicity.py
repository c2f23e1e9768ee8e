"""Score texts for toxicity with a small convolutional network over hashed words.

Each word's embedding is the sum of those of the word and of its stems, so that
unseen endings still say something; filters of several widths slide over the text, and the
strongest answer of each filter feeds a logistic output. Every labelled document is
learned from, where it lies; only sums reach the driver. Scores are then calibrated by language, so that one threshold
serves texts of every language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.llm.language import LanguageModel
from botwatch.llm.quality import labelled
from botwatch.llm.tables import map_batches, saved

#: Passes over the labelled documents that train the network.
STEPS = 8
THRESHOLD = 0.3
BUCKETS, SIZE, WIDTHS, FILTERS = 1 << 16, 8, (1, 2, 3), 8
#: Letters of a word that its stems keep.
STEMS = (7, 5)
_WORD = re.compile(r"[^\W\d_]+")
#: ASCII letters in lower case; all else parts words.
_ASCII = bytes(b | 32 if chr(b).isalpha() and b < 128 else 32 for b in range(256))


class _Buckets(dict):
    """Buckets of a word and its stems as the bytes of 16-bit numbers, which just hold ``BUCKETS`` values."""

    def __missing__(self, word: str | bytes) -> bytes:
        if len(self) >= 500_000:
            self.clear()
        forms = [word, *(word[:n] for n in STEMS)]
        self[word] = packed = np.array([xxhash.xxh3_64_intdigest(f) % BUCKETS for f in forms], np.uint16).tobytes()
        return packed


_BUCKETS = _Buckets()


def word_ids(text: str | None) -> np.ndarray:
    """One row of bucket numbers for each word: its own and those of its stems."""
    text = text or ""
    words = text.encode().translate(_ASCII).split() if text.isascii() else _WORD.findall(text.lower())
    return unpacked(b"".join(map(_BUCKETS.__getitem__, words)))


def unpacked(words: bytes) -> np.ndarray:
    return np.frombuffer(words, np.uint16).reshape(-1, 1 + len(STEMS))


def batched(texts: list, size: int = 64) -> Iterator[list]:
    """Texts by the handful, which bounds the memory that their words take."""
    return (texts[i:i + size] for i in range(0, len(texts), size))


@dataclass
class TextNetwork:
    words: np.ndarray
    filters: list[np.ndarray]
    output: np.ndarray
    bias: float = 0.0

    @classmethod
    def start(cls, held: np.ndarray, documents: np.ndarray, seed: int = 3) -> TextNetwork:
        """Random weights, but for the first parts of each word: how far it leans to the toxic side.

        ``held`` counts the clean and the toxic documents that hold each word, of
        ``documents`` in all. The lean is the log-odds, shrunk towards zero, so that
        words seen once say little.
        """
        rng = np.random.default_rng(seed)
        kinds = 1 + len(STEMS)
        words = rng.normal(0, 0.03, (kinds * BUCKETS, SIZE)).astype(np.float32)
        rate = (documents[1] + 1) / (documents.sum() + 2)
        lean = np.log((held[1] + 4 * rate) / (held[0] + 4 * (1 - rate)) * (1 - rate) / rate) * (held.sum(0) > 2)
        words[np.arange(len(words)), np.arange(len(words)) // BUCKETS] = lean
        filters = [rng.normal(0, 0.1, (k, SIZE, FILTERS)).astype(np.float32) for k in WIDTHS]
        for f in filters:
            f[:, :kinds, : FILTERS // 2] += 1 / len(f) / kinds
        output = np.tile(np.repeat([0.3, 0.0], FILTERS // 2), len(WIDTHS)).astype(np.float32)
        return cls(words, filters, output, float(np.log(rate / (1 - rate))))

    def weights(self) -> np.ndarray:
        """All that training changes, in one vector: filters, output and bias."""
        return np.concatenate([*(f.ravel() for f in self.filters), self.output, [self.bias]]).astype(float)

    def having(self, weights: np.ndarray) -> TextNetwork:
        """The same words under other ``weights``."""
        ends = np.cumsum([f.size for f in self.filters])
        parts = np.split(weights.astype(np.float32), ends)
        return TextNetwork(self.words, [part.reshape(f.shape) for part, f in zip(parts, self.filters)],
                           parts[-1][:-1], float(weights[-1]))

    def answers(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Each filter's strongest answer to each text (zero at least), the words, and all answers."""
        sizes = np.array([len(t) for t in texts])
        best = np.zeros((len(texts), len(self.filters) * FILTERS), np.float32)
        ids = np.concatenate(texts)
        own, *stems = self.words.reshape(-1, BUCKETS, SIZE)  # each kind has a range of its own
        x = own.take(ids[:, 0], 0)
        for kind, stem in enumerate(stems, 1):
            x += stem.take(ids[:, kind], 0)
        some, every = np.nonzero(sizes)[0], []
        if not len(some):
            return best, x, every
        ends = np.cumsum(sizes[some])
        left = np.repeat(ends, sizes[some]) - np.arange(len(x))
        # One product serves all filters: a row for each filter and place in it, a column for each word.
        parts = iter(np.split(np.concatenate([f[i].T for f in self.filters for i in range(len(f))]) @ x.T, sum(WIDTHS)))
        for k, f in enumerate(self.filters):
            found = next(parts)
            for i in range(1, len(f)):
                found[:, :-i] += next(parts)[:, i:]
            found[:, left < len(f)] = 0  # would reach into the next text
            best[some, k * FILTERS:(k + 1) * FILTERS] = np.maximum(np.maximum.reduceat(found, ends - sizes[some], 1), 0).T
            every.append(found)
        return best, x, every

    def logits(self, texts: list[np.ndarray]) -> np.ndarray:
        return np.concatenate([self.answers(some)[0] @ self.output + self.bias for some in batched(texts)] or [np.zeros(0)])

    def slope(self, texts: list[np.ndarray], y: np.ndarray) -> np.ndarray:
        """Gradient of the summed log-loss in ``weights``."""
        best, x, every = self.answers(texts)
        error = 1 / (1 + np.exp(-np.clip(best @ self.output + self.bias, -30, 30))) - y
        text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        slopes = []
        for k, f in enumerate(self.filters):
            slope = np.zeros(f.shape)
            if every:
                own = slice(k * FILTERS, (k + 1) * FILTERS)
                column, at = np.nonzero(every[k] == np.where(best[:, own] > 0, best[:, own], np.nan).T.take(text, 1))
                _, first = np.unique(text[at] * FILTERS + column, return_index=True)
                at, column = at[first], column[first]
                pull = np.zeros((len(at), FILTERS))
                pull[np.arange(len(at)), column] = error[text[at]] * self.output[own][column]
                for i in range(len(f)):
                    slope[i] = x[at + i].T @ pull
            slopes.append(slope.ravel())
        return np.concatenate([*slopes, error @ best, [error.sum()]])


def cut(logits: np.ndarray, n: np.ndarray, toxic: np.ndarray) -> float:
    """The logit that best parts toxic from clean by F1, midway between its neighbours.

    Each logit stands for ``n`` texts, ``toxic`` of them toxic.
    """
    ranked, group = np.unique(-logits, return_inverse=True)
    hits, seen = np.cumsum(np.bincount(group, toxic)), np.cumsum(np.bincount(group, n))
    k = int(np.argmax(2 * hits / (seen + toxic.sum())))
    return float(-(ranked[k] + ranked[min(k + 1, len(ranked) - 1)]) / 2)


@dataclass
class ToxicityModel:
    network: TextNetwork | None
    languages: LanguageModel
    cuts: dict[str | None, float]

    def scores(self, texts: list[str | None]) -> list[float]:
        if self.network is None:
            return [0.0] * len(texts)
        cuts = [self.cuts.get(self.languages.predict(t)[0], self.cuts[None]) for t in texts]
        over = np.concatenate([self.network.logits([word_ids(t) for t in some]) for some in batched(texts)] or [np.zeros(0)]) - cuts
        return (1 / (1 + np.exp(-np.clip(over + np.log(THRESHOLD / (1 - THRESHOLD)), -30, 30)))).tolist()


def _word_counts(rows: DataFrame) -> np.ndarray:
    """Documents that hold each word, by half of the documents and label."""
    size = (1 + len(STEMS)) * BUCKETS
    kinds = [f"n{half}{label}" for half in (0, 1) for label in (0, 1)]

    def task(batches):
        held, starts = np.zeros((2, 2, size), np.int64), np.arange(0, size, BUCKETS)
        for batch in batches:
            for half, label, words in zip(*(batch[c].to_pylist() for c in ("half", "label", "words"))):
                held[half, label, np.unique(unpacked(words) + starts)] += 1
        found = np.nonzero(held.any((0, 1)))[0]
        yield {"word": found, **dict(zip(kinds, held.reshape(4, size)[:, found]))}

    # One row for each word carries all four counts, which keeps the shuffle small.
    counts = map_batches(rows, task, "word int, " + ", ".join(f"{k} long" for k in kinds))
    found = counts.groupBy("word").agg(*[F.sum(k).alias(k) for k in kinds]).toArrow()
    held = np.zeros((4, size))
    held[:, found["word"].to_numpy()] = [found[k].to_numpy() for k in kinds]
    return held.reshape(2, 2, size)


def train(docs: DataFrame, labels: DataFrame, languages: LanguageModel, steps: int = STEPS, rate: float = 0.05) -> ToxicityModel:
    """Learn from every document (doc_id, text) that has a label (doc_id, toxic of 0 or 1).

    What words say about a text is learned from the other half of the documents, both
    while the network trains and while it is calibrated; the final network knows the words of all.
    Each step adds up the gradients of all texts, so
    the model doesn't depend on how they are dealt out. Without labels of both kinds every
    text scores 0. A language with few toxic texts uses the threshold of all.
    """
    def read(batches):
        for batch in batches:
            _, texts, y, half = (c.to_pylist() for c in batch.columns)
            yield {"half": half, "label": y, "lang": [languages.predict(t)[0] for t in texts],
                   "words": [word_ids(t).tobytes() for t in texts]}

    known = labelled(docs, labels, "toxic").withColumn("half", F.pmod(F.xxhash64("doc_id"), F.lit(2)).cast("int"))
    rows = saved(map_batches(known, read, "half int, label int, lang string, words binary"), "labelled_words", level=6)
    documents = np.zeros((2, 2))
    for r in rows.groupBy("half", "label").count().collect():
        documents[r.half, r.label] = r["count"]
    if not documents.sum(0).all():
        return ToxicityModel(None, languages, {None: 0.0})
    held = _word_counts(rows)
    final = TextNetwork.start(held.sum(0), documents.sum(0))
    others = docs.sparkSession.sparkContext.broadcast([TextNetwork.start(held[1 - half], documents[1 - half]) for half in (0, 1)])

    def by_half(batches, weights):
        """The network that doesn't know a half's words, with texts, labels and languages of that half."""
        networks = [network.having(weights) for network in others.value]
        for batch in batches:
            for half, network in enumerate(networks):
                own = batch.filter(pc.equal(batch["half"], half))
                texts = [unpacked(w) for w in own["words"].to_pylist()]
                yield network, texts, own["label"].to_numpy(), own["lang"]

    # Steps of Adam: each weight moves by about ``rate``, whatever the size of its gradient.
    weights = final.weights()
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        def slopes(batches, weights=weights):
            total = np.zeros_like(weights)
            for network, texts, y, _ in by_half(batches, weights):
                for some, labels_of_some in zip(batched(texts), batched(y)):
                    total += network.slope(some, labels_of_some)
            yield {"slope": [total]}

        slope = np.sum(map_batches(rows, slopes, "slope array<double>").toArrow()["slope"].to_pylist(), axis=0) / documents.sum()
        mean, spread = 0.8 * mean + 0.2 * slope, 0.95 * spread + 0.05 * slope ** 2
        weights = weights - rate * (mean / (1 - 0.8 ** step)) / (np.sqrt(spread / (1 - 0.95 ** step)) + 1e-6)

    def judged(batches, weights=weights):
        for network, texts, y, langs in by_half(batches, weights):
            yield {"lang": langs, "label": y, "logit": np.clip(network.logits(texts), -100, 100)}

    # Hundredths of a logit are fine enough, and there are only so many of them.
    logits = (map_batches(rows, judged, "lang string, label int, logit double").groupBy("lang", F.round("logit", 2).alias("logit"))
              .agg(F.count("*").alias("n"), F.sum("label").alias("toxic")).toArrow())
    others.unpersist()
    langs = np.array(logits["lang"].to_pylist(), object)
    columns = [logits[c].to_numpy() for c in ("logit", "n", "toxic")]
    cuts: dict[str | None, float] = {None: cut(*columns)}
    for lang in set(langs):
        own = [c[langs == lang] for c in columns]
        if own[2].sum() >= 20:
            cuts[lang] = cut(*own)
    return ToxicityModel(final.having(weights), languages, cuts)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1) and predicted for each document (doc_id, text), null and empty texts included."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def task(batches):
        for batch in batches:
            ids, texts = (c.to_pylist() for c in batch.columns)
            scores = shared.value.scores(texts)
            yield {"doc_id": ids, "score": scores, "predicted": [int(s >= THRESHOLD) for s in scores]}

    return map_batches(docs.select("doc_id", "text"), task, "doc_id long, score double, predicted int")
