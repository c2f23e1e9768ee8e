"""Identify a text's language: first its family, then the language within it.

The family comes from the nearest mean of hashed letter trigrams. Closely related
languages are then told apart by linear support vector machines, one for each pair
in the family, which vote.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.llm.features import GRAM_BINS, byte_grams, has_letter
from botwatch.llm.tables import map_batches

UNKNOWN = "und"
#: Texts to learn from, for each language; about so many are drawn by a hash of their text.
SAMPLE = 1500
#: Families of common languages by code. A language not listed is a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"),
}


def train_svm(x: np.ndarray, y: np.ndarray, epochs: int = 12, penalty: float = 1e-4, seed: int = 7) -> np.ndarray:
    """Weights of a linear support vector machine by averaged stochastic subgradients; y is 1 or -1."""
    rng, w, mean, step = np.random.default_rng(seed), np.zeros(x.shape[1], np.float32), 0, 0
    scale = {s: len(y) / (2 * max((y == s).sum(), 1)) for s in (-1, 1)}
    for epoch in range(epochs):
        for batch in np.array_split(rng.permutation(len(y)), max(len(y) // 16, 1)):
            step += 1
            rate = 1 / (penalty * (step + 1000))
            wrong = y[batch] * (x[batch] @ w) < 1
            pull = np.where(y[batch] > 0, scale[1], scale[-1]) * y[batch] * wrong
            w = (1 - rate * penalty) * w + rate / len(batch) * (pull @ x[batch])
            if epoch >= epochs // 2:
                mean = mean + w
    return (mean / max(np.linalg.norm(mean), 1e-9)).astype(np.float32)


@dataclass
class LanguageModel:
    families: list[tuple[str, ...]] = field(default_factory=list)
    means: np.ndarray | None = None
    machines: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)
    gains: dict[tuple[str, str], float] = field(default_factory=dict)

    @classmethod
    def fit(cls, x: np.ndarray, langs: np.ndarray, families: dict[str, tuple[str, ...]]) -> LanguageModel:
        known = sorted(set(langs))
        groups = [tuple(k for k in known if k in f) for f in families.values()]
        groups = [g for g in groups if g] + [(k,) for k in known if not any(k in f for f in families.values())]
        # A family is as near as its nearest member.
        means = np.array([x[langs == k].mean(0) for g in groups for k in g], np.float32).reshape(-1, GRAM_BINS)
        model = cls(groups, means / np.maximum(np.linalg.norm(means, axis=1, keepdims=True), 1e-9))
        for group in groups:
            for a, b in combinations(group, 2):
                rows = (langs == a) | (langs == b)
                y = np.where(langs[rows] == a, 1, -1)
                model.machines[a, b] = w = train_svm(x[rows], y)
                model.gains[a, b] = 3 / max(float(np.median(np.abs(x[rows] @ w))), 1e-6)
        return model

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.families or not has_letter(text):
            return UNKNOWN, 0.0
        x = byte_grams(text)
        near, at, best = self.means @ x, 0, []
        for group in self.families:
            best.append(near[at:at + len(group)].max())
            at += len(group)
        odds = np.exp(20 * (np.array(best) - max(best)))
        group = self.families[int(np.argmax(best))]
        chance = dict.fromkeys(group, 1.0 if len(group) == 1 else 0.0)
        for a, b in combinations(group, 2):
            p = 1 / (1 + np.exp(-np.clip(self.gains[a, b] * float(self.machines[a, b] @ x), -30, 30)))
            chance[a] += p * 2 / (len(group) * (len(group) - 1))
            chance[b] += (1 - p) * 2 / (len(group) * (len(group) - 1))
        lang = max(group, key=lambda k: (chance[k], k))
        return lang, float(min(chance[lang] * odds.max() / odds.sum(), 1.0))


def train(docs: DataFrame, sample: int = SAMPLE, families: dict[str, tuple[str, ...]] | None = None) -> LanguageModel:
    """Learn every language of documents (text, lang) from about ``sample`` of its texts.

    Rows without a language or a letter teach nothing; with no rows left, the
    model calls every text unknown.
    """
    rows = docs.select("text", F.col("lang").cast("string").alias("lang")).where("text is not null and lang is not null")
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().orderBy("lang").collect()}
    if not sizes:
        return LanguageModel()
    # The same text always falls on the same side, so copies don't crowd out others.
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    share = F.create_map(*[F.lit(v) for k, n in sizes.items() for v in (k, min(1.0, sample / n))])

    def task(batches):
        for batch in batches:
            pairs = [(t, k) for t, k in zip(*(c.to_pylist() for c in batch.columns)) if has_letter(t)]
            yield {"lang": [k for _, k in pairs], "x": [byte_grams(t).astype("<f2").tobytes() for t, _ in pairs]}

    drawn = map_batches(rows.where(draw < share[F.col("lang")]), task, "lang string, x binary").toArrow()
    drawn = drawn.sort_by([("lang", "ascending"), ("x", "ascending")])
    x = np.frombuffer(b"".join(drawn["x"].to_pylist()), "<f2").astype(np.float32).reshape(-1, GRAM_BINS)
    return LanguageModel.fit(x, np.array(drawn["lang"].to_pylist(), object), families or FAMILIES)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) for each document (doc_id, text).

    The whole text counts. A null text, or one without letters, is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def task(batches):
        for batch in batches:
            ids, texts = (c.to_pylist() for c in batch.columns)
            found = [shared.value.predict(t) for t in texts]
            yield {"doc_id": ids, "lang_pred": [k for k, _ in found], "score": [p for _, p in found]}

    return map_batches(docs.select("doc_id", "text"), task, "doc_id long, lang_pred string, score double")
