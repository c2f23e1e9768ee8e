"""Group spelling variants: words that differ by one letter, led by the more frequent one.

Candidates are found by pivotal grams. All bigrams have one order, rare ones first. A
word's gram prefix is its three rarest; two of them that don't overlap are its pivots.
A single edit can't reach both pivots. So of two near words, the one whose prefix ends
first has a pivot that the other holds in its prefix, at the same distance from the
start or the end, with everything on that side equal. Of what lies beyond the gram, one
half is equal as well. Words meet on what is equal and are then compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.llm.tables import map_batches, saved

#: ASCII letters in lower case and the letters U+00C0 to U+00FF in UTF-8.
WORD = rb"(?:[a-z]|\xc3[\x80-\xbf])+"
#: Words of at least so many letters and occurrences take part.
MIN_LETTERS, MIN_COUNT = 6, 5
#: How many times more frequent a near word must be to count as the right form.
DOMINANCE = 5
#: Distinct words that a task counts before it hands them on.
_COUNTED = 500_000


def count_words(docs: DataFrame) -> DataFrame:
    """Each distinct word of the texts and its number of occurrences: word, n.

    A word is a whole run of the letters in ``WORD``, with ASCII letters in lower case.
    Null and empty texts have none. Repeated rows count each time.
    """

    def task(batches):
        find, counts = re.compile(WORD).findall, Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(find((text.as_py() or "").encode("utf-8", "replace").lower()))
                if len(counts) > _COUNTED:
                    yield _columns(counts)
                    counts.clear()
        yield _columns(counts)

    return map_batches(docs.select("text"), task, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _columns(counts: Counter) -> dict:
    return {"word": [w.decode() for w in counts], "n": list(counts.values())}


def gram_prefix(word: str, ranks: dict[str, int]) -> list[int]:
    """Places of the three rarest bigrams, and of others as frequent as the third, from left to right."""
    places = sorted(range(len(word) - 1), key=lambda p: ranks[word[p:p + 2]])
    last = ranks[word[places[2]:places[2] + 2]]
    return sorted(p for p in places if ranks[word[p:p + 2]] <= last)


def pivots(word: str, prefix: list[int], ranks: dict[str, int]) -> tuple[int, int]:
    """The two places in the prefix whose bigrams don't overlap and are rarest together.

    Dynamic programming from left to right: ``one`` is the rarest single gram that ends
    before the current place, ``two`` the best pair so far.
    """
    one, two, waiting = None, None, []
    for p in prefix:
        rank = ranks[word[p:p + 2]]
        while waiting and waiting[0][1] <= p - 2:
            one = min(one or waiting[0], waiting[0])
            waiting.pop(0)
        if one:
            two = min(two or (one[0] + rank, one[1], p), (one[0] + rank, one[1], p))
        waiting.append((rank, p))
    return two[1], two[2]


def meeting_keys(word: str, end: int, length: int) -> tuple[str, str]:
    """What ``word`` shares with a near word of ``length`` letters if both are equal up to ``end``.

    The edit lies in one half of the other's rest, so they also share the half before
    it or the half after it.
    """
    half = (length - end) // 2
    rest = length - end - half
    return f"{length}<{word[:end + half]}", f"{length}>{word[:end]}>{word[len(word) - rest:]}"


def near_pairs(words: DataFrame) -> DataFrame:
    """Pairs (word, near) of distinct words of at least ``MIN_LETTERS`` letters that differ by one edit, both ways round.

    Every pair is found. The bigrams of all words are gathered: with the 90 letters of
    ``WORD`` they are 8,100 at most.
    """
    places = F.sequence(F.lit(1), F.length("word") - 1)
    grams = words.select(F.explode(F.transform(places, lambda p: F.substring("word", p, 2))).alias("gram")).groupBy("gram").count()
    # Places in the order of frequency; no two bigrams share one.
    ranks = {r.gram: i for i, r in enumerate(grams.orderBy("count", "gram").collect())}

    def task(batches):
        for batch in batches:
            for part in range(0, len(batch), 1000):
                out = {"word": [], "key": [], "is_pivot": []}
                for word in batch["word"].slice(part, 1000).to_pylist():
                    n, prefix = len(word), gram_prefix(word, ranks)
                    chosen = pivots(word, prefix, ranks)
                    held = [(side, text, end) for p in prefix for side, text, end in (("", word, p + 2), ("-", word[::-1], n - p))]
                    sought = [(side, text, end) for side, text, end in held if (end - 2 if side == "" else n - end) in chosen]
                    keys = [side + k for side, text, end in held for k in meeting_keys(text, end, n)]
                    pivot_keys = [side + k for side, text, end in sought for m in (n - 1, n, n + 1) if m >= end for k in meeting_keys(text, end, m)]
                    out["key"] += keys + pivot_keys
                    out["word"] += [word] * (len(keys) + len(pivot_keys))
                    out["is_pivot"] += [False] * len(keys) + [True] * len(pivot_keys)
                yield out

    keys = map_batches(words.select("word"), task, "word string, key string, is_pivot boolean")
    keys = saved(keys.select("word", F.xxhash64("key").alias("key"), "is_pivot"), "keys")
    found = (keys.where("is_pivot").select("key", "word").join(keys.where("not is_pivot").select("key", F.col("word").alias("near")), "key")
             .where((F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1)).select("word", "near"))
    return found.union(found.select("near", "word")).distinct()


def group(counts: DataFrame) -> DataFrame:
    """Words with their near words, right form and root: word, form, root, n, n_near, form_n.

    ``counts`` has each word (``word``) once with its number of occurrences (``n``);
    null words and those that are too short or too rare are left out. ``form`` is the most
    frequent near word (ties: the first in code-point order) if it is ``DOMINANCE`` times
    as frequent, else null. ``root`` is the last form that is reached from one form to
    the next, the word itself if it has none.
    """
    words = saved(counts.where((F.col("n") >= MIN_COUNT) & (F.length("word") >= MIN_LETTERS)).select("word", "n"), "words")
    near = (near_pairs(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
            .groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")))
    leads = -F.col("best.order") >= DOMINANCE * F.col("n")
    formed = saved(words.join(near, "word", "left").select(
        "word", F.when(leads, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(leads, -F.col("best.order")).alias("form_n")), "forms")
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each round doubles the steps taken; every step makes a word more frequent, so they are few
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = saved(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                  F.col("next").isNotNull().alias("moved")), "roots")
        roots = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            break
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
