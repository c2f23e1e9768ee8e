"""Byte-pair encoding, spelling variants and the hash-tree manifest against plain statements of their results."""

import os
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import tiktoken

from botwatch.llm import bpe, manifest, variants


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_ids_are_those_of_tiktoken_and_decode_to_the_text(spark, ranks):
    rng = random.Random(4)
    letters = "aaabcdeé  \n\t'12.;ßżдж漢字🎉 ́​"
    texts = [None, "", " ", "don't  stop \n\n now", "<|endoftext|>", "ACGT" * 9000, "a" * 30_001, "\x1c\x1f\x85  x"]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randrange(400))) for _ in range(300)]
    texts += ["".join(rng.choice("etaoinsh") for _ in range(20_000))]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, ids string, n_tokens int")
    known = tiktoken.Encoding("known", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = bpe.decode(bpe.encode(docs.repartition(3), ranks), ranks).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == known.encode_ordinary(text)
        assert r.n_tokens == len(r.ids) // 4 and r.data.decode() == text
    assert bpe.encode(docs.limit(0), ranks).count() == 0


def test_every_character_is_split_as_by_tiktoken(ranks):
    known = tiktoken.Encoding("known", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder = bpe.Encoder(ranks, bpe.Merges(ranks), bpe.SPLIT_PATTERN)
    text = "".join(f"a{chr(c)} {chr(c)}1{chr(c)}." for c in range(0x3400) if chr(c).isprintable() or c < 0x100)
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == known.encode_ordinary(text)


def test_rank_queue_gives_the_lowest_rank_from_left_to_right():
    rng = np.random.default_rng(5)
    queue, held = bpe.RankQueue(300_000), {}
    for _ in range(3000):
        if rng.random() < 0.5:
            ranks = rng.choice([0, 63, 64, 4095, 4096, 299_999, rng.integers(300_000)], rng.integers(4))
            places = rng.integers(0, 1000, len(ranks))
            queue.add(ranks, places)
            for rank, place in zip(ranks.tolist(), places.tolist()):
                held.setdefault(rank, []).append(place)
        elif held:
            rank, places = queue.take()
            assert rank == min(held) and places.tolist() == sorted(held.pop(rank))
        else:
            assert queue.take() is None


def is_near(a: str, b: str) -> bool:
    """Whether exactly one letter was inserted, deleted or replaced."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_words_meet_all_near_words(spark):
    rng = random.Random(6)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(4, 10))) for _ in range(900)} | {"x" * 7, "x" * 8, "y" * 3000}
    counts = {w: rng.choice([1, 4, 5, 6, 25, 26, 130, 5000]) for w in sorted(words)}
    rows = spark.createDataFrame([*counts.items(), (None, 99)], "word string, n long")
    got = {r.word: r for r in variants.group(rows).collect()}
    taken = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    assert set(got) == set(taken)
    forms = {}
    for w, n in taken.items():
        near = [v for v in taken if is_near(v, w)]
        best = min(near, key=lambda v: (-taken[v], v), default=None)
        forms[w] = best if near and taken[best] >= 5 * n else None
        assert (got[w].n, got[w].n_near, got[w].form, got[w].form_n) == (n, len(near), forms[w], taken.get(forms[w]))
    for w in taken:
        root = w
        while forms[root]:
            root = forms[root]
        assert got[w].root == root
    assert sum(f is not None for f in forms.values()) > 100 and variants.group(rows.limit(0)).count() == 0


def test_words_are_whole_runs_of_letters(spark):
    texts = [None, "", "Über-mut ÜBER x1y", "naïve×naïve NAÏVE", "漢a字 ſa", "one one"]
    got = {r.word: r.n for r in variants.count_words(spark.createDataFrame([(t, 1) for t in texts], "text string, word int")).collect()}
    runs = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    assert got == Counter(runs)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over nodes and each node's siblings by level, built level by level."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                for leaf in members[i]:
                    paths[leaf].append(("".join(nodes[j] for j in run if j < i), "".join(nodes[j] for j in run if j > i)))
        members = [[leaf for i in run for leaf in members[i]] for run in runs]
        nodes = [digest("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [[1], [16, 17], [4500, 1, 0, 256, 257, 300] + [2] * 20])
def test_witnesses_lead_from_every_record_to_the_root(spark, sizes):
    names = [None, "", *[f"s{i}é" for i in range(len(sizes))]]
    rows, at = [], 0
    for name, size in zip(names, sizes):
        for _ in range(size):
            rows.append((at * 7919 % 100_003, name, None if at % 3 else "en", None if at % 5 == 0 else at, [None, "", "Añ b:c-"][at % 3]))
            at += 1
    if at > 1:
        rows[1] = rows[0]  # a repeated row
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, source string, lang string, n_chars long, text string, root string")
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    want, subroots = [], []
    for name in sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode())):
        leaves = sorted((r[0], digest("".join(map(field, r)))) for r in rows if r[1] == name)
        subroot, paths = tree([leaf for _, leaf in leaves])
        subroots.append(subroot)
        want.append([(i, leaf, subroot, path) for (i, leaf), path in zip(leaves, paths)])
    root, rest = tree(subroots)
    want = sorted((i, leaf, subroot, root, path + above) for group, above in zip(want, rest) for i, leaf, subroot, path in group)
    other = manifest.record_hash("doc_id", "text")
    got = manifest.build(docs.repartition(5), {"other": other}).withColumn("folded", manifest.folded("leaf", "path")).withColumn(
        "wrong", manifest.folded("other", "path")).withColumn("proof", manifest.proof_hash("path")).collect()
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, [tuple(p) for p in r.path]) for r in got) == want
    assert all(r.folded == root != r.wrong for r in got)
    assert all(r.proof == digest("".join(a + b for a, b in r.path)) for r in got)
    assert manifest.build(docs.limit(0)).count() == 0
