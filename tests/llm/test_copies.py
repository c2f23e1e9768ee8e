"""Near-copy and repeat detection against brute force over small made-up texts and vectors."""

import random

import numpy as np
from pyspark.sql import functions as F

from botwatch.llm import near_copies, passages, vectors
from botwatch.llm.tables import likely_among, linked_groups


def smallest_reachable(ids, pairs):
    group = {i: i for i in ids}
    for _ in ids:
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    return group


def texts():
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    rows = [(0, None), (1, ""), (2, "one"), (3, "ONE"), (4, " \t\n")]
    for base in range(6):
        text = [rng.choice(words) for _ in range(150)]
        for copy in range(9):
            edited = [rng.choice(words) if rng.random() < 0.012 * copy else w for w in text]
            rows.append((len(rows), " ".join(edited)))
    return rows + [(len(rows), rows[5][1].upper()), (len(rows) + 1, "long " * 30_000)]


def test_documents_link_as_by_brute_force(spark):
    rows = texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, component_id string, n long")
    got = {r.doc_id: r for r in near_copies.link(docs, shingle_words=2).collect()}
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + 2]) for k in range(max(len(w) - 1, 1))} if w else set()
    pairs = [(a, b) for a in sets for b in sets
             if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    assert {i: r.component_id for i, r in got.items()} == smallest_reachable(sets, pairs)
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (i == r.component_id) for i, r in got.items())
    assert near_copies.link(docs.limit(0)).count() == 0


def test_copies_are_linked_among_pages_of_one_boilerplate(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "NODE", 8)
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", 5000, raising=False)
    shared = [f"menu{i}" for i in range(174)]
    # Documents 2k and 2k + 1 have 179 of 221 words in common for k < 40, all others 174 of 226.
    rows = [(i, " ".join(shared + [f"a{i // 2 if i < 80 and w < 5 else -i}.{w}" for w in range(26)])) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_copies.link(docs, shingle_words=1).collect()}
    assert got == {i: i - i % 2 if i < 80 else i for i in range(400)}


def test_vectors_link_as_by_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((8, 16))
    rows = [(c + rng.standard_normal(16) * 0.18).tolist() for c in centres for _ in range(25)]
    rows += [rows[0]] * 5 + [[2 * v for v in rows[1]], [0.0] * 16, None, [None] + [1.0] * 15, [float("nan")] * 16, []]
    got = {r.vec_id: r for r in vectors.link(
        spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")).collect()}
    good = {i: np.array(r) / np.linalg.norm(r) for i, r in enumerate(rows[:206])}
    pairs = [(a, b) for a in good for b in good if a < b and good[a] @ good[b] >= 0.95]
    counts = dict.fromkeys(range(len(rows)), 0)
    for a, b in pairs:
        counts[a] += 1
        counts[b] += 1
    assert len(pairs) > 100
    assert {i: r.n_links for i, r in got.items()} == counts
    assert {i: r.component_id for i, r in got.items()} == smallest_reachable(range(len(rows)), pairs)


def test_groups_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(70, 80), (90, 80), (5, 5), (None, 3)]
    got = {r.id: r.component_id for r in linked_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 61)} | {70: 70, 80: 70, 90: 70}


def test_repeated_strings_go_as_by_brute_force(spark, monkeypatch):
    rng = random.Random(3)
    made = ["".join(rng.choice("abcdé ") for _ in range(n)) for n in (400, 90, 300, 25)]
    rows = [None, "", "short", made[0] + made[1], made[3] + made[0], made[0][:150], made[2], made[2], made[2][7:260],
            "ab" * 150, "x" * 205, made[1] + made[3]]
    rows += [made[0][a:a + 201 + a % 90] + made[2][a:a + 230] for a in range(3, 160, 13)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    data = [(t or "").encode() for t in rows]
    for length, block in ((200, passages.BLOCK), (200, 700), (64, 700)):
        monkeypatch.setattr(passages, "BLOCK", block)
        monkeypatch.setattr(passages, "RANGE", block)
        starts = {}
        for n, b in enumerate(data):
            for i in range(len(b) - length + 1):
                starts.setdefault(b[i:i + length], []).append((n, i))
        gone = [np.zeros(len(b), bool) for b in data]
        for places in starts.values():
            for n, i in places if len(places) > 1 else ():
                gone[n][i:i + length] = True
        got = {r.doc_id: r for r in passages.remove_repeats(docs, length).collect()}
        for n, b in enumerate(data):
            assert bytes(got[n].kept) == bytes(np.frombuffer(b, np.uint8)[~gone[n]]), (length, n)
            assert got[n].n_removed == gone[n].sum()
            assert got[n].n_spans == (np.diff(np.concatenate([[0], gone[n]])) == 1).sum()


def test_no_texts_have_no_repeats(spark):
    docs = spark.createDataFrame([(1, "x" * 900, "clash")], "doc_id long, text string, part string")
    assert passages.remove_repeats(docs.limit(0)).count() == 0
    assert [tuple(r) for r in passages.remove_repeats(docs).collect()] == [(1, 900, 900, 1, b"")]


def test_rows_with_a_partner_pass_the_map(spark):
    rows = spark.range(5000).select("id", (F.col("id") * 2).alias("text"))
    keys = spark.range(0, 5000, 50)
    left = {r.id: r.text for r in likely_among(rows, keys, "id").collect()}
    assert set(range(0, 5000, 50)) <= set(left) and len(left) < 110 and all(t == 2 * i for i, t in left.items())
    assert likely_among(rows, keys.limit(0), "id").count() == 0
