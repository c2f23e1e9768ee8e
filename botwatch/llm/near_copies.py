"""Link near-duplicate documents by a chosen-path similarity join.

Each tree sends a document down a path of its minwise shingles: similar documents
choose the same ones and stay together. Nodes are branched on until they are small,
their documents are compared on full shingle sets, and independent trees repeat
this until a pair at the threshold is as good as sure to have met. Nodes that stay
large, such as pages of one site around the same boilerplate, are cut into blocks,
and every two blocks that can hold an unknown link are compared.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.llm.tables import arrow_schema, likely_among, linked_groups, map_batches, saved

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
#: Trees of a first and a second pass; the second skips nodes that the first has linked.
PASSES = (5, 15)
#: Shingles chosen before documents are first grouped, and at most.
FIRST_DEPTH, LAST_DEPTH = 4, 6
#: Documents that are compared exhaustively in one node.
NODE = 128
#: Shingles in a block of a node that stays large; two blocks are held in memory at once.
BLOCK_SHINGLES = 250_000


#: Words whose hashes a task remembers.
_REMEMBERED = 300_000


class WordHashes(dict):
    """64-bit hashes of words; the most recent ones are remembered for as long as a task runs."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


def shingles(text: str | None, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of a text's word runs; ASCII case and white space don't matter."""
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return np.zeros(0, np.uint64)
    h = np.array([hashes[w] for w in words], np.uint64)
    size = min(size, len(h))
    mixed = np.full(len(h) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ h[i:len(h) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _paths(found: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Node keys by tree and depth, from the smallest product of the set with each factor."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for part in np.array_split(found, len(found) // 4096 + 1):
        np.minimum(least, (part[None, :] * factors[:, None]).min(1), out=least)
    chosen = least.reshape(-1, LAST_DEPTH)
    key = np.arange(1, len(chosen) + 1, dtype=np.uint64)
    keys = []
    for depth in range(LAST_DEPTH):
        key = (key ^ chosen[:, depth]) * np.uint64(0xD6E8FEB86659FD93)
        key ^= key >> np.uint64(32)
        keys.append(key)
    return np.array(keys[FIRST_DEPTH - 1:]).T.astype(np.int64)


def linked_in_node(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set reachable by links; each set is compared with those not yet reached."""
    sizes = np.array([len(s) for s in sets])
    tokens = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    root, mark = np.full(len(sets), -1), np.zeros(tokens.max() + 1, np.int64)
    for seed in range(len(sets)):
        if root[seed] >= 0:
            continue
        root[seed], queue = seed, [seed]
        while queue and (root < 0).any():
            at = queue.pop()
            own = tokens[starts[at]:starts[at] + sizes[at]]
            mark[own] = 1
            common = np.add.reduceat(mark[tokens], starts)
            mark[own] = 0
            near = (100 * common >= percent * (sizes + sizes[at] - common)) & (root < 0)
            root[near] = seed
            queue += np.nonzero(near)[0].tolist()
    return root


def _nodes(open_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(node, id) of every node to compare, and of those that stay large, from rows of (id, path)."""
    done = []
    for depth in range(LAST_DEPTH - FIRST_DEPTH + 1):
        rows = open_rows.withColumn("node", F.col("path")[depth])
        sizes = saved(rows.groupBy("node").agg(F.count("*").alias("n"), F.min("id").alias("anchor")).where("n > 1"), "node-sizes")
        rows = saved(likely_among(rows, sizes, "node").join(sizes, "node"), "nodes", instead_of=[sizes])
        done.append(rows.where(F.col("n") <= NODE).select("node", "id"))
        open_rows = rows.where(F.col("n") > NODE).select("id", "path")
    # What stays together to the end is mostly one large group of copies. Blocks that
    # share one document link most of it, which leaves few pairs of blocks to compare.
    blocks = F.ceil(F.col("n") / NODE)
    large = rows.where(F.col("n") > NODE).withColumn("block", F.explode(
        F.when(F.col("id") == F.col("anchor"), F.sequence(F.lit(0), blocks - 1))
        .otherwise(F.array(F.pmod(F.xxhash64("id", "node"), blocks)))))
    done.append(large.select(F.xxhash64("node", "block").alias("node"), "id"))
    return reduce(DataFrame.union, done), large.select("node", "id")


def _block_pairs(large: DataFrame, sizes: DataFrame, groups: DataFrame) -> DataFrame:
    """(node, id) for every two blocks of each large node, unless all their documents are linked already.

    ``sizes`` has n_shingles and ``groups`` the component_id of an id. A group that
    fills a block gets blocks of its own (its ``part``); smaller ones share part 0.
    """
    rows = (large.join(sizes, "id").join(groups, "id", "left")
            .select("node", "id", "n_shingles", F.coalesce("component_id", "id").alias("group")))
    parts = rows.groupBy("node", "group").agg(F.sum("n_shingles").alias("held")).withColumn(
        "part", F.when(F.col("held") >= BLOCK_SHINGLES, F.xxhash64("group")).otherwise(F.lit(0)))
    counts = parts.groupBy("node", "part").agg(F.ceil(F.sum("held") / BLOCK_SHINGLES).alias("blocks"))
    dealt = F.when(F.col("part") == 0, F.xxhash64("group")).otherwise(F.xxhash64("id"))
    rows = saved(rows.join(parts.select("node", "group", "part"), ["node", "group"]).join(counts, ["node", "part"])
                 .select("node", "id", "part", F.xxhash64("part", F.pmod(dealt, "blocks")).alias("block")), "blocks")
    one = rows.select("node", "part", "block").distinct()
    other = one.select("node", F.col("part").alias("other_part"), F.col("block").alias("other"))
    pairs = (one.join(other, "node").where("block <= other and (part <> other_part or part = 0)")
             .select("node", F.xxhash64("node", "block", "other").alias("pair"),
                     F.explode(F.array_distinct(F.array("block", "other"))).alias("block")))
    return rows.join(pairs, ["node", "block"]).select(F.col("pair").alias("node"), "id")


def link(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """One row per document (doc_id, text): n_shingles, component_id and kept.

    Two documents are linked when they share ``percent`` of their distinct shingles
    of ``shingle_words`` words; a shorter text is one shingle. Documents with equal
    sets are compared once. A text without words is linked with nothing.
    """
    trees = sum(PASSES)
    factors = np.random.default_rng(5).integers(1, 1 << 63, trees * LAST_DEPTH, np.uint64) * np.uint64(2) + np.uint64(1)

    def sketch(batches):
        hashes = WordHashes()
        for batch in batches:
            ids, texts = (c.to_pylist() for c in batch.columns)
            sets = [shingles(t, shingle_words, hashes) for t in texts]
            yield {"id": ids, "n_shingles": [len(s) for s in sets],
                   "same": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                   "paths": [_paths(s, factors).tolist() if len(s) else [] for s in sets]}

    texts = docs.select("doc_id", "text")
    sketches = saved(map_batches(texts, sketch, "id long, n_shingles long, same binary, paths array<array<long>>"), "sketches")
    classes = saved(sketches.where("same is not null").groupBy("same")
                    .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"),
                         F.first("paths").alias("paths")), "classes")
    schema = "a long, b long"
    out = arrow_schema(schema)

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        ids = np.array(group["id"].to_pylist())
        hashes = WordHashes()
        root = linked_in_node([shingles(t, shingle_words, hashes) for t in group["text"].to_pylist()], percent)
        moved = root != np.arange(len(ids))
        return pa.table([ids[moved], ids[root[moved]]], schema=out)

    def compared(nodes: DataFrame, groups: DataFrame | None) -> DataFrame:
        """Links within nodes (node, id) that hold more than one of the groups known so far."""
        if groups is not None:
            nodes = nodes.join(groups, "id", "left").withColumn("group", F.coalesce("component_id", "id"))
        else:
            nodes = nodes.withColumn("group", F.col("id"))
        # Of nodes that hold the same documents one is enough.
        held = (nodes.groupBy("node").agg(F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("held"), F.count("*").alias("n"),
                                          F.min("group").alias("low"), F.max("group").alias("high"))
                .where("low <> high").groupBy("held", "n").agg(F.min("node").alias("node")))
        members = saved(nodes.join(held.select("node"), "node").groupBy("id").agg(F.collect_set("node").alias("nodes")), "members")
        wanted = likely_among(texts.withColumnRenamed("doc_id", "id"), members, "id").join(members, "id").dropDuplicates(["id"])
        return saved(wanted.select(F.explode("nodes").alias("node"), "id", "text").groupBy("node")
                     .applyInArrow(compare, schema), "copies")

    links, groups, large, first = None, None, [], 0
    for count in PASSES:
        paths = classes.select("id", F.explode(F.slice("paths", first + 1, count)).alias("path"))
        first += count
        nodes, stayed = _nodes(paths)
        large.append(stayed)
        found = compared(nodes, groups)
        links = found if links is None else links.union(found)
        groups = linked_groups(links)
    pairs = saved(_block_pairs(reduce(DataFrame.union, large), classes.select("id", "n_shingles"), groups), "block-pairs")
    if not pairs.isEmpty():
        groups = linked_groups(links.union(compared(pairs, groups)))
    named = classes.join(groups, "id", "left").select("same", F.coalesce("component_id", "id").alias("component_id"))
    return (sketches.join(named, "same", "left")
            .select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
