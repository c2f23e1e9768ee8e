"""Hash-tree manifest of a dataset, with a witness for every record.

Each record's hash is a leaf of its group's tree, the groups' roots are leaves of one
more tree, and its root stands for the whole dataset. A witness holds what is needed to
compute the root from one record alone, so a delivered record can be checked against a
published root without the rest of the data.

Trees grow by appending. A subtree learns its siblings when the last of them is
complete, and from then on they belong to the witnesses of all its leaves. Spark cuts
every group into aligned blocks of leaves that grow at the same time; the tops of the
blocks are appended to the next trees in the same way, until one node is left.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botwatch.llm.tables import map_batches, saved

#: Nodes that are hashed into one parent, and levels that grow within one block.
ARITY, BLOCK_LEVELS = 16, 2
BLOCK = ARITY**BLOCK_LEVELS
RECORD = ("doc_id", "source", "lang", "n_chars", "text")

PATH = "array<struct<before:string,after:string>>"


def record_hash(*values: str | Column) -> Column:
    """SHA-256 of a record's values in order: each as its length in bytes, a colon and itself; null as ``-``."""
    text = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def folded(leaf: str, path: str) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, F.col(leaf), lambda node, at: F.sha2(F.concat(at.before, node, at.after), 256))


def proof_hash(path: str) -> Column:
    """SHA-256 of all siblings on a path, from the leaf's up."""
    return F.sha2(F.array_join(F.transform(path, lambda at: F.concat(at.before, at.after)), ""), 256)


class Subtree:
    """A complete subtree. Its siblings and parent are known once its parent is complete."""

    __slots__ = ("digest", "before", "after", "parent")

    def __init__(self, digest: str):
        self.digest, self.parent = digest, None

    def path(self) -> list[dict[str, str]]:
        steps, node = [], self
        while node.parent:
            steps.append({"before": node.before, "after": node.after})
            node = node.parent
        return steps


class GrowingTree:
    """A tree that grows by one leaf at a time; ``runs`` holds the open siblings of each level."""

    def __init__(self, leaves: Iterable[Subtree]):
        self.runs: list[list[Subtree]] = [[]]
        for leaf in leaves:
            self.append(leaf)

    def append(self, node: Subtree, level: int = 0) -> None:
        if level == len(self.runs):
            self.runs.append([])
        self.runs[level].append(node)
        if len(self.runs[level]) == ARITY:
            self.complete(level)

    def complete(self, level: int) -> None:
        """Give the open siblings of a level their parent."""
        run, self.runs[level] = self.runs[level], []
        digests = [node.digest for node in run]
        parent = Subtree(sha256("".join(digests).encode()).hexdigest())
        for i, node in enumerate(run):
            node.before, node.after, node.parent = "".join(digests[:i]), "".join(digests[i + 1:]), parent
        self.append(parent, level + 1)

    def top(self, is_whole: bool) -> Subtree:
        """Complete what is open: up to the only node of a whole tree, or through a block's levels."""
        level = 0
        while sum(map(len, self.runs)) > 1 if is_whole else level < BLOCK_LEVELS:
            if self.runs[level]:
                self.complete(level)
            level += 1
        return next(run[0] for run in self.runs if run)


def numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Add ``pos``, a node's place from 0 among those of its ``key``, and ``total``, their number.

    A key's nodes are sorted by ranges, so one that holds most of the data is still
    spread over many tasks.
    """
    laid = saved(nodes.repartitionByRange("key", *order).sortWithinPartitions("key", *order)
                 .withColumn("place", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("place", 33).alias("part")
    by_key = Window.partitionBy("key")
    earlier = by_key.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = (laid.groupBy("key", part).agg(F.min("place").alias("first"), F.count("*").alias("n"))
            .select("key", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                    F.sum("n").over(by_key).alias("total")))
    return (laid.withColumn("part", part).join(runs, ["key", "part"])
            .withColumn("pos", F.col("place") + F.col("shift")).drop("part", "place", "shift"))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nodes (key, total, pos, node, ...) as one row per aligned block: key, total, block, members."""
    members = F.struct("pos", "node", *[c for c in nodes.columns if c not in ("key", "total", "pos", "node")])
    return saved(nodes.groupBy("key", "total", F.floor(F.col("pos") / BLOCK).alias("block"))
                 .agg(F.array_sort(F.collect_list(members)).alias("members")), "blocks")


def _grown(block: dict) -> tuple[list[Subtree], Subtree]:
    leaves = [Subtree(m["node"]) for m in block["members"]]
    return leaves, GrowingTree(leaves).top(is_whole=block["total"] <= BLOCK)


def _rows(batches) -> Iterator[dict]:
    """One block at a time, as a batch may hold many."""
    return (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch)))


def _above(blocks: DataFrame) -> DataFrame:
    """For each block its tree's root and the path from the block's top to it: key, block, root, path."""

    def task(batches):
        for r in _rows(batches):
            yield {"key": [r["key"]], "total": [r["total"]], "block": [r["block"]], "top": [_grown(r)[1].digest]}

    tops = saved(map_batches(blocks, task, "key string, total long, block long, top string"), "tops")
    done = tops.where(F.col("total") <= BLOCK).select("key", "block", F.col("top").alias("root"), F.array().cast(PATH).alias("path"))
    growing = tops.where(F.col("total") > BLOCK).select(
        "key", F.ceil(F.col("total") / BLOCK).alias("total"), F.col("block").alias("pos"), F.col("top").alias("node"))
    if growing.isEmpty():
        return done
    upper = _blocks(growing)
    return done.union(_witnessed(upper, _above(upper)).select("key", F.col("pos").alias("block"), "root", "path"))


def _witnessed(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """The members of each block with the columns of ``above`` and the whole ``path`` to the root."""
    members = blocks.schema["members"].dataType.elementType
    roots = [c for c in above.columns if c not in ("key", "block", "path")]

    def task(batches):
        for r in _rows(batches):
            leaves, _ = _grown(r)
            yield {**{c: [m[c] for m in r["members"]] for c in members.names}, **{c: [r[c]] * len(leaves) for c in ["key", *roots]},
                   "path": [leaf.path() + r["path"] for leaf in leaves]}

    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in members],
                        *[f"{c} string" for c in ["key", *roots]], f"path {PATH}"])
    return map_batches(blocks.join(above, ["key", "block"]), task, schema)


def build(docs: DataFrame, also: dict[str, Column] | None = None) -> DataFrame:
    """One row per document: doc_id, leaf, subroot, root, path, and the columns of ``also``.

    A leaf is the ``record_hash`` of the columns in ``RECORD``; others don't count.
    Leaves of one ``source`` are ordered by ``doc_id``, nulls first, and rows with the
    same id by their hash, so the result doesn't depend on how the rows were stored.
    Every ``ARITY`` neighbours get a parent until one node is left, the subroot.
    Subroots, ordered by source with null first, give the root likewise. ``path`` lists
    for each level the hashes before and after the node. ``also`` names values to
    compute from a document and return beside its witness. A table without rows gives none.
    """
    also = also or {}
    # Null comes before every source, the empty one included.
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("key")
    leaves = saved(docs.select(key, "doc_id", record_hash(*RECORD).alias("node"), *[c.alias(n) for n, c in also.items()]), "leaves")
    blocks = _blocks(numbered(leaves, "doc_id", "node"))
    above = saved(_above(blocks).withColumnRenamed("root", "subroot"), "paths")
    groups = above.select(F.lit("").alias("key"), F.col("key").alias("group"), F.col("subroot").alias("node")).distinct()
    forest = _blocks(numbered(groups, "group"))
    rest = _witnessed(forest, _above(forest)).select(F.col("group").alias("key"), "root", F.col("path").alias("rest"))
    above = above.join(rest, "key").select("key", "block", "subroot", "root", F.concat("path", "rest").alias("path"))
    return _witnessed(blocks, above).select("doc_id", F.col("node").alias("leaf"), "subroot", "root", "path", *also)
