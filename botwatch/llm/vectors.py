"""Link near-duplicate embeddings: hyperplane hashing finds pairs, exact cosine confirms them."""

from __future__ import annotations

from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.llm.tables import arrow_schema, linked_groups, map_batches, saved

COSINE = 0.95
#: Chance to find a pair that is just similar enough; closer pairs have a higher one.
RECALL = 0.9995
#: Vectors that a bucket should hold, and the most that are compared in one piece.
BUCKET, BLOCK = 200, 1024


def tables_for(count: int, cosine: float = COSINE, recall: float = RECALL) -> tuple[int, int]:
    """(bits, tables) that keep buckets small at any size and still reach the recall."""
    bits = min(max(ceil(log2(max(count, 1) / BUCKET)), 4), 30)
    meet = (1 - acos(cosine) / pi) ** bits
    return bits, ceil(log(1 - recall) / log(1 - meet))


def smallest_linked(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` nodes, the smallest node reachable by the links a-b."""
    group = np.arange(count)
    while len(a):
        low = np.minimum(group[a], group[b])
        before = group.copy()
        np.minimum.at(group, a, low)
        np.minimum.at(group, b, low)
        group = group[group]
        if (group == before).all():
            break
    return group


def link(vectors: DataFrame, cosine: float = COSINE, recall: float = RECALL) -> DataFrame:
    """One row per vector (vec_id, embedding): n_links, component_id and kept.

    Links join vectors of one length whose cosine, in double precision, reaches
    ``cosine``. Equal vectors are compared once and count as links of each other.
    Null or zero vectors, and those with null or non-finite components, have none
    and are components of their own.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("x"))
    valid = F.coalesce(F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
                       & F.exists("x", lambda v: v != 0), F.lit(False))
    classes = saved(rows.where(valid).groupBy("x").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")),
                    "vectors")
    bits, tables = tables_for(classes.count(), cosine, recall)

    def hashed(batches):
        planes = {}
        for batch in batches:
            ids, copies = batch["first_id"].to_pylist(), batch["copies"].to_pylist()
            unit, keys = [], []
            for x in batch["x"].to_pylist():
                x = np.array(x)
                x = x / np.abs(x).max()
                x /= np.linalg.norm(x)
                if len(x) not in planes:
                    planes[len(x)] = np.random.default_rng(len(x)).standard_normal((tables, bits, len(x)))
                unit.append(x.tobytes())
                keys.append((planes[len(x)] @ x > 0) @ (1 << np.arange(bits)))
            yield {"id": ids, "copies": copies, "unit": unit, "keys": keys, "width": [len(u) // 8 for u in unit]}

    points = saved(map_batches(classes, hashed, "id long, copies long, unit binary, keys array<int>, width int"), "points")
    bucket = ["width", "table", "key"]
    sizes = (points.select("width", F.posexplode("keys").alias("table", "key")).groupBy(bucket).count()
             .where("count > 1"))
    # A large bucket is compared in pairs of blocks, so that no task holds it whole.
    blocks = F.ceil(F.col("count") / BLOCK)
    spread = (points.select("*", F.posexplode("keys").alias("table", "key")).join(sizes, bucket)
              .withColumn("block", F.pmod(F.xxhash64("id"), blocks))
              .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
              .withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other")))
    schema = "id long, links long, root long"
    out = arrow_schema(schema)

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        ids, copies, block = (np.array(group[c].to_pylist(), np.int64) for c in ("id", "copies", "block"))
        x = np.frombuffer(b"".join(group["unit"].to_pylist())).reshape(len(ids), -1)
        keys, table = np.array(group["keys"].to_pylist()), group["table"][0].as_py()
        a, b = np.nonzero(np.triu(x @ x.T >= cosine, 1))
        if group["i"][0].as_py() != group["j"][0].as_py():
            a, b = a[(apart := block[a] != block[b])], b[apart]
        # A pair counts in the first table where it meets.
        new = ~(keys[a, :table] == keys[b, :table]).any(1)
        a, b = a[new], b[new]
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        some = links > 0
        root = ids[smallest_linked(len(ids), a, b)]
        return pa.table([ids[some], links[some].astype(np.int64), root[some]], schema=out)

    found = saved(spread.groupBy(*bucket, "i", "j").applyInArrow(compare, schema), "vector-links")
    groups = linked_groups(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    totals = (classes.join(found.groupBy(F.col("id").alias("first_id")).agg(F.sum("links").alias("links")), "first_id", "left")
              .join(groups.withColumnRenamed("id", "first_id"), "first_id", "left")
              .select("x", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component_id", "first_id").alias("component_id")))
    linked = rows.where(valid).join(totals, "x").select("vec_id", "n_links", "component_id")
    alone = rows.where(~valid).select("vec_id", F.lit(0).cast("long"), F.col("vec_id"))
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
