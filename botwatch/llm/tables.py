"""Intermediate tables in the shared working folder, Arrow stages, and linked groups."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from botwatch.session import new_work_dir


#: Folders of the tables that ``saved`` has written in this run.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def saved(df: DataFrame, name: str, codec: str = "zstd", instead_of: Iterable[DataFrame] = (), level: int = 3) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a re-run, and
    later joins know the table's true size. ``instead_of`` lists tables of earlier steps
    that nothing reads any more; they are removed once the new one is complete. A higher
    ``level`` makes zstd slower and the table smaller.
    """
    spark: SparkSession = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.option("compression", codec).option("parquet.compression.codec.zstd.level", level).parquet(path)
    for old in instead_of:
        folder = spark._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(old))
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    table = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def saved_in_buckets(df: DataFrame, name: str, key: str) -> DataFrame:
    """Like ``saved``, with rows in buckets of ``key``, so that joins on it leave them where they are.

    ``key`` should have one value for each task that writes, which then writes one file.
    Four buckets for each task keep most values apart.
    """
    spark: SparkSession = df.sparkSession
    path = new_work_dir(spark, name)
    table = "bucketed_" + uuid.uuid4().hex
    buckets = min(max(4 * df.rdd.getNumPartitions(), 1), 100_000)
    df.write.option("compression", "zstd").option("path", path).bucketBy(buckets, key).saveAsTable(table)
    found = spark.table(table)
    # The files stay, as the table lies in a folder of its own; only its name leaves the catalog.
    spark.sql(f"DROP TABLE {table}")
    return found


#: Words of 64 bits in the map of ``likely_among``: 2 MB, enough to tell millions of keys apart.
_MAP_WORDS = 1 << 18


def likely_among(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` may be among ``keys``, to be sure with a join that follows.

    Keys set bits in a map of fixed size, which every task gets. So rows without a
    partner, with all they carry, needn't be shuffled. No row with a partner is lost; with
    very many keys more rows without one stay.
    """
    place = lambda: F.pmod(F.xxhash64(key), F.lit(64 * _MAP_WORDS))
    bit = lambda: F.expr("shiftleft(1L, cast(_place % 64 as int))")
    word = F.floor(F.col("_place") / 64).alias("_word")
    bits = keys.select(place().alias("_place")).groupBy(word).agg(F.bit_or(bit()).alias("_bits"))
    near = rows.withColumn("_place", place()).withColumn("_word", word).join(F.broadcast(bits), "_word")
    return near.where(F.col("_bits").bitwiseAND(bit()) != 0).select(*rows.columns)


def arrow_schema(schema: str | StructType) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema) if isinstance(schema, str) else schema)


def map_batches(df: DataFrame, task: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
                schema: str | StructType) -> DataFrame:
    """Run ``task`` over each partition's Arrow batches.

    ``task`` gets the iterator of batches and yields dicts of column name to list
    or array; ``schema`` names the result's columns and types.
    """
    out = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in task(batches):
            yield pa.RecordBatch.from_arrays(
                [c if isinstance(c := columns[f.name], pa.Array) else pa.array(c, type=f.type) for f in out], schema=out)

    return df.mapInArrow(run, schema)


def linked_groups(links: DataFrame, max_rounds: int = 50) -> DataFrame:
    """Connected components of ``links`` (a, b): one row (id, component_id) per linked id.

    ``component_id`` is the smallest id reachable. Alternating star contraction:
    each round points every id's larger neighbours, then its smaller ones, at its
    smallest neighbour, which takes a logarithmic number of rounds. Each round is
    a written table. Ids without links, nulls and self-links give no row.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
    edges = saved(edges, "links")
    before = None
    for _ in range(max_rounds):
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(edges.select("lo", "hi"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo"))
                 .where("hi <> lo").distinct())
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = (large.join(least, "hi").select(F.explode(F.array(
            F.struct(F.col("hi").alias("hi"), F.col("m").alias("lo")),
            F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))).alias("e"))
            .select("e.*").where("hi <> lo").distinct())
        edges = saved(small, "links", instead_of=[edges])
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    else:
        raise RuntimeError(f"linked groups did not settle in {max_rounds} rounds")
    return edges.select(F.col("hi").alias("id"), F.col("lo").alias("component_id")).union(
        edges.select("lo", "lo").distinct())
