"""Turn raw documents into packed training sequences.

Junk goes first, then near copies, then documents that hold benchmark items;
credentials are masked in what is left, and the result is packed. Each stage is
written before the next one reads it, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.llm import jobs, leaks, near_copies, packing, quality, secrets
from botwatch.llm.tables import saved


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose id isn't among ``dropped``."""
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    judged = quality.judge(docs, quality.train(docs, jobs.table(spark, sf_dir, "labels")))
    return without(docs, judged.where(~F.col("good")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without(docs, near_copies.link(docs).where(~F.col("kept")))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without(docs, leaks.find(docs, jobs.table(spark, sf_dir, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return secrets.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack(docs, jobs.tokenizer_path())


STAGES = [
    ("quality", keep_good),
    ("near_copies", keep_one_of_each),
    ("benchmark_leaks", drop_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
