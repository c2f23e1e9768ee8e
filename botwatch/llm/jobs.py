"""Corpus jobs: each applies one operator to a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.llm import bpe, language, leaks, licences, near_copies, packing, passages, quality, secrets, toxicity, vectors


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_path() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    return packing.pack(table(spark, sf_dir, "documents"), tokenizer_path()).drop("ids", "source")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of the credentials in each document."""
    return secrets.digest(secrets.scan(table(spark, sf_dir, "documents")))


def held_out() -> Column:
    """The quarter of the documents that no classifier learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def with_held_out(scores: DataFrame) -> DataFrame:
    return scores.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"),
                         *[c for c in scores.columns if c != "doc_id"])


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, learned from the documents that aren't held out."""
    docs = table(spark, sf_dir, "documents")
    return with_held_out(language.identify(docs, language.train(docs.where(~held_out()))))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's quality from its text, host and path."""
    docs = table(spark, sf_dir, "documents")
    return quality.judge(docs, quality.train(docs, table(spark, sf_dir, "labels")))


def linked_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Embeddings with their near-duplicate links and groups."""
    return vectors.link(table(spark, sf_dir, "embeddings"))


def linked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents with their near-duplicate groups, by shingles of two words."""
    return near_copies.link(table(spark, sf_dir, "documents"), shingle_words=2)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How toxic each document is, learned from the labelled documents that aren't held out."""
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    seen = docs.where(~held_out())
    model = toxicity.train(seen, labels.where(~held_out()), language.train(seen))
    return with_held_out(toxicity.score(docs, model))


def leaked_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return leaks.find(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def licence_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences and licence notices in documents."""
    return licences.scan(table(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes that occur elsewhere."""
    left = passages.remove_repeats(table(spark, sf_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many ids each document has in a vocabulary for many languages, with digests of the ids and of the text they give back."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    rows = bpe.decode(bpe.encode(table(spark, sf_dir, "documents"), ranks), ranks)
    return rows.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"))
