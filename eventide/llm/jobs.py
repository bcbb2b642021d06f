"""The corpus operators applied to a folder of tables, one job each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import materialize, new_output_dir, prepare, table_path

from . import centroids, decontamination, exact_dedup, ngram_join, packing, pii, quality, sharding, substring, token_files, toxicity
from .common import read_documents


def _tokenizer(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Place every document in sequences of 4096 tokens: one row per piece."""
    prepare(spark)
    return packing.pack_documents(read_documents(spark, base_dir), _tokenizer(tokenizer))


def document_shards(spark: SparkSession, base_dir: str, shards: int = 24) -> DataFrame:
    """Deal all documents to shards of near-equal bytes: one row per document."""
    prepare(spark)
    placed = sharding.shard_documents(read_documents(spark, base_dir), shards)
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    return placed.select("doc_id", sharding.text_size(F.col("text")).alias("size"), checksum.alias("text_crc32"), F.lit("bytes").alias("law"),
                         "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are copies of each other and which row of each group stays."""
    prepare(spark)
    return exact_dedup.exact_groups(read_documents(spark, base_dir))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected severity of toxicity for every document."""
    prepare(spark)
    docs = read_documents(spark, base_dir)
    return toxicity.score(docs, toxicity.fit(docs, spark.read.parquet(table_path(base_dir, "labels"))))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels outside the held-out quarter."""
    prepare(spark)
    features = materialize(quality.text_features(read_documents(spark, base_dir)))
    return quality.score(features, quality.fit(features, spark.read.parquet(table_path(base_dir, "labels"))))


def private_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data and credentials in every document."""
    prepare(spark)
    return pii.find_private_data(read_documents(spark, base_dir))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class of near duplicates of every document and how many others it is linked to."""
    prepare(spark)
    return ngram_join.near_duplicates(read_documents(spark, base_dir)).drop("text_key")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    prepare(spark)
    return decontamination.find_leaks(read_documents(spark, base_dir), spark.read.parquet(table_path(base_dir, "benchmark"))).drop("text_key")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share."""
    prepare(spark)
    return substring.repeated_passages(read_documents(spark, base_dir))


def stored_tokens(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as compressed token files, read them back and list what they hold."""
    path = new_output_dir(prepare(spark), "token_files")
    token_files.write_token_files(read_documents(spark, base_dir), path, _tokenizer(tokenizer))
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def vector_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cluster of every embedding, of 16 after three rounds."""
    prepare(spark)
    return centroids.cluster_report(spark.read.parquet(table_path(base_dir, "embeddings")))
