"""From raw documents to training sequences: filter, deduplicate, decontaminate, pack.

Each stage takes what the one before it kept, and is written as Parquet before the
next one starts, so a failed run repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventide.llm import decontamination, exact_dedup, ngram_join, packing, toxicity
from eventide.llm.common import read_documents
from eventide.session import materialize, prepare, table_path


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a severity model, fitted on the labelled ones, calls toxic."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return toxicity.drop_toxic(docs, toxicity.fit(docs, labels))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with the same text."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return ngram_join.drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontamination.drop_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Join the remaining documents into training sequences of token ids: one row per sequence."""
    return packing.training_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the last one's rows."""
    docs = read_documents(prepare(spark), sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
