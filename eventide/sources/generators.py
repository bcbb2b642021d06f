"""Seeded, distributed generators of click and student records.

Rows come from ``spark.range`` so any number is spread over the cluster, and
each field is picked from its value list by a hash of (seed, field, row id):
the same seed gives the same rows on any cluster and under task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import prepare

# Users and pages of the example click source.
CLICK_USERS = ["Mary", "Alice", "Bob", "Cary"]
CLICK_URLS = ["./home", "./cart", "./fav", "./prod?id=1", "./prod?id=2"]

# Ids, names and ages of the example student source.
STUDENT_IDS = [1001, 2001, 1023, 2301, 3451]
STUDENT_NAMES = ["Adam", "Leo", "Tom", "Jack"]
STUDENT_AGES = [23, 18, 34, 21, 45]


def _pick(values: Sequence, seed: int, field: str) -> Column:
    idx = F.pmod(F.xxhash64(F.lit(seed), F.lit(field), F.col("id")), F.lit(len(values))) + 1
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx.cast("int"))


def generate_clicks(spark: SparkSession, rows: int, seed: int, start_ms: int,
                    step_ms: int = 1000, partitions: int | None = None) -> DataFrame:
    """``seq, user_name, url, ts``: users and URLs drawn uniformly, one click
    every ``step_ms`` from ``start_ms``."""
    prepare(spark)
    base = spark.range(0, rows, 1, partitions)
    return base.select(F.col("id").alias("seq"),
                       _pick(CLICK_USERS, seed, "user").alias("user_name"),
                       _pick(CLICK_URLS, seed, "url").alias("url"),
                       F.timestamp_millis(F.lit(start_ms) + F.col("id") * step_ms).alias("ts"))


def generate_students(spark: SparkSession, rows: int, seed: int,
                      partitions: int | None = None) -> DataFrame:
    """``seq, id, name, age`` with each field drawn independently."""
    prepare(spark)
    base = spark.range(0, rows, 1, partitions)
    return base.select(F.col("id").alias("seq"),
                       _pick(STUDENT_IDS, seed, "id").cast("long").alias("id"),
                       _pick(STUDENT_NAMES, seed, "name").alias("name"),
                       _pick(STUDENT_AGES, seed, "age").cast("int").alias("age"))


def generate_sharded_range(spark: SparkSession, n: int, shards: int) -> DataFrame:
    """The integers 1..n, each with the shard that emits it: ``value % shards``."""
    prepare(spark)
    return spark.range(1, n + 1).select(F.col("id").alias("value"),
                                        F.pmod(F.col("id"), F.lit(shards)).cast("int").alias("shard"))
