"""File sinks: labelled outputs, rolling text, partitioned Parquet, shards.

Spark commits files per task and per micro-batch (atomically, through its
commit protocol), so reruns of a batch job with ``mode="overwrite"`` and
replays of a streaming batch leave exactly one copy of each row. Files cannot
be rolled by byte size or idle time; they roll by record count
(``maxRecordsPerFile``) and, in a stream, by trigger interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import render_event
from ..operators.transforms import hour_bucket


def labelled(results: dict[str, DataFrame], value_col: str = "value") -> DataFrame:
    """Several results of one job as one ``label, value`` table.

    Each result must have a single string column named ``value_col``.
    """
    out = None
    for label, df in results.items():
        part = df.select(F.lit(label).alias("label"), F.col(value_col).cast("string").alias("value"))
        out = part if out is None else out.unionByName(part)
    return out


def write_labelled(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One folder per label (``label=<name>``) of UTF-8 text lines."""
    df.write.mode(mode).partitionBy("label").text(path)


def rolling_text_rows(clicks: DataFrame) -> DataFrame:
    """``seq, bucket, line``: each click rendered as text, in its UTC hour bucket."""
    return clicks.select("seq", hour_bucket("ts").alias("bucket"),
                         render_event("user_name", "url", "ts").alias("line"))


def write_rolling_text(rows: DataFrame, path: str, max_records_per_file: int = 1_000_000,
                       mode: str = "overwrite") -> None:
    """UTF-8 text files, one line per row, in one folder per bucket.

    Large buckets are written by several tasks. Rows are sorted by ``seq`` within
    each file; files roll every ``max_records_per_file`` rows.
    """
    (rows.hint("rebalance", "bucket").sortWithinPartitions("bucket", "seq")
     .select("bucket", "line")
     .write.mode(mode).option("maxRecordsPerFile", max_records_per_file)
     .partitionBy("bucket").text(path))


def read_rolling_text(spark: SparkSession, path: str) -> DataFrame:
    """``bucket, line`` read back from :func:`write_rolling_text` output."""
    schema = T.StructType([T.StructField("value", T.StringType()),
                           T.StructField("bucket", T.StringType())])
    return spark.read.schema(schema).text(path).select("bucket", F.col("value").alias("line"))


def with_event_date(clicks: DataFrame, ts: str = "ts") -> DataFrame:
    """Add ``event_date``, the UTC date of the event time (null without one)."""
    return clicks.withColumn("event_date", F.to_date(F.col(ts)))


def write_parquet_by_date(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Columnar files in one folder per ``event_date``; large dates are written by several tasks."""
    df.hint("rebalance", "event_date").write.mode(mode).partitionBy("event_date").parquet(path)


def read_parquet_by_date(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a date-partitioned table with its declared schema."""
    full = T.StructType(list(schema.fields) + [T.StructField("event_date", T.DateType())])
    return spark.read.schema(full).parquet(path)


def write_shards(df: DataFrame, path: str, n: int, shard_col: str = "shard",
                 mode: str = "overwrite") -> None:
    """One output file set per shard (folder ``shard=<i>``), each written by one task."""
    df.repartitionById(n, F.col(shard_col)).write.mode(mode).partitionBy(shard_col).parquet(path)
