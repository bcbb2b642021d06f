"""Message-topic source (Kafka), as a stream of string values.

Needs Spark's Kafka connector on the classpath; connection settings are
arguments with no defaults. Progress lives in the checkpoint of the query that
reads the stream; a consumer group id only names the reader to the brokers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import prepare


def read_topic(spark: SparkSession, topic: str, bootstrap_servers: str, group_id: str,
               starting_offsets: str = "latest", options: dict[str, str] | None = None) -> DataFrame:
    """``value`` (UTF-8 text), plus the partition, offset and timestamp of each message."""
    prepare(spark)
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("kafka.group.id", group_id)
              .option("startingOffsets", starting_offsets))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(F.col("value").cast("string").alias("value"), "partition",
                                "offset", F.col("timestamp").alias("source_ts"))
