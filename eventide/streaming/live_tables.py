"""Tables kept up to date by streams: each update replaces the stored row of its key.

Two ways of keeping them. Where a result follows from minima, maxima and counts,
Spark's streaming aggregation holds these as state and only changed groups are
written (:func:`keep_groups`). Where it needs the rows themselves, each batch is
stored and the keys it touches are computed anew from their stored rows
(:func:`keep_recomputed`), so late and out-of-order rows need no special case.

Both write each batch to a folder named by its id, so a batch that is repeated after
a failure replaces its own output, and a stopped stream resumes from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from .jobs import BATCH_COL, keyed_upsert_writer, read_keyed_table

SHARDS = 64


def keep_groups(groups: DataFrame, keys: list[str], table: str, trigger: dict) -> StreamingQuery:
    """Store the changed rows of a streaming aggregation by ``keys`` in the keyed table at ``table``."""
    return (groups.writeStream.option("checkpointLocation", f"{table}/checkpoint").trigger(**trigger)
            .outputMode("update").foreachBatch(keyed_upsert_writer(f"{table}/rows", keys)).start())


def keep_rows(rows: DataFrame, path: str, trigger: dict) -> StreamingQuery:
    """Append a stream's rows to the Parquet table at ``path``, exactly once."""
    return (rows.writeStream.option("checkpointLocation", f"{path}/checkpoint").trigger(**trigger)
            .format("parquet").option("path", f"{path}/rows").start())


def read_groups(spark: SparkSession, table: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """The current rows of a table written by either of the two ways."""
    return read_keyed_table(spark, f"{table}/rows", keys, schema)


def key_shard(*keys: str) -> Column:
    """A number from 0 to 63 by which rows of a key are stored together."""
    return F.pmod(F.hash(*keys), F.lit(SHARDS)).cast("int")


def keep_recomputed(rows: DataFrame, keys: list[str], shard: Column, compute: Callable[[DataFrame], DataFrame],
                    table: str, trigger: dict) -> StreamingQuery:
    """Store ``compute`` of all rows so far for the keys that each batch touches.

    ``shard`` is an integer expression of ``keys`` with few values in one batch, such
    as the day of a time window: stored rows of other shards are not read.
    """
    schema = T.StructType([*rows.schema.fields, T.StructField("shard", T.IntegerType()),
                           T.StructField(BATCH_COL, T.LongType())])
    store = keyed_upsert_writer(f"{table}/rows")

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        path = f"{table}/input"
        (batch.withColumn("shard", shard).repartition("shard", F.pmod(F.hash(*batch.columns), F.lit(8)))
         .write.mode("overwrite").partitionBy("shard").parquet(f"{path}/{BATCH_COL}={batch_id}"))
        stored = spark.read.schema(schema).parquet(path).where(F.col(BATCH_COL) <= batch_id)
        new = stored.where(F.col(BATCH_COL) == batch_id)
        touched = [r.shard for r in new.select("shard").distinct().collect()]
        changed = new.select(*keys).distinct()
        known = (stored.where(F.col("shard").isin(touched)).join(changed, keys, "left_semi")
                 .drop("shard", BATCH_COL))
        store(compute(known), batch_id)

    return (rows.writeStream.option("checkpointLocation", f"{table}/checkpoint").trigger(**trigger)
            .foreachBatch(update).start())
