"""Payloads and writers for external stores: relational tables, key-value
hashes, search indexes, wide-column tables and message topics.

Each sink is split in two. A payload function builds the exact rows that the
store will hold, as a DataFrame (checked in tests). A writer sends them: for
stores Spark speaks natively (JDBC, Kafka) it uses Spark's own writer; for the
others it calls a user-supplied client from ``foreachPartition`` in batches, so
no row passes through the Spark driver. Connection settings are arguments with
no defaults. The stream writer of relational tables delivers each batch exactly once.
The others deliver at least once; payloads that carry an id (search documents, hash
fields, cells) make a retried write replace, not duplicate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import json_single_member


# Relational table -----------------------------------------------------------

def click_rows(clicks: DataFrame) -> DataFrame:
    """``user_name, url`` of every click; the time and seq are not sent."""
    return clicks.select("user_name", "url")


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Append rows to a database table through JDBC (no upsert)."""
    df.write.jdbc(url=url, table=table, mode="append", properties=properties)


def jdbc_batch_writer(url: str, table: str, properties: dict[str, str], progress_table: str,
                      transaction: Callable[[list[str]], None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that appends each micro-batch exactly once.

    Rows are loaded into ``<table>_staging`` first. ``transaction`` then runs two
    statements as one transaction of the same database: they move the rows and record
    the batch id in ``progress_table`` (a table with a ``batch_id`` column), both only
    if that id is not recorded yet. A batch may so be repeated after a stop at any
    point. Database errors are raised, and the stream repeats the batch.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        staging = f"{table}_staging"
        batch.write.jdbc(url=url, table=staging, mode="overwrite", properties=properties)
        new = f"NOT EXISTS (SELECT 1 FROM {progress_table} WHERE batch_id = {batch_id})"
        columns = ", ".join(batch.columns)
        transaction([f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging} WHERE {new}",
                     f"INSERT INTO {progress_table} (batch_id) SELECT {batch_id} WHERE {new}"])
    return write


# Key-value hash --------------------------------------------------------------

def last_value_per_key(df: DataFrame, key: str, value: str, order: str = "seq") -> DataFrame:
    """The value of each key's last row by ``order`` among rows with a value."""
    return (df.where(F.col(value).isNotNull())
            .groupBy(key).agg(F.max_by(value, order).alias(value)))


class HashClient(Protocol):
    def hset_many(self, name: str, mapping: dict[str, str]) -> None: ...
    def close(self) -> None: ...


def write_hash(df: DataFrame, client_factory: Callable[[], HashClient], name: str,
               field: str, value: str, batch_size: int = 500) -> None:
    """Upsert ``field -> value`` into hash ``name``, pipelined in batches per partition."""
    def send(rows: Iterable) -> None:
        client = client_factory()
        try:
            chunk: dict[str, str] = {}
            for r in rows:
                chunk[r[field]] = r[value]
                if len(chunk) >= batch_size:
                    client.hset_many(name, chunk)
                    chunk = {}
            if chunk:
                client.hset_many(name, chunk)
        finally:
            client.close()
    df.select(field, value).foreachPartition(send)


# Search index ----------------------------------------------------------------

def search_documents(clicks: DataFrame) -> DataFrame:
    """``doc_id, doc``: one compact JSON document ``{user_name: url}`` per click,
    keyed by ``seq`` so a retried write replaces the document."""
    return clicks.select(F.col("seq").cast("string").alias("doc_id"),
                         json_single_member("user_name", "url").alias("doc"))


class IndexClient(Protocol):
    def bulk_index(self, index: str, docs: list[tuple[str, str]]) -> None: ...
    def close(self) -> None: ...


def write_documents(df: DataFrame, client_factory: Callable[[], IndexClient], index: str,
                    batch_size: int = 1000) -> None:
    """Bulk-index ``(doc_id, doc)`` pairs, one bulk request per ``batch_size`` rows."""
    def send(rows: Iterable) -> None:
        client = client_factory()
        try:
            batch: list[tuple[str, str]] = []
            for r in rows:
                batch.append((r["doc_id"], r["doc"]))
                if len(batch) >= batch_size:
                    client.bulk_index(index, batch)
                    batch = []
            if batch:
                client.bulk_index(index, batch)
        finally:
            client.close()
    df.select("doc_id", "doc").foreachPartition(send)


# Wide-column table -----------------------------------------------------------

def wide_column_cells(clicks: DataFrame, family: str = "c") -> DataFrame:
    """``row_key, family, qualifier, value``: one cell per non-null field.

    Strings are written as they are; times in UTC as ``yyyy-MM-dd HH:mm:ss.SSS``.
    """
    fields = {
        "user_name": F.col("user_name"),
        "url": F.col("url"),
        "ts": F.date_format("ts", "yyyy-MM-dd HH:mm:ss.SSS"),
        "arrival_ts": F.date_format("arrival_ts", "yyyy-MM-dd HH:mm:ss.SSS"),
    }
    cells = F.array(*[F.struct(F.lit(q).alias("qualifier"), v.alias("value")) for q, v in fields.items()])
    return (clicks.select(F.col("seq").cast("string").alias("row_key"), F.inline(cells))
            .where(F.col("value").isNotNull())
            .select("row_key", F.lit(family).alias("family"), "qualifier", "value"))


class CellClient(Protocol):
    def put_many(self, table: str, cells: list[tuple[str, str, str, str]]) -> None: ...
    def close(self) -> None: ...


def write_cells(df: DataFrame, client_factory: Callable[[], CellClient], table: str,
                batch_size: int = 1000) -> None:
    """Put cells through a user-supplied client, in batches per partition."""
    def send(rows: Iterable) -> None:
        client = client_factory()
        try:
            batch = []
            for r in rows:
                batch.append((r["row_key"], r["family"], r["qualifier"], r["value"]))
                if len(batch) >= batch_size:
                    client.put_many(table, batch)
                    batch = []
            if batch:
                client.put_many(table, batch)
        finally:
            client.close()
    df.select("row_key", "family", "qualifier", "value").foreachPartition(send)


# Message topics --------------------------------------------------------------

def topic_messages(df: DataFrame, value_col: str) -> DataFrame:
    """Keyless messages: one ``value`` per row, exactly as stored."""
    return df.select(F.col(value_col).cast("string").alias("value"))


def write_topic(messages: DataFrame, topic: str, bootstrap_servers: str,
                options: dict[str, str] | None = None) -> None:
    """Publish ``value`` rows to a Kafka topic (needs Spark's Kafka connector)."""
    writer = (messages.select("value").write.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def relay_topic(spark, source_topic: str, target_topic: str, bootstrap_servers: str,
                group_id: str, checkpoint: str, options: dict[str, str] | None = None):
    """A long-running stream copying string values from one topic to another,
    without keys. It starts at the latest offset when no progress is saved and
    resumes from the checkpoint after a stop; delivery is at least once."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", source_topic)
              .option("kafka.group.id", group_id)
              .option("startingOffsets", "latest"))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    values = reader.load().select(F.col("value").cast("string").alias("value"))
    return (values.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", target_topic)
            .option("checkpointLocation", checkpoint)
            .start())
