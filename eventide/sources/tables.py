"""Declared schemas of the click-analytics tables and their readers.

Tables are read with their declared schema, never inferred, so a job plans the
same way on any data size and fails loudly on a schema drift. The stream
readers take the folder that holds the table files and select one table by file
name, so new files landing in that folder are picked up by the next micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..session import prepare, table_path

CLICK_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("arrival_ts", T.TimestampType()),
])

RAW_LOG_LINES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("doc_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

STUDENT_RECORDS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
])

WEB_ORDERS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

APP_PAYMENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

THIRD_PARTY_PAYMENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "click_events": CLICK_EVENTS,
    "raw_log_lines": RAW_LOG_LINES,
    "text_lines": TEXT_LINES,
    "student_records": STUDENT_RECORDS,
    "web_orders": WEB_ORDERS,
    "app_payments": APP_PAYMENTS,
    "third_party_payments": THIRD_PARTY_PAYMENTS,
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table as a batch DataFrame with its declared schema."""
    prepare(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_table_stream(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the Parquet files of one table in ``folder`` as a stream.

    A table may be a single file or a folder of part files, named ``name.parquet``
    or ``name-*.parquet``, so one landing folder can hold several tables.
    """
    prepare(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")
