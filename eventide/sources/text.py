"""Text sources: files of lines, a landing folder of line files, and rows
from an in-memory list."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import prepare


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path``: ``value`` (without the
    newline) and the file it came from, ``file``."""
    prepare(spark)
    return spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"))


def read_line_stream(spark: SparkSession, folder: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """An unbounded stream of lines from text files landing in ``folder``.

    Unlike a socket, a landing folder can be replayed after a failure, and its
    progress is kept in the query's checkpoint.
    """
    prepare(spark)
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(folder).select("value", F.col("_metadata.file_path").alias("file"))


def from_collection(spark: SparkSession, values: Sequence[Any],
                    schema: T.StructType | T.DataType | str) -> DataFrame:
    """Rows from a list, with their list position as ``seq`` (arrival order).

    Scalars become one column ``value``; tuples are matched to the fields of a
    struct schema.
    """
    prepare(spark)
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    if not isinstance(schema, T.StructType):
        schema = T.StructType([T.StructField("value", schema)])
        values = [(v,) for v in values]
    full = T.StructType([T.StructField("seq", T.LongType(), False)] + list(schema.fields))
    return spark.createDataFrame([(i, *row) for i, row in enumerate(values)], full)
