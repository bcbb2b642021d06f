"""Hooks for a user's own Python logic, all Arrow-batched.

* :func:`keep_where`, :func:`key_by` - a user's predicate or key function as a
  vectorised ``pandas_udf``.
* :func:`flat_map` - any number of output rows per input row.
* :func:`rich_map` - a map with set-up and tear-down once per task and access
  to the task's partition and attempt.
* :func:`aggregate` - a user aggregate with ``create``, ``add``, ``merge`` and
  ``result``: partial accumulators per task and key, shuffled, merged per key.
* :func:`process_windows_batched` - a function of whole windows with their keys,
  bounds and rows.
* :func:`cogroup_batched` - a function of the two inputs' groups of a key.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, Protocol

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.time import parse_duration_ms
from .windows import time_window


def iter_group_batches(batches: Iterator[pd.DataFrame], keys: Sequence[str],
                       min_rows: int = 8192) -> Iterator[pd.DataFrame]:
    """Re-cut batches of rows sorted by ``keys`` so that no group is split:
    each yielded frame holds only complete groups (at least ``min_rows`` rows
    unless it is the last). A group spanning batches is concatenated once.
    """
    keys = list(keys)
    ready: list[pd.DataFrame] = []
    ready_rows = 0
    open_chunks: list[pd.DataFrame] = []
    open_key: tuple | None = None
    for pdf in batches:
        n = len(pdf)
        if n == 0:
            continue
        karr = pdf[keys].to_numpy(dtype=object)
        change = np.ones(n, dtype=bool)
        if n > 1:
            change[1:] = (karr[1:] != karr[:-1]).any(axis=1)
        starts = np.flatnonzero(change)
        first_key, last_start = tuple(karr[0]), int(starts[-1])
        if open_chunks and first_key != open_key:
            ready.extend(open_chunks)
            ready_rows += sum(len(c) for c in open_chunks)
            open_chunks = []
        if len(starts) == 1:
            open_chunks.append(pdf)
            open_key = first_key
        else:
            head_end = int(starts[1])
            if open_chunks:
                open_chunks.append(pdf.iloc[:head_end])
                ready.extend(open_chunks)
                ready_rows += sum(len(c) for c in open_chunks)
                body = pdf.iloc[head_end:last_start]
            else:
                body = pdf.iloc[:last_start]
            if len(body):
                ready.append(body)
                ready_rows += len(body)
            open_chunks = [pdf.iloc[last_start:]]
            open_key = tuple(karr[last_start])
        if ready_rows >= min_rows:
            yield pd.concat(ready, ignore_index=True)
            ready, ready_rows = [], 0
    ready.extend(open_chunks)
    if ready:
        yield pd.concat(ready, ignore_index=True)


def group_batch_map(df: DataFrame, keys: Sequence[str],
                    fn: Callable[[pd.DataFrame], pd.DataFrame],
                    schema: T.StructType | str, order: Sequence[str] = ()) -> DataFrame:
    """``fn(rows)`` on batches that each hold whole groups of ``keys``.

    The function sees every row of a group in the same call and computes per
    group with pandas (``groupby``), paying Python overhead per batch, not per group.
    """
    keys = list(keys)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in iter_group_batches(batches, keys):
            out = fn(rows)
            if out is not None and len(out):
                yield out

    return (df.repartition(*[F.col(k) for k in keys])
            .sortWithinPartitions(*keys, *order)
            .mapInPandas(run, schema))


def keep_where(df: DataFrame, predicate: Callable[..., pd.Series], *cols: str) -> DataFrame:
    """Rows for which the user predicate (on batches) is true."""
    return df.where(F.pandas_udf(predicate, T.BooleanType())(*cols))


def key_by(df: DataFrame, key_fn: Callable[..., pd.Series], *cols: str,
           out: str = "key", key_type: T.DataType | str = T.StringType()) -> DataFrame:
    """Add a key computed by the user's key function, ready for ``groupBy``."""
    return df.withColumn(out, F.pandas_udf(key_fn, key_type)(*cols))


def flat_map(df: DataFrame, fn: Callable[[dict], Iterable[tuple]],
             schema: T.StructType) -> DataFrame:
    """``fn(row)`` yields any number of output tuples per input row."""
    names = schema.fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = [t for rec in pdf.to_dict("records") for t in fn(rec)]
            yield pd.DataFrame.from_records(rows, columns=names)

    return df.mapInPandas(run, schema)


@F.udtf(returnType="pos int, value string")
class FieldRows:
    """A table function: one row per argument, with its place and its text (``null`` for null)."""

    def eval(self, *fields: object) -> Iterator[tuple[int, str]]:
        for i, field in enumerate(fields):
            yield i, "null" if field is None else str(field)


def register_table_functions(spark: SparkSession) -> None:
    """Make ``field_rows(a, b, ...)`` callable in SQL, as in ``FROM t, LATERAL field_rows(t.a, t.b)``."""
    spark.udtf.register("field_rows", FieldRows)


class RichFunction(Protocol):
    def open(self, partition_id: int, attempt: int) -> None: ...
    def map(self, batch: pd.DataFrame) -> pd.DataFrame: ...
    def close(self) -> None: ...


def rich_map(df: DataFrame, factory: Callable[[], RichFunction],
             schema: T.StructType | str) -> DataFrame:
    """Run a user function built once per task: ``open`` with the task's
    partition id and attempt number, ``map`` per batch, ``close`` at the end
    (also when the task fails)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        fn = factory()
        fn.open(ctx.partitionId() if ctx else 0, ctx.attemptNumber() if ctx else 0)
        try:
            for pdf in batches:
                yield fn.map(pdf)
        finally:
            fn.close()

    return df.mapInPandas(run, schema)


class AggregateFunction(Protocol):
    def create(self) -> Any: ...
    def add(self, acc: Any, row: dict) -> Any: ...
    def merge(self, a: Any, b: Any) -> Any: ...
    def result(self, acc: Any) -> tuple: ...


def aggregate(df: DataFrame, keys: Sequence[str], fn: AggregateFunction,
              result_schema: T.StructType, held_keys: int = 50_000) -> DataFrame:
    """Aggregate each key's rows with the user's accumulator functions.

    Each task folds its rows into one accumulator per key (``create``,
    ``add``); only those partial accumulators are shuffled, and each key's
    partials are merged (``merge``) and finished (``result``). A hot key
    therefore sends a few small values per task, not its rows. A task that holds
    ``held_keys`` accumulators sends them on and starts afresh, which bounds its
    memory; how often that happens does not change the result.
    """
    keys = list(keys)
    key_fields = [df.schema[k] for k in keys]
    partial_schema = T.StructType(key_fields + [T.StructField("__acc", T.BinaryType())])

    def packed(accs: dict[tuple, Any]) -> pd.DataFrame:
        return pd.DataFrame.from_records([(*k, pickle.dumps(acc)) for k, acc in accs.items()],
                                         columns=keys + ["__acc"])

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict[tuple, Any] = {}
        for pdf in batches:
            for rec in pdf.to_dict("records"):
                k = tuple(rec[c] for c in keys)
                acc = accs.get(k)
                accs[k] = fn.add(fn.create() if acc is None else acc, rec)
                if len(accs) >= held_keys:
                    yield packed(accs)
                    accs = {}
        yield packed(accs)

    out_schema = T.StructType(key_fields + list(result_schema.fields))

    names = out_schema.fieldNames()

    def finish(rows: pd.DataFrame) -> pd.DataFrame:
        out, cur, acc = [], None, None
        for rec in zip(*[rows[k] for k in keys], rows["__acc"]):
            key, part = tuple(rec[:-1]), pickle.loads(rec[-1])
            if key != cur:
                if cur is not None:
                    out.append((*cur, *fn.result(acc)))
                cur, acc = key, part
            else:
                acc = fn.merge(acc, part)
        if cur is not None:
            out.append((*cur, *fn.result(acc)))
        return pd.DataFrame.from_records(out, columns=names)

    return group_batch_map(df.mapInPandas(partials, partial_schema), keys, finish, out_schema)


def process_windows_batched(df: DataFrame, keys: Sequence[str], ts: str, size: str | int,
                            fn: Callable[[pd.DataFrame], pd.DataFrame],
                            schema: T.StructType | str, slide: str | int | None = None) -> DataFrame:
    """``fn(rows)`` on batches of complete windows, with ``window_start_ms`` and
    ``window_end_ms`` columns beside the keys; it returns the results of all of them."""
    keys = list(keys)
    w = time_window(ts, parse_duration_ms(size), slide)
    staged = (df.where(F.col(ts).isNotNull())
              .withColumn("__w", w)
              .withColumns({"window_start_ms": F.unix_millis("__w.start"),
                            "window_end_ms": F.unix_millis("__w.end")})
              .drop("__w"))
    return group_batch_map(staged, keys + ["window_start_ms", "window_end_ms"], fn, schema)


def cogroup_batched(left: DataFrame, right: DataFrame, keys: Sequence[str],
                    fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
                    schema: T.StructType | str) -> DataFrame:
    """``fn(left_rows, right_rows)`` gets both sides' complete groups for a batch of
    keys present on either side."""
    keys = list(keys)
    lcols, rcols = left.columns, right.columns
    both = (left.withColumn("__side", F.lit(0))
            .unionByName(right.withColumn("__side", F.lit(1)), allowMissingColumns=True))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        side = rows["__side"].to_numpy()
        return fn(rows.loc[side == 0, lcols], rows.loc[side == 1, rcols])

    return group_batch_map(both, keys, run, schema, order=["__side"])
