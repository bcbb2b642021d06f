"""Ordered per-key processing with user state and event-time timers, in batch.

:func:`keyed_process` is the batch form of a keyed process function. Rows are
hash-partitioned by key and sorted by ``(key, order)`` inside each partition,
then streamed through ``mapInPandas`` in Arrow batches: the processor sees one
key's rows in order, keeps its own state in Python, and is never handed a whole
group at once, so a hot key costs time but not memory.

Event-time timers fire against a ``watermark`` column computed beforehand for
the whole log (e.g. by :func:`eventide.operators.lateness.bounded_watermark`):
before a row is processed, every timer at or before that row's watermark fires,
and at the end of a key's rows the remaining timers fire (end of input).
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.time import epoch_ms, parse_duration_ms
from .scan import running


class KeyContext:
    """What a processor sees for the current key: its state and its timers."""

    def __init__(self, key: Any):
        self.key = key
        self.state: dict[str, Any] = {}
        self._timers: list[int] = []
        self._set: set[int] = set()
        self.watermark: int | None = None

    def register_timer(self, at: int) -> None:
        """One timer per key and time; registering it again does nothing."""
        if at not in self._set:
            self._set.add(at)
            heapq.heappush(self._timers, at)

    def due(self, watermark: int | None) -> Iterator[int]:
        while self._timers and (watermark is None or self._timers[0] <= watermark):
            at = heapq.heappop(self._timers)
            self._set.discard(at)
            yield at


class KeyedProcessor:
    """Base class of user processors; override what you need."""

    def open(self, ctx: KeyContext) -> None:
        """Called before a key's first row."""

    def process(self, row: dict, ctx: KeyContext) -> Iterable[tuple]:
        return ()

    def on_timer(self, at: int, ctx: KeyContext) -> Iterable[tuple]:
        return ()


def keyed_process(df: DataFrame, key: str, order: Sequence[str],
                  processor: Callable[[], KeyedProcessor], schema: T.StructType | str,
                  watermark: str | None = None) -> DataFrame:
    """Run ``processor`` over each key's rows in ``order``.

    Args:
        df: input rows; ``key`` must not be null.
        key: key column.
        order: ordering columns within a key.
        processor: factory of a :class:`KeyedProcessor`, called once per task.
        schema: schema of the tuples the processor yields.
        watermark: optional ``long`` column; timers at or before it fire before
            the row is processed.
    """
    order = list(order)
    sorted_rows = df.repartition(F.col(key)).sortWithinPartitions(key, *order)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        proc = processor()
        ctx: KeyContext | None = None
        out: list[tuple] = []

        def close_key() -> None:
            if ctx is not None:
                for at in ctx.due(None):
                    ctx.watermark = at
                    out.extend(proc.on_timer(at, ctx))

        for pdf in batches:
            for row in pdf.to_dict("records"):
                k = row[key]
                if ctx is None or k != ctx.key:
                    close_key()
                    ctx = KeyContext(k)
                    proc.open(ctx)
                wm = row.get(watermark) if watermark else None
                if wm is not None and not pd.isna(wm):
                    ctx.watermark = int(wm)
                    for at in ctx.due(int(wm)):
                        out.extend(proc.on_timer(at, ctx))
                out.extend(proc.process(row, ctx))
            if out:
                yield pd.DataFrame.from_records(out, columns=_names(schema))
                out.clear()
        close_key()
        if out:
            yield pd.DataFrame.from_records(out, columns=_names(schema))

    return sorted_rows.mapInPandas(run, schema)


def _names(schema: T.StructType | str) -> list[str]:
    if isinstance(schema, T.StructType):
        return schema.fieldNames()
    return [part.strip().split(" ")[0] for part in schema.split(",")]


class _AsWrittenReconciler(KeyedProcessor):
    """One waiting payment per side and order; a timer ``timeout`` after each
    waiting payment reports whatever is still waiting, on both sides; a repeat
    on one side overwrites; a match never looks at times or status."""

    def __init__(self, timeout_ms: int):
        self.timeout_ms = timeout_ms

    def process(self, row, ctx):
        side, other = ("app", "third") if row["__side"] == 0 else ("third", "app")
        waiting = ctx.state.get(other)
        if waiting is not None:
            ctx.state[other] = None
            app_seq, third_seq = (row["seq"], waiting) if side == "app" else (waiting, row["seq"])
            return [(ctx.key, int(app_seq), int(third_seq), "matched")]
        ctx.state[side] = row["seq"]
        ctx.register_timer(int(row["__ms"]) + self.timeout_ms)
        return ()

    def on_timer(self, at, ctx):
        out = []
        if ctx.state.get("app") is not None:
            out.append((ctx.key, int(ctx.state["app"]), None, "missing_third_party"))
        if ctx.state.get("third") is not None:
            out.append((ctx.key, None, int(ctx.state["third"]), "missing_app"))
        ctx.state["app"] = ctx.state["third"] = None
        return out


RECONCILE_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("app_seq", T.LongType()),
    T.StructField("third_seq", T.LongType()),
    T.StructField("status", T.StringType()),
])


def reconcile_as_written(app: DataFrame, third: DataFrame, timeout: str | int = 5000,
                         key: str = "order_id") -> DataFrame:
    """Reconciliation as a per-order state machine over both feeds merged in
    event-time order (then app before third party, then ``seq``), with the
    watermark at the largest earlier time minus 1 ms.

    Rows with a null order id cannot be keyed and are reported unmatched.
    """
    t = parse_duration_ms(timeout)
    merged = (app.select(key, "seq", "ts", F.lit(0).alias("__side"))
              .unionByName(third.select(key, "seq", "ts", F.lit(1).alias("__side")))
              .where(F.col("ts").isNotNull())
              .withColumn("__ms", epoch_ms("ts")))
    marked = running(merged, "__ms", {"__prev": ("max", F.col("__ms"))},
                     tiebreak=["__side", "seq"], inclusive=False, bits=10)
    marked = marked.withColumn("__wm", F.col("__prev") - 1)
    keyed = marked.where(F.col(key).isNotNull())
    result = keyed_process(keyed.select(key, "seq", "__side", "__ms", "__wm"), key,
                           ["__ms", "__side", "seq"], lambda: _AsWrittenReconciler(t),
                           RECONCILE_SCHEMA, watermark="__wm")
    unkeyed = marked.where(F.col(key).isNull()).select(
        F.col(key),
        F.when(F.col("__side") == 0, F.col("seq")).alias("app_seq"),
        F.when(F.col("__side") == 1, F.col("seq")).alias("third_seq"),
        F.when(F.col("__side") == 0, F.lit("missing_third_party"))
         .otherwise(F.lit("missing_app")).alias("status"))
    return result.unionByName(unkeyed)
