"""Per-key state on streams whose rows arrive out of order.

Steps here see each key's rows in the order of a column (``seq``) even if files land in
another order. Rows wait in state until the stream is ``disorder`` positions past them, and
are then taken in order, so the output has the same rows as the batch forms in
:mod:`eventide.operators.running` and :mod:`eventide.operators.windows`. The last
``disorder`` positions stay in state until later rows arrive. Spark drops rows that come
more than ``disorder`` positions late.

A step is a subclass of :class:`OrderedSteps`. Its state lives in Spark's state store
(RocksDB), so a stopped query resumes from its checkpoint.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class OrderedSteps(StatefulProcessor):
    """Takes the rows of a key in order. Subclasses set ``columns`` (a DDL schema of what they read,
    besides the key and ``seq``) and ``output`` (of what they return) and define ``start`` and ``take``."""

    columns: str
    output: str

    def start(self, handle: StatefulProcessorHandle) -> None:
        """Get the state variables."""
        raise NotImplementedError

    def take(self, key: tuple, rows: list[tuple]) -> list[tuple]:
        """Results for the key's next rows (``seq`` and ``columns``), which follow all rows taken before and are in order."""
        raise NotImplementedError

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", f"seq long, {self.columns}")
        self.wake_at = handle.getValueState("wake_at", "at long")
        self.start(handle)

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        fields = [c.split() for c in f"seq long, {self.columns}".split(", ")]
        new = []
        for some in rows:  # pandas turns whole numbers with nulls among them into fractions
            new += zip(*([None if pd.isna(v) else int(v) if kind in ("int", "long") else v for v in some[name]] for name, kind in fields))
        yield from self._release(key, new, timerValues.getCurrentWatermarkInMs() - 1)

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self.wake_at.clear()
        yield from self._release(key, [], timerValues.getCurrentWatermarkInMs() - 1)

    def _release(self, key: tuple, new: list[tuple], passed: int) -> Iterator[pd.DataFrame]:
        """Take all waiting rows up to ``passed``, keep the others and wake up when the next is due."""
        held = list(self.waiting.get())
        rows = sorted(held + new, key=lambda row: row[0])
        due = bisect_right(rows, passed, key=lambda row: row[0])
        if due:
            names = [c.split()[0] for c in self.output.split(", ")]
            yield pd.DataFrame(self.take(key, rows[:due]), columns=names, dtype=object)
        if due < len(rows):
            self.waiting.put(rows[due:])
            first = rows[due][0]
            if not self.wake_at.exists() or self.wake_at.get()[0] > first:
                self.handle.registerTimer(first + 1)
                self.wake_at.update((first,))
        elif held:
            self.waiting.clear()

    def close(self) -> None:
        """Nothing to close: all state belongs to Spark."""


def in_order(rows: DataFrame, key: str, steps: OrderedSteps, disorder: int) -> DataFrame:
    """Run ``steps`` on a stream for each ``key``; its ``seq`` (from 0) serves as event time in milliseconds."""
    rows.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    names = [c.split()[0] for c in steps.columns.split(", ")]
    timed = (rows.select(key, "seq", *names, F.timestamp_millis(F.col("seq") + 1).alias("position"))
             .withWatermark("position", f"{disorder} milliseconds"))
    return timed.groupBy(key).transformWithStateInPandas(steps, steps.output, "Append", "EventTime")


class RecordTrace(OrderedSteps):
    """After every record of an id: its previous age, the sums of ages before and after it, the
    smallest and largest age so far, and whether the id sent the same age before.

    Sums and extremes are one typed value; the ages seen are a map, which is read and written
    for the ages of the new records only.
    """

    columns = "age int"
    output = ("id long, seq long, age int, prev_age int, sum_before long, sum_after long, "
              "age_min int, age_max int, seen_before boolean")

    def start(self, handle: StatefulProcessorHandle) -> None:
        self.so_far = handle.getValueState("so_far", "prev_age int, total long, lowest int, highest int")
        self.ages = handle.getMapState("ages", "age int", "times long")

    def take(self, key: tuple, rows: list[tuple]) -> list[tuple]:
        previous, total, lowest, highest = self.so_far.get() if self.so_far.exists() else (None,) * 4
        times, out = {}, []
        for seq, age in rows:
            before, seen = total, None
            if age is not None:
                if age not in times:
                    times[age] = self.ages.getValue((age,))[0] if self.ages.containsKey((age,)) else 0
                seen = times[age] > 0
                times[age] += 1
                total = age + (total or 0)
                lowest, highest = (age, age) if lowest is None else (min(lowest, age), max(highest, age))
            out.append((key[0], seq, age, previous, before, total, lowest, highest, seen))
            previous = age
        for age, n in times.items():
            self.ages.updateValue((age,), (n,))
        self.so_far.update((previous, total, lowest, highest))
        return out


class Occurrences(OrderedSteps):
    """After every token of a word: how often the word has occurred so far. ``seq`` is the token's place in the stream."""

    columns = "line_id long, pos int"
    output = "word string, line_id long, pos int, n long"

    def start(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", "n long")

    def take(self, key: tuple, rows: list[tuple]) -> list[tuple]:
        before = self.count.get()[0] if self.count.exists() else 0
        self.count.update((before + len(rows),))
        return [(key[0], line_id, pos, before + i) for i, (_, line_id, pos) in enumerate(rows, 1)]


class CountWindows(OrderedSteps):
    """After every ``slide``-th row of a key, a result over its last ``size`` rows.

    Rows are folded into panes of ``slide`` rows. State holds the open pane and a ring of the
    last ``size / slide`` closed ones with their distinct values of one column, however many
    rows a key has. With ``whole`` only full windows give a result, so equal ``size`` and
    ``slide`` make tumbling count windows.
    """

    columns = "url string"
    output = "user_name string, k long, first_seq long, last_seq long, clicks long, urls long"
    PANE = "first_seq long, last_seq long, clicks long, urls array<string>"

    def __init__(self, size: int, slide: int, whole: bool = False) -> None:
        if size % slide:
            raise ValueError("size must be a multiple of slide")
        self.panes, self.slide, self.whole = size // slide, slide, whole

    def start(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", "n long")
        self.ring = handle.getListState("ring", self.PANE)

    def take(self, key: tuple, rows: list[tuple]) -> list[tuple]:
        n, out = self.count.get()[0] if self.count.exists() else 0, []
        ring = [(first, last, clicks, set(urls)) for first, last, clicks, urls in self.ring.get()]
        for seq, url in rows:
            if n % self.slide == 0:
                ring = [*ring[-self.panes + 1:], (seq, seq, 0, set())] if self.panes > 1 else [(seq, seq, 0, set())]
            first, _, clicks, urls = ring[-1]
            ring[-1] = (first, seq, clicks + 1, urls if url is None else urls | {url})
            n += 1
            if n % self.slide == 0 and (len(ring) == self.panes or not self.whole):
                out.append((key[0], n, ring[0][0], seq, sum(p[2] for p in ring), len(set().union(*(p[3] for p in ring)))))
        self.count.update((n,))
        self.ring.put([(first, last, clicks, sorted(urls)) for first, last, clicks, urls in ring])
        return out
