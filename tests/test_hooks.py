"""User functions and storage: once-per-task calls, bounded accumulators, database
batches and the removal of written stages."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import types as T
from pyspark.sql.readwriter import DataFrameWriter

from eventide import session
from eventide.operators import udfs
from eventide.sinks import services


def test_rich_map_opens_and_closes_once_per_task(spark, tmp_path):
    log = str(tmp_path)

    class Logged:
        def open(self, partition_id, attempt):
            self.name = f"{partition_id}-{attempt}"
            self.note("open")

        def note(self, event):
            with open(os.path.join(log, self.name), "a", encoding="utf-8") as f:
                f.write(event + " ")

        def map(self, batch):
            self.note("map")
            return batch

        def close(self):
            self.note("close")

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        rows = udfs.rich_map(spark.range(0, 1000, 1, 4), Logged, "id long").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(rows) == 1000
    calls = {name: (tmp_path / name).read_text().split() for name in os.listdir(log)}
    assert sorted(calls) == ["0-0", "1-0", "2-0", "3-0"]
    for events in calls.values():
        assert (events[0], events[-1]) == ("open", "close")
        assert Counter(events)["open"] == Counter(events)["close"] == 1
        assert Counter(events)["map"] > 1


def test_aggregate_does_not_depend_on_held_keys(spark):
    class Total:
        def create(self):
            return 0

        def add(self, acc, row):
            return acc + row["id"]

        def merge(self, a, b):
            return a + b

        def result(self, acc):
            return (acc,)

    rows = spark.range(0, 2000, 1, 3).selectExpr("id % 37 AS k", "id")
    schema = T.StructType([T.StructField("total", T.LongType())])
    want = {k: sum(range(k, 2000, 37)) for k in range(37)}
    for held in (1, 5, 50_000):
        got = udfs.aggregate(rows, ["k"], Total(), schema, held_keys=held).collect()
        assert {r.k: r.total for r in got} == want
        assert len(got) == 37


def test_database_batch_is_staged_then_moved_once(spark, monkeypatch):
    steps = []
    monkeypatch.setattr(DataFrameWriter, "jdbc",
                        lambda self, url, table, mode=None, properties=None: steps.append((table, mode)))
    write = services.jdbc_batch_writer("jdbc:made-up", "clicks", {}, "progress", steps.append)
    write(spark.createDataFrame([("Mary", "./home")], "user_name string, url string"), 7)
    staged, moved = steps
    assert staged == ("clicks_staging", "overwrite")
    new = "NOT EXISTS (SELECT 1 FROM progress WHERE batch_id = 7)"
    assert moved == [f"INSERT INTO clicks (user_name, url) SELECT user_name, url FROM clicks_staging WHERE {new}",
                     f"INSERT INTO progress (batch_id) SELECT 7 WHERE {new}"]


def test_stages_are_removed(spark, monkeypatch):
    monkeypatch.setattr(session, "_stages", [])
    stage = session.materialize(spark.range(5))
    folder = os.path.dirname(stage.inputFiles()[0].removeprefix("file://"))
    assert stage.count() == 5 and os.path.isdir(folder)
    assert session.remove_stages(spark) == 1
    assert not os.path.exists(folder) and os.path.isdir(os.path.dirname(folder))
    assert session.remove_stages(spark) == 0
