"""Sources: text lines, line streams, in-memory lists and seeded generators."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from eventide.operators.transforms import parse_click_log
from eventide.plans.click_jobs import checkpointed_click_ingest
from eventide.sources import generators
from eventide.sources.text import from_collection, read_line_stream, read_text_lines


def test_text_lines_and_line_stream(spark, tmp_path):
    path = tmp_path / "word.txt"
    path.write_text("hello world\nhello Scala\nSpark SQL", encoding="utf-8")
    assert [r.value for r in read_text_lines(spark, str(path)).collect()] == [
        "hello world", "hello Scala", "Spark SQL"]
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "a.txt").write_text("x y\n\nz\n", encoding="utf-8")
    q = (read_line_stream(spark, str(folder)).writeStream.format("memory").queryName("lines_probe")
         .option("checkpointLocation", str(tmp_path / "ckpt")).trigger(availableNow=True).start())
    q.awaitTermination()
    assert sorted(r.value for r in spark.sql("SELECT value FROM lines_probe").collect()) == ["", "x y", "z"]


def test_collection_keeps_list_order(spark):
    df = from_collection(spark, ["a", "b", "c"], "string")
    assert [(r.seq, r.value) for r in df.orderBy("seq").collect()] == [(0, "a"), (1, "b"), (2, "c")]
    s = from_collection(spark, [(1001, "Adam", 25)], "id int, name string, age int")
    assert s.columns == ["seq", "id", "name", "age"]


def test_generators_are_seeded_and_uniform(spark):
    a = generators.generate_clicks(spark, 20_000, seed=5, start_ms=0, partitions=4)
    b = generators.generate_clicks(spark, 20_000, seed=5, start_ms=0, partitions=7)
    assert Counter(tuple(r) for r in a.collect()) == Counter(tuple(r) for r in b.collect())
    users = Counter(r.user_name for r in a.collect())
    assert set(users) == set(generators.CLICK_USERS)
    assert all(abs(c - 5000) < 400 for c in users.values())
    s = generators.generate_students(spark, 1000, seed=1)
    assert {r.name for r in s.collect()} <= set(generators.STUDENT_NAMES)
    shards = generators.generate_sharded_range(spark, 8, 2)
    got = {sh: sorted(r.value for r in shards.where(F.col("shard") == sh).collect()) for sh in (0, 1)}
    assert got == {0: [2, 4, 6, 8], 1: [1, 3, 5, 7]}


def test_streams_read_tables_stored_as_folders(spark, data_root, scratch):
    """A table written by Spark is a folder of part files; a landing folder may hold both kinds."""
    source = spark.read.parquet(f"{data_root}/sf0.001/click_events.parquet")
    source.where("seq % 2 = 0").repartition(3).write.parquet(f"{scratch}/click_events.parquet")
    source.where("seq % 2 = 1").coalesce(1).write.parquet(f"{scratch}/click_events-2.parquet")
    copy = checkpointed_click_ingest(spark, scratch)
    assert copy.count() == source.count()
    assert copy.exceptAll(source.select(*copy.columns)).count() == 0


def test_log_times_at_the_limits_of_a_timestamp(spark):
    limit = 9_223_372_036_854_775
    lines = spark.createDataFrame([(i, f"u /a {ms}") for i, ms in enumerate((limit, limit + 1, -limit, -limit - 1))], "seq long, line string")
    assert [r.error for r in parse_click_log(lines).orderBy("seq").selectExpr("error", "unix_millis(ts)").collect()] == [None, "bad_millis", None, "bad_millis"]
