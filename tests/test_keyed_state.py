"""Keyed state on streams gives the rows of the batch forms, with files landing out of order and a restart between them."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from eventide.plans import text_jobs, window_jobs
from eventide.sources.tables import SCHEMAS
from eventide.streaming import jobs, keyed_state

from .compare import diff, spark_rows
from .test_streaming import DRAIN, land, publish

FILES = 4


@pytest.fixture(autouse=True)
def few_partitions(spark):
    keys = "spark.sql.shuffle.partitions", "spark.sql.streaming.stateStore.providerClass", "spark.sql.parquet.outputTimestampType"
    before = {key: spark.conf.get(key, None) for key in keys}
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run(spark, tmp_path, rows, table, order, later, start):
    """Write ``rows`` as a table and stream it in four files, each pair of them in the wrong order, with
    a restart between the pairs. ``later`` is a made-up row far behind the others, which lets them all go."""
    base, landing = tmp_path / "base", tmp_path / "landing"
    base.mkdir()
    landing.mkdir()
    whole = str(base / f"{table}.parquet")
    rows.orderBy(order).coalesce(1).write.parquet(f"{whole}.parts")
    part = next(str(p) for p in (base / f"{table}.parquet.parts").glob("*.parquet"))
    os.link(part, whole)
    files = land(whole, str(landing), table, FILES)
    for some in ((1, 0), (3, 2)):
        for i in some:
            publish(files[i])
            start(str(landing), -(-rows.count() // FILES) * 2 + 1).awaitTermination()
    spark.createDataFrame([later], SCHEMAS[table]).coalesce(1).write.parquet(f"{landing}/{table}-later.parquet")
    start(str(landing), -(-rows.count() // FILES) * 2 + 1).awaitTermination()
    return str(base), spark.read.parquet(str(tmp_path / "out"))


def same(found, expected):
    found, expected = spark_rows(found.select(expected.columns)), spark_rows(expected)
    assert found == expected, diff(found, expected)


def test_records_are_traced_in_order(spark, data_root, tmp_path):
    students = spark.read.schema(SCHEMAS["student_records"]).parquet(f"{data_root}/odd/student_records.parquet").where("seq < 800")
    base, found = run(spark, tmp_path, students, "student_records", "seq", (10**6, -1, "later", 1), lambda landing, disorder:
                      jobs.record_trace_stream(spark, landing, disorder, str(tmp_path / "out"), str(tmp_path / "checkpoint"), DRAIN))
    same(found, text_jobs.state_previous_value(spark, base))
    same(found, text_jobs.state_running_sum(spark, base))
    same(found.select("seq", "age_max"), text_jobs.running_max_age(spark, base).select("seq", "age_max"))
    same(found.select("seq", "age_min"), text_jobs.running_min_age(spark, base).select("seq", "age_min"))
    stored = F.when(F.col("seen_before"), F.concat(F.lit("mapState-"), F.col("age").cast("string")))
    same(found.where("age is not null").withColumn("stored", stored), text_jobs.state_seen_before(spark, base))


def test_words_are_counted_in_order(spark, tmp_path):
    # made-up lines
    lines = [(i, "a.txt", i, text) for i, text in enumerate(["to be or not", "", "to  be", "be be be", "or", "not to", "a b", "to"])]
    rows = spark.createDataFrame(lines, SCHEMAS["text_lines"])
    base, found = run(spark, tmp_path, rows, "text_lines", "line_id", (10**6, "b.txt", 1, "later"), lambda landing, disorder:
                      jobs.word_trace_stream(spark, landing, disorder, str(tmp_path / "out"), str(tmp_path / "checkpoint"), DRAIN))
    same(found, text_jobs.word_count_running(spark, base))


@pytest.mark.parametrize("size, slide, whole", [(100, 10, False), (20, 20, True)])
def test_count_windows(spark, data_root, tmp_path, size, slide, whole):
    clicks = (spark.read.schema(SCHEMAS["click_events"]).parquet(f"{data_root}/odd/click_events.parquet")
              .where("seq < 4000 and user_name < 'd'"))
    later = (10**6, "later", "/", dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1))
    base, found = run(spark, tmp_path, clicks, "click_events", "seq", later, lambda landing, _: jobs.count_windows_stream(
        spark, landing, size, slide, 4000, str(tmp_path / "out"), str(tmp_path / "checkpoint"), DRAIN, whole))
    if whole:
        expected = window_jobs.windows.count_window_tumbling(clicks, "user_name", size)
        found = found.withColumn("block", (F.col("k") / size - 1).cast("long"))
    else:
        expected = window_jobs.count_window_sliding(spark, base)
    assert expected.count() > 5
    same(found, expected)


def test_sessions_join_when_late_clicks_close_a_gap(spark, data_root, tmp_path):
    clicks = (spark.read.schema(SCHEMAS["click_events"]).parquet(f"{data_root}/odd/click_events.parquet").where("seq < 5000"))
    far = dt.datetime(2030, 1, 1)
    base, found = run(spark, tmp_path, clicks, "click_events", F.xxhash64("seq"), (10**6, "later", "/", far, far), lambda landing, _:
                      jobs.user_sessions_stream(spark, landing, "5 minutes", "10 days", str(tmp_path / "out"), str(tmp_path / "checkpoint"), DRAIN))
    expected = window_jobs.windows.sessions(clicks, "user_name", "ts", "5 minutes")
    assert expected.agg(F.max("clicks")).first()[0] > 3
    same(found, expected)


def test_a_window_is_a_multiple_of_its_slide():
    with pytest.raises(ValueError):
        keyed_state.CountWindows(100, 30)
