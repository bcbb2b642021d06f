"""Streaming jobs: results equal the batch forms, across stops and restarts.

Input is split into files that land in a folder in steps; each run drains what
has landed (``availableNow``) and stops, then more files land and the job is
started again from the same checkpoint.
"""

from __future__ import annotations

import os
import time
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventide.operators import transforms, windows
from eventide.sinks import files
from eventide.sources.tables import CLICK_EVENTS, read_table
from eventide.streaming import jobs as sj

DRAIN = {"availableNow": True}


def land(table_file: str, landing: str, name: str, parts: int) -> list[str]:
    """Split one Parquet table into ``parts`` files named ``name-<i>.parquet``."""
    table = pq.read_table(table_file)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(landing, f"{name}-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path + ".tmp")
        paths.append(path)
    return paths


def publish(path: str) -> None:
    os.rename(path + ".tmp", path)


def drain(queries) -> None:
    for query in queries:
        query.awaitTermination()


def run_until(query, done, seconds: int = 120) -> None:
    """Let a query that never ends by itself run until ``done()``, then stop it."""
    end = time.monotonic() + seconds
    while query.isActive and not done() and time.monotonic() < end:
        time.sleep(0.5)
    error = query.exception()
    query.stop()
    assert error is None, error


def bag(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture()
def folders(tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    return str(landing), str(tmp_path / "out"), str(tmp_path / "checkpoint")


def test_checkpointed_copy_survives_restarts(spark, data_root, folders):
    landing, out, ckpt = folders
    src = os.path.join(data_root, "odd", "click_events.parquet")
    paths = land(src, landing, "click_events", 3)
    publish(paths[0])
    sj.checkpointed_copy(spark, landing, "click_events", out, ckpt, DRAIN).awaitTermination()
    publish(paths[1])
    sj.checkpointed_copy(spark, landing, "click_events", out, ckpt, DRAIN).awaitTermination()
    # a run with nothing new writes nothing
    sj.checkpointed_copy(spark, landing, "click_events", out, ckpt, DRAIN).awaitTermination()
    publish(paths[2])
    sj.checkpointed_copy(spark, landing, "click_events", out, ckpt, DRAIN).awaitTermination()
    got = spark.read.schema(CLICK_EVENTS).parquet(out)
    want = spark.read.parquet(src)
    cols = ["seq", "user_name", "url", "ts", "arrival_ts"]
    assert bag(got, cols) == bag(want, cols)


def test_click_log_ingest_stream_quarantines(spark, data_root, folders):
    landing, out, ckpt = folders
    src = os.path.join(data_root, "odd", "raw_log_lines.parquet")
    paths = land(src, landing, "raw_log_lines", 2)
    clicks_out, bad_out = out + "/clicks", out + "/quarantine"
    for p in paths:
        publish(p)
        drain(sj.click_log_ingest(spark, landing, clicks_out, bad_out, ckpt, DRAIN, max_files_per_trigger=1))
    batch = transforms.parse_click_log(read_table(spark, os.path.join(data_root, "odd"), "raw_log_lines"),
                                       keep=("seq", "arrival_ts"))
    good = spark.read.schema(sj.PARSED_CLICKS).parquet(clicks_out)
    bad = spark.read.schema(sj.QUARANTINED).parquet(bad_out)
    cols = ["seq", "user_name", "url", "ts"]
    assert bag(good, cols) == bag(batch.where(F.col("error").isNull()), cols)
    assert bag(bad, ["seq", "error"]) == bag(batch.where(F.col("error").isNotNull()), ["seq", "error"])


def test_url_view_counts_upsert_across_restarts(spark, data_root, folders):
    landing, out, ckpt = folders
    src = os.path.join(data_root, "odd", "click_events.parquet")
    paths = land(src, landing, "click_events", 3)
    for p in paths:
        publish(p)
        sj.url_view_counts_upsert(spark, landing, "10 seconds", out, ckpt, DRAIN).awaitTermination()
    got = sj.read_keyed_table(spark, out, ["url", "window_start_ms"], sj.URL_COUNTS)
    want = windows.url_views(spark.read.parquet(src), "10 seconds")
    cols = ["url", "window_start_ms", "window_end_ms", "visit_count"]
    assert bag(got, cols) == bag(want, cols)


def test_word_count_stream_across_restarts(spark, data_root, folders):
    landing, out, ckpt = folders
    src = os.path.join(data_root, "odd", "text_lines.parquet")
    for p in land(src, landing, "text_lines", 2):
        publish(p)
        sj.word_count_stream(spark, landing, out, ckpt, DRAIN).awaitTermination()
    got = sj.read_keyed_table(spark, out, ["word"], sj.WORD_COUNTS)
    want = transforms.word_count(spark.read.parquet(src))
    assert bag(got, ["word", "n"]) == bag(want, ["word", "n"])


def test_sliding_url_views_stream_equals_batch(spark, data_root, folders, tmp_path):
    landing, out, ckpt = folders
    src = os.path.join(data_root, "sf0.001", "click_events.parquet")
    publish(land(src, landing, "click_events", 1)[0])
    # Two far-future clicks, in later files, move the watermark past every
    # real window so the last ones are emitted; their own windows stay open.
    far = spark.createDataFrame([(10**9 + i, "closer", "/end", None, None) for i in range(2)], CLICK_EVENTS)
    far = far.withColumn("ts", F.timestamp_millis(F.lit(4_000_000_000_000)))
    far = far.withColumn("arrival_ts", F.col("ts"))
    for i in range(2):
        path = str(tmp_path / f"far{i}")
        far.where(F.col("seq") == 10**9 + i).coalesce(1).write.parquet(path)
        part = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
        os.rename(os.path.join(path, part), os.path.join(landing, f"click_events-far{i}.parquet"))
    q = sj.url_views_stream(spark, landing, "10 seconds", "2 seconds", "2 hours", out, ckpt,
                            trigger=DRAIN)
    q.awaitTermination()
    got = spark.read.parquet(out).where(F.col("url") != "/end")
    want = windows.url_views(spark.read.parquet(src), "10 seconds", "2 seconds")
    cols = ["url", "visit_count", "window_start_ms", "window_end_ms"]
    assert bag(got, cols) == bag(want, cols)


def test_running_click_count_stream_across_restarts(spark, data_root, folders):
    landing, out, ckpt = folders
    src = os.path.join(data_root, "odd", "click_events.parquet")
    for p in land(src, landing, "click_events", 2):
        publish(p)
        sj.running_click_count_stream(spark, landing, out, ckpt, DRAIN).awaitTermination()
    got = sj.read_keyed_table(spark, out, ["user_name"], sj.CLICK_COUNTS)
    want = spark.read.parquet(src).groupBy("user_name").count()
    assert bag(got, ["user_name", "n"]) == bag(want, ["user_name", "count"])


def test_routed_stream_writes_one_folder_per_route(spark, data_root, folders):
    landing, out, ckpt = folders
    src = os.path.join(data_root, "odd", "click_events.parquet")
    publish(land(src, landing, "click_events", 1)[0])
    sj.routed_clicks_stream(spark, landing, {"a": "crawler_q7", "b": "uptime_probe"}, out, ckpt,
                            DRAIN).awaitTermination()
    clicks = spark.read.parquet(src)
    for name, cond in [("a", F.col("user_name") == "crawler_q7"), ("b", F.col("user_name") == "uptime_probe")]:
        assert spark.read.parquet(f"{out}/route={name}").count() == clicks.where(cond).count()
    assert spark.read.parquet(out).count() == clicks.count()


def test_reconciliation_stream_equals_batch(spark, data_root, folders, tmp_path):
    from eventide.operators.joins import reconcile
    landing, out, ckpt = folders
    base = os.path.join(data_root, "sf0.001")
    for name in ("app_payments", "third_party_payments"):
        publish(land(os.path.join(base, f"{name}.parquet"), landing, name, 1)[0])
    # A far-future payment on each feed, in later files, moves both watermarks
    # past every real payment so the unmatched ones are written.
    for i, name in enumerate(["app_payments", "third_party_payments"]):
        cols = ["seq", "order_id", "channel"] + (["status"] if i else []) + ["ts"]
        far = spark.read.parquet(os.path.join(base, f"{name}.parquet")).limit(1).select(*cols)
        far = far.withColumn("seq", F.lit(-1).cast("long")).withColumn("order_id", F.lit("__closer__"))
        far = far.withColumn("ts", F.timestamp_millis(F.lit(4_000_000_000_000)))
        path = str(tmp_path / f"far_{name}")
        far.coalesce(1).write.parquet(path)
        part = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
        os.rename(os.path.join(path, part), os.path.join(landing, f"{name}-far.parquet"))
    sj.reconciliation_stream(spark, landing, "5 seconds", "10 minutes", out, ckpt, DRAIN).awaitTermination()
    got = spark.read.schema(sj.RECONCILED).parquet(out).where(
        F.col("order_id").isNull() | (F.col("order_id") != "__closer__"))
    app = spark.read.parquet(os.path.join(base, "app_payments.parquet"))
    third = spark.read.parquet(os.path.join(base, "third_party_payments.parquet"))
    want = reconcile(app, third, "5 seconds")
    cols = ["order_id", "app_seq", "third_seq", "status"]
    assert bag(got, cols) == bag(want, cols)


def test_lateness_stream_tags_like_the_batch_form(spark, folders, tmp_path):
    landing, out, ckpt = folders
    lines = ["Mary ./home 1000", "Bob ./home 9000", "Mary ./home 12000", "Bob ./home 8000",
             "Mary ./cart 71999", "Bob ./home 7000", "Mary ./cart 72000", "Bob ./home 6000"]
    for i, line in enumerate(lines):
        df = spark.createDataFrame([(i, None, line)], "seq long, arrival_ts timestamp, line string")
        part = str(tmp_path / f"part{i}")
        df.coalesce(1).write.parquet(part)
        name = [f for f in os.listdir(part) if f.endswith(".parquet")][0]
        os.rename(os.path.join(part, name), os.path.join(landing, f"raw_log_lines-{i:03d}.parquet"))
    clicks_dir, bad_dir = out + "/clicks", out + "/bad"
    drain(sj.click_log_ingest(spark, landing, clicks_dir, bad_dir, ckpt + "/ingest", DRAIN,
                              max_files_per_trigger=1))
    counts, late = out + "/counts", out + "/late"
    query = sj.url_views_lateness_stream(spark, clicks_dir, "10 seconds", "2 seconds", "60 seconds", counts, late,
                                         ckpt + "/late", {"processingTime": "0 seconds"}, max_files_per_trigger=1)

    def windows_kept() -> int | None:
        progress = query.lastProgress
        read = sum(p.numInputRows for p in query.recentProgress)
        return progress.stateOperators[0].numRowsTotal if read == len(lines) else None

    # The window of the first clicks leaves the state, though its late row came before that.
    run_until(query, lambda: windows_kept() == 2)
    assert windows_kept() == 2
    got = sj.read_keyed_table(spark, counts, ["url", "window_start_ms"], sj.URL_COUNTS)
    assert bag(got, ["url", "window_start_ms", "visit_count"]) == Counter(
        {("./home", 0, 4): 1, ("./home", 10000, 1): 1, ("./cart", 70000, 2): 1})
    assert [r.seq for r in sj.read_batches(spark, late, sj.LATE_ROWS).collect()] == [7]


def test_union_of_two_click_streams_keeps_every_row(spark, data_root, tmp_path):
    from eventide.plans import click_jobs
    base = os.path.join(data_root, "odd")
    a, b = tmp_path / "a", tmp_path / "b"
    a.mkdir(), b.mkdir()
    publish(land(os.path.join(base, "click_events.parquet"), str(a), "click_events", 1)[0])
    publish(land(os.path.join(base, "raw_log_lines.parquet"), str(b), "raw_log_lines", 1)[0])
    out = str(tmp_path / "out")
    sj.union_click_streams(spark, str(a), str(b), "1 hour", out, str(tmp_path / "ckpt"),
                           DRAIN).awaitTermination()
    got = spark.read.schema(sj.UNION_CLICKS).parquet(out)
    cols = ["source", "seq", "user_name", "url", "ts"]
    assert bag(got, cols) == bag(click_jobs.union_click_sources(spark, base), cols)


def test_event_time_timers_stream_fires_every_timer(spark, data_root, tmp_path):
    from eventide.operators import lateness
    base = os.path.join(data_root, "sf0.001")
    landing = tmp_path / "landing"
    landing.mkdir()
    for path in land(os.path.join(base, "click_events.parquet"), str(landing), "click_events", 3):
        publish(path)
    # Two far-future clicks in later files move the watermark past every timer.
    far = spark.createDataFrame([(10**9 + i, "closer", "/end", None, None) for i in range(2)], CLICK_EVENTS)
    far = far.withColumn("ts", F.timestamp_millis(F.lit(4_000_000_000_000))).withColumn("arrival_ts", F.col("ts"))
    for i in range(2):
        path = str(tmp_path / f"far{i}")
        far.where(F.col("seq") == 10**9 + i).coalesce(1).write.parquet(path)
        part = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
        os.rename(os.path.join(path, part), os.path.join(str(landing), f"click_events-far{i}.parquet"))
    out = str(tmp_path / "out")
    want = lateness.event_time_timers(spark.read.parquet(os.path.join(base, "click_events.parquet")),
                                      "user_name", "10 seconds")
    timers = Counter((r.user_name, round(r.timer_ts.timestamp() * 1000)) for r in want.collect())
    query = sj.event_time_timers_stream(spark, str(landing), "10 seconds", out, str(tmp_path / "ckpt"),
                                        {"processingTime": "0 seconds"}, max_files_per_trigger=1)

    def fired():
        return spark.read.schema(sj.FIRED_TIMERS).parquet(out).where(F.col("user_name") != "closer")

    run_until(query, lambda: os.path.exists(out + "/_spark_metadata/0") and fired().count() >= len(timers))
    assert all(r.watermark_ms >= r.timer_ms for r in fired().collect())
    assert bag(fired(), ["user_name", "timer_ms"]) == timers


def test_interval_join_stream_equals_batch(spark, data_root, tmp_path):
    from eventide.plans import order_jobs
    base = os.path.join(data_root, "sf0.01")
    landing = tmp_path / "landing"
    landing.mkdir()
    for name in ("web_orders", "click_events"):
        for p in land(os.path.join(base, f"{name}.parquet"), str(landing), name, 2):
            publish(p)
    out = str(tmp_path / "out")
    sj.order_click_interval_join_stream(spark, str(landing), "-5 seconds", "10 seconds", "2 hours",
                                        out, str(tmp_path / "ckpt"), DRAIN).awaitTermination()
    got = spark.read.schema(sj.ORDER_CLICK_PAIRS).parquet(out)
    cols = [f.name for f in sj.ORDER_CLICK_PAIRS.fields]
    assert bag(got, cols) == bag(order_jobs.order_click_interval_join(spark, base), cols)


def test_cogroup_stream_equals_batch(spark, data_root, tmp_path):
    from eventide.plans import order_jobs
    base = os.path.join(data_root, "sf0.001")
    landing = tmp_path / "landing"
    landing.mkdir()
    for name in ("web_orders", "click_events"):
        publish(land(os.path.join(base, f"{name}.parquet"), str(landing), name, 1)[0])
    # A far-future row on each feed, in later files, closes every real window.
    for name, cols in (("web_orders", ["seq", "order_id", "user_name", "ts"]),
                       ("click_events", ["seq", "user_name", "url", "ts", "arrival_ts"])):
        far = spark.read.parquet(os.path.join(base, f"{name}.parquet")).limit(1).select(*cols)
        far = (far.withColumn("user_name", F.lit("closer"))
               .withColumn("ts", F.timestamp_millis(F.lit(4_000_000_000_000))))
        path = str(tmp_path / f"far_{name}")
        far.coalesce(1).write.parquet(path)
        part = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
        os.rename(os.path.join(path, part), os.path.join(str(landing), f"{name}-far.parquet"))
    out = str(tmp_path / "out")
    sj.order_click_cogroup_stream(spark, str(landing), "10 seconds", "1 hour", out,
                                  str(tmp_path / "ckpt"), DRAIN).awaitTermination()
    got = spark.read.schema(sj.COGROUPED).parquet(out).where(F.col("user_name") != "closer")
    cols = ["user_name", "window_start", "order_ids", "click_seqs"]
    norm = lambda df: Counter((r[0], r[1], tuple(r[2]), tuple(r[3])) for r in df.select(*cols).collect())
    assert norm(got) == norm(order_jobs.order_click_cogroup(spark, base))


def test_running_leader_stream_matches_batch_end(spark, data_root, folders):
    from eventide.plans import text_jobs
    landing, out, ckpt = folders
    base = os.path.join(data_root, "odd")
    for p in land(os.path.join(base, "student_records.parquet"), landing, "student_records", 3):
        publish(p)
        sj.running_leader_stream(spark, landing, out, ckpt, DRAIN).awaitTermination()
    got = sj.read_leader(spark, out).collect()[0]
    last = text_jobs.running_leader(spark, base).orderBy(F.desc("seq")).limit(1).collect()[0]
    assert (got.leader_id, got.leader_count) == (last.leader_id, last.leader_count)


def test_clicks_roll_into_text_by_hour_and_tables_by_date(spark, data_root, folders):
    landing, out, ckpt = folders
    src = os.path.join(data_root, "odd", "click_events.parquet")
    for path in land(src, landing, "click_events", 3):
        publish(path)
        drain([sj.rolling_text_stream(spark, landing, f"{out}/text", f"{ckpt}/text", DRAIN, max_records_per_file=50),
               sj.clicks_by_date_stream(spark, landing, f"{out}/dates", f"{ckpt}/dates", DRAIN)])
    clicks = read_table(spark, os.path.dirname(src), "click_events")
    assert bag(files.read_rolling_text(spark, f"{out}/text"), ["bucket", "line"]) == bag(files.rolling_text_rows(clicks), ["bucket", "line"])
    most = spark.read.text(f"{out}/text").groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    assert most == 50
    back = files.read_parquet_by_date(spark, f"{out}/dates", CLICK_EVENTS)
    assert bag(back, back.columns) == bag(files.with_event_date(clicks), back.columns)
