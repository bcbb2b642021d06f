"""Tables kept by streams equal their batch results however the input arrives: in
several files, out of order, with a stop and restart between them."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from eventide.plans import report_jobs
from eventide.plans.reference_sql import reference_sql
from eventide.streaming import jobs, live_tables

from .compare import diff, duckdb_rows, spark_rows
from .test_streaming import DRAIN, drain, land, publish


def each_start(data_root, tmp_path, start, *tables):
    """Land the tables in three files each, the last rows first, and run the job after each."""
    landing = tmp_path / "landing"
    landing.mkdir()
    base = os.path.join(data_root, "odd")
    files = [land(os.path.join(base, f"{t}.parquet"), str(landing), t, 3) for t in tables]
    for i in (2, 0, 1):
        for parts in files:
            publish(parts[i])
        queries = start(str(landing))
        drain(queries if isinstance(queries, list) else [queries])
    return base


def same_rows(df, name, base):
    cols, expected = duckdb_rows(reference_sql()[name], base)
    got = spark_rows(df.select(*cols))
    assert got == expected, diff(got, expected)


def test_clicks_once_and_their_quarantine(spark, data_root, tmp_path):
    table, quarantine = str(tmp_path / "clicks"), str(tmp_path / "quarantine")
    base = each_start(data_root, tmp_path, lambda landing: report_jobs.start_clicks_once(
        spark, landing, table, quarantine, DRAIN), "click_events")
    clicks = report_jobs.read_clicks_once(spark, table)
    same_rows(clicks, "deduplicated_click_table", base)
    rejected = spark.read.parquet(f"{quarantine}/rows").count()
    total = spark.read.parquet(os.path.join(base, "click_events.parquet")).count()
    assert rejected > 0
    assert clicks.agg(F.sum("deliveries")).first()[0] + rejected == total


def test_cart_alerts_are_withdrawn(spark, data_root, tmp_path):
    table = str(tmp_path / "panes")
    base = each_start(data_root, tmp_path, lambda landing: report_jobs.start_cart_panes(
        spark, landing, table, DRAIN), "click_events", "web_orders")
    alerts = report_jobs.cart_alerts(spark, table)
    same_rows(alerts, "abandoned_cart_alerts", base)
    first = alerts.agg(F.min("alert_ts")).first()[0]
    assert report_jobs.cart_alerts(spark, table, F.lit(first)).count() == 0


def test_order_payments(spark, data_root, tmp_path):
    table = str(tmp_path / "payments")
    base = each_start(data_root, tmp_path, lambda landing: report_jobs.start_order_payments(
        spark, landing, table, DRAIN), "web_orders", "app_payments", "third_party_payments")
    same_rows(report_jobs.payment_status(spark, table), "order_payment_status", base)


@pytest.mark.parametrize("name, source, keys, schema", [
    ("live_site_metrics", "raw_log_lines", ["window_start_ms"], report_jobs.SITE_METRICS),
    ("rapid_clickers", "click_events", ["user_name"], report_jobs.FASTEST_RUNS),
    ("student_change_history", "student_records", ["id", "version"], report_jobs.STUDENT_VERSIONS),
])
def test_recomputed_tables(spark, data_root, tmp_path, name, source, keys, schema):
    table, quarantine = str(tmp_path / "table"), str(tmp_path / "quarantine")
    start = {
        "live_site_metrics": lambda landing: report_jobs.start_site_metrics(spark, landing, table, quarantine, DRAIN),
        "rapid_clickers": lambda landing: report_jobs.start_rapid_clickers(spark, landing, table, DRAIN),
        "student_change_history": lambda landing: report_jobs.start_student_history(spark, landing, table, DRAIN),
    }[name]
    base = each_start(data_root, tmp_path, start, source)
    same_rows(live_tables.read_groups(spark, table, keys, schema), name, base)


def test_reading_a_keyed_table_does_not_grow_with_its_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "MERGED", 3)
    path, current = str(tmp_path / "rows"), {}
    for batch in [*range(12), 11, *range(12, 31)]:  # batch 11 is repeated after a failure
        store = jobs.keyed_upsert_writer(path, ["k", "part"])
        rows = {(k, None if k == 1 else "p"): batch * 10 + k for k in range(batch % 4)}
        current |= rows
        store(spark.createDataFrame([(*key, v) for key, v in rows.items()], "k long, part string, v long"), batch)
        if batch in (1, 2, 11, 30):
            found = jobs.read_keyed_table(spark, path, ["k", "part"], spark.createDataFrame([], "k long, part string, v long").schema)
            assert {(r.k, r.part): r.v for r in found.collect()} == current
    assert jobs.live_segments(spark, path) == [(0, 30), (1, 29), (3, 26)]
