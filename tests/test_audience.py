"""Estimated reach against exact counts, and a sink that shows whole deliveries only."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from eventide.operators import audience
from eventide.plans import audience_jobs
from eventide.sources.tables import read_table

from .test_live_tables import each_start
from .test_streaming import DRAIN


def test_page_reach_is_close_and_corrected_by_late_clicks(spark, data_root, tmp_path):
    table = str(tmp_path / "reach")
    base = each_start(data_root, tmp_path, lambda landing: audience_jobs.start_page_reach(spark, landing, table, DRAIN), "click_events")
    found = {(r.day, r.page): (r.visitors, r.visitors_7d) for r in audience_jobs.page_reach(spark, table).collect()}
    seen = {}
    clicks = read_table(spark, base, "click_events").where("url is not null and ts is not null")
    for r in clicks.select(F.to_date("ts").alias("day"), "url", "user_name").distinct().collect():
        page = r.url.split("?")[0].strip(" ").rstrip("/").lower()
        seen.setdefault((r.day, page), set()).add(r.user_name)
    assert set(found) == set(seen)
    for (day, page), users in seen.items():
        week = set().union(*(u for (d, p), u in seen.items() if p == page and 0 <= (day - d).days < 7))
        for estimate, exact in zip(found[day, page], (len(users), len(week))):
            assert abs(estimate - exact) <= 0.05 * exact


def test_visitors_so_far_over_many_buckets(spark):
    # made-up clicks: 40 visitors in every window, 20 of them new
    clicks = spark.range(3000 * 40).selectExpr("id DIV 40 AS w", "id % 40 AS k").selectExpr(
        "timestamp_millis(w * 10) AS ts", "string(20 * w + k) AS user_name")
    rows = audience.cumulative_visitors(audience.visitors_by_window(clicks, 10), 10).orderBy("window_start_ms").collect()
    assert len(rows) == 3000
    errors = [abs(r.visitors_so_far / (20 * i + 40) - 1) for i, r in enumerate(rows)]
    assert max(errors) < 0.06 and all(abs(r.visitors - 40) <= 1 for r in rows)
