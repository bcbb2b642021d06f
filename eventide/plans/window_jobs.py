"""Windowed click metrics: views per URL and user, PV/UV, sessions, count
windows and top-N reports. Each job reads the tables under ``base_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import render_url_view
from ..operators import ranking, windows
from ..sources.tables import read_table


def _clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "click_events")


def url_views_sliding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views per URL in 10 s windows sliding by 2 s, with bounds in epoch ms."""
    return windows.url_views(_clicks(spark, base_dir), "10 seconds", "2 seconds")


def url_views_tumbling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views per URL in 10 s tumbling windows, with bounds in epoch ms."""
    return windows.url_views(_clicks(spark, base_dir), "10 seconds")


def user_clicks_tumbling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per user in 10 s tumbling windows (a null URL still counts)."""
    return windows.window_counts(_clicks(spark, base_dir), ["user_name"], "ts",
                                 "10 seconds", count_col="clicks")


def mean_timestamp_tumbling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Integer mean of click times per user in 10 ms tumbling windows."""
    return windows.mean_time(_clicks(spark, base_dir), ["user_name"], "ts", "10 milliseconds")


def pv_uv_sliding(spark: SparkSession, base_dir: str) -> DataFrame:
    """PV, UV and views per visitor (true and floored) in 10 ms windows sliding by 2 ms."""
    pu = windows.pv_uv(_clicks(spark, base_dir), "user_name", "ts",
                       "10 milliseconds", "2 milliseconds")
    return pu.withColumns({
        "pv_per_uv": F.col("pv").cast("double") / F.col("uv").cast("double"),
        "pv_per_uv_floor": F.floor(F.col("pv") / F.col("uv")).cast("double"),
    })


def uv_tumbling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views and distinct visitors per 10 s tumbling window."""
    return windows.pv_uv(_clicks(spark, base_dir), "user_name", "ts", "10 seconds")


def cumulative_uv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct visitors per 10 s window and distinct visitors seen up to its end."""
    return windows.cumulative_distinct(_clicks(spark, base_dir), "user_name", "ts", "10 seconds")


def user_views_uneven_sliding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per user in 10 ms windows sliding by 3 ms."""
    return windows.window_counts(_clicks(spark, base_dir), ["user_name"], "ts",
                                 "10 milliseconds", "3 milliseconds", count_col="clicks")


def user_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user sessions with a 10 ms gap: bounds and click counts."""
    return windows.sessions(_clicks(spark, base_dir), "user_name", "ts", "10 milliseconds")


def session_url_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user sessions with a 30 minute gap and the first 20 URLs of each."""
    return windows.sessions(_clicks(spark, base_dir), "user_name", "ts", "30 minutes",
                            path_col="url", path_len=20)


def count_window_tumbling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, one result per full block of 100 clicks in arrival order."""
    return windows.count_window_tumbling(_clicks(spark, base_dir), "user_name", 100)


def count_window_sliding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, after every 10th click, a result over its last 100 clicks."""
    return windows.count_window_sliding(_clicks(spark, base_dir), "user_name", 100, 10, "url")


def _sliding_url_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return url_views_sliding(spark, base_dir)


def top_urls_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two most viewed URLs per sliding window, ranked among all URLs of the window."""
    return top_urls_keyed(spark, base_dir)


def top_urls_keyed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two most viewed URLs per sliding window, by ranking per window."""
    top = ranking.top_k_keyed(_sliding_url_counts(spark, base_dir),
                              ["window_start_ms", "window_end_ms"], "url", "visit_count", 2)
    return top.select("window_start_ms", "window_end_ms", F.col("rank").cast("int"),
                      "url", "visit_count")


def hourly_url_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC hour, the ten most viewed URLs with views and distinct visitors."""
    clicks = _clicks(spark, base_dir).where(F.col("ts").isNotNull() & F.col("url").isNotNull())
    per_url = (clicks.groupBy(F.date_trunc("hour", "ts").alias("hour_start"), "url")
               .agg(F.count(F.lit(1)).alias("views"),
                    F.count_distinct("user_name").alias("users")))
    top = ranking.top_k_keyed(per_url, ["hour_start"], "url", "views", 10)
    return top.select("hour_start", F.col("rank").cast("int"), "url", "views", "users")


def uv_sliding_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct visitors (HyperLogLog++) per 10 s window sliding by 2 s."""
    return windows.approx_distinct(_clicks(spark, base_dir), "user_name", "ts",
                                   "10 seconds", "2 seconds", rsd=0.02)


def render_url_views_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """10 s tumbling URL view counts rendered as ``UrlView{...}`` text lines."""
    v = url_views_tumbling(spark, base_dir)
    return v.select("url", "window_start_ms",
                    render_url_view("url", "visit_count", "window_start_ms",
                                    "window_end_ms").alias("text"))


def session_bounce_rate_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC hour of session start (30 minute gap), the sessions, the
    single-click sessions (bounces) and their share. A click that was delivered
    several times counts once."""
    once = _clicks(spark, base_dir).dropDuplicates(["user_name", "url", "ts"])
    s = windows.session_counts(once, "user_name", "ts", "30 minutes")
    return (s.groupBy(F.date_trunc("hour", "session_start").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count(F.when(F.col("clicks") == 1, 1)).alias("bounces"))
            .withColumn("bounce_rate", F.col("bounces").cast("double") / F.col("sessions").cast("double")))


def late_click_share_by_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, clicks with an event time and how many of them arrived more
    than 2 s, 60 s and 30 minutes after their event time; ``late_share`` is the
    share of those over 2 s."""
    c = _clicks(spark, base_dir).where(F.col("ts").isNotNull())
    lag = F.unix_millis("arrival_ts") - F.unix_millis("ts")
    return (c.groupBy("user_name")
            .agg(F.count(F.lit(1)).alias("clicks"),
                 F.count(F.when(lag > 2_000, 1)).alias("late_2s"),
                 F.count(F.when(lag > 60_000, 1)).alias("late_60s"),
                 F.count(F.when(lag > 1_800_000, 1)).alias("late_30min"))
            .withColumn("late_share", F.col("late_2s") / F.col("clicks")))
