"""Jobs over the click table and the click log: ingestion, routing, exports,
watermarks, late data and timers."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import render_event
from ..operators import lateness, transforms
from ..operators.running import running_count
from ..operators.transforms import parse_click_log
from ..session import new_output_dir, prepare
from ..sinks import files, services
from ..sources.tables import CLICK_EVENTS, read_table
from ..streaming import jobs as stream_jobs
from .window_jobs import render_url_views_text, user_clicks_tumbling, uv_tumbling

# The two users whose clicks go to the side outputs.
SIDE_OUTPUT_USERS = {"a": "crawler_q7", "b": "uptime_probe"}


def _clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "click_events")


def click_log_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every click-log line parsed into a click, or kept with its parse error."""
    return parse_click_log(read_table(spark, base_dir, "raw_log_lines"))


def union_click_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """All clicks of the table and the parsed log, tagged by source."""
    table = _clicks(spark, base_dir).select(F.lit("click_events").alias("source"), "seq",
                                            "user_name", "url", "ts")
    log = (click_log_ingest(spark, base_dir).where(F.col("error").isNull())
           .select(F.lit("raw_log_lines").alias("source"), "seq", "user_name", "url", "ts"))
    return table.unionByName(log)


def event_time_fallback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every click with an event time, taking the arrival time when it has none."""
    return transforms.event_time_or_arrival(_clicks(spark, base_dir)).select(
        "seq", "event_ts", "from_arrival")


def click_rows_to_database(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows appended to the clicks database table: user and URL of every click."""
    return services.click_rows(_clicks(spark, base_dir))


def last_url_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's URL of the most recently arrived click, as kept in a hash."""
    return services.last_value_per_key(_clicks(spark, base_dir), "user_name", "url")


def click_search_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """One search document ``{user: url}`` per click, keyed by seq."""
    return services.search_documents(_clicks(spark, base_dir))


def wide_column_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks as wide-column cells (row key, family, qualifier, value)."""
    return services.wide_column_cells(_clicks(spark, base_dir))


def rolling_text_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks rendered as text lines with their hourly event-time folder."""
    return files.rolling_text_rows(_clicks(spark, base_dir))


def parquet_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write clicks as Parquet partitioned by event date and read the table back."""
    prepare(spark)
    out = new_output_dir(spark, "parquet_export")
    files.write_parquet_by_date(files.with_event_date(_clicks(spark, base_dir)), out)
    return files.read_parquet_by_date(spark, out, CLICK_EVENTS)


def checkpointed_click_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy the click table, read as a stream, into a file table; return that table.

    The copy is stopped after its first progress and started again from its
    checkpoint, as a long-running ingest would be by a deployment.
    """
    prepare(spark)
    out = new_output_dir(spark, "click_copy")
    first = stream_jobs.checkpointed_copy(spark, base_dir, "click_events", f"{out}/table",
                                          f"{out}/checkpoint", trigger={"processingTime": "0 seconds"},
                                          max_files_per_trigger=1)
    while first.isActive and not first.recentProgress:
        time.sleep(0.05)
    first.stop()
    query = stream_jobs.checkpointed_copy(spark, base_dir, "click_events", f"{out}/table",
                                          f"{out}/checkpoint", trigger={"availableNow": True})
    query.awaitTermination()
    return spark.read.schema(CLICK_EVENTS).parquet(f"{out}/table")


def url_view_counts_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming 10 s URL view counts merged into a keyed table; return that table."""
    prepare(spark)
    out = new_output_dir(spark, "url_counts")
    query = stream_jobs.url_view_counts_upsert(spark, base_dir, "10 seconds", f"{out}/table",
                                               f"{out}/checkpoint", trigger={"availableNow": True})
    query.awaitTermination()
    return stream_jobs.read_keyed_table(spark, f"{out}/table", ["url", "window_start_ms"],
                                        stream_jobs.URL_COUNTS)


def text_lines_to_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyless messages published for every text line."""
    return services.topic_messages(read_table(spark, base_dir, "text_lines"), "value")


def topic_relay(spark: SparkSession, base_dir: str) -> DataFrame:
    """The values a relay copies from the click-log topic to its target, unchanged."""
    return services.topic_messages(read_table(spark, base_dir, "raw_log_lines"), "line")


def labelled_outputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four results of one click job (clicks, URL views, user clicks, PV/UV),
    rendered as text, each under its own label."""
    clicks = _clicks(spark, base_dir)
    views = render_url_views_text(spark, base_dir).select(F.col("text").alias("value"))
    users = user_clicks_tumbling(spark, base_dir).select(
        F.concat_ws(",", "user_name", F.unix_millis("window_start").cast("string"),
                    F.col("clicks").cast("string")).alias("value"))
    uv = uv_tumbling(spark, base_dir).select(
        F.concat_ws(",", F.unix_millis("window_start").cast("string"),
                    F.col("pv").cast("string"), F.col("uv").cast("string")).alias("value"))
    events = clicks.select(render_event("user_name", "url", "ts").alias("value"))
    return files.labelled({"clicks": events, "url_views": views, "user_clicks": users, "pv_uv": uv})


def route_side_outputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each click's output: ``a`` or ``b`` for the two named users, else ``main``."""
    return transforms.route(_clicks(spark, base_dir), "user_name",
                            SIDE_OUTPUT_USERS).select("seq", "route")


def connect_text_and_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text lines and rendered clicks as one string stream prefixed ``Connect ``."""
    text = read_table(spark, base_dir, "text_lines").select(
        F.lit("text").alias("source"), F.col("line_id").alias("id"),
        F.concat(F.lit("Connect "), F.col("value")).alias("value"))
    clicks = _clicks(spark, base_dir).select(
        F.lit("click").alias("source"), F.col("seq").alias("id"),
        F.concat(F.lit("Connect "), render_event("user_name", "url", "ts")).alias("value"))
    return text.unionByName(clicks)


def running_click_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, the number of clicks so far after each click in arrival order."""
    return running_count(_clicks(spark, base_dir).select("seq", "user_name"), "user_name").select(
        "seq", "user_name", "n")


def watermark_monotonic_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks whose event time is below the largest earlier one, in arrival order."""
    return lateness.monotonic_flags(_clicks(spark, base_dir)).select(
        "seq", "prev_max_ts", "out_of_order")


def watermark_bounded_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each click's watermark under a 2 s disorder bound, and its lag behind it."""
    w = lateness.bounded_watermark(_clicks(spark, base_dir), "2 seconds")
    return w.select("seq", F.timestamp_millis("wm_ms").alias("wm"), "behind",
                    F.col("lag_ms").cast("long"))


def _statuses(df: DataFrame) -> DataFrame:
    return lateness.late_status(df, "10 seconds", "2 seconds", "60 seconds")


def late_row_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each click on time, allowed late or too late for its 10 s window."""
    return _statuses(_clicks(spark, base_dir)).select(
        "seq", F.timestamp_millis("wm_ms").alias("wm"), "status")


def late_data_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per 10 s window, clicks on time, allowed late and too late."""
    return lateness.status_counts(_statuses(_clicks(spark, base_dir)))


def url_views_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views per URL and 10 s window from the parsed log, accepting late rows for 60 s."""
    parsed = click_log_ingest(spark, base_dir).where(F.col("error").isNull())
    counts = lateness.accepted_counts(_statuses(parsed), "url")
    return counts.select("url", "visit_count", "window_start_ms", "window_end_ms")


def url_view_emissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The firing and late updates of each 10 s URL window over the click log."""
    return lateness.window_emissions(_clicks(spark, base_dir), "url", "10 seconds",
                                     "2 seconds", "60 seconds")


def event_time_timers(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each user's event-time timer, 10 s after a click, fires."""
    return lateness.event_time_timers(_clicks(spark, base_dir), "user_name", "10 seconds")


def processing_time_timers(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each URL's wall-clock timer, 10 s after a click's arrival, fires."""
    clicks = _clicks(spark, base_dir).where(F.col("url").isNotNull())
    return lateness.wall_clock_timers(clicks, "url", "10 seconds")
