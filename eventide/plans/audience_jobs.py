"""Reports on a shop's audience, kept by streams: reach of pages, visitors so far, profiles.

Like those of :mod:`.report_jobs`, each job runs its streams until all landed rows are read
and returns the result; a service starts the ``start_`` functions with its own trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators import audience
from ..session import new_output_dir, prepare
from ..sinks import committed
from ..sources.tables import read_table_stream
from ..streaming import live_tables
from . import report_jobs

WINDOW_MS = 10_000
PAGE_SKETCHES = T.StructType([T.StructField("day", T.DateType()), T.StructField("page", T.StringType()),
                              T.StructField("visitors", T.BinaryType())])
WINDOW_SKETCHES = T.StructType([T.StructField("window_start_ms", T.LongType()), T.StructField("visitors", T.BinaryType())])
VISITOR_CLICKS = T.StructType([T.StructField("user_name", T.StringType()), T.StructField("url", T.StringType()),
                               T.StructField("ts", T.TimestampType()), T.StructField("seq", T.LongType())])
PROFILES = T.StructType([T.StructField("user_name", T.StringType()), T.StructField("first_seen", T.TimestampType()),
                         T.StructField("last_seen", T.TimestampType()), T.StructField("clicks", T.LongType()),
                         T.StructField("last_url", T.StringType()), T.StructField("orders", T.LongType()),
                         T.StructField("paid_orders", T.LongType())])


def start_page_reach(spark: SparkSession, landing: str, table: str, trigger: dict, max_files: int | None = None) -> StreamingQuery:
    """Keep a sketch of the visitors of each page and day; late clicks correct theirs."""
    clicks = read_table_stream(spark, landing, "click_events", max_files)
    return live_tables.keep_groups(audience.visitors_by_page(clicks), ["day", "page"], table, trigger)


def page_reach(spark: SparkSession, table: str) -> DataFrame:
    """Visitors of each page by day and week, from the sketches kept so far."""
    return audience.page_reach(live_tables.read_groups(spark, table, ["day", "page"], PAGE_SKETCHES))


def page_reach_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roughly how many visitors saw each page on a day and in the week up to it."""
    table = new_output_dir(prepare(spark), "page_reach")
    start_page_reach(spark, base_dir, table, report_jobs.DRAIN).awaitTermination()
    return page_reach(spark, table)


def start_cumulative_visitors(spark: SparkSession, landing: str, table: str, trigger: dict, max_files: int | None = None) -> StreamingQuery:
    """Keep a sketch of the visitors of each 10 s window: state grows with time, not with visitors."""
    clicks = read_table_stream(spark, landing, "click_events", max_files)
    return live_tables.keep_groups(audience.visitors_by_window(clicks, WINDOW_MS), ["window_start_ms"], table, trigger)


def cumulative_visitors(spark: SparkSession, table: str) -> DataFrame:
    """Visitors of each window and up to its end, from the sketches kept so far."""
    return audience.cumulative_visitors(live_tables.read_groups(spark, table, ["window_start_ms"], WINDOW_SKETCHES), WINDOW_MS)


def cumulative_uv_live(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roughly how many visitors came in each 10 s window and since the beginning, from a stream of clicks."""
    table = new_output_dir(prepare(spark), "cumulative_visitors")
    start_cumulative_visitors(spark, base_dir, table, report_jobs.DRAIN).awaitTermination()
    return cumulative_visitors(spark, table)


def start_visitor_clicks(spark: SparkSession, landing: str, table: str, trigger: dict, max_files: int | None = None) -> StreamingQuery:
    """Keep each user's distinct clicks; re-deliveries change nothing."""
    clicks = read_table_stream(spark, landing, "click_events", max_files)
    return live_tables.keep_groups(clicks.groupBy("user_name", "url", "ts").agg(F.min("seq").alias("seq")),
                                   ["user_name", "url", "ts"], table, trigger)


def deliver_profiles(spark: SparkSession, clicks_table: str, payments_table: str, store: str, delivery: int) -> None:
    """Send all current profiles to the store as one delivery, which replaces the one before as a whole."""
    clicks = live_tables.read_groups(spark, clicks_table, ["user_name", "url", "ts"], VISITOR_CLICKS)
    committed.register(spark)
    (audience.visitor_profiles(clicks, report_jobs.payment_status(spark, payments_table))
     .write.format(committed.CommittedFiles.name()).option("delivery", delivery).mode("overwrite").save(store))


def visitor_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current profile per visitor, from clicks, orders and payments, as read back from its store."""
    out = new_output_dir(prepare(spark), "visitor_profiles")
    start_visitor_clicks(spark, base_dir, f"{out}/clicks", report_jobs.DRAIN).awaitTermination()
    report_jobs.start_order_payments(spark, base_dir, f"{out}/payments", report_jobs.DRAIN).awaitTermination()
    deliver_profiles(spark, f"{out}/clicks", f"{out}/payments", f"{out}/store", 1)
    return committed.read_committed(spark, f"{out}/store", PROFILES)
