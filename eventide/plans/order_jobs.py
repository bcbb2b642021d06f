"""Jobs joining orders with clicks and app payments with third-party payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import joins
from ..operators.keyed import reconcile_as_written
from ..sources.tables import read_table


def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "web_orders").select(
        F.col("seq").alias("order_seq"), "order_id", "user_name", F.col("ts").alias("order_ts"))


def _clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "click_events").select(
        F.col("seq").alias("click_seq"), "user_name", "url", F.col("ts").alias("click_ts"))


_PAIR_COLS = ["order_seq", "click_seq", "user_name", "order_id", "window_start",
              "order_ts", "click_ts"]


def order_click_window_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order with every click of its user in the same 5 s window."""
    j = joins.window_join(_orders(spark, base_dir), _clicks(spark, base_dir).drop("url"),
                          "user_name", "5 seconds", left_ts="order_ts", right_ts="click_ts")
    return j.select(*_PAIR_COLS)


def order_click_window_outer_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """The window join, plus one row for every order without a click in its window."""
    j = joins.window_join(_orders(spark, base_dir), _clicks(spark, base_dir).drop("url"),
                          "user_name", "5 seconds", left_ts="order_ts", right_ts="click_ts",
                          how="left")
    return j.select(*_PAIR_COLS)


def order_click_interval_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order with its user's clicks from 5 s before to 10 s after it."""
    j = joins.interval_join(_orders(spark, base_dir), _clicks(spark, base_dir), "user_name",
                            "-5 seconds", "10 seconds", left_ts="order_ts", right_ts="click_ts")
    return j.select("order_seq", "click_seq", "user_name", "order_id", "url",
                    "order_ts", "click_ts")


def order_click_cogroup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and 10 s window, the order ids and click seqs side by side."""
    return joins.cogroup_lists(_orders(spark, base_dir), _clicks(spark, base_dir),
                               "user_name", "10 seconds", "order_id", "click_seq",
                               "order_ids", "click_seqs", left_ts="order_ts", right_ts="click_ts")


def order_last_click_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order with its user's last click in the 5 s up to the order."""
    att = joins.last_before(_orders(spark, base_dir), _clicks(spark, base_dir), "user_name",
                            "5 seconds", "order_seq", ["click_seq", "url"],
                            left_ts="order_ts", right_ts="click_ts", right_order="click_seq")
    return att.select("order_seq", "order_id", "click_seq", "url")


def _payments(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return (read_table(spark, base_dir, "app_payments"),
            read_table(spark, base_dir, "third_party_payments"))


def payment_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """App and third-party payments matched within 5 s; the rest reported missing."""
    app, third = _payments(spark, base_dir)
    return joins.reconcile(app, third, "5 seconds").select("order_id", "app_seq", "third_seq", "status")


def reconciliation_summary_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly counts of matched and unmatched payments."""
    app, third = _payments(spark, base_dir)
    return joins.reconciliation_by_hour(joins.reconcile(app, third, "5 seconds"))


def payment_reconciliation_as_written(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reconciliation as a per-order state machine with a 5 s event-time timer."""
    app, third = _payments(spark, base_dir)
    return reconcile_as_written(app, third, "5 seconds")


def order_conversion_by_url(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day and URL: orders attributed to that URL (the buyer's last
    click in the 5 s up to the order), the URL's views that day, and the
    conversion rate. The day is that of the attributed click. An order that was
    sent several times counts once."""
    clicks = _clicks(spark, base_dir)
    once = (_orders(spark, base_dir).groupBy("order_id", "user_name", "order_ts")
            .agg(F.min("order_seq").alias("order_seq")))
    att = joins.last_before(once, clicks, "user_name", "5 seconds", "order_seq",
                            ["click_seq", "url", "click_ts"], left_ts="order_ts", right_ts="click_ts",
                            right_order="click_seq")
    orders = (att.where(F.col("url").isNotNull())
              .groupBy(F.to_date("click_ts").alias("day"), "url")
              .agg(F.count(F.lit(1)).alias("orders")))
    views = (clicks.where(F.col("click_ts").isNotNull() & F.col("url").isNotNull())
             .groupBy(F.to_date("click_ts").alias("day"), "url")
             .agg(F.count(F.lit(1)).alias("views")))
    return (orders.join(views, ["day", "url"])
            .withColumn("conversion_rate", F.col("orders").cast("double") / F.col("views").cast("double"))
            .select("day", "url", "orders", "views", "conversion_rate"))
