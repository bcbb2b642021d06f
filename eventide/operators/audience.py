"""Who visits: reach of pages and of the whole site from mergeable sketches, and visitor profiles.

A sketch of a set of visitors takes a few kilobytes however many there are, and sketches of
two sets give that of their union. So weeks and running totals come from stored sketches of
days and windows, and no visitor is looked at twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import epoch_ms

#: Sketches have 2**12 registers: a standard error of 1.6 percent.
SKETCH_BITS = 12
#: Windows that are united in one task before their totals are.
BUCKET_WINDOWS = 1024


def page_of(url: str) -> F.Column:
    """A URL's path without query, outer spaces and trailing slashes, in lower case."""
    return F.lower(F.rtrim(F.trim(F.substring_index(url, "?", 1)), F.lit("/")))


def visitors_by_page(clicks: DataFrame) -> DataFrame:
    """``day``, ``page`` and a sketch of its ``visitors``, for clicks with a URL and a time. Works on streams."""
    return (clicks.where(F.col("url").isNotNull() & F.col("ts").isNotNull())
            .groupBy(F.to_date("ts").alias("day"), page_of("url").alias("page"))
            .agg(F.hll_sketch_agg("user_name", SKETCH_BITS).alias("visitors")))


def page_reach(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimated visitors of each page on each day, and on the ``days`` days up to it."""
    lately = Window.partitionBy("page").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    return sketches.select("day", "page", F.hll_sketch_estimate("visitors").cast("double").alias("visitors"),
                           F.hll_sketch_estimate(F.hll_union_agg("visitors").over(lately)).cast("double").alias(f"visitors_{days}d"))


def visitors_by_window(clicks: DataFrame, size_ms: int) -> DataFrame:
    """``window_start_ms`` and a sketch of the ``visitors`` of each tumbling window. Works on streams."""
    ms = epoch_ms("ts")
    return (clicks.where(F.col("ts").isNotNull()).groupBy((ms - F.pmod(ms, F.lit(size_ms))).alias("window_start_ms"))
            .agg(F.hll_sketch_agg("user_name", SKETCH_BITS).alias("visitors")))


def cumulative_visitors(sketches: DataFrame, size_ms: int) -> DataFrame:
    """Estimated visitors of each window, and of all windows up to it.

    Windows are united within buckets of ``BUCKET_WINDOWS``; only the buckets' totals, a
    thousandth of all windows, are united in one row of time.
    """
    bucket = F.floor(F.col("window_start_ms") / (size_ms * BUCKET_WINDOWS))
    windows = sketches.withColumn("bucket", bucket)
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = windows.groupBy("bucket").agg(F.hll_union_agg("visitors").alias("total"))
    before = totals.select("bucket", F.hll_union_agg("total").over(earlier).alias("before"))
    so_far = F.hll_union_agg("visitors").over(Window.partitionBy("bucket").orderBy("window_start_ms"))
    return (windows.withColumn("so_far", so_far).join(before, "bucket")
            .select("window_start_ms", F.hll_sketch_estimate("visitors").cast("double").alias("visitors"),
                    F.hll_sketch_estimate(F.hll_union("so_far", "before")).cast("double").alias("visitors_so_far")))


def visitor_profiles(clicks: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per user in either table.

    ``clicks`` has one row per distinct ``user_name``, ``url`` and ``ts`` with its smallest
    ``seq``, ``orders`` one per order with ``user_name``, ``order_ts`` and ``status``.
    """
    usable = F.col("url").isNotNull() & F.col("ts").isNotNull()
    last = F.when(usable, F.struct("ts", (-F.col("seq")).alias("place"), "url"))
    nothing = F.lit(None).cast("struct<ts: timestamp, place: bigint, url: string>")
    rows = clicks.select("user_name", "ts", F.lit(1).alias("click"), last.alias("last"), F.lit(0).alias("placed"), F.lit(0).alias("paid")).unionByName(
        orders.select("user_name", F.col("order_ts").alias("ts"), F.lit(0).alias("click"), nothing.alias("last"),
                      F.lit(1).alias("placed"), (F.col("status") == "paid").cast("int").alias("paid")))
    return rows.groupBy("user_name").agg(
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"), F.sum("click").alias("clicks"),
        F.max("last").getField("url").alias("last_url"), F.sum("placed").alias("orders"), F.sum("paid").alias("paid_orders"))
