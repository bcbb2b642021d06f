"""Two-input operators: window joins, interval joins, co-groups, attribution and
payment reconciliation.

Every time-range condition is turned into an equi-join on ``(key, time
bucket)``: the side with a range is expanded into the few buckets the range
touches, the other side sits in exactly one bucket, and the exact condition is
a filter after the join. A user holding a large share of clicks is thereby split
by time instead of pairing every order with all its clicks, and each pair is
produced once. Which join algorithm runs (broadcast, shuffled hash, sort-merge)
is left to Catalyst and adaptive execution, which also splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import epoch_ms, parse_duration_ms
from ..session import materialize
from .windows import time_window


def window_join(left: DataFrame, right: DataFrame, key: str, size: str | int,
                left_ts: str = "ts", right_ts: str = "ts", how: str = "inner") -> DataFrame:
    """Pairs with equal ``key`` whose times fall in the same tumbling window.

    ``left`` and ``right`` must have distinct column names apart from ``key``;
    the result holds both sides' columns, ``key`` once, and ``window_start``.
    Rows with a null time never pair (a left or full join keeps them unpaired).
    """
    size_ms = parse_duration_ms(size)

    def window_start(ts: str):
        ms = F.unix_millis(ts)
        return F.timestamp_millis(ms - F.pmod(ms, F.lit(size_ms).cast("long")))

    lw = left.withColumn("__lw", window_start(left_ts))
    rw = right.withColumn("__rw", window_start(right_ts))
    cond = (lw[key] == rw[key]) & (lw["__lw"] == rw["__rw"])
    joined = lw.join(rw, cond, how)
    return (joined.withColumn("window_start", F.coalesce(lw["__lw"], rw["__rw"]))
            .withColumn("__key", F.coalesce(lw[key], rw[key]))
            .drop(lw[key]).drop(rw[key]).drop("__lw", "__rw")
            .withColumnRenamed("__key", key))


def _bucket_range(lo_ms, hi_ms, width: int):
    """Bucket ids ``floor(t / width)`` covering ``[lo_ms, hi_ms]``."""
    return F.sequence(F.floor(lo_ms / F.lit(width)).cast("long"),
                      F.floor(hi_ms / F.lit(width)).cast("long"))


def interval_join(left: DataFrame, right: DataFrame, key: str,
                  lower: str | int, upper: str | int,
                  left_ts: str = "ts", right_ts: str = "ts") -> DataFrame:
    """Pairs with equal ``key`` and ``left_ts + lower <= right_ts <= left_ts + upper``.

    Both ends are inclusive, at millisecond resolution. Columns of both sides
    must be distinct apart from ``key``, which appears once.
    """
    lo, hi = parse_duration_ms(lower), parse_duration_ms(upper)
    width = max(hi - lo, 1)
    l2 = (left.where(F.col(left_ts).isNotNull())
          .withColumn("__lms", epoch_ms(left_ts))
          .withColumn("__b", F.explode(_bucket_range(F.col("__lms") + lo, F.col("__lms") + hi, width))))
    r2 = (right.where(F.col(right_ts).isNotNull())
          .withColumn("__rms", epoch_ms(right_ts))
          .withColumn("__rb", F.floor(F.col("__rms") / F.lit(width)).cast("long"))
          .withColumnRenamed(key, "__rkey"))
    cond = ((l2[key] == r2["__rkey"]) & (l2["__b"] == r2["__rb"])
            & (r2["__rms"] >= l2["__lms"] + lo) & (r2["__rms"] <= l2["__lms"] + hi))
    return l2.join(r2, cond, "inner").drop("__b", "__rb", "__lms", "__rms", "__rkey")


def last_before(left: DataFrame, right: DataFrame, key: str, lookback: str | int,
                left_id: str, right_cols: list[str], left_ts: str = "ts",
                right_ts: str = "ts", right_order: str = "seq") -> DataFrame:
    """For each ``left`` row, the ``right`` row of the same key with the largest
    time in ``[left_ts - lookback, left_ts]`` (ties: largest ``right_order``).

    Returns all ``left`` columns plus ``right_cols`` (null when nothing is in
    range). ``left_id`` must be unique in ``left``.
    """
    back = parse_duration_ms(lookback)
    pairs = interval_join(left.select(left_id, key, left_ts),
                          right.select(key, F.col(right_ts).alias("__r_ts"), *right_cols),
                          key, -back, 0, left_ts=left_ts, right_ts="__r_ts")
    best = (pairs.groupBy(left_id)
            .agg(F.max(F.struct(F.col("__r_ts").alias("t"), F.col(right_order).alias("o"),
                                *[F.col(c).alias(f"c{i}") for i, c in enumerate(right_cols)])).alias("__best")))
    picked = best.select(F.col(left_id).alias("__lid"),
                         *[F.col(f"__best.c{i}").alias(c) for i, c in enumerate(right_cols)])
    return (left.join(picked, left[left_id] == picked["__lid"], "left").drop("__lid"))


def cogroup_lists(left: DataFrame, right: DataFrame, key: str, size: str | int,
                  left_value: str, right_value: str, left_out: str, right_out: str,
                  left_ts: str = "ts", right_ts: str = "ts") -> DataFrame:
    """Per key and tumbling window, both sides' values as sorted lists.

    One row per ``(key, window)`` holding a row of either side; an empty side is
    an empty list. Implemented as a tagged union and one aggregation, so each
    side's rows are shuffled once and nothing is paired.
    """
    size_ms = parse_duration_ms(size)
    lt = left.where(F.col(left_ts).isNotNull()).select(
        F.col(key).alias("__k"), time_window(left_ts, size_ms).start.alias("window_start"),
        F.lit(0).alias("__side"), F.col(left_value).cast("string").alias("__lv"),
        F.lit(None).cast("long").alias("__rv"))
    rt = right.where(F.col(right_ts).isNotNull()).select(
        F.col(key).alias("__k"), time_window(right_ts, size_ms).start.alias("window_start"),
        F.lit(1).alias("__side"), F.lit(None).cast("string").alias("__lv"),
        F.col(right_value).cast("long").alias("__rv"))
    both = lt.unionByName(rt)
    return (both.groupBy("__k", "window_start")
            .agg(F.array_sort(F.collect_list("__lv")).alias(left_out),
                 F.array_sort(F.collect_list("__rv")).alias(right_out))
            .withColumnRenamed("__k", key))


def matched_payments(app: DataFrame, third: DataFrame, tolerance: str | int = 5000,
                     key: str = "order_id", carry: Sequence[str] = ()) -> DataFrame:
    """Pairs of equal non-null ids at most ``tolerance`` apart: ``order_id, app_seq,
    third_seq, app_ts, third_ts`` and the columns ``carry`` of the third party."""
    tol = parse_duration_ms(tolerance)
    a = (app.where(F.col(key).isNotNull() & F.col("ts").isNotNull())
         .select(key, F.col("seq").alias("app_seq"), F.col("ts").alias("app_ts"), epoch_ms("ts").alias("__ams"))
         .withColumn("__b", F.explode(_bucket_range(F.col("__ams") - tol, F.col("__ams") + tol, max(tol, 1)))))
    b = (third.where(F.col(key).isNotNull() & F.col("ts").isNotNull())
         .select(key, F.col("seq").alias("third_seq"), F.col("ts").alias("third_ts"),
                 epoch_ms("ts").alias("__bms"), *carry)
         .withColumn("__b", F.floor(F.col("__bms") / F.lit(max(tol, 1))).cast("long")))
    return (a.join(b, [key, "__b"]).where(F.abs(F.col("__bms") - F.col("__ams")) <= tol)
            .select(key, "app_seq", "third_seq", "app_ts", "third_ts", *carry))


def delay_percentiles(pairs: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Per provider (the third party's channel) and UTC hour of the app payment, the
    number of ``pairs`` and, for each percentage, the smallest delay (third-party minus
    app time) that covers it."""
    group = ["provider", "hour_start"]
    delays = (pairs.groupBy(F.col("channel").alias("provider"), F.date_trunc("hour", "app_ts").alias("hour_start"),
                            (epoch_ms("third_ts") - epoch_ms("app_ts")).alias("delay"))
              .agg(F.count(F.lit(1)).alias("n")))
    by_delay = Window.partitionBy(*group).orderBy("delay")
    counted = delays.withColumns({"upto": F.sum("n").over(by_delay),
                                  "all": F.sum("n").over(Window.partitionBy(*group))})
    covered = [F.min(F.when(F.col("upto") * 100 >= F.col("all") * p, F.col("delay"))).alias(f"p{p}_ms")
               for p in percents]
    return counted.groupBy(*group).agg(F.sum("n").alias("pairs"), *covered)


def reconcile(app: DataFrame, third: DataFrame, tolerance: str | int = 5000,
              key: str = "order_id") -> DataFrame:
    """Match two payment feeds by order id within ``tolerance`` (inclusive).

    Returns ``order_id, app_seq, third_seq, status, app_ts, third_ts``: one
    ``matched`` row per pair in range (repeated ids pair with every
    counterpart), one ``missing_third_party`` row per app payment that matched
    nothing and one ``missing_app`` row per third-party payment that matched
    nothing. Null ids never match.

    Pairs come from a bucketed equi-join, written once; the unmatched rows from
    anti-joins with it on the unique ``seq``, so no key can concentrate the work.
    """
    matched = materialize(matched_payments(app, third, tolerance, key))

    def unmatched(feed: DataFrame, side: str, status: str) -> DataFrame:
        rows = feed.select(key, F.col("seq").alias(f"{side}_seq"), F.col("ts").alias(f"{side}_ts"))
        return (rows.join(matched.select(f"{side}_seq"), f"{side}_seq", "left_anti")
                .withColumn("status", F.lit(status)))

    return (matched.withColumn("status", F.lit("matched"))
            .unionByName(unmatched(app, "app", "missing_third_party"), allowMissingColumns=True)
            .unionByName(unmatched(third, "third", "missing_app"), allowMissingColumns=True)
            .select(key, "app_seq", "third_seq", "status", "app_ts", "third_ts"))


def reconciliation_by_hour(rows: DataFrame) -> DataFrame:
    """Counts per status per UTC hour of the app time, else the third-party time."""
    hour = F.date_trunc("hour", F.when(F.col("app_seq").isNotNull(), F.col("app_ts"))
                        .otherwise(F.col("third_ts")))
    return (rows.groupBy(hour.alias("hour_start"))
            .agg(F.count(F.when(F.col("status") == "matched", 1)).alias("matched"),
                 F.count(F.when(F.col("status") == "missing_third_party", 1)).alias("missing_third_party"),
                 F.count(F.when(F.col("status") == "missing_app", 1)).alias("missing_app")))
