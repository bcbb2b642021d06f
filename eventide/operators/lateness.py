"""Watermarks, late rows, window firings and timers over a recorded log.

These answer, for a log in arrival order, what an event-time stream processor
would have done with it: each row's watermark (the largest earlier event time
minus the tolerated disorder minus 1 ms), whether the row was on time, allowed
late or too late for its window, when each window fired and was revised, and
when each timer fired. The watermark advances after every row.

All are built on the ordered scan (:mod:`eventide.operators.scan`), so the whole
log is processed in parallel even though the order is global.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import epoch_ms, parse_duration_ms
from ..session import materialize
from .scan import first_reaching, running

ON_TIME, ALLOWED, LATE = "on_time", "allowed", "late"


def prior_max_time(df: DataFrame, ts: str = "ts", order: str = "seq",
                   out: str = "prev_max_ms") -> DataFrame:
    """Largest non-null event time (epoch ms) among rows earlier in ``order``."""
    return running(df.withColumn("__ms", epoch_ms(ts)), order,
                   {out: ("max", F.col("__ms"))}, inclusive=False).drop("__ms")


def monotonic_flags(df: DataFrame, ts: str = "ts", order: str = "seq") -> DataFrame:
    """``prev_max_ts`` and ``out_of_order`` (``ts < prev_max_ts``; null without ``ts``)."""
    scanned = prior_max_time(df, ts, order)
    prev = F.timestamp_millis("prev_max_ms")
    flag = (F.when(F.col(ts).isNull(), F.lit(None).cast("boolean"))
             .when(F.col("prev_max_ms").isNull(), F.lit(False))
             .otherwise(epoch_ms(ts) < F.col("prev_max_ms")))
    return scanned.withColumns({"prev_max_ts": prev, "out_of_order": flag}).drop("prev_max_ms")


def bounded_watermark(df: DataFrame, delay: str | int, ts: str = "ts",
                      order: str = "seq") -> DataFrame:
    """``wm_ms`` (largest earlier time minus delay minus 1 ms), ``behind`` and ``lag_ms``."""
    d = parse_duration_ms(delay)
    scanned = prior_max_time(df, ts, order)
    wm = F.col("prev_max_ms") - d - 1
    ms = epoch_ms(ts)
    behind = (F.when(F.col(ts).isNull(), F.lit(None).cast("boolean"))
               .when(wm.isNull(), F.lit(False))
               .otherwise(ms <= wm))
    return scanned.withColumns({"wm_ms": wm, "behind": behind, "lag_ms": wm - ms}).drop("prev_max_ms")


def late_status(df: DataFrame, size: str | int, delay: str | int, lateness: str | int,
                ts: str = "ts", order: str = "seq") -> DataFrame:
    """Tag rows ``on_time``, ``allowed`` or ``late`` for their tumbling window.

    Adds ``wm_ms``, ``window_start_ms``, ``window_end_ms`` and ``status``. A row
    is on time while the watermark is before ``end - 1``, allowed while it is
    before ``end - 1 + lateness``, and late after. Rows without a time get a
    null status and do not move the watermark.
    """
    size_ms, late_ms = parse_duration_ms(size), parse_duration_ms(lateness)
    w = bounded_watermark(df, delay, ts, order).drop("behind", "lag_ms")
    ms = epoch_ms(ts)
    start = ms - F.pmod(ms, F.lit(size_ms))
    end = start + size_ms
    wm = F.col("wm_ms")
    status = (F.when(F.col(ts).isNull(), F.lit(None).cast("string"))
               .when(wm.isNull() | (wm < end - 1), F.lit(ON_TIME))
               .when(wm < end - 1 + late_ms, F.lit(ALLOWED))
               .otherwise(F.lit(LATE)))
    return w.withColumns({"window_start_ms": start, "window_end_ms": end, "status": status})


def status_counts(tagged: DataFrame) -> DataFrame:
    """Per window: rows ``on_time``, ``allowed`` and ``late``."""
    return (tagged.where(F.col("status").isNotNull())
            .groupBy(F.timestamp_millis("window_start_ms").alias("window_start"))
            .agg(F.count(F.when(F.col("status") == ON_TIME, 1)).alias("on_time"),
                 F.count(F.when(F.col("status") == ALLOWED, 1)).alias("allowed"),
                 F.count(F.when(F.col("status") == LATE, 1)).alias("late")))


def accepted_counts(tagged: DataFrame, key: str) -> DataFrame:
    """Per key and window, rows that were on time or allowed late."""
    return (tagged.where(F.col("status").isin(ON_TIME, ALLOWED) & F.col(key).isNotNull())
            .groupBy(key, "window_start_ms", "window_end_ms")
            .agg(F.count(F.lit(1)).alias("visit_count")))


def window_emissions(df: DataFrame, key: str, size: str | int, delay: str | int,
                     lateness: str | int, ts: str = "ts", order: str = "seq") -> DataFrame:
    """The results a keyed tumbling window emits over the log.

    ``fire`` once the watermark passes ``end - 1`` (after the first row whose
    time reaches ``end + delay``), with its on-time rows; ``update`` for each
    allowed late row, with on-time and allowed rows so far; ``final`` at end of
    input for windows that never fired. Rows without ``key`` move the
    watermark but are not counted; late rows emit nothing.

    Columns: ``key, window_start_ms, window_end_ms, trigger_seq, kind, visit_count``.
    """
    d = parse_duration_ms(delay)
    timed = df.where(F.col(ts).isNotNull()).select(key, order, ts)
    # The statuses feed three further steps; write them once.
    tagged = materialize(late_status(timed, size, delay, lateness, ts, order)
                         .withColumn("__ms_t", epoch_ms(ts))
                         .select(key, order, "__ms_t", "window_start_ms", "window_end_ms", "status"))
    keyed = tagged.where(F.col(key).isNotNull())
    on_time = (keyed.where(F.col("status") == ON_TIME)
               .groupBy(key, "window_start_ms", "window_end_ms")
               .agg(F.count(F.lit(1)).alias("__on")))
    thresholds = on_time.withColumn("__reach", F.col("window_end_ms") + d)
    fired = first_reaching(tagged.select(order, F.col("__ms_t").alias("__ms")), "__ms", order,
                           thresholds, "__reach", out="trigger_seq")
    fires = fired.select(key, "window_start_ms", "window_end_ms", "trigger_seq",
                         F.when(F.col("trigger_seq").isNull(), F.lit("final"))
                          .otherwise(F.lit("fire")).alias("kind"),
                         F.col("__on").alias("visit_count"))
    allowed = keyed.where(F.col("status") == ALLOWED).select(key, "window_start_ms",
                                                             "window_end_ms", order)
    allowed = running(allowed, order, {"__n": ("sum", F.lit(1))},
                      keys=[key, "window_start_ms"])
    updates = (allowed.join(on_time.select(key, "window_start_ms", "__on"),
                            [key, "window_start_ms"], "left")
               .select(key, "window_start_ms", "window_end_ms",
                       F.col(order).alias("trigger_seq"), F.lit("update").alias("kind"),
                       (F.coalesce("__on", F.lit(0)) + F.col("__n")).cast("long").alias("visit_count")))
    return fires.unionByName(updates)


def event_time_timers(df: DataFrame, key: str, delay: str | int, ts: str = "ts",
                      order: str = "seq") -> DataFrame:
    """When each per-key event-time timer at ``ts + delay`` fires.

    One timer per key and time. The watermark after a row is the largest time
    so far minus 1 ms; a timer fires after the first row, at or after the one
    that set it, after which the watermark has reached it, i.e. after the
    later of that row and the first row whose time passes the timer.
    ``fired_after_seq`` is null when it fires only at end of input.
    """
    d = parse_duration_ms(delay)
    timed = df.where(F.col(ts).isNotNull()).select(key, order, epoch_ms(ts).alias("__ms"))
    timers = (timed.groupBy(key, (F.col("__ms") + d).alias("__timer"))
              .agg(F.min(order).alias("__set_by"))
              .withColumn("__reach", F.col("__timer") + 1))
    fired = first_reaching(timed, "__ms", order, timers, "__reach", out="__first")
    return fired.select(key, F.timestamp_millis("__timer").alias("timer_ts"),
                        F.when(F.col("__first").isNotNull(),
                               F.greatest("__first", "__set_by")).alias("fired_after_seq"))


def wall_clock_timers(df: DataFrame, key: str, delay: str | int, clock: str = "arrival_ts",
                      order: str = "seq") -> DataFrame:
    """When each per-key wall-clock timer at ``clock + delay`` fires, with the
    clock replayed from a recorded arrival time: at the first row whose clock
    is at or past the timer (``fired_at_seq``, null if none arrives)."""
    d = parse_duration_ms(delay)
    rows = df.select(key, order, epoch_ms(clock).alias("__ms"))
    timers = rows.select(key, (F.col("__ms") + d).alias("__timer")).distinct()
    fired = first_reaching(rows, "__ms", order, timers, "__timer", out="fired_at_seq")
    return fired.select(key, F.timestamp_millis("__timer").alias("timer_ts"), "fired_at_seq")
