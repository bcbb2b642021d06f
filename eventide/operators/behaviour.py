"""Behaviour of visitors over time: page transitions, return visits, bursts of
clicks, and the change history of keyed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import epoch_ms
from ..session import materialize
from .scan import running
from .windows import numbered


def distinct_clicks(clicks: DataFrame) -> DataFrame:
    """One row per click with a URL and a time, whatever its re-deliveries:
    ``user_name, url, ts, seq, arrival_ts`` (of the smallest seq) and ``deliveries``."""
    first = F.min(F.struct("seq", "arrival_ts"))
    return (clicks.where(F.col("url").isNotNull() & F.col("ts").isNotNull())
            .groupBy("user_name", "url", "ts")
            .agg(first.alias("first"), F.count(F.lit(1)).alias("deliveries"))
            .select(F.col("first.seq").alias("seq"), "user_name", "url", "ts",
                    F.col("first.arrival_ts").alias("arrival_ts"), "deliveries"))


def page_transitions(clicks: DataFrame, gap_ms: int) -> DataFrame:
    """How often each URL follows another within ``gap_ms`` in a user's clicks.

    Users are split into spans of eight gaps. Clicks of a span's last gap are also
    shown to the next span, which finds the click before its first one there, so no
    task sorts all clicks of a busy user.
    """
    span = 8 * gap_ms
    timed = distinct_clicks(clicks).select("user_name", "url", "seq", epoch_ms("ts").alias("ms"))
    own = F.floor(F.col("ms") / span)
    seen_in = F.when(F.pmod("ms", F.lit(span)) >= span - gap_ms, F.array(own, own + 1)).otherwise(F.array(own))
    order = Window.partitionBy("user_name", "span").orderBy("ms", "seq")
    steps = (timed.withColumn("span", F.explode(seen_in))
             .withColumn("before", F.lag(F.struct("url", "ms")).over(order))
             .where((F.col("span") == own) & (F.col("ms") - F.col("before.ms") <= gap_ms)))
    pairs = (steps.groupBy(F.col("before.url").alias("from_url"), F.col("url").alias("to_url"), "user_name")
             .agg(F.count(F.lit(1)).alias("n"))
             .groupBy("from_url", "to_url")
             .agg(F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("users")))
    leaving = F.sum("transitions").over(Window.partitionBy("from_url"))
    return pairs.withColumn("share", F.col("transitions") / leaving)


def retention(clicks: DataFrame) -> DataFrame:
    """Per first day and days after it, how many of that day's new users came back.

    Clicks shrink to one row per user and day before anything is compared.
    """
    days = (clicks.where(F.col("ts").isNotNull())
            .select("user_name", F.to_date("ts").alias("day")).distinct())
    first = F.min("day").over(Window.partitionBy("user_name"))
    counts = (days.withColumn("first_day", first)
              .groupBy("first_day", F.date_diff("day", "first_day").alias("days_later"))
              .agg(F.count(F.lit(1)).alias("visitors")))
    cohort = F.max(F.when(F.col("days_later") == 0, F.col("visitors"))).over(Window.partitionBy("first_day"))
    return (counts.withColumn("cohort", cohort)
            .select("first_day", "days_later", "cohort", "visitors",
                    (F.col("visitors") / F.col("cohort")).alias("share")))


def fastest_runs(clicks: DataFrame, size: int) -> DataFrame:
    """Per user with at least ``size`` clicks, the shortest time in which ``size``
    consecutive ones arrived, and the seq that run starts with.

    Each user's numbered clicks are cut into chunks that overlap by ``size - 1``
    rows, so every run lies whole in the chunk of its first click.
    """
    chunk = 100 * size
    own = F.floor((F.col("k") - 1) / chunk)
    shown_in = F.when(F.pmod(F.col("k") - 1, F.lit(chunk)) < size - 1, F.array(own, own - 1)).otherwise(F.array(own))
    run = Window.partitionBy("user_name", "chunk").orderBy("k").rowsBetween(0, size - 1)
    arrival = epoch_ms("arrival_ts")
    runs = (numbered(clicks.select("user_name", "seq", "arrival_ts"), "user_name")
            .withColumn("chunk", F.explode(shown_in))
            .withColumns({"rows": F.count(F.lit(1)).over(run),
                          "span": F.max(arrival).over(run) - F.min(arrival).over(run)}))
    return (runs.groupBy("user_name")
            .agg(F.max("k").alias("clicks"),
                 F.min(F.when(F.col("rows") == size, F.struct("span", "seq"))).alias("best"))
            .where(F.col("best").isNotNull())
            .select("user_name", "clicks", F.col("best.span").alias("fastest_ms"),
                    F.col("best.seq").alias("first_seq")))


def change_history(records: DataFrame, key: str, values: list[str], order: str = "seq") -> DataFrame:
    """Every version of a key's ``values`` with the rows between which it held:
    ``key, version, values, from_seq, to_seq, records``. A value that returns after a
    change is a new version; ``to_seq`` is null for the current one.

    Ordered scans find the row before each one, the version's number and the next
    version, so a key with very many records is still spread over tasks.
    """
    row = F.struct(order, *values)
    scanned = running(records.select(key, order, *values), order,
                      {"before": ("max", row), "earlier": ("sum", F.lit(1))}, keys=[key], inclusive=False)
    same = F.lit(True)
    for v in values:
        same = same & F.col(v).eqNullSafe(F.col(f"before.{v}"))
    opened = materialize(scanned.where(F.col("before").isNull() | ~same)
                         .withColumn("earlier", F.coalesce("earlier", F.lit(0)).cast("long"))
                         .withColumn("back", -F.col(order)).drop("before"))
    counted = running(opened, order, {"version": ("sum", F.lit(1))}, keys=[key])
    closed = running(counted, "back", {"next": ("min", F.struct(order, "earlier"))}, keys=[key], inclusive=False)
    totals = records.groupBy(key).agg(F.count(F.lit(1)).alias("total"))
    return closed.join(totals, key).select(
        key, F.col("version").cast("long").alias("version"), *values, F.col(order).alias("from_seq"),
        F.col(f"next.{order}").alias("to_seq"),
        (F.coalesce("next.earlier", "total") - F.col("earlier")).alias("records"))
