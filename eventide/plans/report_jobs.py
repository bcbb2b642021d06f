"""Reports on visitors, orders and payments for a shop's team.

Jobs on live tables run their stream until all landed rows are read, then return the
table. A long-running service starts the ``start_`` function with its own trigger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.time import epoch_ms
from ..operators import behaviour, joins, visits
from ..operators.ranking import top_k_keyed
from ..operators.transforms import parse_click_log
from ..session import new_output_dir, prepare
from ..sources.tables import read_table, read_table_stream
from ..streaming import live_tables

VISIT_GAP_MS = 30 * 60 * 1000
WINDOW_MS = 10_000
RUN_CLICKS = 100
DRAIN = {"availableNow": True}


def _columns(**types: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, type_) for name, type_ in types.items()])


_LONG, _TEXT, _TIME = T.LongType(), T.StringType(), T.TimestampType()
CART_PANES = _columns(user_name=_TEXT, pane=_LONG, first_click=_LONG, last_click=_LONG, first_cart=_LONG,
                      last_cart=_LONG, first_order=_LONG, last_order=_LONG)
PAID_ORDERS = _columns(order_id=_TEXT, placed=_columns(seq=_LONG, user_name=_TEXT, ts=_TIME),
                       app_paid_ts=_TIME, provider_paid_ts=_TIME)
CLICKS_ONCE = _columns(seq=_LONG, user_name=_TEXT, url=_TEXT, ts=_TIME, arrival_ts=_TIME, deliveries=_LONG)
SITE_METRICS = _columns(window_start_ms=_LONG, pv=_LONG, uv=_LONG, pv_per_uv=T.DoubleType(),
                        top_urls=T.ArrayType(_TEXT))
FASTEST_RUNS = _columns(user_name=_TEXT, clicks=_LONG, fastest_ms=_LONG, first_seq=_LONG)
STUDENT_VERSIONS = _columns(id=_LONG, version=_LONG, name=_TEXT, age=T.IntegerType(), from_seq=_LONG,
                            to_seq=_LONG, records=_LONG)


def page_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which page visitors open after which within 30 minutes, with counts and shares."""
    return behaviour.page_transitions(read_table(spark, base_dir, "click_events"), VISIT_GAP_MS)


def visitor_retention_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the visitors first seen on a day, how many come back on each later day."""
    return behaviour.retention(read_table(spark, base_dir, "click_events"))


def checkout_funnel_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour, the visits that got from an item page to the cart, checkout and order."""
    events = visits.shop_events(read_table(spark, base_dir, "click_events"),
                                read_table(spark, base_dir, "web_orders"), VISIT_GAP_MS)
    return visits.checkout_funnel(visits.step_panes(events), VISIT_GAP_MS)


def payment_delay_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percentiles of the delay from the app payment to the provider's, per provider and hour.

    Delays are whole milliseconds within the matching tolerance, so exact percentiles
    come from counts per delay, a bounded number of rows per group.
    """
    third = read_table(spark, base_dir, "third_party_payments")
    pairs = joins.matched_payments(read_table(spark, base_dir, "app_payments"), third, "5 seconds",
                                   carry=["channel"])
    return joins.delay_percentiles(pairs, (50, 90, 99))


def start_cart_panes(spark: SparkSession, landing: str, table: str, trigger: dict,
                     max_files: int | None = None) -> StreamingQuery:
    """Keep what cart alerts need of each user's half hours, from clicks and orders."""
    events = visits.shop_events(read_table_stream(spark, landing, "click_events", max_files),
                                read_table_stream(spark, landing, "web_orders", max_files), VISIT_GAP_MS)
    return live_tables.keep_groups(visits.cart_panes(events), ["user_name", "pane"], table, trigger)


def cart_alerts(spark: SparkSession, table: str, now: Column | None = None) -> DataFrame:
    """The alerts that hold at event time ``now``, or all of them once input has ended.

    Alerts follow from the stored half hours, so one that a late click or order
    disproves is gone at the next reading.
    """
    panes = live_tables.read_groups(spark, table, ["user_name", "pane"], CART_PANES)
    alerts = visits.abandoned_carts(panes, VISIT_GAP_MS)
    return alerts if now is None else alerts.where(F.col("alert_ts") < now)


def abandoned_cart_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shoppers who opened the cart, then left for 30 minutes without an order."""
    table = new_output_dir(prepare(spark), "cart_panes")
    start_cart_panes(spark, base_dir, table, DRAIN).awaitTermination()
    return cart_alerts(spark, table)


def start_order_payments(spark: SparkSession, landing: str, table: str, trigger: dict,
                         max_files: int | None = None) -> StreamingQuery:
    """Keep, per order id, the first order row and the first payment of each feed."""
    def plain(c: str) -> Column:
        return F.lower(F.trim(c))

    def feed(name: str, **columns: Column) -> DataFrame:
        rows = read_table_stream(spark, landing, name, max_files).where(F.col("order_id").isNotNull())
        wanted = {f.name: columns.get(f.name, F.lit(None)).cast(f.dataType) for f in PAID_ORDERS.fields[1:]}
        return rows.select(plain("order_id").alias("order_id"), *[c.alias(n) for n, c in wanted.items()])

    events = (feed("web_orders", placed=F.struct("seq", "user_name", "ts"))
              .unionByName(feed("app_payments", app_paid_ts=F.col("ts")))
              .unionByName(feed("third_party_payments",
                                provider_paid_ts=F.when(plain("status") == "success", F.col("ts")))))
    firsts = events.groupBy("order_id").agg(*[F.min(f.name).alias(f.name) for f in PAID_ORDERS.fields[1:]])
    return live_tables.keep_groups(firsts, ["order_id"], table, trigger)


def payment_status(spark: SparkSession, table: str) -> DataFrame:
    """Each order with its payments so far; payments without an order wait unseen."""
    app, provider = F.col("app_paid_ts").isNotNull(), F.col("provider_paid_ts").isNotNull()
    status = (F.when(app & provider, "paid").when(app, "app_only")
              .when(provider, "provider_only").otherwise("unpaid"))
    return (live_tables.read_groups(spark, table, ["order_id"], PAID_ORDERS)
            .where(F.col("placed").isNotNull())
            .select("order_id", F.col("placed.user_name").alias("user_name"),
                    F.col("placed.ts").alias("order_ts"), "app_paid_ts", "provider_paid_ts",
                    status.alias("status")))


def order_payment_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every order, whether and when it was paid, from both payment feeds."""
    table = new_output_dir(prepare(spark), "order_payments")
    start_order_payments(spark, base_dir, table, DRAIN).awaitTermination()
    return payment_status(spark, table)


def start_clicks_once(spark: SparkSession, landing: str, table: str, quarantine: str, trigger: dict,
                      max_files: int | None = None) -> list[StreamingQuery]:
    """Keep one row per click in ``table``; clicks without URL or time go to ``quarantine``."""
    clicks = read_table_stream(spark, landing, "click_events", max_files)
    unusable = clicks.where(F.col("url").isNull() | F.col("ts").isNull())
    return [live_tables.keep_groups(behaviour.distinct_clicks(clicks), ["user_name", "url", "ts"], table, trigger),
            live_tables.keep_rows(unusable, quarantine, trigger)]


def read_clicks_once(spark: SparkSession, table: str) -> DataFrame:
    """The clicks kept by :func:`start_clicks_once`."""
    clicks = live_tables.read_groups(spark, table, ["user_name", "url", "ts"], CLICKS_ONCE)
    return clicks.select(CLICKS_ONCE.names)


def deduplicated_click_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per real click, from a stream that delivers some of them again."""
    out = new_output_dir(prepare(spark), "clicks_once")
    for query in start_clicks_once(spark, base_dir, f"{out}/clicks", f"{out}/quarantine", DRAIN):
        query.awaitTermination()
    return read_clicks_once(spark, f"{out}/clicks")


def site_metrics(clicks: DataFrame) -> DataFrame:
    """Views, visitors and the two leading URLs per window of ``clicks``, each click once."""
    once = clicks.select("window_start_ms", "user_name", "url", "ts").distinct()
    users = (once.groupBy("window_start_ms", "user_name").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("window_start_ms").agg(F.sum("n").alias("pv"), F.count(F.lit(1)).alias("uv")))
    urls = once.groupBy("window_start_ms", "url").agg(F.count(F.lit(1)).alias("n"))
    top = (top_k_keyed(urls, ["window_start_ms"], "url", "n", 2).groupBy("window_start_ms")
           .agg(F.array_sort(F.collect_list(F.struct("rank", "url"))).alias("top")))
    return users.join(top, "window_start_ms").select(
        "window_start_ms", "pv", "uv", (F.col("pv") / F.col("uv")).alias("pv_per_uv"),
        F.col("top.url").alias("top_urls"))


def start_site_metrics(spark: SparkSession, landing: str, table: str, quarantine: str, trigger: dict,
                       max_files: int | None = None) -> list[StreamingQuery]:
    """Keep the metrics of each 10 s window; lines that can't be parsed go to ``quarantine``."""
    parsed = parse_click_log(read_table_stream(spark, landing, "raw_log_lines", max_files))
    ms = epoch_ms("ts")
    clicks = parsed.where(F.col("error").isNull()).select(
        (ms - F.pmod(ms, F.lit(WINDOW_MS))).alias("window_start_ms"), "user_name", "url", "ts")
    day = F.unix_date(F.to_date(F.timestamp_millis("window_start_ms")))
    return [live_tables.keep_recomputed(clicks, ["window_start_ms"], day, site_metrics, table, trigger),
            live_tables.keep_rows(parsed.where(F.col("error").isNotNull()), quarantine, trigger)]


def live_site_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views, visitors and leading pages per 10 s window, from the raw click log."""
    out = new_output_dir(prepare(spark), "site_metrics")
    for query in start_site_metrics(spark, base_dir, f"{out}/metrics", f"{out}/quarantine", DRAIN):
        query.awaitTermination()
    return live_tables.read_groups(spark, f"{out}/metrics", ["window_start_ms"], SITE_METRICS)


def start_rapid_clickers(spark: SparkSession, landing: str, table: str, trigger: dict,
                         max_files: int | None = None) -> StreamingQuery:
    """Keep each user's fastest run of 100 clicks."""
    clicks = read_table_stream(spark, landing, "click_events", max_files).select("user_name", "seq", "arrival_ts")
    return live_tables.keep_recomputed(clicks, ["user_name"], live_tables.key_shard("user_name"),
                                       lambda rows: behaviour.fastest_runs(rows, RUN_CLICKS), table, trigger)


def rapid_clickers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, the shortest time in which 100 clicks in a row arrived: finds crawlers."""
    table = new_output_dir(prepare(spark), "rapid_clickers")
    start_rapid_clickers(spark, base_dir, table, DRAIN).awaitTermination()
    return live_tables.read_groups(spark, table, ["user_name"], FASTEST_RUNS)


def start_student_history(spark: SparkSession, landing: str, table: str, trigger: dict,
                          max_files: int | None = None) -> StreamingQuery:
    """Keep every version of each student's name and age."""
    return live_tables.keep_recomputed(
        read_table_stream(spark, landing, "student_records", max_files), ["id"], live_tables.key_shard("id"),
        lambda rows: behaviour.change_history(rows, "id", ["name", "age"]), table, trigger)


def student_change_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of a student's name and age, with the records between which it held."""
    table = new_output_dir(prepare(spark), "student_history")
    start_student_history(spark, base_dir, table, DRAIN).awaitTermination()
    rows = live_tables.read_groups(spark, table, ["id", "version"], STUDENT_VERSIONS)
    return rows.select(STUDENT_VERSIONS.names)
