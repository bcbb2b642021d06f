"""Shopping visits: sessions of clicks joined with the orders placed in them.

Events are first folded into panes as wide as the session gap. Two clicks of one
pane always share a session, so a pane keeps a few values only, and a user has at
most one pane per gap of elapsed time however many clicks arrive. Sessions are
then built from panes, never from raw clicks. The pane step is a plain
aggregation without order, so it also runs on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import epoch_ms

#: The steps towards an order, in their order.
STEPS = ("item", "cart", "checkout")


def page(url: str | Column) -> Column:
    """The page of a URL: no query string, outer spaces or trailing slashes, lower case."""
    return F.lower(F.rtrim(F.trim(F.substring_index(url, "?", 1)), F.lit("/")))


def shop_step(url: str | Column) -> Column:
    """1 for an item page, 2 for the cart, 3 for the checkout, else null."""
    p = page(url)
    return (F.when(p.startswith("/item/"), 1).when(p == "/cart", 2).when(p == "/checkout", 3))


def shop_events(clicks: DataFrame, orders: DataFrame, gap_ms: int) -> DataFrame:
    """Clicks with a time and orders as one table: ``user_name, pane, click_ms, step, order_ms``."""
    def event(df: DataFrame, click: Column, step: Column, order: Column) -> DataFrame:
        return df.where(F.col("ts").isNotNull()).select(
            "user_name", F.floor(epoch_ms("ts") / gap_ms).alias("pane"),
            click.cast("long").alias("click_ms"), step.cast("int").alias("step"),
            order.cast("long").alias("order_ms"))

    return (event(clicks, epoch_ms("ts"), shop_step("url"), F.lit(None))
            .unionByName(event(orders, F.lit(None), F.lit(None), epoch_ms("ts"))))


def cart_panes(events: DataFrame) -> DataFrame:
    """Per user and pane, the first and last click, cart click and order."""
    cart = F.when(F.col("step") == 2, F.col("click_ms"))
    return events.groupBy("user_name", "pane").agg(
        F.min("click_ms").alias("first_click"), F.max("click_ms").alias("last_click"),
        F.min(cart).alias("first_cart"), F.max(cart).alias("last_cart"),
        F.min("order_ms").alias("first_order"), F.max("order_ms").alias("last_order"))


def step_panes(events: DataFrame) -> DataFrame:
    """Per user and pane, the first and last click and order, and ``progress``: for a
    visitor who enters the pane with 0, 1 or 2 steps done, the steps done at its end
    and when the last one was reached. Equal times count in the order of the steps."""
    step = F.when(F.col("step").isNotNull(), F.struct(F.col("click_ms").alias("at"), "step"))
    panes = events.groupBy("user_name", "pane").agg(
        F.min("click_ms").alias("first_click"), F.max("click_ms").alias("last_click"),
        F.min("order_ms").alias("first_order"), F.max("order_ms").alias("last_order"),
        F.array_sort(F.collect_set(step)).alias("steps"))

    def progress(done: int) -> Column:
        return F.aggregate("steps", _reached(F.lit(done), F.lit(None)), lambda acc, s: F.when(
            s["step"] == acc["done"] + 1, _reached(s["step"], s["at"])).otherwise(acc))

    return panes.withColumn("progress", F.array(*[progress(i) for i in range(len(STEPS))])).drop("steps")


def _reached(done: Column, at: Column) -> Column:
    return F.struct(done.cast("int").alias("done"), at.cast("long").alias("at"))


def visits(panes: DataFrame, gap_ms: int, *aggs: Column) -> DataFrame:
    """One row per session: ``user_name, visit_start, visit_end`` (epoch milliseconds,
    the end being the last click plus the gap) and ``aggs`` over its panes.

    ``last_order`` is the last order in the panes of its clicks, and ``next_order`` the
    first one in the pane after them, into which a visit's end always reaches. Without
    one there, ``next_order`` is null or an order of the visit's own panes.
    """
    order = Window.partitionBy("user_name").orderBy("pane")
    next_order = F.when(F.lead("pane").over(order) == F.col("pane") + 1, F.lead("first_order").over(order))
    before = F.lag("last_click").over(order)
    return (panes.withColumn("next_order", next_order).where(F.col("first_click").isNotNull())
            .withColumn("opens", (before.isNull() | (F.col("first_click") - before > gap_ms)).cast("int"))
            .withColumn("visit", F.sum("opens").over(order))
            .groupBy("user_name", "visit")
            .agg(F.min("first_click").alias("visit_start"), (F.max("last_click") + gap_ms).alias("visit_end"),
                 F.max("last_order").alias("last_order"), F.max("next_order").alias("next_order"), *aggs)
            .drop("visit"))


def with_order(found: DataFrame, since: str) -> DataFrame:
    """Add ``ordered`` to visits: whether the user ordered from ``since``, a time in the visit,
    to ``visit_end``, both included. A null ``since`` or user gives false."""
    ordered = (F.col("last_order") >= F.col(since)) | F.col("next_order").between(F.col(since), F.col("visit_end"))
    return (found.withColumn("ordered", F.col("user_name").isNotNull() & F.coalesce(ordered, F.lit(False)))
            .drop("last_order", "next_order"))


def abandoned_carts(panes: DataFrame, gap_ms: int) -> DataFrame:
    """Visits with a cart click and no order from the first one to the visit's end:
    ``user_name, cart_ts`` (the last cart click) and ``alert_ts`` (the visit's end)."""
    carts = visits(panes, gap_ms, F.min("first_cart").alias("first_cart"),
                   F.max("last_cart").alias("last_cart")).where(F.col("first_cart").isNotNull())
    return (with_order(carts, "first_cart").where(~F.col("ordered"))
            .select("user_name", F.timestamp_millis("last_cart").alias("cart_ts"),
                    F.timestamp_millis("visit_end").alias("alert_ts")))


def checkout_funnel(panes: DataFrame, gap_ms: int) -> DataFrame:
    """Per UTC hour of the visit's start, the visits and how many reached each step."""
    path = F.array_sort(F.collect_list(F.struct("pane", "progress")))
    end = F.aggregate(path, _reached(F.lit(0), F.lit(None)), lambda acc, p: F.when(
        F.get(p["progress"], acc["done"])["done"] > acc["done"],
        F.get(p["progress"], acc["done"])).otherwise(acc))
    reached = visits(panes, gap_ms, end.alias("end")).select(
        "user_name", "visit_start", "visit_end", "last_order", "next_order", F.col("end.done").alias("done"),
        F.when(F.col("end.done") == len(STEPS), F.col("end.at")).alias("checkout_at"))
    counts = [F.count(F.when(F.col("done") >= i, 1)).alias(s) for i, s in enumerate(STEPS, 1)]
    return (with_order(reached, "checkout_at")
            .groupBy(F.date_trunc("hour", F.timestamp_millis("visit_start")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("sessions"), *counts,
                 F.count(F.when(F.col("ordered"), 1)).alias("orders")))
