"""Visits with the orders placed in them, against a replay click by click."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from eventide.operators import visits

GAP = 10
PAGES = ("/item/1", "/cart", "/checkout")


def events(spark, clicks, orders):
    tables = [spark.createDataFrame(rows, f"user_name string, {more}ms long").withColumn("ts", F.timestamp_millis("ms"))
              for rows, more in ((clicks, "url string, "), (orders, ""))]
    return visits.shop_events(*tables, GAP)


def replayed(clicks, orders):
    """Each visit as ``user, start, end, steps reached, whether an order followed the checkout``."""
    found = []
    for user in {u for u, *_ in clicks}:
        own = []
        for at, step in sorted((t, PAGES.index(url) if url in PAGES else -1) for u, url, t in clicks if u == user and t is not None):
            if not own or at - own[-1][-1][0] > GAP:
                own.append([])
            own[-1].append((at, step))
        for visit in own:
            done, since = 0, None
            for at, step in visit:
                if step == done:
                    done, since = done + 1, at
            end = visit[-1][0] + GAP
            ordered = done == 3 and user is not None and any(u == user and since <= t <= end for u, t in orders)
            found.append((user, visit[0][0], end, done, ordered))
    return found


@pytest.mark.parametrize("seed", range(3))
def test_funnel_matches_replay(spark, seed):
    """Orders in, at and after a visit's end, repeated rows, null users, URLs and times."""
    rng = random.Random(seed)
    users = [*map(str, range(40)), None]
    clicks = [(rng.choice(users), rng.choice([*PAGES, None, "/"]), rng.randrange(-150, 150)) for _ in range(1500)]
    clicks += clicks[:50] + [("1", "/cart", None)]
    orders = [(rng.choice(users), rng.randrange(-170, 170)) for _ in range(1000)]
    want = replayed(clicks, orders)
    assert {done for *_, done, _ in want} == {0, 1, 2, 3} and 0 < sum(v[-1] for v in want) < sum(v[3] == 3 for v in want)
    found = visits.checkout_funnel(visits.step_panes(events(spark, clicks, orders)), GAP)
    total = found.agg(*[F.sum(c) for c in ("sessions", "item", "cart", "checkout", "orders")]).first()
    assert tuple(total) == (len(want), *[sum(v[3] >= i for v in want) for i in (1, 2, 3)], sum(v[-1] for v in want))


@pytest.mark.parametrize("order, counted", [(14, 0), (15, 1), (19, 1), (20, 1), (25, 1), (26, 0), (40, 0)])
def test_an_order_counts_from_the_checkout_to_the_end_of_the_visit(spark, order, counted):
    clicks = [("a", "/item/1", 5), ("a", "/cart", 14), ("a", "/checkout", 15), ("a", "/", 26), ("a", "/", 41)]
    found = visits.checkout_funnel(visits.step_panes(events(spark, clicks, [("a", order)])), GAP)
    assert found.agg(F.sum("checkout"), F.sum("orders")).first() == (1, counted)


def test_orders_are_found_without_a_join(spark):
    rows = events(spark, [("a", "/cart", 5)], [("a", 7)])
    for found in (visits.checkout_funnel(visits.step_panes(rows), GAP), visits.abandoned_carts(visits.cart_panes(rows), GAP)):
        assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
