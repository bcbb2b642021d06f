"""Checks for jobs without reference SQL: brute-force replays in Python,
accuracy bounds, layout properties, and agreement with built-in equivalents."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from eventide.operators import running as running_ops
from eventide.operators import windows
from eventide.operators.scan import first_reaching, running
from eventide.plans import click_jobs, order_jobs, udf_jobs, window_jobs
from eventide.sources.tables import read_table


def ms(t):
    return None if t is None else round(t.timestamp() * 1000)


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_running_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    n = 400
    seqs = rnd.sample(range(-5000, 5000), n)
    data = [(s, rnd.choice(["a", "b", "hot", "hot", "hot"]), rnd.choice([None, rnd.randint(-50, 50)]))
            for s in seqs]
    df = spark.createDataFrame(data, "seq long, k string, v long")
    for inclusive in (True, False):
        got = running(df, "seq", {"s": ("sum", F.col("v")), "m": ("max", F.col("v")),
                                  "lo": ("min", F.col("v"))},
                      keys=["k"], inclusive=inclusive, bits=3, levels=2)
        got = {r.seq: (r.s, r.m, r.lo) for r in got.collect()}
        for s, k, v in data:
            prior = [w for (t, kk, w) in data if kk == k and (t < s or (inclusive and t == s)) and w is not None]
            want = (sum(prior) if prior else None, max(prior) if prior else None, min(prior) if prior else None)
            assert got[s] == want


def test_first_reaching_matches_brute_force(spark):
    rnd = random.Random(7)
    events = [(i, rnd.randint(0, 5000)) for i in range(300)]
    th = [(j, rnd.randint(-100, 5200)) for j in range(100)]
    ev = spark.createDataFrame(events, "seq long, t long")
    tdf = spark.createDataFrame(th, "id long, x long")
    got = {r.id: r.first_order for r in first_reaching(ev, "t", "seq", tdf, "x").collect()}
    for j, x in th:
        cand = [s for s, t in events if t >= x]
        assert got[j] == (min(cand) if cand else None)


def test_approximate_uv_is_within_bounds(spark, small):
    est = {r.window_start_ms: r.uv_estimate for r in window_jobs.uv_sliding_approx(spark, small).collect()}
    exact = {r.window_start_ms: r.uv for r in
             windows.pv_uv(read_table(spark, small, "click_events"), "user_name", "ts",
                           "10 seconds", "2 seconds")
             .select(F.unix_millis("window_start").alias("window_start_ms"), "uv").collect()}
    assert est.keys() == exact.keys()
    errs = [abs(est[k] - exact[k]) / exact[k] for k in exact]
    assert max(errs) <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)
    again = {r.window_start_ms: r.uv_estimate for r in window_jobs.uv_sliding_approx(spark, small).collect()}
    assert again == est


def _simulate_emissions(rows, size=10_000, delay=2000, lateness=60_000):
    """Row-by-row replay of an event-time tumbling window with allowed lateness."""
    out = []
    pm = None
    on, allowed, fired = Counter(), Counter(), set()
    for seq, url, t in rows:  # rows with ts, in seq order
        wm = None if pm is None else pm - delay - 1
        start = t - t % size
        end = start + size
        if wm is None or wm < end - 1:
            status = "on_time"
        elif wm < end - 1 + lateness:
            status = "allowed"
        else:
            status = "late"
        pm = t if pm is None else max(pm, t)
        key = (url, start)
        if url is not None:
            if status == "on_time":
                on[key] += 1
            elif status == "allowed":
                allowed[key] += 1
                out.append((url, start, seq, "update", on[key] + allowed[key]))
        w_after = pm - delay - 1
        for k in [k for k in on if k not in fired and k[1] + size - 1 <= w_after]:
            fired.add(k)
            out.append((k[0], k[1], seq, "fire", on[k]))
    for k in on:
        if k not in fired:
            out.append((k[0], k[1], None, "final", on[k]))
    return Counter(out)


def test_url_view_emissions_match_replay(spark, odd):
    clicks = read_table(spark, odd, "click_events").where(F.col("ts").isNotNull()).orderBy("seq").collect()
    want = _simulate_emissions([(r.seq, r.url, ms(r.ts)) for r in clicks])
    got = Counter((r.url, r.window_start_ms, r.trigger_seq, r.kind, r.visit_count)
                  for r in click_jobs.url_view_emissions(spark, odd).collect())
    assert got == want


def _simulate_as_written(app, third, timeout=5000):
    merged = sorted([(t, 0, s, k) for s, k, t in app] + [(t, 1, s, k) for s, k, t in third])
    out = []
    state = defaultdict(dict)
    timers = defaultdict(set)
    pm = None
    for t, side, seq, key in merged:
        wm = None if pm is None else pm - 1
        pm = t if pm is None else max(pm, t)
        if key is None:
            out.append((None, seq if side == 0 else None, seq if side == 1 else None,
                        "missing_third_party" if side == 0 else "missing_app"))
            continue
        st = state[key]
        for at in sorted(x for x in timers[key] if wm is not None and x <= wm):
            timers[key].discard(at)
            out.extend(_fire(key, st))
        me, other = ("app", "third") if side == 0 else ("third", "app")
        if st.get(other) is not None:
            pair = (seq, st[other]) if side == 0 else (st[other], seq)
            out.append((key, pair[0], pair[1], "matched"))
            st[other] = None
        else:
            st[me] = seq
            timers[key].add(t + timeout)
    for key in list(timers):
        for _ in sorted(timers[key]):
            out.extend(_fire(key, state[key]))
    return Counter(out)


def _fire(key, st):
    res = []
    if st.get("app") is not None:
        res.append((key, st["app"], None, "missing_third_party"))
    if st.get("third") is not None:
        res.append((key, None, st["third"], "missing_app"))
    st["app"] = st["third"] = None
    return res


def test_reconciliation_as_written_matches_replay(spark, odd):
    app = [(r.seq, r.order_id, ms(r.ts)) for r in read_table(spark, odd, "app_payments").collect()]
    third = [(r.seq, r.order_id, ms(r.ts)) for r in read_table(spark, odd, "third_party_payments").collect()]
    want = _simulate_as_written(app, third)
    got = Counter(tuple(r) for r in order_jobs.payment_reconciliation_as_written(spark, odd).collect())
    assert got == want


def test_udf_jobs_agree_with_built_ins(spark, odd):
    agg = {(r.user_name, r.window_start_ms): (r.clicks, r.mean_ts_ms)
           for r in udf_jobs.udf_aggregate(spark, odd).collect()}
    mean = {(r.user_name, ms(r.window_start)): (r.clicks, r.mean_ts_ms)
            for r in window_jobs.mean_timestamp_tumbling(spark, odd).collect()}
    assert agg == mean

    pw = {(r.user_name, r.window_start_ms): r.clicks for r in udf_jobs.udf_process_window(spark, odd).collect()}
    built = {(r.user_name, ms(r.window_start)): r.clicks
             for r in window_jobs.user_clicks_tumbling(spark, odd).collect()}
    assert pw == built

    cg = {(r.user_name, r.window_start_ms): (r.orders, r.clicks) for r in udf_jobs.udf_cogroup(spark, odd).collect()}
    lists = {(r.user_name, ms(r.window_start)): (len(r.order_ids), len(r.click_seqs))
             for r in order_jobs.order_click_cogroup(spark, odd).collect()}
    assert cg == lists

    n = read_table(spark, odd, "click_events").count()
    tagged = udf_jobs.udf_rich_map(spark, odd).collect()
    assert len(tagged) == n and all(r.task_attempt == 0 for r in tagged)

    words = udf_jobs.udf_table(spark, odd).count()
    lines = read_table(spark, odd, "text_lines").collect()
    assert words == sum(len(str(r.value).split()) for r in lines)

    pages = {r.page: r.views for r in udf_jobs.udf_scalar(spark, odd).collect()}
    clicks = read_table(spark, odd, "click_events").collect()
    want = Counter(r.url.strip().lower().rstrip("/") for r in clicks
                   if r.url is not None and r.user_name not in ("crawler_q7", "uptime_probe"))
    assert pages == dict(want)


def test_keyed_process_alerts_match_replay(spark, odd):
    clicks = read_table(spark, odd, "click_events").where(F.col("ts").isNotNull()).orderBy("seq").collect()
    pm, want = None, Counter()
    state = {}
    for r in clicks:
        t = ms(r.ts)
        wm = None if pm is None else pm - 2001
        pm = t if pm is None else max(pm, t)
        st = state.setdefault(r.user_name, {"n": 0, "last": t, "timers": set()})
        for at in sorted(x for x in st["timers"] if wm is not None and x <= wm):
            st["timers"].discard(at)
            if at == st["last"] + 30_000:
                want[(r.user_name, at, st["n"])] += 1
                st["n"] = 0
        st["n"] += 1
        st["last"] = max(st["last"], t)
        st["timers"].add(t + 30_000)
    for user, st in state.items():
        for at in sorted(st["timers"]):
            if at == st["last"] + 30_000:
                want[(user, at, st["n"])] += 1
                st["n"] = 0
    got = Counter(tuple(r) for r in udf_jobs.udf_keyed_process(spark, odd).collect())
    assert got == want


def test_labelled_outputs_keep_every_result(spark, odd):
    out = Counter(r.label for r in click_jobs.labelled_outputs(spark, odd).collect())
    assert out["clicks"] == read_table(spark, odd, "click_events").count()
    assert out["url_views"] == window_jobs.url_views_tumbling(spark, odd).count()
    assert out["user_clicks"] == window_jobs.user_clicks_tumbling(spark, odd).count()
    assert out["pv_uv"] == window_jobs.uv_tumbling(spark, odd).count()


@pytest.mark.parametrize("seed", [11, 12])
def test_session_stitching_across_tiny_buckets(spark, seed):
    rnd = random.Random(seed)
    rows = [(i, rnd.choice(["hot", "hot", "a", "b"]), rnd.randint(0, 3000)) for i in range(600)]
    df = spark.createDataFrame(rows, "seq long, user_name string, ms long").withColumn(
        "ts", F.timestamp_millis("ms"))
    gap = 10
    want = Counter()
    for user in {u for _, u, _ in rows}:
        times = sorted(t for _, u, t in rows if u == user)
        start, last, n = times[0], times[0], 1
        for t in times[1:]:
            if t - last > gap:
                want[(user, start, last + gap, n)] += 1
                start, n = t, 0
            last, n = t, n + 1
        want[(user, start, last + gap, n)] += 1
    for bits in (3, 5, 16):
        got = Counter((r.user_name, ms(r.session_start), ms(r.session_end), r.clicks)
                      for r in windows.session_counts(df, "user_name", "ts", gap, bits=bits).collect())
        assert got == want


def test_session_paths_across_buckets(spark):
    """Sessions longer than a path and over the end of a bucket of panes, with null URLs, users and times."""
    rnd = random.Random(5)
    rows = [(i, rnd.choice(["hot", "hot", "a", None]), rnd.choice([None, "/a", "/b", f"/{i}"]), rnd.choice([None, *[rnd.randint(40_700, 41_200)] * 9]))
            for i in range(900)]
    clicks = spark.createDataFrame(rows, "seq long, user_name string, url string, ms long").withColumn("ts", F.timestamp_millis("ms"))
    gap, want = 10, []
    for user in ("hot", "a"):
        found = []
        for at, _, url in sorted((at, seq, url) for seq, u, url, at in rows if u == user and at is not None):
            if not found or at - found[-1][-1][0] > gap:
                found.append([])
            found[-1].append((at, url))
        want += [(user, s[0][0], s[-1][0] + gap, len(s), [url for _, url in s[:20]]) for s in found]
    assert max(n for *_, n, _ in want) > 100
    got = windows.sessions(clicks, "user_name", "ts", gap, path_col="url").collect()
    assert sorted(((r.user_name, ms(r.session_start), ms(r.session_end), r.clicks, r.path) for r in got), key=lambda s: s[:2]) == sorted(want, key=lambda s: s[:2])


def test_session_paths_shuffle_each_click_once(spark, small):
    """Clicks and counts are dealt out by pane, panes by bucket and the few sessions at a bucket's edge by user."""
    found = window_jobs.session_url_paths(spark, small)
    whole_plan = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in whole_plan}
    try:
        for k, v in whole_plan.items():
            spark.conf.set(k, v)
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(re.findall(r"\n[ :+-]*Exchange hashpartitioning", plan)) == 4, plan


def test_value_lists_from_chunks(spark):
    """A key with most rows, nulls and keys without values, with lists across many chunks."""
    rng = random.Random(4)
    rows = [(i, rng.choice(["hot"] * 8 + ["cold", "rare"]), rng.choice([None, 1, 2, 3])) for i in range(700)] + [(700 + i, "none", None) for i in range(9)]
    df = spark.createDataFrame(rows, "seq long, id string, age int")
    for limit in (None, 1, 7, 20):
        expected, so_far = {}, {}
        for seq, key, age in rows:
            so_far.setdefault(key, []).extend([] if age is None else [age])
            expected[seq] = so_far[key][-limit:] if limit else list(so_far[key])
        found = running_ops.values_so_far(df, "id", "age", max_items=limit, chunk=7).collect()
        assert {r.seq: r["values"] for r in found} == expected
