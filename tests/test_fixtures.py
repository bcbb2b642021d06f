"""Small hand-built inputs with known answers, one per operator family.

The rows follow the classic click-stream teaching examples (users Mary, Bob,
Alice; URLs ./home, ./cart, ./prod?id=N; epoch-millisecond times), plus odd
rows: empty and blank lines, double spaces, nulls and repeated keys.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from math import gcd

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.text import json_single_member, millis_text, render_event, space_tokens
from eventide.operators import joins, lateness, running as run_ops, transforms, windows
from eventide.operators.keyed import reconcile_as_written
from eventide.operators.scan import running
from eventide.session import prepare

UTC = dt.timezone.utc


def ts(ms: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(ms / 1000, tz=UTC)


CLICK_SCHEMA = "seq long, user_name string, url string, ts timestamp"
CLICKS = [(0, "Mary", "./home", 1000), (1, "Bob", "./cart", 2000), (2, "Alice", "./prod?id=100", 3000),
          (3, "Alice", "./prod?id=200", 3500), (4, "Bob", "./prod?id=2", 2500),
          (5, "Alice", "./prod?id=300", 3600), (6, "Bob", "./home", 3000),
          (7, "Bob", "./prod?id=1", 2300), (8, "Bob", "./prod?id=3", 3300)]


@pytest.fixture()
def clicks(spark):
    prepare(spark)
    return spark.createDataFrame([(s, u, url, ts(ms)) for s, u, url, ms in CLICKS], CLICK_SCHEMA)


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_space_tokens_follow_java_split(spark):
    df = spark.createDataFrame([("hello world",), ("a  b ",), (" a",), ("",), ("  ",), ("x\ty",)], "v string")
    got = [r[0] for r in df.select(space_tokens("v")).collect()]
    assert got == [["hello", "world"], ["a", "", "b"], ["", "a"], [""], [], ["x\ty"]]


def test_word_counts_on_the_word_file(spark):
    lines = spark.createDataFrame([(0, "hello world"), (1, "hello Scala"), (2, "Spark SQL")],
                                  "line_id long, value string")
    assert dict(transforms.word_count(lines).collect()) == {
        "hello": 2, "world": 1, "Scala": 1, "Spark": 1, "SQL": 1}
    toks = transforms.tokens(lines)
    counted = running(toks, "line_id", {"n": ("sum", F.lit(1))}, keys=["word"], tiebreak=["pos"])
    assert [r.n for r in counted.orderBy("line_id", "pos").collect()] == [1, 1, 2, 1, 1, 1]


def test_length_filter_counts_code_points(spark):
    df = spark.createDataFrame([(0, "hello world!"), (1, "abcdefghij\U0001F600"), (2, "abcdefghi\U0001F600"),
                                (3, "é" * 5 + "x")], "line_id long, value string")
    assert [r.line_id for r in transforms.longer_than(df, "value", 10).orderBy("line_id").collect()] == [0, 1, 3]


STUDENTS = [(0, 1001, "Adam", 25), (1, 1001, "Adam_1", 27), (2, 1002, "Tom", 19), (3, 1001, "Adam_2", 45),
            (4, 1002, "Tom_1", 33), (5, 1003, "Jack", 23), (6, 1004, "Leo", 26)]


@pytest.fixture()
def students(spark):
    return spark.createDataFrame(STUDENTS, "seq long, id long, name string, age int")


def test_running_sum_keeps_first_name(students):
    s = run_ops.first_value(students, "id", "name")
    r = run_ops.running_agg(s, "id", "age", "sum", "age_sum")
    assert rows(r, "seq", "name", "age_sum") == [
        (0, "Adam", 25), (1, "Adam", 52), (2, "Tom", 19), (3, "Adam", 97), (4, "Tom", 52),
        (5, "Jack", 23), (6, "Leo", 26)]


def test_running_max_by_with_ties_and_nulls(spark):
    data = STUDENTS + [(7, 1001, "Adam_3", 45), (8, 1001, "Adam_4", None), (9, 1005, "Nul", None),
                       (10, 1001, "Adam_5", 3)]
    df = spark.createDataFrame(data, "seq long, id long, name string, age int")
    mx = run_ops.running_extreme_row(df, "id", "age", True, ["name", "age"])
    mn = run_ops.running_extreme_row(df, "id", "age", False, ["name", "age"])
    got_max = {r.seq: (r.best_seq, r.best_name) for r in mx.collect()}
    got_min = {r.seq: (r.best_seq, r.best_name) for r in mn.collect()}
    assert got_max[1] == (1, "Adam_1") and got_max[7] == (3, "Adam_2") and got_max[8] == (3, "Adam_2")
    assert got_max[9] == (None, None)
    assert got_min[10] == (10, "Adam_5") and got_min[7] == (0, "Adam")


def test_running_leader_newer_wins_ties(spark):
    ids = [1001, 1001, 1002, 1002, 1003, 1001, 1004]
    df = spark.createDataFrame(list(enumerate(ids)), "seq long, id long")
    led = run_ops.running_leader(df, "id").orderBy("seq")
    assert [(r.leader_id, r.leader_count) for r in led.collect()] == [
        (1001, 1), (1001, 2), (1001, 2), (1002, 2), (1002, 2), (1001, 3), (1001, 3)]


def test_state_operators_on_one_key(spark):
    df = spark.createDataFrame([(i, 1, v) for i, v in enumerate([1, 2, 3, 4, 5])], "seq long, id long, age int")
    prev = run_ops.previous_value(df, "id", "age", out="prev").orderBy("seq")
    assert [r.prev for r in prev.collect()] == [None, 1, 2, 3, 4]
    sums = run_ops.sums_before_after(df, "id", "age").orderBy("seq")
    assert [(r.sum_before, r.sum_after) for r in sums.collect()] == [
        (None, 1), (1, 3), (3, 6), (6, 10), (10, 15)]
    lists = run_ops.values_so_far(df, "id", "age", out="ages").orderBy("seq")
    assert lists.collect()[-1].ages == [1, 2, 3, 4, 5]
    seen = run_ops.seen_before(df, "id", "age")
    assert all(not r.seen for r in seen.collect())


def test_tumbling_counts_means_and_uv(clicks):
    counts = windows.window_counts(clicks, ["user_name"], "ts", "10 seconds", count_col="n")
    assert rows(counts, "user_name", "n") == [("Alice", 3), ("Bob", 5), ("Mary", 1)]
    means = windows.mean_time(clicks, ["user_name"], "ts", "10 seconds")
    assert rows(means, "user_name", "mean_ts_ms") == [("Alice", 3366), ("Bob", 2620), ("Mary", 1000)]
    pu = windows.pv_uv(clicks, "user_name", "ts", "10 seconds")
    assert rows(pu, "pv", "uv") == [(9, 3)]


def test_sessions_merge_at_exactly_one_gap(clicks):
    ten = windows.sessions(clicks, "user_name", "ts", "10 milliseconds")
    assert ten.count() == 9
    s = windows.sessions(clicks, "user_name", "ts", "500 milliseconds", path_col="url")
    got = {r.user_name: (int(r.session_start.timestamp() * 1000), int(r.session_end.timestamp() * 1000),
                         r.clicks, r.path) for r in s.collect()}
    assert got["Mary"][:3] == (1000, 1500, 1)
    assert got["Bob"][:3] == (2000, 3800, 5)
    assert got["Alice"][:3] == (3000, 4100, 3)
    assert got["Bob"][3] == ["./cart", "./prod?id=1", "./prod?id=2", "./home", "./prod?id=3"]


def test_top_two_per_window_with_tie_rule(spark, clicks):
    from eventide.operators import ranking
    counts = windows.url_views(clicks, "10 seconds")
    a = ranking.top_k_keyed(counts, ["window_start_ms"], "url", "visit_count", 2)
    assert rows(a, "rank", "url", "visit_count") == [(1, "./home", 2), (2, "./cart", 1)]


def test_window_join_and_interval_join(spark):
    left = spark.createDataFrame([("a", ts(1000)), ("b", ts(1000)), ("a", ts(2000)), ("b", ts(2000)),
                                  ("a", ts(5200))], "key string, lts timestamp")
    right = spark.createDataFrame([("a", ts(3000)), ("b", ts(3000)), ("a", ts(4000)), ("b", ts(4000)),
                                   ("a", ts(5500))], "key string, rts timestamp")
    assert joins.window_join(left, right, "key", "5 seconds", "lts", "rts").count() == 9

    orders = spark.createDataFrame(
        [("Mary", "order-1", ts(5000)), ("Alice", "order-2", ts(5000)), ("Bob", "order-3", ts(20000)),
         ("Alice", "order-4", ts(20000)), ("Cary", "order-5", ts(51000)), ("Adam", "order-6", ts(51000))],
        "user_name string, order_id string, order_ts timestamp")
    cl = [("Bob", 2000), ("Alice", 3000), ("Alice", 3500), ("Bob", 2500), ("Alice", 36000),
          ("Bob", 30000), ("Bob", 23000), ("Bob", 33000)]
    clicks = spark.createDataFrame([(u, ts(m)) for u, m in cl], "user_name string, click_ts timestamp")
    j = joins.interval_join(orders, clicks, "user_name", "-5 seconds", "10 seconds", "order_ts", "click_ts")
    got = sorted((r.order_id, int(r.click_ts.timestamp() * 1000)) for r in j.collect())
    assert got == [("order-2", 3000), ("order-2", 3500), ("order-3", 23000), ("order-3", 30000)]


def test_cogroup_lists_keep_empty_sides(spark):
    orders = spark.createDataFrame(
        [("Mary", "order-1", ts(5000)), ("Alice", "order-2", ts(5000)), ("Bob", "order-3", ts(20000)),
         ("Alice", "order-4", ts(20000)), ("Cary", "order-5", ts(51000)), ("Adam", "order-6", ts(51000))],
        "user_name string, order_id string, ts timestamp")
    cl = [(1, "Bob", 20000), (2, "Alice", 3000), (3, "Alice", 3500), (4, "Bob", 2500), (5, "Alice", 36000),
          (6, "Bob", 30000), (7, "Bob", 23000), (8, "Bob", 33000), (9, "Bob", None)]
    clicks = spark.createDataFrame([(s, u, ts(m) if m is not None else None) for s, u, m in cl],
                                   "seq long, user_name string, ts timestamp")
    g = joins.cogroup_lists(orders, clicks, "user_name", "10 seconds", "order_id", "seq", "orders", "clicks")
    got = {(r.user_name, int(r.window_start.timestamp())): (r.orders, r.clicks) for r in g.collect()}
    assert len(got) == 9
    assert got[("Bob", 0)] == ([], [4])
    assert got[("Mary", 0)] == (["order-1"], [])
    assert got[("Bob", 20)] == (["order-3"], [1, 7])


def test_reconciliation_statuses_and_boundaries(spark):
    app = spark.createDataFrame([(0, "order-1", ts(1000)), (1, "order-2", ts(2000)), (2, "order-7", ts(10000)),
                                 (3, "order-7", ts(10001)), (4, None, ts(1))],
                                "seq long, order_id string, ts timestamp")
    third = spark.createDataFrame([(0, "order-1", "success", ts(3000)), (1, "order-3", "success", ts(4000)),
                                   (2, "order-7", "success", ts(15001))],
                                  "seq long, order_id string, status string, ts timestamp")
    r = joins.reconcile(app, third, "5 seconds")
    got = sorted((r.order_id or "", r.app_seq, r.third_seq, r.status) for r in r.collect())
    assert got == sorted([("order-1", 0, 0, "matched"), ("order-2", 1, None, "missing_third_party"),
                          ("order-7", 2, None, "missing_third_party"), ("order-7", 3, 2, "matched"),
                          ("", 4, None, "missing_third_party"), ("order-3", None, 1, "missing_app")])
    w = reconcile_as_written(app, third, "5 seconds")
    statuses = sorted((r.order_id or "", r.status) for r in w.collect())
    assert ("order-1", "matched") in statuses and ("order-3", "missing_app") in statuses


def test_event_time_timers_fire_after_the_third_row(spark):
    df = spark.createDataFrame([(0, "Mary", ts(1000)), (1, "Mary", ts(11000)), (2, "Alice", ts(11001))],
                               "seq long, user_name string, ts timestamp")
    got = {(r.user_name, int(r.timer_ts.timestamp() * 1000)): r.fired_after_seq
           for r in lateness.event_time_timers(df, "user_name", "10 seconds").collect()}
    assert got == {("Mary", 11000): 2, ("Mary", 21000): None, ("Alice", 21001): None}


def test_late_rows_and_emissions(spark):
    lines = ["Mary ./home 1000", "Bob ./home 9000", "Mary ./home 12000", "Bob ./home 8000",
             "Mary ./cart 71999", "Bob ./home 7000", "Mary ./cart 72000", "Bob ./home 6000"]
    raw = spark.createDataFrame(list(enumerate(lines)), "seq long, line string")
    parsed = transforms.parse_click_log(raw)
    tagged = lateness.late_status(parsed, "10 seconds", "2 seconds", "60 seconds").orderBy("seq")
    assert [(r.wm_ms, r.status) for r in tagged.collect()] == [
        (None, "on_time"), (-1001, "on_time"), (6999, "on_time"), (9999, "allowed"),
        (9999, "on_time"), (69998, "allowed"), (69998, "on_time"), (69999, "late")]
    em = lateness.window_emissions(parsed, "url", "10 seconds", "2 seconds", "60 seconds")
    got = sorted((r.url, r.window_start_ms, r.trigger_seq if r.trigger_seq is not None else -1,
                  r.kind, r.visit_count) for r in em.collect())
    assert got == sorted([("./home", 0, 2, "fire", 2), ("./home", 0, 3, "update", 3),
                          ("./home", 10000, 4, "fire", 1), ("./home", 0, 5, "update", 4),
                          ("./cart", 70000, -1, "final", 2)])


def test_click_log_parser_errors(spark):
    lines = ["u /a 1000", " u /a 1000 ", "u\t/a 1000", "u /a", "", "u /a x1", "u /a +0012 extra",
             "u /a 99999999999999999999", "u  /a 5", "u /a -7\r"]
    df = transforms.parse_click_log(spark.createDataFrame(list(enumerate(lines)), "seq long, line string"))
    got = [(r.user_name, r.url, r.error) for r in df.orderBy("seq").collect()]
    # A leading or doubled space adds an empty field, so the millis field moves.
    assert got == [("u", "/a", None), (None, None, "bad_millis"), (None, None, "too_few_fields"),
                   (None, None, "too_few_fields"), (None, None, "too_few_fields"), (None, None, "bad_millis"),
                   ("u", "/a", None), (None, None, "bad_millis"), (None, None, "bad_millis"),
                   ("u", "/a", None)]


def test_rendering_and_json(spark):
    df = spark.createDataFrame([("Mary", "./home", ts(1000)), ("Bob", None, ts(1120)), (None, 'q"\\\x01', None)],
                               "u string, url string, t timestamp")
    out = df.select(render_event("u", "url", "t").alias("e"), millis_text("t").alias("m"),
                    json_single_member("u", "url").alias("j")).collect()
    assert out[0].e == "Event{user='Mary', url='./home', timestamp=1970-01-01 00:00:01.0}"
    assert out[1].m == "1970-01-01 00:00:01.12"
    assert out[1].j == '{"Bob":null}'
    assert out[2].e == "Event{user='null', url='q\"\\\x01', timestamp=null}"
    assert out[2].j == '{null:"q\\"\\\\\\u0001"}'


def test_schema_of_generated_columns_is_stable(spark, clicks):
    out = transforms.event_time_or_arrival(clicks.withColumn("arrival_ts", F.col("ts")))
    assert out.schema["event_ts"].dataType == T.TimestampType()


def test_strict_parsing_raises_on_a_bad_line(spark):
    df = spark.createDataFrame([(0, "u /a 1000"), (1, "u /a")], "seq long, line string")
    assert transforms.parse_click_log(df).where(F.col("error").isNotNull()).count() == 1
    with pytest.raises(Exception, match="unparseable click log line"):
        transforms.parse_click_log(df, strict=True).collect()


def test_mean_time_does_not_overflow(spark):
    # 3,000 clicks near the largest representable time: their millisecond sum
    # is far beyond a 64-bit integer.
    base = 9_000_000_000_000_000
    df = spark.createDataFrame([("u", base + (i % 7)) for i in range(3000)], "user_name string, ms long")
    df = df.withColumn("ts", F.timestamp_millis("ms"))
    got = windows.mean_time(df, ["user_name"], "ts", "10 milliseconds").select("clicks", "mean_ts_ms").collect()
    want = sum(base + (i % 7) for i in range(3000)) // 3000
    assert [(r.clicks, r.mean_ts_ms) for r in got] == [(3000, want)]


@pytest.mark.parametrize("size, slide", [(10_000, 2_000), (10, 3), (7, 7)])
def test_window_counts_match_brute_force(spark, size, slide):
    """Times before and after the epoch, across blocks of panes, with repeats and nulls."""
    rng = random.Random(size)
    near = [rng.randrange(-6 * size, 6 * size) for _ in range(150)] + [4096 * gcd(size, slide) + rng.randrange(-size, size) for _ in range(50)]
    rows = [(rng.choice(["a", "b", None]), t) for t in near] + [("a", None)]
    clicks = spark.createDataFrame(rows, "k string, ms long").select("k", F.timestamp_millis("ms").alias("ts"))
    want = Counter((k, s) for k, t in rows if t is not None for s in range(t // slide * slide, t - size, -slide))
    counts = windows.window_counts(clicks, ["k"], "ts", size, slide)
    found = [(r.k, r.s, r.e - r.s, r.visit_count) for r in counts.select("k", F.unix_millis("window_start").alias("s"), F.unix_millis("window_end").alias("e"), "visit_count").collect()]
    assert sorted(found, key=str) == sorted(((k, s, size, n) for (k, s), n in want.items()), key=str)


def test_sliding_counts_do_not_multiply_rows_before_an_aggregate(spark):
    clicks = spark.range(10).select(F.lit("a").alias("k"), F.timestamp_millis("id").alias("ts"))
    plan = windows.window_counts(clicks, ["k"], "ts", 10, 2)._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan.split("Aggregate")[-1]


@pytest.mark.parametrize("size, slide", [(10_000, 2_000), (10, 3), (12, 2)])
def test_sliding_visitors_match_brute_force(spark, size, slide):
    """Times before and after the epoch and across blocks of panes, repeated clicks, null users and times."""
    rng = random.Random(size)
    near = [rng.randrange(-4 * size, 4 * size) for _ in range(150)] + [4096 * gcd(size, slide) + rng.randrange(-size, size) for _ in range(50)]
    rows = [(rng.choice(["a", "a", "b", "c", None]), t) for t in near + near[:20]] + [("a", None)]
    clicks = spark.createDataFrame(rows, "k string, ms long").select("k", F.timestamp_millis("ms").alias("ts"))
    users = {}
    for k, t in rows:
        if t is not None:
            for s in range(t // slide * slide, t - size, -slide):
                users.setdefault(s, []).append(k)
    counts = windows.pv_uv(clicks, "k", "ts", size, slide)
    found = counts.select(F.unix_millis("window_start").alias("s"), F.unix_millis("window_end").alias("e"), "pv", "uv").collect()
    assert sorted((r.s, r.e, r.pv, r.uv) for r in found) == sorted((s, s + size, len(k), len(set(k))) for s, k in users.items())


def test_sliding_visitors_do_not_multiply_rows_before_an_aggregate(spark):
    clicks = spark.range(10).select(F.lit("a").alias("k"), F.timestamp_millis("id").alias("ts"))
    plan = windows.pv_uv(clicks, "k", "ts", 10, 2)._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan.split("Aggregate")[-1]
