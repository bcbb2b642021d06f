"""Event-time and count windows.

Time windows are epoch-aligned and half-open, ``[start, end)``, as those of Spark's
``window`` function. Sliding counts of a table first count rows per pane, so that no
aggregate ever holds a row once for each window around it. Count windows are built on the
skew-safe ordered scan (:mod:`eventide.operators.scan`) and sessions on panes, so a
user holding a large share of all clicks is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import epoch_ms, parse_duration_ms
from ..session import materialize
from .scan import running


def _ms_duration(ms: int) -> str:
    return f"{ms} milliseconds"


def time_window(ts: str | Column, size: str | int, slide: str | int | None = None) -> Column:
    """Spark ``window`` struct for a size and optional slide (``"10 seconds"`` or ms)."""
    size_ms = parse_duration_ms(size)
    c = F.col(ts) if isinstance(ts, str) else ts
    if slide is None or parse_duration_ms(slide) == size_ms:
        return F.window(c, _ms_duration(size_ms))
    return F.window(c, _ms_duration(size_ms), _ms_duration(parse_duration_ms(slide)))


def window_counts(df: DataFrame, keys: Sequence[str], ts: str, size: str | int,
                  slide: str | int | None = None, count_col: str = "visit_count") -> DataFrame:
    """Rows per key and window: ``keys, window_start, window_end, count_col``.

    Rows with a null time are skipped. Only windows with rows appear.
    """
    size_ms = parse_duration_ms(size)
    slide_ms = size_ms if slide is None else parse_duration_ms(slide)
    if slide_ms < size_ms and not df.isStreaming:
        return _sliding_counts(df, keys, ts, size_ms, slide_ms, count_col)
    w = time_window(ts, size, slide)
    return (df.where(F.col(ts).isNotNull())
            .groupBy(*keys, w.alias("w"))
            .agg(F.count(F.lit(1)).alias(count_col))
            .select(*keys, F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), count_col))


def _sliding_counts(df: DataFrame, keys: Sequence[str], ts: str, size_ms: int, slide_ms: int, count_col: str) -> DataFrame:
    """:func:`window_counts` for the overlapping windows of a table, from rows counted per key and pane."""
    panes = (df.where(F.col(ts).isNotNull())
             .groupBy(*keys, F.floor(epoch_ms(ts) / gcd(size_ms, slide_ms)).alias("__pane")).agg(F.count(F.lit(1)).alias("__n")))
    return _over_panes(panes, keys, size_ms, slide_ms, {count_col: lambda p, start: p["__n"]})


def _over_panes(panes: DataFrame, keys: Sequence[str], size_ms: int, slide_ms: int,
                sums: Mapping[str, Callable[[Column, Column], Column]], bits: int = 12) -> DataFrame:
    """Sums over the overlapping windows of a table of panes: ``keys, window_start, window_end`` and ``sums``.

    A pane, numbered in ``__pane``, is the longest time that divides size and slide. Each sum
    gets a row of ``panes`` and the window's first pane, and says what the row adds. A
    window belongs to its first pane with rows, which adds up those that follow it in
    time order. A key's panes are dealt out in blocks of ``2**bits``; the first panes of a block are
    also seen by the one before, whose last windows reach into it.
    """
    width = gcd(size_ms, slide_ms)
    per, step = size_ms // width, slide_ms // width
    bits = max(bits, per.bit_length())
    pane, block = F.col("__pane"), F.col("__block")
    row = F.struct(*[c for c in panes.columns if c not in keys])
    dealt = panes.withColumn("__block", F.explode(F.array_distinct(F.array(
        F.shiftright(pane, bits), F.shiftright(pane - (per - 1), bits)))))
    order = Window.partitionBy(*keys, "__block").orderBy("__pane")
    first = F.greatest(pane - (per - 1), F.lag("__pane").over(order) + 1, F.shiftleft(block, bits))
    last = F.least(pane, F.shiftleft(block + 1, bits) - 1)
    start = F.col("__w") * step
    within = F.filter("__ahead", lambda p: p["__pane"] < start + per)

    def added(adds: Callable[[Column, Column], Column]) -> Column:
        return F.aggregate(within, F.lit(0).cast("long"), lambda total, p: total + adds(p, start))

    return (dealt.select(*keys, F.ceil(first / step).alias("__first"), F.floor(last / step).alias("__last"),
                         F.collect_list(row).over(order.rangeBetween(0, per - 1)).alias("__ahead"))
            .where("__first <= __last")
            .select(*keys, "__ahead", F.explode(F.sequence("__first", "__last")).alias("__w"))
            .select(*keys, F.timestamp_millis(F.col("__w") * slide_ms).alias("window_start"),
                    F.timestamp_millis(F.col("__w") * slide_ms + size_ms).alias("window_end"),
                    *[added(adds).alias(name) for name, adds in sums.items()]))


def with_bounds_ms(df: DataFrame) -> DataFrame:
    """Add ``window_start_ms`` and ``window_end_ms`` from the window timestamps."""
    return df.withColumns({"window_start_ms": epoch_ms("window_start"),
                           "window_end_ms": epoch_ms("window_end")})


def url_views(clicks: DataFrame, size: str | int, slide: str | int | None = None) -> DataFrame:
    """Views per URL per window: ``url, visit_count, window_start_ms, window_end_ms``.

    Rows with a null time or URL are skipped; URLs compare exactly.
    """
    counts = window_counts(clicks.where(F.col("url").isNotNull()), ["url"], "ts", size, slide)
    return with_bounds_ms(counts).select("url", "visit_count", "window_start_ms", "window_end_ms")


def mean_time(df: DataFrame, keys: Sequence[str], ts: str, size: str | int) -> DataFrame:
    """Integer mean (rounded down) of epoch milliseconds per key and tumbling window.

    The sum is a 38-digit decimal, so it never overflows.
    """
    w = time_window(ts, size)
    agg = (df.where(F.col(ts).isNotNull())
           .groupBy(*keys, w.alias("w"))
           .agg(F.count(F.lit(1)).alias("clicks"),
                F.sum(epoch_ms(ts).cast("decimal(38,0)")).alias("__sum")))
    # The decimal quotient is rounded at its last digit; one correction step
    # on each side makes the floor exact.
    s, n = F.col("__sum"), F.col("clicks")
    q0 = F.floor(s / n)
    q = (F.when(q0 * n > s, q0 - 1)
          .when((q0 + 1) * n <= s, q0 + 1)
          .otherwise(q0))
    return agg.select(*keys, F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "clicks",
                      q.cast("long").alias("mean_ts_ms"))


def pv_uv(df: DataFrame, user: str, ts: str, size: str | int,
          slide: str | int | None = None) -> DataFrame:
    """Page views and distinct users per window, in two aggregation steps.

    First rows per (window, user), then per window: ``pv`` sums and ``uv``
    counts them. Both steps aggregate map-side, so a hot user costs nothing
    extra, and the same plan also runs on a stream. Overlapping windows of a
    table count per pane instead, see :func:`_sliding_pv_uv`.
    """
    size_ms = parse_duration_ms(size)
    slide_ms = size_ms if slide is None else parse_duration_ms(slide)
    if slide_ms < size_ms and not df.isStreaming:
        return _sliding_pv_uv(df, user, ts, size_ms, slide_ms)
    w = time_window(ts, size, slide)
    per_user = (df.where(F.col(ts).isNotNull())
                .groupBy(w.alias("w"), F.col(user).alias("__u"))
                .agg(F.count(F.lit(1)).alias("__n")))
    return (per_user.groupBy("w")
            .agg(F.sum("__n").alias("pv"), F.count(F.lit(1)).alias("uv"))
            .select(F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "pv", "uv"))


def _sliding_pv_uv(df: DataFrame, user: str, ts: str, size_ms: int, slide_ms: int, bits: int = 12) -> DataFrame:
    """:func:`pv_uv` for the overlapping windows of a table.

    A user counts in the first of its panes that a window holds, so each pane keeps
    how many users it has by the pane they were last seen in. Users' panes are dealt out in
    blocks of ``2**bits``; the last panes of a block are also seen by the next one.
    """
    width = gcd(size_ms, slide_ms)
    per = size_ms // width
    bits = max(bits, per.bit_length())
    pane = F.col("__pane")
    own = F.shiftright(pane, bits)
    last_seen = F.lag("__pane").over(Window.partitionBy("__u", "__block").orderBy("__pane"))
    panes = (df.where(F.col(ts).isNotNull())
             .groupBy(F.col(user).alias("__u"), F.floor(epoch_ms(ts) / width).alias("__pane"))
             .agg(F.count(F.lit(1)).alias("__n"))
             .withColumn("__block", F.explode(F.array_distinct(F.array(own, F.shiftright(pane + (per - 1), bits)))))
             .withColumn("__seen", F.greatest(last_seen, pane - per))
             .where(F.col("__block") == own)
             .groupBy("__pane", "__seen").agg(F.sum("__n").alias("__n"), F.count(F.lit(1)).alias("__users")))
    return _over_panes(panes, [], size_ms, slide_ms, {
        "pv": lambda p, start: p["__n"],
        "uv": lambda p, start: F.when(p["__seen"] < start, p["__users"]).otherwise(0)})


def cumulative_distinct(df: DataFrame, user: str, ts: str, size: str | int) -> DataFrame:
    """Per tumbling window: distinct users ``uv`` and distinct users seen before
    the window's end, ``cumulative_uv``.

    A user is counted from the window of its first click on; the running sum
    over windows uses the ordered scan, keyed on nothing, on a table with one
    row per window.
    """
    size_ms = parse_duration_ms(size)
    timed = df.where(F.col(ts).isNotNull())
    w = time_window(ts, size_ms)
    per_window = (timed.select(w.alias("w"), F.col(user).alias("__u")).distinct()
                  .groupBy("w").agg(F.count(F.lit(1)).alias("uv"))
                  .select(epoch_ms("w.start").alias("__start"), "uv"))
    first_seen = (timed.groupBy(F.col(user).alias("__u")).agg(F.min(ts).alias("__first"))
                  .select(epoch_ms(F.window("__first", _ms_duration(size_ms)).start).alias("__start"))
                  .groupBy("__start").agg(F.count(F.lit(1)).alias("__new")))
    joined = materialize(per_window.join(first_seen, "__start", "left"))
    scanned = running(joined, "__start", {"cumulative_uv": ("sum", F.coalesce("__new", F.lit(0)))},
                      bits=24)
    return scanned.select(F.timestamp_millis("__start").alias("window_start"),
                          F.timestamp_millis(F.col("__start") + size_ms).alias("window_end"),
                          "uv", F.col("cumulative_uv").cast("long").alias("cumulative_uv"))


def approx_distinct(df: DataFrame, user: str, ts: str, size: str | int,
                    slide: str | int | None = None, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per window (deterministic)."""
    w = time_window(ts, size, slide)
    return (df.where(F.col(ts).isNotNull())
            .groupBy(w.alias("w"))
            .agg(F.approx_count_distinct(user, rsd).cast("double").alias("uv_estimate"))
            .select(epoch_ms("w.start").alias("window_start_ms"),
                    epoch_ms("w.end").alias("window_end_ms"), "uv_estimate"))


def session_counts(df: DataFrame, key: str, ts: str, gap: str | int, bits: int = 12,
                   paths: DataFrame | None = None, path_len: int = 20) -> DataFrame:
    """One row per session: ``key, session_start, session_end, clicks``.

    Rows are first counted per key and pane of one gap's width: rows of one pane
    always share a session, so raw rows are never sorted. Panes are then joined to
    sessions inside buckets of ``2**bits`` panes, which splits a key with very many
    panes. Only a session that starts within one gap of its bucket's start or ends
    within one gap of its end can go on in a neighbouring bucket; those (at most two
    per key and active bucket) are joined per key in time order.

    ``paths`` may hold a list for each key and pane (``key, __pane, path``). Sessions
    then also get ``path``, the first ``path_len`` elements of their panes' lists.
    """
    gap_ms = parse_duration_ms(gap)
    ms = epoch_ms(ts)
    panes = (df.where(F.col(ts).isNotNull())
             .groupBy(key, F.floor(ms / gap_ms).alias("__pane"))
             .agg(F.min(ms).alias("__s"), F.max(ms).alias("__l"), F.count(F.lit(1)).alias("clicks")))
    if paths is not None:
        panes = panes.join(paths, [key, "__pane"])
    panes = panes.withColumn("__b", F.shiftright("__pane", bits))

    def joined(parts: DataFrame, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy("__s")
        before = F.lag("__l").over(order)
        found = (parts.withColumn("__new", (before.isNull() | (F.col("__s") - before > gap_ms)).cast("int"))
                 .withColumn("__sid", F.sum("__new").over(order)))
        path = []
        if paths is not None:
            # No list is empty, so those after a session's first path_len add nothing to its path.
            leads = ~F.lag("__sid", path_len).over(order).eqNullSafe(F.col("__sid"))
            found = found.withColumn("__lead", F.when(leads, F.struct("__s", "path")))
            lists = F.transform(F.array_sort(F.collect_list("__lead")), lambda e: e["path"])
            path = [F.slice(F.flatten(lists), 1, path_len).alias("path")]
        return (found.groupBy(*keys, "__sid")
                .agg(F.min("__s").alias("__s"), F.max("__l").alias("__l"), F.sum("clicks").alias("clicks"), *path))

    partial = joined(panes, key, "__b")
    width = gap_ms << bits
    start = F.col("__b") * width
    # One distance for both filters: their plans are then the same up to here, and Spark runs them once.
    to_edge = F.least(F.col("__s") - start, start + width - 1 - F.col("__l"))
    path = [] if paths is None else ["path"]
    columns = [key, "__s", "__l", "clicks", *path]
    return (partial.where(to_edge >= gap_ms).select(columns)
            .unionByName(joined(partial.where(to_edge < gap_ms), key).select(columns))
            .select(key, F.timestamp_millis("__s").alias("session_start"),
                    F.timestamp_millis(F.col("__l") + gap_ms).alias("session_end"), "clicks", *path))


def sessions(df: DataFrame, key: str, ts: str, gap: str | int, order: str = "seq",
             path_col: str | None = None, path_len: int = 20) -> DataFrame:
    """One row per session: ``key, session_start, session_end, clicks`` and,
    with ``path_col``, ``path``: that column for the first ``path_len`` rows in
    time order, then ``order`` (nulls kept). ``session_end`` is the last time
    plus the gap.

    Sessions come from :func:`session_counts`. For a path, each pane of one gap's
    width gives its first ``path_len`` rows only, which Spark cuts in every task
    before the shuffle. They travel on as the pane's list, so a row is shuffled
    once and a long session is never gathered whole.
    """
    gap_ms = parse_duration_ms(gap)
    if not path_col:
        return session_counts(df, key, ts, gap_ms)
    in_pane = Window.partitionBy(key, "__pane").orderBy("__ms", order)
    paths = (df.where(F.col(ts).isNotNull())
             .select(key, F.col(order), F.col(path_col).alias("__v"), epoch_ms(ts).alias("__ms"))
             .withColumn("__pane", F.floor(F.col("__ms") / gap_ms))
             .withColumn("__p", F.row_number().over(in_pane)).where(F.col("__p") <= path_len)
             .withColumn("path", F.collect_list(F.struct("__v")).over(in_pane.rowsBetween(0, path_len - 1)))
             .where(F.col("__p") == 1).select(key, "__pane", F.col("path.__v").alias("path")))
    return session_counts(df, key, ts, gap_ms, paths=paths, path_len=path_len)


def numbered(df: DataFrame, key: str, order: str = "seq", out: str = "k") -> DataFrame:
    """Number each key's rows 1, 2, ... in ``order`` (skew-safe scan)."""
    r = running(df, order, {out: ("sum", F.lit(1))}, keys=[key])
    return r.withColumn(out, F.col(out).cast("long"))


def count_window_tumbling(df: DataFrame, key: str, size: int, order: str = "seq") -> DataFrame:
    """One row per full block of ``size`` consecutive rows of a key.

    ``key, block, first_seq, last_seq, clicks``; an incomplete last block gives nothing.
    """
    k = numbered(df.select(key, order), key, order)
    return (k.groupBy(key, ((F.col("k") - 1) / size).cast("long").alias("block"))
            .agg(F.min(order).alias("first_seq"), F.max(order).alias("last_seq"),
                 F.count(F.lit(1)).alias("clicks"))
            .where(F.col("clicks") == size))


def count_window_sliding(df: DataFrame, key: str, size: int, slide: int,
                         distinct_col: str, order: str = "seq") -> DataFrame:
    """After every ``slide``-th row of a key, a result over its last ``size`` rows.

    ``key, k, first_seq, last_seq, clicks, urls`` where ``urls`` counts distinct
    non-null ``distinct_col`` values. Rows are first folded into panes of
    ``slide`` rows (``size`` must be a multiple of ``slide``), and each pane is
    then fanned out to the ``size / slide`` results that cover it, so the
    fan-out is over panes, not rows.
    """
    if size % slide:
        raise ValueError("size must be a multiple of slide")
    per = size // slide
    k = numbered(df.select(key, order, distinct_col), key, order)
    panes = (k.groupBy(key, ((F.col("k") - 1) / slide).cast("long").alias("pane"))
             .agg(F.min(order).alias("__first"), F.max(order).alias("__last"),
                  F.count(F.lit(1)).alias("__n"),
                  F.collect_set(distinct_col).alias("__set")))
    totals = k.groupBy(key).agg(F.count(F.lit(1)).alias("__total"))
    fanned = (panes.join(totals, key)
              .withColumn("m", F.explode(F.sequence(F.col("pane") + 1, F.col("pane") + per)))
              .where(F.col("m") * slide <= F.col("__total")))
    return (fanned.groupBy(key, "m")
            .agg(F.min("__first").alias("first_seq"), F.max("__last").alias("last_seq"),
                 F.sum("__n").alias("clicks"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("__set")))).alias("urls"))
            .select(key, (F.col("m") * slide).alias("k"), "first_seq", "last_seq",
                    F.col("clicks").cast("long").alias("clicks"),
                    F.col("urls").cast("long").alias("urls")))
