"""Ordered scans (running aggregates) that stay parallel under skew.

Many click-analytics answers are prefix aggregates in arrival order: the
watermark is the running maximum of event time over the whole log, a keyed fold
is a running sum per key, the current leader is a running maximum of a struct.
A plain ``Window.orderBy(seq)`` moves the whole table into one task, and
``Window.partitionBy(key).orderBy(seq)`` moves a hot key (a crawler holding a
third of all clicks) into one task.

:func:`running` avoids both. Rows are cut into buckets of ``2**bits``
consecutive order values (``order >> bits``), so no bucket of one key holds more
than ``2**bits`` rows whatever the skew. It then

1. computes the running aggregate inside each ``(keys, bucket)`` with a window,
2. takes each bucket's total (the last running value, no extra shuffle: the
   data is already partitioned by ``(keys, bucket)``),
3. computes the exclusive running aggregate of the bucket totals, recursively
   with the same method, until the table is ``2**(bits*levels)`` times smaller
   than the input, and
4. joins that prefix back by ``(keys, bucket)`` and combines it with the
   in-bucket value.

The big side is shuffled exactly once; the bucket tables are small and adaptive
execution broadcasts them when their measured size allows. Supported
operations are associative: ``sum``, ``max`` and ``min`` (the latter two also on
structs, which gives "max by" and "first by").
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


_FRAME_UPTO = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_FRAME_BEFORE = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def _combine_sql(op: str, prefix: str, within: str) -> str:
    p, w = _q(prefix), _q(within)
    if op == "sum":
        return f"CASE WHEN {p} IS NULL THEN {w} WHEN {w} IS NULL THEN {p} ELSE {p} + {w} END"
    return f"{'greatest' if op == 'max' else 'least'}({p}, {w})"


def running(df: DataFrame,
            order: str,
            aggs: Mapping[str, tuple[str, Column | str]],
            keys: Sequence[str] = (),
            tiebreak: Sequence[str] = (),
            inclusive: bool = True,
            bits: int | None = None,
            levels: int | None = None,
            _depth: int = 0) -> DataFrame:
    """Add running aggregates to ``df``.

    Args:
        df: input rows.
        order: name of a ``long`` column giving the scan order; rows are bucketed
            by its value, so it should be spread (a sequence number, or epoch
            milliseconds when scanning in time order).
        aggs: ``{output name: (op, expression or column name)}`` with op
            ``sum``, ``max`` or ``min``. Nulls are ignored; a sum over no
            non-null value is null.
        keys: names of non-null columns; the scan restarts for each key.
        tiebreak: names of further ordering columns after ``order``; the full
            ordering must be unique within a key for a deterministic result.
        inclusive: include the current row (``True``) or only earlier rows.
        bits: log2 of the bucket width in ``order`` units. By default 16, and 22 with
            keys: a key has only a part of a bucket's rows, and wide buckets keep the
            bucket table far smaller than the input even with very many keys.
        levels: how many times the bucket table is bucketed again before the
            last window over it. By default 1 with keys (a key's bucket table
            is ``2**bits`` times smaller than its rows) and 2 without (the last
            window then sees ``N / 2**(2*bits)`` rows).
    Returns:
        ``df`` with one new column per entry of ``aggs``.
    """
    keys, tiebreak = list(keys), list(tiebreak)
    if bits is None:
        bits = 22 if keys else 16
    if levels is None:
        levels = 1 if keys else 2
    d = _depth
    names = list(aggs)
    ops = {n: aggs[n][0] for n in names}
    for op in ops.values():
        if op not in _AGG:
            raise ValueError(f"unsupported running operation: {op}")
    bucket = f"__scan_b{d}"
    vcol = {n: f"__scan_v{d}_{i}" for i, n in enumerate(names)}
    icol = {n: f"__scan_i{d}_{i}" for i, n in enumerate(names)}
    pcol = {n: f"__scan_p{d}_{i}" for i, n in enumerate(names)}
    kcol = {k: f"__scan_k{d}_{j}" for j, k in enumerate(keys)}

    # Statements are built as SQL text so that each step is one call into
    # Spark, whatever the number of columns.
    base = df.select("*", F.shiftright(F.col(order), bits).alias(bucket),
                     *[_as_col(aggs[n][1]).alias(vcol[n]) for n in names])
    part = ", ".join(_q(c) for c in keys + [bucket])
    ordering = ", ".join(_q(c) for c in [order] + tiebreak)
    frame = _FRAME_UPTO if inclusive else _FRAME_BEFORE
    within = base.selectExpr("*", *[
        f"{ops[n]}({_q(vcol[n])}) OVER (PARTITION BY {part} ORDER BY {ordering} {frame}) AS {_q(icol[n])}"
        for n in names])

    # Bucket totals come straight from the input with a map-side partial
    # aggregate, so only one row per (keys, bucket) and task is shuffled.
    totals = base.groupBy(*keys, bucket).agg(
        *[F.expr(f"{ops[n]}({_q(vcol[n])}) AS {_q(vcol[n])}") for n in names])

    if levels > 1:
        prefix = running(totals, bucket, {pcol[n]: (ops[n], vcol[n]) for n in names},
                         keys=keys, inclusive=False, bits=bits, levels=levels - 1, _depth=d + 1)
    else:
        by = f"PARTITION BY {', '.join(_q(k) for k in keys)} " if keys else ""
        prefix = totals.selectExpr("*", *[
            f"{ops[n]}({_q(vcol[n])}) OVER ({by}ORDER BY {_q(bucket)} {_FRAME_BEFORE}) AS {_q(pcol[n])}"
            for n in names])
    prefix = prefix.selectExpr(*[f"{_q(k)} AS {_q(kcol[k])}" for k in keys],
                               f"{_q(bucket)} AS {_q(bucket + '_r')}",
                               *[_q(pcol[n]) for n in names])
    cond = " AND ".join([f"{_q(k)} = {_q(kcol[k])}" for k in keys]
                        + [f"{_q(bucket)} = {_q(bucket + '_r')}"])
    joined = within.join(prefix, F.expr(cond), "left")
    return joined.selectExpr(*[_q(c) for c in df.columns], *[
        f"{_combine_sql(ops[n], pcol[n], icol[n])} AS {_q(n)}" for n in names])


def first_reaching(events: DataFrame, time_col: str, order_col: str,
                   thresholds: DataFrame, threshold_col: str,
                   out: str = "first_order", bits: int = 10) -> DataFrame:
    """For each threshold row, the smallest ``order_col`` among events whose
    ``time_col`` is at or past the threshold (null when there is none).

    Both time columns are ``long`` (e.g. epoch milliseconds). Because the
    running maximum of time only grows, this is also the first event after
    which the running maximum reaches the threshold: the row at which a
    watermark or a replayed wall clock passes a timer. It is a suffix minimum
    in descending time order, computed by :func:`running` over the union of
    events and thresholds (events first at equal times), so no threshold is
    paired with more than its own position.
    """
    ev = events.select(F.col(time_col).cast("long").alias("__fr_t"),
                       F.lit(1).alias("__fr_kind"),
                       F.col(order_col).cast("long").alias("__fr_o"))
    th = thresholds.withColumns({
        "__fr_t": F.col(threshold_col).cast("long"),
        "__fr_kind": F.lit(0),
        "__fr_o": F.lit(None).cast("long"),
    })
    both = th.unionByName(ev, allowMissingColumns=True)
    both = both.withColumns({"__fr_neg": -F.col("__fr_t"), "__fr_ev": -F.col("__fr_kind")})
    scanned = running(both, "__fr_neg", {out: ("min", "__fr_o")},
                      tiebreak=["__fr_ev", "__fr_o"], bits=bits)
    return (scanned.where(F.col("__fr_kind") == 0)
            .drop("__fr_t", "__fr_kind", "__fr_o", "__fr_neg", "__fr_ev"))
