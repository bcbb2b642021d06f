"""Running keyed aggregates and keyed state, per row in arrival order.

A keyed stream aggregate emits one updated result per input row; on a table
that is a running aggregate per key ordered by ``seq``. Everything here goes
through the skew-safe ordered scan, so a key holding a third of all rows is
still processed by many tasks. Per-key values taken from the key's first row
come from a grouped minimum joined back, not from a window over the whole key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .scan import running


def first_value(df: DataFrame, key: str, col: str, order: str = "seq",
                out: str | None = None) -> DataFrame:
    """Add the value of ``col`` in the key's first row (smallest ``order``)."""
    out = out or col
    firsts = (df.groupBy(key).agg(F.min(F.struct(F.col(order).alias("o"), F.col(col).alias("v"))).alias("__f"))
              .select(F.col(key).alias("__fk"), F.col("__f.v").alias("__fv")))
    joined = df.join(firsts, df[key] == firsts["__fk"], "left").drop("__fk")
    if out in df.columns:
        joined = joined.drop(out)
    return joined.withColumnRenamed("__fv", out)


def running_agg(df: DataFrame, key: str, col: str, op: str, out: str,
                order: str = "seq", inclusive: bool = True) -> DataFrame:
    """Running ``sum``/``max``/``min`` of ``col`` per key (nulls ignored)."""
    return running(df, order, {out: (op, F.col(col))}, keys=[key], inclusive=inclusive)


def running_extreme_row(df: DataFrame, key: str, col: str, largest: bool,
                        fields: list[str], order: str = "seq") -> DataFrame:
    """After each row, the key's row so far with the largest (or smallest) ``col``,
    the earliest winning ties. Adds ``best_<order>`` and ``best_<field>`` columns,
    all null while no row has a value."""
    rank = F.col(col) if largest else -F.col(col).cast("long")
    rec = F.when(F.col(col).isNotNull(),
                 F.struct(rank.alias("r"), (-F.col(order)).alias("o"),
                          *[F.col(f).alias(f"f{i}") for i, f in enumerate(fields)]))
    r = running(df, order, {"__best": ("max", rec)}, keys=[key])
    return r.withColumns({f"best_{order}": -F.col("__best.o"),
                          **{f"best_{f}": F.col(f"__best.f{i}") for i, f in enumerate(fields)}}
                         ).drop("__best")


def running_count(df: DataFrame, key: str, order: str = "seq", out: str = "n") -> DataFrame:
    """Rows of the key at or before this one."""
    r = running(df, order, {out: ("sum", F.lit(1))}, keys=[key])
    return r.withColumn(out, F.col(out).cast("long"))


def running_leader(df: DataFrame, key: str, order: str = "seq") -> DataFrame:
    """After each row, over all rows so far, the key with the most rows and its
    count; the newer row wins ties. Adds ``leader_<key>`` and ``leader_count``.

    Each row's count within its key is a keyed scan; the leader is then a
    global running maximum of ``(count, order, key)``.
    """
    # The keyed counts feed a second, global scan; write them once.
    counted = materialize(running_count(df.select(order, key), key, order, out="__n"))
    cand = F.struct(F.col("__n").alias("n"), F.col(order).alias("o"), F.col(key).alias("k"))
    led = running(counted, order, {"__lead": ("max", cand)})
    return led.withColumns({f"leader_{key}": F.col("__lead.k"),
                            "leader_count": F.col("__lead.n")}).drop("__n", "__lead")


def previous_value(df: DataFrame, key: str, col: str, order: str = "seq",
                   out: str = "prev") -> DataFrame:
    """The value of ``col`` in the key's previous row (null at first or if null)."""
    prev = F.struct(F.col(order).alias("o"), F.col(col).alias("v"))
    r = running(df, order, {"__prev": ("max", prev)}, keys=[key], inclusive=False)
    return r.withColumn(out, F.col("__prev.v")).drop("__prev")


def values_so_far(df: DataFrame, key: str, col: str, order: str = "seq",
                  out: str = "values", max_items: int | None = None, chunk: int = 512) -> DataFrame:
    """All non-null values of the key's rows so far, in order; with ``max_items`` the last ones only.

    A key's rows are cut into chunks of ``chunk``. Rows take the values of earlier chunks
    from a list that is built once for their chunk and add those of their own, so a key that
    holds a large share of all rows spreads over many tasks. Without ``max_items`` the output
    itself grows with the square of a key's row count.
    """
    counted = running(df, order, {"__n": ("sum", F.when(F.col(col).isNotNull(), 1).otherwise(0))}, keys=[key])
    placed = counted.withColumn("__c", F.floor(F.greatest(F.col("__n") - 1, F.lit(0)) / chunk))
    own = F.collect_list(col).over(Window.partitionBy(key, "__c").orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
    lists = (placed.where(F.col(col).isNotNull()).groupBy(F.col(key).alias("__key"), F.col("__c").alias("from"))
             .agg(F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col(col).alias("v")))).alias("l"))
             .withColumn("last", F.max("from").over(Window.partitionBy("__key"))))
    if max_items is not None:  # a full chunk is of no use to those far behind it
        lists = lists.withColumn("last", F.least("last", F.col("from") + -(-max_items // chunk)))
    earlier = (lists.where(F.col("from") < F.col("last"))
               .select("__key", F.explode(F.sequence(F.col("from") + 1, F.col("last"))).alias("__at"), F.struct("from", F.col("l.v").alias("v")).alias("part"))
               .groupBy("__key", "__at")
               .agg(F.flatten(F.transform(F.array_sort(F.collect_list("part")), lambda part: part["v"])).alias("__before")))
    joined = (placed.withColumn("__own", own)
              .join(earlier, (F.col(key) == F.col("__key")) & (F.col("__c") == F.col("__at")), "left"))
    values = F.when(F.col("__before").isNull(), F.col("__own")).otherwise(F.concat("__before", "__own"))
    if max_items is not None:
        values = F.slice(values, F.greatest(F.lit(1), F.size(values) - max_items + 1), max_items)
    return joined.withColumn(out, values).select(*df.columns, out)


def seen_before(df: DataFrame, key: str, col: str, order: str = "seq",
                out: str = "seen") -> DataFrame:
    """Rows with non-null ``col``, with ``seen`` true when an earlier row of the
    same key had the same value. Uses the first occurrence per (key, value),
    found by a map-side aggregate and joined back."""
    valued = df.where(F.col(col).isNotNull())
    firsts = (valued.groupBy(key, col).agg(F.min(order).alias("__first"))
              .withColumnRenamed(key, "__fk").withColumnRenamed(col, "__fc"))
    joined = valued.join(firsts, (valued[key] == firsts["__fk"]) & (valued[col] == firsts["__fc"]))
    return joined.withColumn(out, F.col(order) > F.col("__first")).drop("__fk", "__fc", "__first")


def sums_before_after(df: DataFrame, key: str, col: str, order: str = "seq") -> DataFrame:
    """``sum_before`` (earlier rows) and ``sum_after`` (including this row) of the
    key's non-null values; each null while it covers no value."""
    r = running(df, order, {"sum_after": ("sum", F.col(col).cast("long")),
                            "__cnt": ("sum", F.when(F.col(col).isNotNull(), F.lit(1)).otherwise(F.lit(0)))},
                keys=[key])
    before = (F.when(F.col(col).isNull(), F.col("sum_after"))
               .when(F.col("__cnt") <= 1, F.lit(None).cast("long"))
               .otherwise(F.col("sum_after") - F.col(col)))
    return r.withColumn("sum_before", before).drop("__cnt")
