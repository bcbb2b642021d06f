"""Histogram sort: cut a keyed table into shards of equal weight with one exchange.

A plain range partitioner samples keys and balances rows; training shards have to
balance bytes. Here exact weights are counted below candidate key boundaries, the
boundaries nearest to each shard's target are probed more finely, and only when
every splitter is close enough is the table exchanged, once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from eventide.session import materialize

KEY_BITS = 63
#: Each round splits every interval that still holds a splitter into 2**PROBE_BITS parts.
PROBE_BITS = 10
#: Rows of one sorted run of a shard; a shard of more rows has several runs.
RUN_ROWS = 250_000
#: The same for rows that carry texts of a few kilobytes.
TEXT_RUN_ROWS = 40_000


def copy_order_key(text: Column, tie: Column) -> Column:
    """A non-negative order key that spreads texts evenly and puts equal texts side by side.

    The upper half comes from the text, the lower from ``tie`` (an id), so a large
    group of copies can still be cut where a shard is full.
    """
    upper = F.xxhash64(F.coalesce(text, F.lit(""))).bitwiseAND(F.lit(0x7FFFFFFF00000000))
    return upper.bitwiseOR(F.xxhash64(tie).bitwiseAND(F.lit(0xFFFFFFFF)))


def find_splitters(rows: DataFrame, shards: int, key: str, weight: str, tolerance: float = 0.002) -> list[int]:
    """``shards - 1`` ascending keys; a row's shard is the number of splitters at or below its key.

    The weight below each splitter differs from its exact share by at most
    ``tolerance`` of one shard, unless a single key weighs more than that. Every
    round reads exact sums of at most ``shards * 2**PROBE_BITS`` parts.
    """
    total = rows.agg(F.sum(weight)).first()[0] or 0
    targets = [total * i / shards for i in range(1, shards)]
    found: dict[int, int] = {}
    width = KEY_BITS
    open_at = {i: (0, 0) for i in range(len(targets))}  # splitter -> interval start, weight below it
    while open_at:
        step = max(0, width - PROBE_BITS)
        starts = sorted({start >> width for start, _ in open_at.values()})
        inside = rows.where(F.shiftright(key, width).isin(starts)) if width < KEY_BITS else rows
        parts: dict[int, list[tuple[int, int]]] = {}
        for part, mass in inside.groupBy(F.shiftright(key, step).alias("part")).agg(F.sum(weight)).collect():
            parts.setdefault(part >> (width - step), []).append((part, mass))
        pending = {}
        for i, (start, below) in open_at.items():
            at = start
            for part, mass in sorted(parts.get(start >> width, [])):
                at = part << step
                if below + mass >= targets[i]:
                    break
                below, at = below + mass, (part + 1) << step
            else:
                mass = 0
            short, over = targets[i] - below, below + mass - targets[i]
            if min(short, over) <= tolerance * total / shards or step == 0:
                found[i] = at if short <= over else at + (1 << step)
            else:
                pending[i] = (at, below)
        open_at, width = pending, step
    return [found[i] for i in sorted(found)]


def histogram_sort(rows: DataFrame, shards: int, key: str, weight: str, run_by: str,
                   tolerance: float = 0.002, run_rows: int = RUN_ROWS, measured: DataFrame | None = None) -> DataFrame:
    """Add ``shard`` and ``slot`` to ``rows``: shards of near-equal ``weight``, slots gapless from 0.

    ``key`` is a non-null, non-negative long, ``weight`` a non-null number. A
    shard consists of runs sorted by ``key``, each small enough for one task;
    ``run_by`` (an id) deals a shard's rows to its runs. Equal keys are never
    split. Empty tables give no rows. ``measured`` is a written table with these three
    columns of the same rows; all counting reads it, and wide ``rows`` are read once,
    for the exchange. Without it ``rows`` is read several times. Columns named ``shard`` or ``slot``
    are replaced.
    """
    counted = rows if measured is None else measured
    splitters = find_splitters(counted, shards, key, weight, tolerance)
    runs = 1 + counted.count() // (shards * run_rows)
    shard = sum((F.when(F.col(key) >= s, 1).otherwise(0) for s in splitters), F.lit(0)).cast("int")
    others = F.struct(*(c for c in rows.columns if c not in ("shard", "slot"))).alias("row")
    place = [shard.alias("shard"), F.pmod(F.hash(run_by), F.lit(runs)).alias("run")]
    placed = rows.select(others, *place)
    before = (counted.select(*place).groupBy("shard", "run").agg(F.count("*").alias("n"))
              .select("shard", "run", (F.sum("n").over(W.partitionBy("shard").orderBy("run")) - F.col("n")).alias("before")))
    rank = F.row_number().over(W.partitionBy("shard", "run").orderBy(F.col("row")[key], F.col("row")[run_by]))
    return (placed.withColumn("rank", rank).join(before, ["shard", "run"])
            .select("row.*", "shard", (F.col("before") + F.col("rank") - 1).alias("slot")))


def text_size(text: Column) -> Column:
    """Bytes that a text takes in a shard, with its length field."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")


def shard_documents(docs: DataFrame, shards: int, run_rows: int = TEXT_RUN_ROWS) -> DataFrame:
    """The whole rows of ``docs``, texts included, with their ``shard`` and ``slot``: shards of near-equal bytes.

    Splitters are found on keys and sizes alone; the texts move once.
    """
    document = F.struct(*(c for c in docs.columns if c not in ("shard", "slot"))).alias("document")
    rows = docs.select(document, F.col("doc_id").alias("id"), copy_order_key(F.col("text"), F.col("doc_id")).alias("order_key"))
    measured = materialize(rows.select("id", "order_key", text_size(F.col("document.text")).alias("size")))
    return (histogram_sort(rows, shards, "order_key", "size", "id", run_rows=run_rows, measured=measured)
            .select("document.*", "shard", "slot"))
