"""Exact duplicates through a cuckoo-filter index of live content digests.

The index is a table with one row per bucket of digests: a cuckoo filter (two
candidate cells of four 16-bit fingerprints for each digest) and the digests it
stands for. A filter hit is always checked against the stored digest, so the
answer is exact. Digests can be inserted and deleted; a filter that overflows is
rebuilt at twice the size from its stored digests.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import materialize

from .common import keep_rows, text_key, tidy

BLANKS = b" \t\n\x0b\x0c\r"
CELL = 4
MAX_KICKS = 200
#: Digests a bucket is meant to hold; the number of buckets follows from the number of rows.
BUCKET_DIGESTS = 20_000
INDEX_SCHEMA = ("bucket int, fingerprints binary, slots binary, digests array<binary>, "
                "copies array<long>, best_id array<long>, best_chars array<long>")


def _rank(doc_id: int | None, chars: int) -> tuple[int, bool, int]:
    return -chars, doc_id is None, doc_id or 0


class CuckooIndex:
    """A cuckoo filter over digests whose slots also name the stored digest."""

    def __init__(self, cells: int = 64) -> None:
        self.digests: list[bytes | None] = []
        self.values: list[list[int]] = []
        self._clear(cells)

    def _clear(self, cells: int) -> None:
        self.cells = cells  # a power of two
        self.prints = [0] * (cells * CELL)
        self.slots = [-1] * (cells * CELL)

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[8:10], "little") or 1
        first = int.from_bytes(digest[10:18], "little") & (self.cells - 1)
        return mark, first, self._other(first, mark)

    def _other(self, cell: int, mark: int) -> int:
        return (cell ^ (mark * 0x5BD1E995)) & (self.cells - 1)

    def find(self, digest: bytes) -> int:
        """The slot of ``digest``, or -1. Equal fingerprints are told apart by the stored digest."""
        mark, *cells = self._places(digest)
        for cell in cells:
            for slot in range(cell * CELL, cell * CELL + CELL):
                if self.prints[slot] == mark and self.digests[self.slots[slot]] == digest:
                    return slot
        return -1

    def _place(self, digest: bytes, entry: int) -> bool:
        mark, cell, other = self._places(digest)
        for c in (cell, other):
            for slot in range(c * CELL, c * CELL + CELL):
                if self.slots[slot] < 0:
                    self.prints[slot], self.slots[slot] = mark, entry
                    return True
        for kick in range(MAX_KICKS):
            slot = cell * CELL + kick % CELL
            self.prints[slot], mark = mark, self.prints[slot]
            self.slots[slot], entry = entry, self.slots[slot]
            cell = self._other(cell, mark)
            for free in range(cell * CELL, cell * CELL + CELL):
                if self.slots[free] < 0:
                    self.prints[free], self.slots[free] = mark, entry
                    return True
        return False

    def insert(self, digest: bytes, copies: int, doc_id: int | None, chars: int) -> None:
        """Count copies of a digest and keep its best row: most characters, then smallest id, null last."""
        slot = self.find(digest)
        if slot >= 0:
            value = self.values[self.slots[slot]]
            value[0] += copies
            if _rank(doc_id, chars) < _rank(*value[1:]):
                value[1:] = [doc_id, chars]
            return
        self.digests.append(digest)
        self.values.append([copies, doc_id, chars])
        if not self._place(digest, len(self.digests) - 1):
            self._resize()

    def _resize(self) -> None:
        live = [(d, v) for d, v in zip(self.digests, self.values) if d is not None]
        self.digests, self.values = [d for d, _ in live], [v for _, v in live]
        cells = self.cells
        while True:
            cells *= 2
            self._clear(cells)
            if all(self._place(d, i) for i, d in enumerate(self.digests)):
                return

    def delete(self, digest: bytes) -> bool:
        """Forget a digest with all its copies; later inserts count as new content."""
        slot = self.find(digest)
        if slot < 0:
            return False
        self.digests[self.slots[slot]] = None
        self.prints[slot], self.slots[slot] = 0, -1
        return True

    def row(self, bucket: int) -> dict:
        if any(d is None for d in self.digests):  # close the gaps that deletions left
            moved = np.cumsum([d is not None for d in self.digests]) - 1
            self.slots = [int(moved[s]) if s >= 0 else -1 for s in self.slots]
            self.values = [v for d, v in zip(self.digests, self.values) if d is not None]
            self.digests = [d for d in self.digests if d is not None]
        copies, best_id, best_chars = (list(x) for x in zip(*self.values)) if self.values else ([], [], [])
        return {"bucket": bucket, "fingerprints": np.array(self.prints, "<u2").tobytes(),
                "slots": np.array(self.slots, "<i4").tobytes(), "digests": self.digests,
                "copies": copies, "best_id": best_id, "best_chars": best_chars}

    @classmethod
    def of(cls, row: dict) -> CuckooIndex:
        index = cls()
        index.prints = np.frombuffer(row["fingerprints"], "<u2").tolist()
        index.slots = np.frombuffer(row["slots"], "<i4").tolist()
        index.cells = len(index.slots) // CELL
        index.digests = list(row["digests"])
        index.values = [list(v) for v in zip(row["copies"], row["best_id"], row["best_chars"])]
        return index


def digest_rows(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``chars`` (code points) and ``digest`` (SHA-256 of the text without ASCII blanks) of each row.

    ``text_key`` is a hash of the text as it stands. A null text counts as empty.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [hashlib.sha256(raw.translate(None, BLANKS)).digest() for raw in batch.column("raw").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names[:3]), pa.array(out, pa.binary())], names)

    names = ["doc_id", "chars", "text_key", "digest"]
    text = F.coalesce("text", F.lit(""))
    return (docs.select(F.col("doc_id").cast("long"), F.length(text).cast("long").alias("chars"),
                        text_key().alias("text_key"), text.cast("binary").alias("raw"))
            .mapInArrow(tidy(digest), "doc_id long, chars long, text_key long, digest binary"))


def insert(rows: DataFrame, index: DataFrame | None = None, buckets: int | None = None) -> DataFrame:
    """Insert digest rows (see ``digest_rows``) into an index; without one, into a new index.

    The number of buckets is fixed when an index is made. Copies are counted in
    each task before the exchange, so a digest that a third of all rows share
    reaches its bucket as one row per task.
    """
    if index is not None:
        buckets = index.agg(F.max("bucket_count")).first()[0]
    buckets = buckets or 1 + rows.count() // BUCKET_DIGESTS

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = CuckooIndex(1024)
        for batch in batches:
            for doc_id, chars, digest in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "chars", "digest"))):
                seen.insert(digest, 1, doc_id, chars)
            if len(seen.digests) > 200_000:
                yield _entries(seen, buckets)
                seen = CuckooIndex(1024)
        yield _entries(seen, buckets)

    entries = rows.mapInArrow(tidy(local), "bucket int, digest binary, copies long, best_id long, best_chars long")

    def merge(key: tuple, old: pa.Table | None, new: pa.Table) -> pa.Table:
        merged = CuckooIndex.of(old.to_pylist()[0]) if old is not None and old.num_rows else CuckooIndex()
        for row in zip(*(new.column(c).to_pylist() for c in ("digest", "copies", "best_id", "best_chars"))):
            merged.insert(*row)
        return _index_table(merged.row(key[0].as_py()), buckets)

    schema = f"{INDEX_SCHEMA}, bucket_count int"
    if index is None:
        return entries.groupBy("bucket").applyInArrow(lambda key, new: merge(key, None, new), schema)
    return index.groupBy("bucket").cogroup(entries.groupBy("bucket")).applyInArrow(merge, schema)


def delete(index: DataFrame, digests: DataFrame) -> DataFrame:
    """The index without the given ``digest`` values; unknown ones are ignored."""
    buckets = index.agg(F.max("bucket_count")).first()[0] or 1

    def drop(key: tuple, old: pa.Table, gone: pa.Table) -> pa.Table:
        kept = CuckooIndex.of(old.to_pylist()[0]) if old.num_rows else CuckooIndex()
        for digest in gone.column("digest").to_pylist():
            kept.delete(digest)
        return _index_table(kept.row(key[0].as_py()), buckets)

    head = F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long")
    gone = digests.where("digest is not null").select("digest", F.pmod(head, F.lit(buckets)).cast("int").alias("bucket"))
    return index.groupBy("bucket").cogroup(gone.distinct().groupBy("bucket")).applyInArrow(drop, f"{INDEX_SCHEMA}, bucket_count int")


def _entries(index: CuckooIndex, buckets: int) -> pa.RecordBatch:
    where = [int.from_bytes(d[:4], "big") % buckets for d in index.digests]
    copies, ids, chars = (list(x) for x in zip(*index.values)) if index.values else ([], [], [])
    return pa.RecordBatch.from_arrays(
        [pa.array(where, pa.int32()), pa.array(index.digests, pa.binary()), *(pa.array(x, pa.int64()) for x in (copies, ids, chars))],
        ["bucket", "digest", "copies", "best_id", "best_chars"])


def _index_table(row: dict, buckets: int) -> pa.Table:
    kinds = [("bucket", pa.int32()), ("fingerprints", pa.binary()), ("slots", pa.binary()), ("digests", pa.list_(pa.binary())),
             ("copies", pa.list_(pa.int64())), ("best_id", pa.list_(pa.int64())), ("best_chars", pa.list_(pa.int64())),
             ("bucket_count", pa.int32())]
    return pa.Table.from_pylist([row | {"bucket_count": buckets}], schema=pa.schema(kinds))


def contents(index: DataFrame) -> DataFrame:
    """One row per live digest: ``digest``, ``copies``, ``best_id``, ``best_chars``."""
    return index.select(F.explode(F.arrays_zip("digests", "copies", "best_id", "best_chars")).alias("e")).select(
        F.col("e.digests").alias("digest"), "e.copies", "e.best_id", "e.best_chars")


def exact_groups(docs: DataFrame) -> DataFrame:
    """For every row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``
    and ``text_key``.

    Rows are copies when their texts are equal without ASCII blanks (null counts
    as empty). The row with most characters, then the smallest id, stays; of
    repeated rows with that id all are marked as kept. Rows without an id come last.
    """
    rows = materialize(digest_rows(docs))
    groups = contents(materialize(insert(rows)))
    return rows.join(groups, "digest").select(
        "doc_id", F.col("best_id").alias("keep_id"), F.col("copies").alias("group_size"),
        (F.col("doc_id").eqNullSafe(F.col("best_id")) & (F.col("chars") == F.col("best_chars"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"), "text_key")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, columns unchanged.

    Of repeated rows (same id, same text) one stays as well.
    """
    kept = (exact_groups(docs).where("kept").groupBy("text_sha256", "doc_id")
            .agg(F.min("text_key").alias("text_key")))
    return keep_rows(docs, kept)
