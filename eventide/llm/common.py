"""Shared pieces of the corpus operators: word and shingle hashes, batching,
checked broadcasts and connected components."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from eventide.session import materialize, table_path

SHINGLE_WORDS = 5
#: Texts are hashed in slices of about this many characters, which bounds a task's memory.
SLICE_CHARS = 500_000
#: A side of a join is broadcast only after a count has shown it to be at most this long.
BROADCAST_ROWS = 200_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_WEIGHTS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93,
                     0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)
_LETTER = np.array([chr(b).isalnum() or b > 127 for b in range(256)])
_powers: dict[str, np.ndarray] = {}


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "documents"))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    if "up" not in _powers or len(_powers["up"]) < n:
        size = max(n, SLICE_CHARS * 2)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"][:n], _powers["down"][:n]


class Words:
    """The lower-case words of a list of texts: runs of non-blank characters, or
    with ``plain`` runs of letters and digits (any non-ASCII character counts as a letter).

    ``first[i]:first[i + 1]`` are the words of text ``i``. A word's hash is a
    polynomial over its UTF-8 bytes taken from one running sum, so hashing is a
    few vector operations for the whole list.
    """

    def __init__(self, texts: list[str | None], plain: bool = False) -> None:
        parts = [(t or "").lower().encode("utf-8", "replace") for t in texts]
        data = np.frombuffer(b" ".join(parts) + b" ", np.uint8)
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        self.text_start = np.concatenate([[0], np.cumsum(lengths + 1)])
        up, self._down = _power_table(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=self._sums[1:])
        inside = np.concatenate([[False], _LETTER[data] if plain else data > 32, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.start, self.end = edges[::2], edges[1::2]
        self.first = np.searchsorted(self.start, self.text_start)
        self.data = data

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """One hash per word, of its first ``prefix`` bytes if given."""
        end = self.end if prefix is None else np.minimum(self.end, self.start + prefix)
        return mix((self._sums[end] - self._sums[self.start]) * self._down[self.start])

    def shingles(self, n: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``n`` words within a text, and where each text's begin.

        A text of one to ``n - 1`` words has one shingle made of all its words.
        """
        words, first = self.hashes(), self.first
        counts = np.diff(first)
        padded = np.concatenate([words, np.zeros(n, np.uint64)])
        total = np.zeros(len(words), np.uint64)
        owner = np.repeat(np.arange(len(counts)), counts)
        left = first[1:][owner] - np.arange(len(words))  # words from here to the text's end
        for j in range(n):
            part = padded[j:j + len(words)] * _WEIGHTS[j % len(_WEIGHTS)] + np.uint64(j)
            total += np.where(left > j, part, np.uint64(0))
        starts_text = np.arange(len(words)) == first[:-1][owner]
        keep = (left >= n) | starts_text
        kept_before = np.concatenate([[0], np.cumsum(keep)])
        return mix(total[keep]), kept_before[first]


def slices(batch: pa.RecordBatch, text: str = "text", chars: int = SLICE_CHARS) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``chars`` characters, one row at least."""
    column = batch.column(text)
    sizes = np.array([0 if n is None else n for n in pc.binary_length(column).to_pylist()], np.int64)
    group = np.cumsum(sizes) // chars
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def release_memory() -> None:
    """Hand free memory back to the system. Spark reuses Python workers, and without this an
    idle one keeps what its largest task took."""
    _powers.clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not in every C library
    if trim:
        trim(0)


def tidy(function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``function`` for ``mapInArrow``, with its memory given back when a task ends."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from function(batches)
        finally:
            release_memory()

    return run


def small_side(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if a count shows that it has at most ``limit`` rows.

    A longer one is left to Spark, which then shuffles both sides of the join.
    """
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def text_key() -> F.Column:
    """A hash of the text as it stands, which tells apart rows that share an id."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def row_key() -> F.Column:
    """What names a row of documents: its id and its text's hash in one struct.

    Structs are equal when their fields are, nulls included, so rows without an id
    can be grouped and joined like all others.
    """
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"))


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Whole rows as ``row`` beside their ``key``, so that no column of theirs can clash with another name."""
    return docs.select(F.struct("*").alias("row"), row_key().alias("key"))


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` named by ``kept`` (unique pairs of ``doc_id`` and ``text_key``), one for each pair."""
    first = F.row_number().over(W.partitionBy("key").orderBy("key"))
    return (keyed_rows(docs).join(kept.select(F.struct("doc_id", "text_key").alias("key")), "key")
            .withColumn("first", first).where("first = 1").select("row.*"))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup batches that are sorted by ``key`` so that no group is cut.

    Yields tables with the places where their groups start, closed by the length.
    """
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        keys = table.column(key).to_numpy()
        last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if last:
            yield table.slice(0, last), _group_starts(keys[:last])
        rest = table.slice(last)
    if rest is not None and rest.num_rows:
        yield rest, _group_starts(rest.column(key).to_numpy())


def _group_starts(keys: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def components(edges: DataFrame, max_rounds: int = 40) -> DataFrame:
    """Connected components of undirected ``edges`` (``a``, ``b``: long).

    Returns ``node`` and ``root``, the smallest node of its component. Each round
    links every node's larger neighbours, then its smaller ones, to the smallest
    neighbour, which roughly halves the depth; the rounds stop when no edge changes.
    The edges stay distributed and each round is a written table, so a lost
    executor costs one round at most.
    """
    edges = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    mark = None
    for _ in range(max_rounds):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = (both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a <> b").distinct())
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                                             F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))
                                           .alias("e")).select("e.*").where("a <> b").distinct())
        edges = materialize(small)
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark:
            return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        mark = seen
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")
