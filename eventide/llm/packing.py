"""Pack tokenised documents into training sequences by minimum bin slack.

Each sequence is filled on its own: a subset-sum over the lengths still available,
kept as the bits of one integer, finds the combination that leaves the least room,
and those pieces are taken out of the pool. Pools are blocks of pieces dealt by
hash, so packing is spread over tasks and a block wastes a fraction of a sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import materialize

from .common import slices, tidy, whole_groups
from .tokenizer import SLICE_CHARS, task_tokenizer

CAPACITY = 4096
END_OF_TEXT = 1
#: Pieces packed together in one task.
BLOCK_PIECES = 8192
#: Sequences are handed on in batches of this many, which bounds what a task holds beside its block.
BATCH_SEQUENCES = 256


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end: int = END_OF_TEXT) -> DataFrame:
    """Cut each document's ids, closed by ``end``, into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``, the ids as
    little-endian 32-bit bytes. A null text counts as empty and has the closing
    token only. Only documents longer than ``capacity`` are cut.
    """
    closing = np.array([end], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
        with task_tokenizer(tokenizer) as encode:
            for batch in batches:
                for part in slices(batch, chars=SLICE_CHARS):
                    rows = []
                    for doc_id, ids in zip(part.column("doc_id").to_pylist(), encode(part.column("text"))):
                        ids += closing
                        for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                            piece = ids[at:at + 4 * capacity]
                            rows.append((doc_id, k, at // 4, len(piece) // 4, piece))
                    columns = [pa.array(list(c), kind) for c, kind in zip(zip(*rows), kinds)]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    return (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary"))


def fullest(pool: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` best; ``pool`` has the pieces left by length.

    Bit ``s`` of ``sums`` says that some of the pieces seen so far add up to ``s``.
    Long pieces come first, so short ones remain for closing later gaps.
    """
    full, sums, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted((n for n in pool if n <= room), reverse=True):
        for _ in range(min(pool[length], room // length)):
            wider = (sums | sums << length) & full
            if wider == sums:
                break
            steps.append((length, sums))
            sums = wider
        if sums >> room:
            break
    left, chosen = sums.bit_length() - 1, {}
    for length, before in reversed(steps):
        if not before >> left & 1:
            chosen[length] = chosen.get(length, 0) + 1
            left -= length
    return chosen


def minimum_slack_bins(lengths: list[int], capacity: int = CAPACITY) -> list[list[int]]:
    """Indices of ``lengths`` grouped into bins of at most ``capacity``.

    Every bin starts with the longest piece left, so no piece is put off until
    nothing fits beside it. A combination that fills its bin is used again for as
    long as its pieces last.
    """
    members: dict[int, list[int]] = {}
    for i, n in enumerate(lengths):
        members.setdefault(n, []).append(i)
    pool, bins = {n: len(m) for n, m in members.items()}, []
    while pool:
        longest = max(pool)
        pool[longest] -= 1
        chosen = fullest({n: c for n, c in pool.items() if c}, capacity - longest)
        pool[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        exact = sum(n * c for n, c in chosen.items()) == capacity
        for _ in range(min(pool[n] // c for n, c in chosen.items()) if exact else 1):
            bins.append([members[n].pop() for n, c in chosen.items() for _ in range(c)])
            for n, c in chosen.items():
                pool[n] -= c
        pool = {n: c for n, c in pool.items() if c}
    return bins


def _byte_ends(ids: pa.BinaryArray) -> np.ndarray:
    """Where the values of ``ids`` lie in their buffer: the first one's start, then every end."""
    return np.frombuffer(ids.buffers()[1], np.int32, len(ids) + 1, 4 * ids.offset) if len(ids) else np.zeros(1, np.int32)


def _numbers(ids: pa.BinaryArray) -> pa.ListArray:
    """The 32-bit numbers in ``ids``, which has no nulls, in the same memory."""
    ends = _byte_ends(ids) // 4
    return pa.ListArray.from_arrays(ends, pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, ids.buffers()[2] or pa.py_buffer(b"")]))


def fill_sequences(pieces: DataFrame, capacity: int = CAPACITY, block_pieces: int = BLOCK_PIECES, numbers: bool = False) -> DataFrame:
    """Join pieces of 1 to ``capacity`` tokens into sequences of at most ``capacity``.

    ``pieces`` is a written table. Returns ``sequence_id``, ``ids`` (as bytes, like those of
    the pieces) and ``pieces``, an array with ``doc_id``, ``piece``, ``start``, ``length`` and
    ``offset`` (gapless from 0) in order. Full pieces are sequences as they are and stay in
    place; their ids are negative. The others are dealt to blocks by their place in the table,
    so rows without an id spread like all others.
    """
    names = ["doc_id", "piece", "start", "length", "offset"]
    schema = (f"sequence_id long, ids {'array<int>' if numbers else 'binary'}, "
              "pieces array<struct<doc_id: long, piece: int, start: long, length: long, offset: long>>")
    place = F.monotonically_increasing_id()
    whole = pieces.where(F.col("length") == capacity).select(
        (-1 - place).alias("sequence_id"), "ids", F.array(F.struct(*names[:-1], F.lit(0).cast("long").alias("offset"))).alias("pieces"))
    parts = pieces.where(F.col("length") < capacity)
    blocks = 1 + parts.count() // block_pieces

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, "block"):
            for first, end in zip(starts, starts[1:]):
                yield from sequences(table.slice(first, end - first))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("sequence_id"), _numbers(batch.column("ids")), batch.column("pieces")], batch.schema.names)

    def sequences(block: pa.Table) -> Iterator[pa.RecordBatch]:
        bins = minimum_slack_bins(block.column("length").to_pylist(), capacity)
        number, block = block.column("block")[0].as_py() << 32, block.combine_chunks().to_batches()[0]
        for at in range(0, len(bins), BATCH_SEQUENCES):
            some = bins[at:at + BATCH_SEQUENCES]
            members = block.take(pa.array([i for members in some for i in members]))
            ends = np.cumsum([0, *map(len, some)], dtype=np.int32)
            starts = np.cumsum([0, *members.column("length").to_pylist()])
            offset = pa.array(starts[:-1] - np.repeat(starts[ends[:-1]], np.diff(ends)))
            places = pa.StructArray.from_arrays([*(members.column(name) for name in names[:-1]), offset], names)
            ids = members.column("ids")
            ids = pa.Array.from_buffers(pa.binary(), len(some), [None, pa.py_buffer(_byte_ends(ids)[ends]), ids.buffers()[2]])
            yield pa.RecordBatch.from_arrays([pa.array(number + at + np.arange(len(some))), _numbers(ids) if numbers else ids,
                                              pa.ListArray.from_arrays(ends, places)], ["sequence_id", "ids", "pieces"])

    packed = (parts.withColumn("block", F.pmod(F.xxhash64(place), F.lit(blocks))).repartition("block").sortWithinPartitions("block")
              .mapInArrow(tidy(pack), schema))
    return packed.unionByName(whole.mapInArrow(tidy(convert), schema) if numbers else whole)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end: int = END_OF_TEXT) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with the checksum of
    the ids found there. An empty table gives no rows."""
    sequences = fill_sequences(materialize(token_pieces(docs, tokenizer, capacity, end)), capacity)
    found = F.col("ids").substr((4 * F.col("p.offset") + 1).cast("int"), (4 * F.col("p.length")).cast("int"))
    return sequences.select("sequence_id", "ids", F.explode("pieces").alias("p")).select(
        "p.doc_id", "p.piece", "p.start", "p.length", F.crc32(found).alias("ids_crc32"), "sequence_id", "p.offset")


def training_sequences(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end: int = END_OF_TEXT) -> DataFrame:
    """The sequences themselves: ``sequence_id``, ``ids``, and the ``doc_ids`` they hold with the ``lengths`` of their pieces, in order."""
    sequences = fill_sequences(materialize(token_pieces(docs, tokenizer, capacity, end)), capacity, numbers=True)
    return sequences.select("sequence_id", "ids", F.col("pieces.doc_id").alias("doc_ids"), F.col("pieces.length").alias("lengths"))
