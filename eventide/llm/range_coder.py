"""Compressed blocks of token ids: adaptive prediction from the last two ids, then range coding.

A block is cut into lanes of consecutive ids that are coded side by side, so each step is
a few vector operations over all lanes. All lanes share one model, which starts anew with
every block: which id last followed the two before (order 2) and the one before (order 1),
and how often each id occurred (order 0). The three are mixed: orders 2 and 1 get the shares
of the coder's range that predictions of the same standing have earned, and order 0 the rest.
A block carries the checksum of its ids and can be read without any other.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"EVTB"
HEADER = struct.Struct("<4sBxHIII")  # magic, version, lanes, ids, size of the vocabulary, checksum of the ids
VERSION = 1
MAX_LANES = 4096
#: A prediction's standing says how often in a row it came true; it takes so many bits.
STANDING = 3
#: Shares of orders 2 and 1 are counted in parts of 2**SHARE_BITS.
SHARE_BITS = np.uint64(12)
#: The next standing after a true guess of standing ``i - 1``; failed guesses lie outside and get the first or last.
_RISEN = np.array([0, *range(1, 1 << STANDING), (1 << STANDING) - 1, 0])
_WORD = np.uint64(32)
_LOW_WORD = np.uint64(0xFFFFFFFF)


class _Model:
    """What the ids coded so far say about the next ones. Coder and decoder keep equal ones."""

    def __init__(self, vocabulary: int, lanes: int, steps: int) -> None:
        self.lanes, self.vocabulary = lanes, vocabulary
        self.counts, self.one = np.zeros(vocabulary, np.int64), np.zeros(vocabulary, np.int64)
        self.two = np.zeros(1 << max(8, min(17, (lanes * steps).bit_length())), np.int64)
        self.bits = max(18, vocabulary.bit_length() + 2)
        self.last, self.before = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        self.ids, self.guesses = np.zeros((steps, lanes), np.int64), np.zeros((2, steps, lanes), np.int64)
        self.earned = np.tile([[0.25], [1.0]], (2, 1, 1 << STANDING))  # true and failed guesses by order and standing
        self.step = self.learned = 0
        self._share_out()

    def _share_out(self) -> None:
        """Set all shares from what was learned up to here; done at ever longer intervals."""
        recent = slice(max(self.learned, self.step - 8), self.step)
        true = self.guesses[:, recent] >> STANDING == self.ids[recent]
        standing = self.guesses[:, recent] & ((1 << STANDING) - 1)
        for order, asked in enumerate((np.ones_like(true[0]), ~true[0])):  # order 1 is asked where order 2 fails
            for row, hit in enumerate((true[order], ~true[order])):
                self.earned[order, row] += np.bincount(standing[order][asked & hit], minlength=1 << STANDING)
        share = self.earned[:, 0] / self.earned.sum(axis=1) * (1 << int(SHARE_BITS))
        self.share_two, self.share_one = np.clip(share, 1, 4000).astype(np.uint64)
        self.counts += np.bincount(self.ids[self.learned:self.step].ravel(), minlength=self.vocabulary)
        size = 1 + self.counts * ((1 << self.bits) - self.vocabulary) // max(1, self.step * self.lanes)
        size[np.argmax(size)] += (1 << self.bits) - size.sum()
        self.size, self.start = size.astype(np.uint64), (np.cumsum(size) - size).astype(np.uint64)
        self.owner = np.repeat(np.arange(self.vocabulary), size)
        self.learned, self.refresh_at = self.step, self.step + 1 + self.step // 2

    def predict(self, width: np.ndarray) -> tuple[np.ndarray, ...]:
        """The ids that orders 2 and 1 expect, where their parts of each lane's ``width`` end, and order 0's unit."""
        self.context = (self.before * 0x9E3779B1 + self.last) & (len(self.two) - 1)
        self.two_at, self.one_at = self.guesses[0, self.step], self.guesses[1, self.step]
        self.two.take(self.context, out=self.two_at, mode="clip")
        self.one.take(self.last, out=self.one_at, mode="clip")
        mask = (1 << STANDING) - 1
        end_two = self.share_two.take(self.two_at & mask) * (width >> SHARE_BITS)
        end_one = end_two + self.share_one.take(self.one_at & mask) * (width - end_two >> SHARE_BITS)
        return self.two_at >> STANDING, self.one_at >> STANDING, end_two, end_one, width - end_one >> np.uint64(self.bits)

    def part(self, ids: np.ndarray, by_two: np.ndarray, by_one: np.ndarray, end_two: np.ndarray,
             end_one: np.ndarray, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of the part that stands for ``ids``."""
        start = np.where(by_one, end_two, end_one + unit * self.start.take(ids))
        size = np.where(by_one, end_one - end_two, unit * self.size.take(ids))
        np.copyto(start, 0, where=by_two)
        return start, np.where(by_two, end_two, size)

    def learn(self, ids: np.ndarray) -> None:
        """Take the ids that came in this step, one per lane."""
        packed = ids << STANDING
        below = packed - 1
        for table, at, guess in ((self.one, self.last, self.one_at), (self.two, self.context, self.two_at)):
            table[at] = packed + _RISEN.take(guess - below, mode="clip")
        self.ids[self.step] = ids
        self.before, self.last = self.last, ids
        self.step += 1
        if self.step == self.refresh_at:
            self._share_out()


def encode_block(ids: np.ndarray) -> bytes:
    """The coded form of ``ids`` (below 2**31; memory grows with the largest)."""
    ids = np.ascontiguousarray(ids, "<u4")
    n = len(ids)
    lanes = max(1, min(MAX_LANES, n // 256))
    steps = -(-n // lanes)
    vocabulary = int(ids.max()) + 1 if n else 1
    rows = np.zeros(lanes * steps, np.int64)
    rows[:n] = ids
    rows = np.ascontiguousarray(rows.reshape(lanes, steps).T)
    model = _Model(vocabulary, lanes, steps)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, np.iinfo(np.uint64).max, np.uint64)
    words = np.zeros((steps + 2, lanes), np.uint64)
    sent, carried = np.ones((steps + 2, lanes), bool), np.zeros((steps, lanes), bool)
    for t, row in enumerate(rows):
        two, one, *ends = model.predict(width)
        start, width = model.part(row, two == row, one == row, *ends)
        start += low
        np.less(start, low, out=carried[t])
        np.right_shift(start, _WORD, out=words[t])
        shift = np.less_equal(width, _LOW_WORD, out=sent[t]) * _WORD
        low, width = start << shift, width << shift
        model.learn(row)
    words[steps], words[steps + 1] = low >> _WORD, low & _LOW_WORD
    carry = np.zeros(lanes, np.uint64)
    for t in range(steps - 1, -1, -1):  # an overflow belongs to the words sent before it
        words[t] += carry
        carry = np.where(sent[t], words[t] >> _WORD, carry) + carried[t]
    streams = words.T[sent.T].astype("<u4")
    header = HEADER.pack(MAGIC, VERSION, lanes, n, vocabulary, zlib.crc32(ids))
    return header + sent.sum(axis=0).astype("<u4").tobytes() + streams.tobytes()


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a block; an error if they don't match its checksum."""
    magic, version, lanes, n, vocabulary, checksum = HEADER.unpack_from(block)
    if magic != MAGIC or version != VERSION:
        raise ValueError("not a block of token ids of this version")
    lengths = np.frombuffer(block, "<u4", lanes, HEADER.size)
    stream = np.concatenate([np.frombuffer(block, "<u4", -1, HEADER.size + 4 * lanes), [0]]).astype(np.uint64)
    if len(stream) != lengths.sum(dtype=np.int64) + 1:
        raise ValueError("a block of token ids is cut short")
    at = np.cumsum(lengths, dtype=np.int64) - lengths
    model = _Model(vocabulary, lanes, -(-n // lanes))
    code, width = stream[at] << _WORD | stream[at + 1], np.full(lanes, np.iinfo(np.uint64).max, np.uint64)
    at += 2
    for _ in range(len(model.ids)):
        two, one, end_two, end_one, unit = model.predict(width)
        by_two, by_one = code < end_two, code < end_one
        row = model.owner.take(((code - end_one) // unit).view(np.int64), mode="clip")
        row = np.where(by_two, two, np.where(by_one, one, row))
        start, width = model.part(row, by_two, by_one, end_two, end_one, unit)
        full = width <= _LOW_WORD
        shift = full * _WORD
        code, width = code - start << shift | stream.take(at, mode="clip") * full, width << shift
        at += full
        model.learn(row)
    ids = np.ascontiguousarray(model.ids.T).ravel()[:n].astype("<u4")
    if zlib.crc32(ids) != checksum:
        raise ValueError("a block of token ids does not match its checksum")
    return ids
