"""Token ids of many texts at once, with every word part encoded once."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from .common import release_memory

#: Texts are encoded in slices of about this many characters; longer ones repeat more of their words.
SLICE_CHARS = 2_000_000
#: Word parts that are remembered during a task; a worker keeps up to half as many for its next one.
REMEMBERED = 600_000

_BLANK, _LETTER, _DIGIT, _MARK, _ODD = range(5)
_LATIN = 0xC3  # the first of the two bytes of the letters from À to ÿ, and of two signs among them
_SIGNS = (0x97, 0xB7)
_KINDS = np.full(256, _ODD, np.uint8)
_KINDS[33:127] = [_LETTER if chr(b).isalpha() else _DIGIT if chr(b).isdigit() else _MARK for b in range(33, 127)]
_KINDS[[10, 32]] = _BLANK
_KINDS[[_LATIN, *range(0x80, 0xC0)]] = _LETTER
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def _odd_words(kinds: np.ndarray, odd: np.ndarray) -> np.ndarray:
    """Which bytes belong to a word with a byte in ``odd``. The first and last byte are blank."""
    blanks = np.flatnonzero(kinds == _BLANK)
    word = np.unique(np.searchsorted(blanks, odd))
    edges = np.zeros(len(kinds), np.int8)
    edges[blanks[word - 1] + 1], edges[blanks[word]] = 1, -1
    return np.cumsum(edges, dtype=np.int8).view(bool)


def word_parts(texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """The lower-case parts of all words in a row, and where those of each text start, closed by their number.

    A part is a run of letters or of marks, one digit, or an ending like ``'s``. Words with
    characters other than ASCII and Latin-1 letters, or with ``<|``, stay whole and as they are.
    """
    closed = pc.binary_join_element_wise(texts, *pa.array(["", " "], pa.large_string()))
    ends = np.frombuffer(closed.buffers()[1], np.int64, len(closed) + 1, 8 * closed.offset)
    data = np.frombuffer(closed.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    data = np.concatenate([[32], data, [32, 32]]).astype(np.uint8)
    kinds, lower = _KINDS.take(data), _LOWER.take(data)
    pipes = np.flatnonzero(data == ord("|"))
    odd = np.concatenate([np.flatnonzero(kinds == _ODD), pipes[data[pipes - 1] == ord("<")]])
    if len(odd):
        whole = _odd_words(kinds, odd)
        kinds[whole], lower[whole] = _ODD, data[whole]
    latin = np.flatnonzero((data == _LATIN) & (kinds == _LETTER)) + 1
    second = data[latin]
    sign = np.isin(second, _SIGNS)
    kinds[latin[sign]] = kinds[latin[sign] - 1] = _MARK
    lower[latin[~sign & (second < 0x9F)]] += 32

    solid, starts = kinds != _BLANK, kinds == _DIGIT
    starts[1:] |= kinds[1:] != kinds[:-1]
    starts &= solid
    quote = np.flatnonzero(starts & (lower == ord("'")) & (kinds == _MARK))
    one, two = lower[quote + 1], lower[quote + 2]
    short = np.isin(one, list(b"stmd"))
    long = np.isin(one, list(b"rv")) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    starts[quote[short | long] + 1] = False
    after = np.concatenate([quote[short] + 2, quote[long] + 3])
    starts[after] = solid[after]

    letters = lower[solid]
    offsets = np.append(np.flatnonzero(starts[solid]), len(letters))
    parts = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(letters))
    return parts, np.searchsorted(np.flatnonzero(starts), ends - ends[0] + 1)


class WordTokenizer:
    """Ids as little-endian 32-bit bytes, equal to those of the tokenizer at ``path``.

    The vocabulary drops blanks and merges only within a part of a word, so a text's ids
    are those of its parts in a row. They go straight to the tokenizer's BPE model; words
    that are kept whole pass through the whole tokenizer.
    """

    ODD = re.compile(r"[^!-~À-ÿ\n]")

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        self.alphabet = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)} | {10: "\n"}
        self._parts, self._ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    @property
    def parts(self) -> list[str]:
        """The parts whose ids are remembered."""
        return self._parts.to_pylist()

    def forget(self) -> None:
        """Drop the longest parts, which seldom come again, so that an idle worker holds little."""
        kept = REMEMBERED // 2
        if len(self._parts) > kept:
            sizes = pc.binary_length(self._parts).to_numpy()
            short = pa.array(sizes < np.partition(sizes, kept)[kept])
            self._parts, self._ids = self._parts.filter(short), self._ids.filter(short)

    def _encode(self, parts: list[str]) -> pa.LargeBinaryArray:
        together, odd = "\n".join(parts), {}
        if "<|" in together or self.ODD.search(together):
            odd = {part: self.tokenizer.encode(part, add_special_tokens=False).ids
                   for part in parts if "<|" in part or self.ODD.search(part)}
        tokenize, ids, ends = self.tokenizer.model.tokenize, array("I"), [0]
        for part, letters in zip(parts, together.encode().decode("latin-1").translate(self.alphabet).split("\n")):
            ids.extend(odd[part] if part in odd else [t.id for t in tokenize(letters)])
            ends.append(4 * len(ids))
        data = np.array(ids, "<u4")
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(parts), [None, pa.py_buffer(np.array(ends)), pa.py_buffer(data)])

    def __call__(self, texts: list[str] | pa.Array) -> list[bytes]:
        """The ids of each text. Parts and their ids are remembered in Arrow, where they take a few bytes each;
        Python sees new parts only."""
        if len(self._parts) > REMEMBERED:
            self.forget()
        parts, first = word_parts(pa.array(texts, pa.large_string()))
        numbered = parts.dictionary_encode()
        place = pc.index_in(numbered.dictionary, value_set=self._parts)
        unknown = place.is_null()
        new = numbered.dictionary.filter(unknown)
        if len(new):
            added = np.cumsum(unknown.to_numpy(zero_copy_only=False)) + (len(self._parts) - 1)
            place = pc.if_else(unknown, pa.array(added, pa.int32()), place)
            self._ids = pa.concat_arrays([self._ids, self._encode(new.to_pylist())])
            self._parts = pa.concat_arrays([self._parts, new])
        _, ends, data = self._ids.take(place).take(numbered.indices).buffers()
        cuts = np.frombuffer(ends, np.int64)[first].tolist()
        joined = memoryview(data or b"")
        return [bytes(joined[a:b]) for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=1)
def _worker_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker, since reading its file takes a while."""
    return WordTokenizer(path)


@contextmanager
def task_tokenizer(path: str) -> Iterator[WordTokenizer]:
    """The worker's tokenizer for one task, whose memory is given back when the task ends."""
    tokenizer = _worker_tokenizer(path)
    try:
        yield tokenizer
    finally:
        tokenizer.forget()
        release_memory()
