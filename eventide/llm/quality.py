"""Text quality by a generalised additive model with pairwise interactions.

Every feature has a lookup table over its bins, learned by cyclic boosting: turn by
turn, a shallow tree on one feature alone is fitted to what the others leave
unexplained and added to that feature's table. The pairs that explain most of the
rest get two-dimensional tables. A score is then a sum of table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import Words, slices

#: At most about this many labelled rows, chosen by a hash of their id, are used to fit.
SAMPLE_ROWS = 40_000
BINS = 32
PAIRS = 8
FEATURES = ["characters", "words", "word_length", "upper", "digits", "line_ends", "sentence_marks", "bars", "symbols",
            "other_marks", "non_ascii", "repeated_next", "distinct_words", "marked_words", "distinct_lines"]
#: Byte classes: 0 other, 1 upper case, 2 digits, 3 line ends, 4 sentence marks, 5 bars, 6 symbols, 7 other marks, 8 non-ASCII.
_CLASS = np.zeros(256, np.uint8)
for _chars, _kind in ((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", 1), (b"0123456789", 2), (b"\n", 3), (b".,", 4), (b"|", 5),
                      (b"#$%&*@<>{}[]\\^~=+_/", 6), (b"!?;:\"'()-`", 7), (bytes(range(128, 256)), 8)):
    _CLASS[np.frombuffer(_chars, np.uint8)] = _kind


def text_features(docs: DataFrame) -> DataFrame:
    """``doc_id`` and one number per entry of ``FEATURES`` for every whole text; null counts as empty."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = part.column("text").to_pylist()
                columns = [part.column("doc_id"), *(pa.array(c) for c in _measure(texts).T)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *FEATURES])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        measure, "doc_id long, " + ", ".join(f"{name} double" for name in FEATURES))


def _measure(texts: list[str]) -> np.ndarray:
    words = Words(texts)
    hashes, first = words.hashes(), words.first
    same = np.concatenate([[0], np.cumsum(np.concatenate([[False], hashes[1:] == hashes[:-1]])[:len(hashes)])])
    marked = np.concatenate([[0], np.cumsum(_CLASS[words.data[words.end - 1]] >= 5)])
    out = np.zeros((len(texts), len(FEATURES)))
    for i, text in enumerate(texts):
        raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
        kinds = np.bincount(_CLASS[raw], minlength=9)
        a, b = first[i], first[i + 1]
        size, count = max(1, len(raw)), max(1, b - a)
        lines = text.split("\n")
        out[i] = (np.log1p(len(raw)), np.log1p(b - a), len(raw) / count, *(kinds[1:] / size),
                  (same[b] - same[min(a + 1, b)]) / count, len(np.unique(hashes[a:b])) / count**0.8,
                  (marked[b] - marked[a]) / count, len(set(lines)) / len(lines))
    return out


@dataclass
class AdditiveModel:
    edges: list[np.ndarray]  # bin edges of each feature
    base: float
    tables: np.ndarray  # feature x bin
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray  # pair x bin x bin

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(self.edges)], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Chance of good quality: a sum of table entries through a logistic curve."""
        bins = self.bins(x)
        total = self.base + self.tables[np.arange(len(self.edges)), bins].sum(axis=1)
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[bins[:, a], bins[:, b]]
        return 1 / (1 + np.exp(-np.clip(total, -40, 40)))


def _best_cut(grad: np.ndarray, hess: np.ndarray) -> tuple[float, int]:
    """The gain and place of the best split of neighbouring bins in two."""
    g, h = np.cumsum(grad)[:-1], np.cumsum(hess)[:-1]
    gains = g**2 / (h + 1) + (grad.sum() - g) ** 2 / (hess.sum() - h + 1) - grad.sum() ** 2 / (hess.sum() + 1)
    at = int(np.argmax(gains))
    return gains[at], at + 1


def _shallow_tree(grad: np.ndarray, hess: np.ndarray) -> np.ndarray:
    """Step values per bin of a tree with up to four leaves."""
    leaves = [(0, len(grad))]
    for _ in range(3):
        options = [(*_best_cut(grad[a:b], hess[a:b]), a, b) for a, b in leaves if b - a > 1]
        if not options or max(options)[0] <= 1e-6:
            break
        _, cut, a, b = max(options)
        leaves.remove((a, b))
        leaves += [(a, a + cut), (a + cut, b)]
    out = np.zeros(len(grad))
    for a, b in leaves:
        out[a:b] = grad[a:b].sum() / (hess[a:b].sum() + 1)
    return out


def _quadrants(grad: np.ndarray, hess: np.ndarray) -> tuple[float, np.ndarray]:
    """The gain and values of the best tree that cuts two features once each."""
    g, h = grad.cumsum(0).cumsum(1), hess.cumsum(0).cumsum(1)
    parts = []
    for t in (g, h):
        low, left, top, whole = t[:-1, :-1], t[:-1, -1:], t[-1:, :-1], t[-1, -1]
        parts.append((low, left - low, top - low, whole - left - top + low))
    gain = sum(a**2 / (b + 1) for a, b in zip(*parts))
    i, j = np.unravel_index(np.argmax(gain), gain.shape)
    values = [a[i, j] / (b[i, j] + 1) for a, b in zip(*parts)]
    out = np.empty_like(grad)
    out[:i + 1, :j + 1], out[:i + 1, j + 1:], out[i + 1:, :j + 1], out[i + 1:, j + 1:] = values
    return float(gain[i, j]), out


def fit_additive(x: np.ndarray, y: np.ndarray, rounds: int = 150, pair_rounds: int = 40, rate: float = 0.1) -> AdditiveModel:
    """Boost main tables feature by feature, then the tables of the most useful pairs."""
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, BINS + 1)[1:-1])) for j in range(x.shape[1])]
    share = min(max(y.mean(), 1e-3), 1 - 1e-3)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), np.zeros((x.shape[1], BINS)), [], np.zeros((0, BINS, BINS)))
    bins, total = model.bins(x), np.full(len(y), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return y - chance, chance * (1 - chance)

    for _ in range(rounds):
        for j in range(x.shape[1]):
            grad, hess = (np.bincount(bins[:, j], v, BINS) for v in slopes())
            step = rate * _shallow_tree(grad, hess)
            model.tables[j] += step
            total += step[bins[:, j]]
    grad, hess = slopes()

    def table(a: int, b: int, values: np.ndarray) -> np.ndarray:
        return np.bincount(bins[:, a] * BINS + bins[:, b], values, BINS * BINS).reshape(BINS, BINS)

    gains = {(a, b): _quadrants(table(a, b, grad), table(a, b, hess))[0] for a, b in combinations(range(x.shape[1]), 2)}
    model.pairs = sorted(gains, key=gains.get, reverse=True)[:PAIRS]
    model.pair_tables = np.zeros((len(model.pairs), BINS, BINS))
    for _ in range(pair_rounds):
        for k, (a, b) in enumerate(model.pairs):
            grad, hess = slopes()
            step = rate * _quadrants(table(a, b, grad), table(a, b, hess))[1]
            model.pair_tables[k] += step
            total += step[bins[:, a], bins[:, b]]
    return model


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept apart for measuring: a quarter of all ids, by checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit(features: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit on labelled rows (1 good, 0 bad) outside the held-out quarter.

    Without labels of both kinds every text scores their common value, or one half.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label")).dropDuplicates(["doc_id"])
    share = min(1.0, sample_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    sample = features.join(chosen, "doc_id").orderBy("doc_id", *FEATURES).toPandas()
    y = sample["label"].to_numpy(float)
    if len(set(y)) < 2:
        value = {0: 0.0, 1: 6.0 if len(y) and y[0] else -6.0}[min(1, len(y))]
        width = len(FEATURES)
        return AdditiveModel([np.zeros(0)] * width, value, np.zeros((width, BINS)), [], np.zeros((0, BINS, BINS)))
    return fit_additive(sample[FEATURES].to_numpy(float), y)


def score(features: DataFrame, model: AdditiveModel, good_from: float = 0.7) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from ``good_from``) for each row of features."""
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.stack([batch.column(name).to_numpy() for name in FEATURES], axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(x))], ["doc_id", "score"])

    return features.mapInArrow(rate, "doc_id long, score double").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= good_from).cast("int").alias("predicted"))
