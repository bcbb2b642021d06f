"""Toxicity severity by cumulative-link ordinal regression on sparse word features.

One weight vector is shared by all severity thresholds: the chance that a text is
worse than grade ``k`` is ``sigmoid(w.x - cut[k])`` with rising cuts, and the sum of
these chances is the expected severity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import materialize

from .common import Words, slices, small_side, tidy

#: Besides whole words, their first bytes are features, which joins inflected forms.
PREFIX_BYTES = (6, 8)
#: At most about this many labelled rows, chosen by a hash of their id, are used to fit.
SAMPLE_ROWS = 20_000
MAX_FEATURES = 768
GRADES = 3
#: Chance of any toxicity from which a text counts as toxic.
TOXIC_FROM = 0.4


@dataclass
class OrdinalModel:
    features: np.ndarray  # sorted 64-bit feature hashes
    weights: np.ndarray
    cuts: np.ndarray  # one per grade above 0, rising

    def severity(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected severity and the chance of any toxicity for ``w.x``."""
        above = 1 / (1 + np.exp(np.clip(self.cuts - scores[:, None], -40, 40)))
        return above.sum(axis=1), above[:, 0]


#: What is fitted when the labels hold nothing to learn from.
NOTHING_TOXIC = OrdinalModel(np.zeros(0, np.uint64), np.zeros(0), np.array([20.0, 21.0, 22.0]))


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Feature hashes of all words and the text that each belongs to."""
    owner = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    kinds = [words.hashes()]
    for n in PREFIX_BYTES:
        kinds.append(words.hashes(n) ^ np.uint64(n))
    return np.concatenate(kinds), np.tile(owner, len(kinds))


def _distinct_features(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``label`` and the distinct ``features`` of each text with their counts."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, owner = _features(Words(part.column("text").to_pylist(), plain=True))
                order = np.lexsort((hashes, owner))
                hashes, owner = hashes[order], owner[order]
                new = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])])[:len(hashes)])
                counts = np.diff(np.append(new, len(hashes)))
                offsets = pa.array(np.searchsorted(owner[new], np.arange(part.num_rows + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("label"),
                     pa.ListArray.from_arrays(offsets, pa.array(hashes[new].view(np.int64))),
                     pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int32)))],
                    ["doc_id", "label", "features", "counts"])

    return docs.mapInArrow(tidy(extract), "doc_id long, label int, features array<long>, counts array<int>")


def _columns(batch: pa.RecordBatch, features: np.ndarray) -> pa.RecordBatch:
    """The ``label`` of each row with the places in ``features`` of those that it has, and their ``counts``.

    Rows have hundreds of features each, so they stay in arrays.
    """
    hashes = batch.column("features").flatten().to_numpy().view(np.uint64)
    at = np.searchsorted(features, hashes).clip(max=len(features) - 1)
    hit = np.flatnonzero(features[at] == hashes)
    owner = pc.list_parent_indices(batch.column("features")).to_numpy()[hit]
    offsets = pa.array(np.searchsorted(owner, np.arange(batch.num_rows + 1)), pa.int32())
    return pa.RecordBatch.from_arrays(
        [batch.column("label"), pa.ListArray.from_arrays(offsets, pa.array(at[hit], pa.int32())),
         pa.ListArray.from_arrays(offsets, batch.column("counts").flatten().take(pa.array(hit)))],
        ["label", "columns", "counts"])


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of about ``rows`` labelled documents, the same ones on every run."""
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label")).dropDuplicates(["doc_id"])
    share = min(1.0, rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
            .join(small_side(chosen), "doc_id"))


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> OrdinalModel:
    """Fit on labelled documents whose ``label`` is 0 (clean) or 1 (toxic).

    The labels carry no severity, so a toxic text is graded 1 to ``GRADES`` by how
    densely it uses words typical of toxic texts (thirds of that density). Words are
    chosen by counts over the whole sample, taken in Spark; only the chosen columns
    reach the driver. Without labels of both kinds nothing is ever called toxic.
    """
    sparse = materialize(_distinct_features(labelled_sample(docs, labels, label, sample_rows)))
    sizes = {bool(r.label): r["count"] for r in sparse.groupBy((F.col("label") > 0).cast("int").alias("label")).count().collect()}
    toxic, clean = sizes.get(True, 0), sizes.get(False, 0)
    if not toxic or not clean:
        return NOTHING_TOXIC
    used = (sparse.select(F.explode("features").alias("feature"), (F.col("label") > 0).cast("long").alias("bad"))
            .groupBy("feature").agg(F.sum("bad").alias("bad"), F.count("*").alias("n")).where("bad >= 3"))
    rate_bad, rate_clean = (F.col("bad") + 0.5) / (toxic + 1), (F.col("n") - F.col("bad") + 0.5) / (clean + 1)
    gain = F.sqrt("bad") * F.log(rate_bad / rate_clean)
    chosen = [r.feature for r in used.orderBy(gain.desc(), "feature").limit(MAX_FEATURES).select("feature").collect()]
    features = np.sort(np.array(chosen, np.int64).view(np.uint64))
    if not chosen:
        return NOTHING_TOXIC

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _columns(batch, features)

    rows = sparse.mapInArrow(tidy(keep), "label int, columns array<int>, counts array<int>").collect()
    x = np.zeros((len(rows), len(features)), np.float32)
    for i, row in enumerate(rows):
        x[i, row["columns"]] = np.log1p(row["counts"])
    bad = np.array([row["label"] > 0 for row in rows])
    density = x.sum(axis=1)
    grade = np.where(bad, 1 + np.searchsorted(np.quantile(density[bad], [1 / 3, 2 / 3]), density), 0)
    weights, cuts = fit_ordinal(x, grade, GRADES, penalty=max(3e-4, 1 / len(x)))  # few rows: trust them less
    return OrdinalModel(features, weights, cuts)


def fit_ordinal(x: np.ndarray, grade: np.ndarray, grades: int, penalty: float = 3e-4,
                rounds: int = 400, rate: float = 0.05) -> tuple[np.ndarray, np.ndarray]:
    """Shared weights and rising cuts that maximise the likelihood of ``grade`` (0 to ``grades``).

    The cuts are the running sums of a first cut and positive gaps, which keeps them in order.
    """
    n, width = x.shape
    params = np.zeros(width + grades)
    above = np.array([(grade > k).mean() for k in range(grades)]).clip(1e-4, 1 - 1e-4)
    cuts = np.log((1 - above) / above)
    params[width:] = np.concatenate([[cuts[0]], np.log(np.maximum(np.diff(cuts), 0.05))])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for t in range(1, rounds + 1):
        weights, gaps = params[:width], np.exp(params[width + 1:])
        cuts = params[width] + np.concatenate([[0], np.cumsum(gaps)])
        score = (x @ weights.astype(np.float32)).astype(float)
        cumulative = 1 / (1 + np.exp(np.clip(cuts - score[:, None], -40, 40)))  # P(grade > k)
        edges = np.hstack([np.ones((n, 1)), cumulative, np.zeros((n, 1))])
        rows = np.arange(n)
        chance = np.maximum(edges[rows, grade] - edges[rows, grade + 1], 1e-9)
        slope = edges * (1 - edges)
        by_score = (slope[rows, grade] - slope[rows, grade + 1]) / chance
        by_cut = np.array([((grade == k + 1) * -slope[:, k + 1] / chance + (grade == k) * slope[:, k + 1] / chance).mean()
                           for k in range(grades)])
        tail = np.cumsum(by_cut[::-1])[::-1]
        up = np.concatenate([x.T @ by_score.astype(np.float32) / n - penalty * weights, tail[:1], tail[1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * up, 0.99 * square + 0.01 * up * up
        params = params + rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return params[:width], params[width] + np.concatenate([[0], np.cumsum(np.exp(params[width + 1:]))])


class _Rater:
    """Scores lists of texts inside a task."""

    def __init__(self, model: OrdinalModel) -> None:
        self.model = model
        self.maybe = np.zeros(1 << 16, bool)  # quickly rules out most features by their lowest bits
        self.maybe[(model.features & np.uint64(0xFFFF)).astype(np.int64)] = True

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        features, total = self.model.features, np.zeros(len(texts))
        if len(features):
            hashes, owner = _features(Words(texts, plain=True))
            hit = np.flatnonzero(self.maybe[(hashes & np.uint64(0xFFFF)).astype(np.int64)])
            at = np.searchsorted(features, hashes[hit]).clip(max=len(features) - 1)
            true = features[at] == hashes[hit]
            cells, counts = np.unique(owner[hit][true] * len(features) + at[true], return_counts=True)
            np.add.at(total, cells // len(features), np.log1p(counts) * self.model.weights[cells % len(features)])
        return self.model.severity(total)


def score(docs: DataFrame, model: OrdinalModel, threshold: float = TOXIC_FROM) -> DataFrame:
    """``doc_id``, ``severity`` (expected grade), ``toxic_chance`` and ``toxic`` for every whole text.

    ``toxic`` says whether ``toxic_chance`` reaches ``threshold``. Null and empty
    texts score as texts without any known word.
    """
    rate = _Rater(model)

    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                severity, chance = rate(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(severity), pa.array(chance), pa.array(chance >= threshold)],
                    ["doc_id", "severity", "toxic_chance", "toxic"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tidy(rated), "doc_id long, severity double, toxic_chance double, toxic boolean")


def drop_toxic(docs: DataFrame, model: OrdinalModel, threshold: float = TOXIC_FROM) -> DataFrame:
    """``docs`` without the rows whose text ``score`` would call toxic, columns unchanged."""
    rate = _Rater(model)

    def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield part.filter(pa.array(rate(part.column("text").to_pylist())[1] < threshold))

    return docs.mapInArrow(tidy(passed), docs.schema)
