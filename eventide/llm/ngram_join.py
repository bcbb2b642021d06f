"""Similarity join on word shingles with a min-hash forest and exact verification.

Every text gets one label per tree, a row of min-hashes. The sorted labels of a tree are
a prefix trie: texts below one node agree in their first min-hashes. Texts first meet where whole
labels agree. Then the prefixes are shortened, one level at a time, until pairs as
unlike as the weakest link found so far meet with the target chance. A shorter prefix only compares
texts of different branches. Pairs that meet are compared on their whole labels
first and then exactly on their shingle sets.

Crowded nodes are cut into blocks, and every pair of blocks is a group of its own, so no
task holds more than two blocks. Texts with the same shingles are joined once and
counted with their number of copies; pairs are never written out as rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import materialize

from .common import Words, components, keep_rows, mix, row_key, slices, small_side, text_key, tidy, whole_groups

SIMILARITY = 0.8
TREES = 12
LEVELS = 4
LEVEL_BITS = 15
TARGET_RECALL = 0.9995
#: Texts below a node that are compared with each other in one group.
BLOCK = 400
_HASHES = mix(np.arange(1, TREES * LEVELS + 1, dtype=np.uint64)) | np.uint64(1)


def meeting_chance(similarity: float, levels: int) -> float:
    """The chance that two texts of this similarity share a prefix of ``levels`` min-hashes in some tree."""
    return 1 - (1 - similarity**levels) ** TREES


def _sets(texts: list[str]) -> list[np.ndarray]:
    shingles, first = Words(texts).shingles()
    return [np.unique(shingles[a:b]) for a, b in zip(first, first[1:])]


def _set_id(shingles: np.ndarray) -> int:
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def forest_labels(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``set_id`` (equal for equal shingle sets) and the ``labels`` of all trees.

    ``set_id`` is null for texts without words.
    """
    names = ["doc_id", "text_key", "set_id", "labels"]

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = _sets(part.column("text").to_pylist())
                full = [i for i, s in enumerate(sets) if len(s)]
                ids, labels = [None] * len(sets), [None] * len(sets)
                if full:
                    together = np.concatenate([sets[i] for i in full])
                    starts = np.cumsum([0, *(len(sets[i]) for i in full[:-1])])
                    rows = np.zeros((len(full), TREES), np.uint64)
                    for k, odd in enumerate(_HASHES):
                        low = np.minimum.reduceat(together * odd, starts)
                        rows[:, k // LEVELS] = (rows[:, k // LEVELS] << np.uint64(LEVEL_BITS)) | (mix(low) >> np.uint64(64 - LEVEL_BITS))
                    for i, row in zip(full, rows):
                        ids[i], labels[i] = _set_id(sets[i]), row.astype(">u8").tobytes()
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text_key"), pa.array(ids, pa.int64()),
                                                  pa.array(labels, pa.binary())], names)

    return (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), text_key().alias("text_key"))
            .mapInArrow(tidy(label), "doc_id long, text_key long, set_id long, labels binary"))


@lru_cache(maxsize=64)
def _all_pairs(n: int) -> tuple[np.ndarray, np.ndarray]:
    return np.triu_indices(n, 1)


def _likely_pairs(labels: np.ndarray, block: np.ndarray, tree: int, levels: int, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs below a node that met neither in an earlier tree nor by a longer prefix, and whose labels agree nearly as often as they should.

    The margin is four standard deviations of the estimate, so it costs no links.
    """
    i, j = _all_pairs(len(labels)) if len(labels) <= 64 else np.triu_indices(len(labels), 1)
    if block.min() != block.max():  # two blocks: pairs within one are found where it meets itself
        across = block[i] != block[j]
        i, j = i[across], j[across]
    seen = [labels[:, :tree] >> np.uint64(LEVEL_BITS * (LEVELS - levels))] if tree else []
    if levels < LEVELS:
        seen.append(labels >> np.uint64(LEVEL_BITS * (LEVELS - levels - 1)))
    for prefixes in seen:
        fresh = ~(prefixes[i] == prefixes[j]).any(axis=1)
        i, j = i[fresh], j[fresh]
    differ, agree = labels[i] ^ labels[j], np.zeros(len(i))
    for level in range(LEVELS):
        agree += ((differ >> np.uint64(LEVEL_BITS * level)) & np.uint64((1 << LEVEL_BITS) - 1) == 0).sum(axis=1)
    n = TREES * LEVELS
    enough = agree >= n * similarity - 4 * np.sqrt(n * similarity * (1 - similarity))
    return i[enough], j[enough]


def _label_table(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), ">u8").astype(np.uint64).reshape(-1, TREES)


def _with_shingles(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` with the packed ``shingles`` of the document that its ``key`` names, in place of the key."""
    carried = [f for f in wanted.schema.fields if f.name != "key"]
    names = [*(f.name for f in carried), "shingles"]

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                packed = [s.tobytes() for s in _sets(part.column("text").to_pylist())]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names[:-1]), pa.array(packed, pa.binary())], names)

    texts = docs.select(row_key().alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in carried), "shingles binary"])
    return texts.join(small_side(wanted), "key").select(*names[:-1], "text").mapInArrow(tidy(shingled), schema)


def prefix_forest(sets: DataFrame) -> DataFrame:
    """The labels of all trees in sorted order: ``tree``, ``label`` and ``set_id``. A node's texts are neighbours."""
    label = F.conv(F.hex(F.substring("labels", F.col("tree") * 8 + 1, F.lit(8))), 16, 10).cast("long")
    return (sets.select("set_id", "labels", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
            .select("tree", label.alias("label"), "set_id")
            .repartitionByRange("tree", "label", "set_id").sortWithinPartitions("tree", "label"))


def _cells(forest: DataFrame, levels: int) -> DataFrame:
    """Where texts meet below nodes of depth ``levels``: ``set_id``, ``tree``, its ``block`` and the ``cell`` of two blocks.

    Nodes with a single branch have nothing new to compare.
    """
    shift = LEVEL_BITS * (LEVELS - levels)
    branch = F.shiftright("label", max(shift - LEVEL_BITS, 0))
    below = forest.withColumn("node", F.xxhash64("tree", F.shiftright("label", shift)))
    nodes = (below.groupBy("node").agg(F.count("*").alias("n"), F.min(branch).alias("low"), F.max(branch).alias("high"))
             .where("n > 1" if levels == LEVELS else "low < high")
             .select("node", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    return (below.join(nodes, "node").withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("set_id", "tree", "block", F.xxhash64("node", F.least("block", "other"), F.greatest("block", "other")).alias("cell")))


def links_at(docs: DataFrame, sets: DataFrame, forest: DataFrame, levels: int, similarity: float) -> DataFrame:
    """Verified links between sets that share ``levels`` min-hashes of a label, but never more:
    ``set_id``, ``links`` (documents), ``root`` and the similarity of its ``weakest`` link."""
    cells = _cells(forest, levels).join(sets.select("set_id", "labels"), "set_id")

    def promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, "cell"):
            labels, keep = _label_table(table.column("labels")), np.zeros(table.num_rows, bool)
            tree, block = table.column("tree").to_numpy(), table.column("block").to_numpy()
            for a, b in zip(starts, starts[1:]):
                if b - a > 1:
                    i, j = _likely_pairs(labels[a:b], block[a:b], tree[a], levels, similarity)
                    keep[a + i] = keep[a + j] = True
            yield from table.filter(pa.array(keep)).select(["set_id", "tree", "block", "cell"]).to_batches()

    meetings = (cells.repartition("cell").sortWithinPartitions("cell")
                .mapInArrow(tidy(promising), "set_id long, tree int, block int, cell long")
                .groupBy("set_id").agg(F.collect_list(F.struct("cell", "tree", "block")).alias("meetings")))
    members = (_with_shingles(docs, materialize(meetings.join(sets, "set_id")))
               .select("set_id", "copies", "labels", "shingles", F.explode("meetings").alias("m")).select("*", "m.*").drop("m"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, "cell"):
            found = [_verified(table.slice(a, b - a), levels, similarity) for a, b in zip(starts, starts[1:]) if b - a > 1]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["set_id", "links", "root", "weakest"])

    return (members.repartition("cell").sortWithinPartitions("cell", "set_id")
            .mapInArrow(tidy(verify), "set_id long, links long, root long, weakest double"))


def similar_sets(docs: DataFrame, sets: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Verified links between shingle sets: ``set_id``, ``links`` (documents) and ``root``, one row per group with links.

    ``sets`` has ``set_id``, ``copies``, ``labels`` and the ``key`` (see ``row_key``) of one document for each set.
    """
    forest = materialize(prefix_forest(sets))
    found = []
    weakest = None
    for levels in range(LEVELS, 0, -1):
        links = materialize(links_at(docs, sets, forest, levels, similarity))
        found.append(links.drop("weakest"))
        lowest = links.agg(F.min("weakest")).first()[0]
        weakest = min((s for s in (weakest, lowest) if s is not None), default=None)
        if meeting_chance(similarity if weakest is None else weakest, levels) >= TARGET_RECALL:
            break
    return reduce(DataFrame.unionByName, found)


def _verified(group: pa.Table, levels: int, similarity: float) -> tuple[np.ndarray, ...]:
    """Exact similarity of a group's likely pairs: linked sets, how many documents each links to, a common root and the weakest link."""
    ids = group.column("set_id").to_numpy()
    once = np.concatenate([[True], ids[1:] != ids[:-1]])  # repeated rows of a document
    group, ids = group.filter(pa.array(once)), ids[once]
    copies = group.column("copies").to_numpy()
    i, j = _likely_pairs(_label_table(group.column("labels")), group.column("block").to_numpy(),
                         group.column("tree")[0].as_py(), levels, similarity)
    sets = [np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()]
    sizes = np.array([len(s) for s in sets])
    _, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    edges = np.concatenate([[0], np.cumsum(sizes)])
    mark = np.zeros(len(numbers), bool)
    common = np.zeros(len(i))
    for left in np.unique(i):
        pairs = np.flatnonzero(i == left)
        mark[numbers[edges[left]:edges[left + 1]]] = True
        if len(pairs) * 4 < len(sets):
            common[pairs] = [mark[numbers[edges[k]:edges[k + 1]]].sum() for k in j[pairs]]
        else:
            common[pairs] = np.add.reduceat(mark[numbers], edges[:-1], dtype=np.int64)[j[pairs]]
        mark[numbers[edges[left]:edges[left + 1]]] = False
    union = sizes[i] + sizes[j] - common
    near = common >= similarity * union - 1e-9
    i, j, alike = i[near], j[near], (common / union)[near]
    weakest = np.ones(len(ids))
    np.minimum.at(weakest, i, alike)
    np.minimum.at(weakest, j, alike)
    links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
    root = np.arange(len(ids))
    while True:
        before = root.copy()
        np.minimum.at(root, i, before[j])
        np.minimum.at(root, j, before[i])
        root = root[root]
        if (root == before).all():
            break
    linked = links > 0
    return ids[linked], links[linked].astype(np.int64), ids[root][linked], weakest[linked]


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """For every row of ``docs``: ``doc_id``, ``class_id``, ``n_links`` and ``text_key``.

    Two texts are linked when the Jaccard similarity of their sets of five-word
    shingles is at least ``similarity``; ``n_links`` counts the other documents linked
    to a row, copies included. A class is a connected set of links, named by its
    smallest ``doc_id``. Texts under five words have one shingle made of all their
    words; null, empty and blank texts have no links and are classes of their own.
    A class in which no row has an id has a null ``class_id``.
    """
    labelled = materialize(forest_labels(docs))
    sets = materialize(labelled.where("set_id is not null").groupBy("set_id").agg(
        F.count("*").alias("copies"), F.min(F.struct(F.col("doc_id").isNull(), F.struct("doc_id", "text_key").alias("key"), "labels")).alias("one"))
        .select("set_id", "copies", "one.key", "one.labels"))
    found = materialize(similar_sets(docs, sets, similarity))
    roots = components(found.select(F.col("set_id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("set_id").agg(F.sum("links").alias("links"))
    classed = (sets.select("set_id", "copies", F.col("key.doc_id").alias("first_id")).join(links, "set_id", "left")
               .join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
               .withColumn("root", F.coalesce("root", "set_id")))
    named = classed.groupBy("root").agg(F.min("first_id").alias("class_id"))
    classed = classed.join(named, "root").select("set_id", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return labelled.join(classed, "set_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), "text_key")


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one row of each class of near duplicates (its smallest id), columns unchanged.

    Of rows in classes without any id, only those with the same text are dropped.
    """
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first")
    unnamed = F.when(F.col("class_id").isNull(), F.col("text_key")).alias("unnamed")
    return keep_rows(docs, near_duplicates(docs, similarity).groupBy("class_id", unnamed).agg(first).select("first.doc_id", "first.text_key"))
