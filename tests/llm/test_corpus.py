"""The corpus operators against brute force, round trips and held-out rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from eventide.llm import decontamination, exact_dedup, licenses, ngram_join, packing, pii, quality, sharding, toxicity
from eventide.llm.common import components

SCHEMA = "doc_id long, text string, lang string, copies int, set_id string, label string, block int"
VOCABULARY = [a + b + c for a in "bdfgklmn" for b in "aeiou" for c in ("r", "st", "n", "")]


def prose(seed: int, words: int) -> list[str]:
    return random.Random(seed).choices(VOCABULARY, k=words)


def table(spark, texts):
    """Documents with columns whose names the operators also use inside."""
    return spark.createDataFrame([(i, t, None, 7, "x", None, i) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, blanks, repeated rows, ties, near copies and a very long text."""
    base = prose(1, 120)
    near = [*base[:60], "changed", *base[61:]]
    texts = [(1, None), (2, ""), (3, " \n\t"), (4, "one two"), (5, "one  two"), (6, " ".join(base)), (7, "\n".join(base)),
             (8, " ".join(near)), (8, " ".join(near)), (9, " ".join(prose(2, 30_000))), (10, "One Two"), (11, "é ☃ İstanbul don't_stop x²")]
    return table(spark, texts).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return table(spark, [])


@pytest.fixture(scope="module")
def unnamed(spark):
    """Rows without an id, and columns named like those that the operators make."""
    text = " ".join(prose(1, 120))
    texts = [(None, text), (None, text + " end"), (3, text + " other"), (None, None), (5, None), (6, ""), (None, text), (8, text)]
    return spark.createDataFrame([(i, t, "r", 1, 2, 3, "b", 4) for i, t in texts],
                                 "doc_id long, text string, row string, key int, first int, text_key int, before string, rank int").cache()


def test_rows_without_an_id_are_compared_like_others(unnamed):
    groups = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_groups(unnamed).collect()}
    assert groups == {(8, 8, 3, True), (None, 8, 3, False), (None, None, 1, True), (3, 3, 1, True),
                      (5, 5, 3, True), (6, 5, 3, False), (None, 5, 3, False)}
    near = {(r.doc_id, r.class_id, r.n_links) for r in ngram_join.near_duplicates(unnamed).collect()}
    assert near == {(None, 3, 4), (3, 3, 4), (8, 3, 4), (None, None, 0), (5, 5, 0), (6, 6, 0)}
    benchmark = unnamed.sparkSession.createDataFrame([(1, " ".join(prose(1, 120)[10:60]))], "item_id long, text string")
    for kept, ids in ((exact_dedup.drop_copies(unnamed), [None, 3, 5, 8]), (ngram_join.drop_near_duplicates(unnamed), [None, 3, 5, 6]),
                      (decontamination.drop_leaks(unnamed, benchmark), [None, 5, 6])):
        assert kept.columns == unnamed.columns and {tuple(r)[2:] for r in kept.collect()} == {("r", 1, 2, 3, "b", 4)}
        assert sorted((r.doc_id for r in kept.collect()), key=lambda i: i or 0) == ids
    keyed = unnamed.withColumn("order_key", sharding.copy_order_key(unnamed.text, unnamed.doc_id))
    placed = sharding.histogram_sort(keyed, 2, "order_key", "rank", "doc_id")
    assert placed.columns == [*keyed.columns, "shard", "slot"] and placed.count() == 8


def test_exact_groups_match_a_dictionary(odd, empty):
    rows = [(r.doc_id, r.text or "") for r in odd.collect()]
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text), []).append((-len(text), doc_id))
    expected = sorted((i, min(g)[1], len(g), hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g)
    found = exact_dedup.exact_groups(odd).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
    kept = exact_dedup.drop_copies(odd)
    assert kept.columns == odd.columns and kept.count() == len(groups)
    assert exact_dedup.drop_copies(empty).count() == 0


def test_cuckoo_index_grows_and_forgets():
    index, digests = exact_dedup.CuckooIndex(2), [hashlib.sha256(i.to_bytes(2, "big")).digest() for i in range(3 * 256)]
    for i, d in enumerate(digests * 2):
        index.insert(d, 1, i, 5)
    assert index.cells > 2 and all(index.values[index.slots[index.find(d)]][0] == 2 for d in digests)
    assert all(index.delete(d) for d in digests[::2]) and not index.delete(digests[0])
    again = exact_dedup.CuckooIndex.of(index.row(0))
    assert [again.find(d) >= 0 for d in digests] == [i % 2 == 1 for i in range(len(digests))]


def test_index_table_takes_and_drops_digests(spark, odd):
    rows = exact_dedup.digest_rows(odd).cache()
    index = exact_dedup.insert(rows, buckets=4).cache()
    twice = exact_dedup.contents(exact_dedup.insert(rows, index))
    assert twice.agg({"copies": "sum"}).first()[0] == 2 * rows.count()
    gone = rows.where("doc_id = 9").select("digest")
    assert exact_dedup.contents(exact_dedup.delete(index, gone)).count() == exact_dedup.contents(index).count() - 1


def test_pieces_are_the_tokenizers_ids(odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encode = Tokenizer.from_file(path)
    placed = packing.pack_documents(odd, path, capacity=512).collect()
    expected = []
    for r in odd.collect():
        ids = [*encode.encode(r.text or "", add_special_tokens=False).ids, 1]
        expected += [(r.doc_id, k, at, len(ids[at:at + 512]), zlib.crc32(np.array(ids[at:at + 512], "<u4").tobytes())) for k, at in enumerate(range(0, len(ids), 512))]
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in placed) == sorted(expected)
    sequences = {}
    for r in placed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == np.cumsum([0, *(n for _, n in parts)])[:-1].tolist() and sum(n for _, n in parts) <= 512
    assert len(sequences) <= sum(r.length for r in placed) // 512 + 2
    whole = packing.training_sequences(odd, path, capacity=512).collect()
    assert sum(len(r.ids) for r in whole) == sum(r.length for r in placed)


def test_the_pipeline_ends_with_the_tokens_of_every_document(spark, odd):
    sequences = dict(corpus_pipeline.STAGES)["packing"](spark, odd, "").collect()
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = []
    for r in sequences:
        ends = np.cumsum(r.lengths).tolist()
        assert ends[-1] == len(r.ids) <= 4096
        pieces += [(doc_id, r.ids[end - n:end]) for doc_id, n, end in zip(r.doc_ids, r.lengths, ends)]
    expected = []
    for r in odd.collect():
        ids = [*encode.encode(r.text or "", add_special_tokens=False).ids, 1]
        expected += [(r.doc_id, ids[at:at + 4096]) for at in range(0, len(ids), 4096)]
    assert sorted(pieces) == sorted(expected)


def test_fullest_combination_is_the_best_of_all():
    rng = random.Random(4)
    for _ in range(200):
        lengths, room = rng.choices(range(1, 30), k=rng.randint(1, 7)), rng.randint(1, 60)
        best = max(s for n in range(len(lengths) + 1) for c in combinations(lengths, n) if (s := sum(c)) <= room)
        chosen = packing.fullest({n: lengths.count(n) for n in lengths}, room)
        assert sum(n * c for n, c in chosen.items()) == best and all(c <= lengths.count(n) for n, c in chosen.items())


def test_shards_have_equal_weight_despite_a_large_group_of_copies(spark, empty):
    rows = spark.range(6000).selectExpr("id AS doc_id", "id % 50 + 1 AS size", "IF(id % 3 = 0, 'same', string(id)) AS text", "'x' AS run")
    keyed = rows.withColumn("order_key", sharding.copy_order_key(rows.text, rows.doc_id)).cache()
    placed = sharding.histogram_sort(keyed, 7, "order_key", "size", "doc_id", run_rows=200).toPandas()
    weights = placed.groupby("shard")["size"].sum()
    assert len(placed) == 6000 and len(weights) == 7 and weights.max() - weights.min() < 0.03 * weights.mean()
    assert all(sorted(g) == list(range(len(g))) for _, g in placed.groupby("shard")["slot"])
    assert sharding.histogram_sort(keyed.limit(0), 7, "order_key", "size", "doc_id").count() == 0


def test_whole_documents_reach_their_shards(odd, empty):
    placed = sharding.shard_documents(odd, 3, run_rows=2)
    assert placed.columns == [*odd.columns, "shard", "slot"]
    assert sorted(map(str, placed.drop("shard", "slot").collect())) == sorted(map(str, odd.collect()))
    slots = placed.toPandas().groupby("shard")["slot"]
    assert all(sorted(g) == list(range(len(g))) for _, g in slots)
    assert sharding.shard_documents(empty, 3).count() == 0


def test_toxicity_on_unseen_rows(spark, odd, empty):
    insults = ["zorblax", "quixnod", "vrumpet"]
    texts = [(i, " ".join(prose(i, 60) + (random.Random(i).choices(insults, k=3) if i % 5 == 0 else []))) for i in range(400)]
    docs = table(spark, texts).cache()
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(0, 300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    assert (np.diff(model.cuts) > 0).all()
    scored = {r.doc_id: r for r in toxicity.score(docs, model).collect()}
    assert np.mean([scored[i].toxic == (i % 5 == 0) for i in range(300, 400)]) >= 0.97
    assert toxicity.drop_toxic(docs, model).count() == sum(not r.toxic for r in scored.values()) and toxicity.drop_toxic(odd, model).count() == odd.count()
    assert toxicity.drop_toxic(odd, toxicity.fit(odd, labels.limit(0))).columns == odd.columns
    assert toxicity.score(empty, model).count() == 0


def test_features_of_many_rows_take_little_memory():
    rng, features = np.random.default_rng(5), np.arange(0, 3000, 7, dtype=np.uint64)
    lists = [rng.choice(3000, n, replace=False) + 1 for n in [0, *rng.integers(100, 300, 3000), 0]]
    counts = [found % 5 + 1 for found in lists]
    batch = pa.record_batch([pa.array([i % 2 for i in range(len(lists))], pa.int32()), pa.array(lists, pa.list_(pa.int64())),
                             pa.array(counts, pa.list_(pa.int32()))], ["label", "features", "counts"])
    tracemalloc.start()
    found = toxicity._columns(batch.slice(1), features)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 * sum(map(len, lists))  # a Python number in a list takes about as much, and each feature has two
    assert found.column("columns").to_pylist() == [[h // 7 for h in row.tolist() if h % 7 == 0 and h < 3000] for row in lists[1:]]
    assert found.column("counts").to_pylist() == [[h % 5 + 1 for h in row.tolist() if h % 7 == 0 and h < 3000] for row in lists[1:]]


def test_additive_model_learns_an_interaction():
    x = np.random.default_rng(3).random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality.fit_additive(x[:3000], y[:3000], rounds=20)
    assert (0, 1) in model.pairs and ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95


def test_quality_scores_every_row(spark, odd):
    features = quality.text_features(odd).cache()
    labels = spark.createDataFrame([(6, 1), (9, 1), (2, 0), (4, 0)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        scored = quality.score(features, quality.fit(features, known)).collect()
        assert len(scored) == odd.count() and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in scored)


def test_private_data(spark, odd):
    # made-up address, numbers and token
    text = ('Mail jo.doe@mail.example.com or +1 (980) 555-0100 from 10.0.255.1, card 4111 1111 1111 1111, not 300.1.1.1; '
            'token = "9f14a7029c8514dfe98aba92898d323168e199da"')
    base = pii.base_spans(text)
    assert {(k, text[a:b]) for k, a, b in base} == {("email", "jo.doe@mail.example.com"), ("phone", "+1 (980) 555-0100"), ("ip", "10.0.255.1"), ("card", "4111 1111 1111 1111")}
    rows = pii.find_private_data(table(spark, [(i, text) for i in range(30)]).union(odd)).where("n_email = 1").collect()
    assert len(rows) == 30 and all("secret:" in r.spans for r in rows)


def test_near_duplicates_match_brute_force(spark, odd, empty):
    rng, texts = random.Random(5), []
    for i in range(150):
        words = prose(i // 6, 80 + i // 6)
        for _ in range(i % 4):
            words[rng.randrange(len(words))] = rng.choice(VOCABULARY) + "x"
        texts.append((i, " ".join(words)))
    sets = {i: {tuple(t.split()[k:k + 5]) for k in range(len(t.split()) - 4)} for i, t in texts}
    links = {i: sum(len(a & b) >= 0.8 * len(a | b) for j, b in sets.items() if j != i) for i, a in sets.items()}
    found = ngram_join.near_duplicates(table(spark, texts)).collect()
    assert {r.doc_id: r.n_links for r in found} == links
    alone = {r.doc_id: (r.class_id, r.n_links) for r in ngram_join.near_duplicates(odd).collect()}
    assert [alone[i] for i in (1, 2, 3, 5, 8)] == [(1, 0), (2, 0), (3, 0), (4, 2), (6, 3)]
    assert ngram_join.drop_near_duplicates(odd).count() == 7
    assert ngram_join.drop_near_duplicates(empty).count() == 0


def test_large_groups_of_near_copies_match_brute_force(spark, monkeypatch):
    """Copies up to and beyond the allowed distance, in nodes that are cut into blocks."""
    monkeypatch.setattr(ngram_join, "BLOCK", 15)
    rng, texts = random.Random(8), []
    for i in range(160):
        words = prose(i % 2, 150)
        for _ in range(i % 5 if i < 120 else 6):
            words[rng.randrange(len(words))] = f"changed{i}"
        texts.append((i, " ".join(words)))
    docs = table(spark, [*texts, texts[7], (500, texts[9][1])])
    sets = {i: {tuple(t.split()[k:k + 5]) for k in range(len(t.split()) - 4)} for i, t in texts}
    copies = {i: 1 + (t in (texts[7][1], texts[9][1])) for i, t in texts}
    same = {i: sum(copies[j] for j, b in sets.items() if len(a & b) >= 0.8 * len(a | b)) - 1 for i, a in sets.items()}
    found = ngram_join.near_duplicates(docs).collect()
    assert len(found) == 162 and {r.doc_id: r.n_links for r in found if r.doc_id != 500} == same
    classes = {r.doc_id: r.class_id for r in found}
    assert all(classes[i] == classes[j] for i, j in combinations(sets, 2) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]))


def test_components(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    assert {r.node: r.root for r in components(edges).collect()} == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_benchmark_items_are_found(spark, odd, empty):
    items = [(i, " ".join(prose(1000 + i, 25 + i))) for i in range(6)] + [(90, None), (91, "too short"), (None, "a b c d e f")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = [(i, " ".join(prose(i, 70)) + ("\n" + items[i % 6][1].upper() + "! " if i % 4 == 0 else " ") + " ".join(prose(i + 500, 40))) for i in range(40)]
    found = decontamination.find_leaks(table(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i % 6) for i in range(0, 40, 4)]
    assert all(r.start_word == 70 for r in found)
    assert decontamination.drop_leaks(odd, benchmark).count() == odd.count()
    assert decontamination.drop_leaks(empty, benchmark).count() == 0


def test_licences_are_inherited_from_the_nearest_directory(spark):
    files = [(1, "a/LICENSE", "Released under the MIT License.\nmore"), (2, "a/b/c/x.py", None), (3, "a/b/COPYING", "GNU General Public License Version 3, 29 June 2007"),
             (4, "a/b/c/y.py", "# LICENSED under CC BY-NC 4.0!"), (5, "z.py", "a permission slip for the licence plate"), (6, None, ""), (7, "a/x.py", "x"),
             (None, None, "Released under the MIT License."), (None, None, "no notice")]
    found = licenses.file_licences(spark.createDataFrame(files, "doc_id long, path string, text string")).collect()
    assert sorted(r.origin for r in found if r.doc_id is None) == ["none", "own"]
    assert {r.doc_id: (r.licence, r.origin, r.from_directory) for r in found if r.doc_id} == {
        1: ("MIT", "own", None), 2: ("GPL-3.0", "inherited", "a/b"), 3: ("GPL-3.0", "own", None), 4: ("CC-BY-NC-4.0", "own", None),
        5: (None, "none", None), 6: (None, "none", None), 7: ("MIT", "inherited", "a")}


def test_licence_texts_and_headers_are_compared_as_a_whole(spark):
    full = {p.stem: p.read_text() for p in (Path(licenses.__file__).parent / "licence_texts").glob("*.txt")}
    owner = "Copyright 2020 Doe. All rights reserved.\n\n"  # a made-up owner
    gnu = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU General Public License for more details.
"""
    mozilla = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at http://mozilla.org/MPL/2.0/. */
"""
    code = "\n" + " ".join(prose(5, 400))
    cases = [(name, text) for name, text in full.items()] + [
        ("BSD-3-Clause", owner + full["BSD-3-Clause"]), ("MIT", code + owner + " ".join(full["MIT"].split()) + code),
        ("GPL-3.0", gnu + code), ("GPL-2.0", gnu.replace("version 3", "version 2") + code), ("MPL-2.0", mozilla + code),
        ("GPL-3.0", full["GPL-3.0"][:3000]), ("Proprietary", owner + code), (None, "permission to copy the license plate" + code)]
    rows = spark.createDataFrame([(i, f"{i}/x", text) for i, (_, text) in enumerate(cases)], "doc_id long, path string, text string")
    found = {r.doc_id: r.licence for r in licenses.file_licences(rows).collect()}
    assert [(name, found[i]) for i, (name, _) in enumerate(cases)] == [(name, name) for name, _ in cases]
