"""Benchmark items that were changed a little, and how much the fingerprint index lets through. All texts are made up."""

from __future__ import annotations

import random
from math import comb

import pytest

from eventide.llm import decontamination

WORDS = [a + b + c for a in "bdfgklmn" for b in "aeiou" for c in ("r", "st", "n", "")]


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_unrelated_fingerprints_rarely_meet():
    near = sum(comb(decontamination.BLOCK_BITS, k) for k in range(decontamination.BLOCK_RADIUS + 1)) / 2**decontamination.BLOCK_BITS
    assert 1 - (1 - near) ** decontamination.BLOCKS < 0.05


@pytest.mark.parametrize("place", ["end", "middle"])
def test_changed_items_are_found_from_a_similarity_of_four_fifths(spark, place):
    rng = random.Random(6)
    items = [(i, rng.choices(WORDS, k=rng.randint(40, 120))) for i in range(150)]
    docs, wanted = [], set()
    for i, words in items:
        changed, n = list(words), rng.randint(0, 8)
        for k in range(n) if place == "end" else [len(words) // 2] * (n > 0):
            changed[k] = "changed"
        same, all_ = (len(f(shingles(changed), shingles(words))) for f in (set.__and__, set.__or__))
        if same >= 0.82 * all_:
            wanted.add((i, i))
        docs.append((i, " ".join(rng.choices(WORDS, k=60) + changed + rng.choices(WORDS, k=60))))
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()}
    assert all(a == b for a, b in found)
    assert len(wanted) > 60 and len(wanted & found) >= 0.97 * len(wanted)
