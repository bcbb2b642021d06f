"""Centroid clustering against plain loops. All vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from eventide.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string, parts int"


def test_the_search_finds_the_nearest_of_all_and_skips_most():
    rng = np.random.default_rng(2)
    for spread in (3, 1000):
        middle = rng.integers(-spread, spread, (40, 64)) + rng.integers(-spread, spread, (40, 1))
        middle[7] = middle[30]
        x = np.concatenate([middle[rng.integers(0, 40, 3000)] + rng.integers(-2, 3, (3000, 64)), middle])
        find = centroids.NearestCentroid(middle)
        number, distance = find(x)
        all_ = ((x[:, None] - middle) ** 2).sum(axis=2)
        assert (number == all_.argmin(axis=1)).all() and (distance == all_.min(axis=1)).all()
        assert find.tried < all_.size * 0.7


def plain(rows, clusters, rounds):
    kept = [(i, [math.floor(64 * float(np.float32(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    middle = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, m)), k) for k, m in enumerate(middle))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for k, members in groups.items():
            middle[k] = [sum(c) // len(members) for c in zip(*members)]
    placed = [(i, *nearest(v)) for i, v in kept]
    inertia = {k: sum(d for _, d, c in placed if c == k) for _, _, k in placed}
    digest = [hashlib.sha256(",".join(map(str, m)).encode()).hexdigest() for m in middle]
    return sorted((i, k, d, inertia[k], sum(inertia.values()), digest[k]) for i, d, k in placed)


def test_clusters_match_plain_loops(spark):
    rng = random.Random(1)
    rows = [(i, [rng.gauss(i % 5, 0.4) for _ in range(64)]) for i in range(300)] + [(300, [0.5] * 64)] * 3
    rows += [(400, None), (401, [1.0] * 63), (402, [math.nan] * 64), (403, [math.inf] * 64), (404, [None] * 64), (405, [])]
    vectors = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    for some in (vectors, vectors.where("vec_id < 9")):
        ids = {r.vec_id for r in some.collect()}
        found = sorted(tuple(r) for r in centroids.cluster_report(some).collect())
        assert found == plain([r for r in rows if r[0] in ids], 16, 3)
    assert centroids.cluster_report(vectors.where("vec_id >= 400")).count() == 0
