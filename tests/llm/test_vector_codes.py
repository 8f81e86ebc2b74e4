"""Vector codes against Lloyd's rounds that compare every vector with every entry."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from soundstage.llm import vector_codes


def brute_force(rows, parts, entries, rounds, scale=4096):
    kept = [(i, label, [math.floor(scale * x) for x in v]) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    size = len(kept[0][2]) // parts
    cut = [[v[p * size : p * size + size] for _, _, v in kept] for p in range(parts)]
    order = sorted(range(len(kept)), key=lambda i: (kept[i][0], kept[i][2]))[:entries]
    books = [[list(cut[p][i]) for i in order] for p in range(parts)]

    def nearest(v, book):
        return min((sum((a - b) ** 2 for a, b in zip(v, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for v in cut[p]:
                groups.setdefault(nearest(v, books[p])[1], []).append(v)
            for k, vs in groups.items():
                books[p][k] = [sum(x) // len(vs) for x in zip(*vs)]
    out = []
    for i, (vec_id, label, _) in enumerate(kept):
        found = [nearest(cut[p][i], books[p]) for p in range(parts)]
        out.append((vec_id, label, [k for _, k in found], sum(d for d, _ in found)))
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return out, digest


SCHEMA = "vec_id long, embedding array<float>, label int, codes string"


@pytest.mark.parametrize("n, kinds", [(700, "clusters"), (300, "coarse"), (5, "coarse")])
def test_equals_comparing_everything(spark, n, kinds):
    rng = random.Random(n)
    centers = [[rng.uniform(-1, 1) for _ in range(16)] for _ in range(12)]
    rows = []
    for i in range(n):
        if kinds == "clusters":
            v = [float(np.float32(c + rng.gauss(0, 0.05))) for c in rng.choice(centers)]
        else:  # few different values: many ties and repeated vectors
            v = [rng.choice([-0.5, 0.0, 0.5]) for _ in range(16)]
        rows.append((rng.randrange(10 * n), v, rng.choice([0, 1, None])))
    odd = [(1, None, 0), (2, [], 0), (3, [0.5] * 15 + [None], 1), (4, [0.5] * 15 + [math.nan], 1), (5, [0.5] * 15 + [-math.inf], None)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA).repartition(3)
    got, books = vector_codes.encode(table, parts=4, entries=6, rounds=4)
    want, digest = brute_force(rows, 4, 6, 4)
    key = lambda r: (r[0], r[2], r[3], str(r[1]))
    assert sorted(map(tuple, got.collect()), key=key) == sorted(want, key=key)
    assert books.sha256() == digest


def test_odd_tables(spark):
    assert vector_codes.encode(spark.createDataFrame([(1, None, 0, "")], SCHEMA))[0].collect() == []
    two = spark.createDataFrame([(1, [0.5] * 8, 0, ""), (2, [0.5] * 16, 0, ""), (3, [1e9] * 8, 0, "")], SCHEMA)
    assert [tuple(r) for r in vector_codes.encode(two)[0].collect()] == [(1, 0, [0] * 8, 0)]


def test_far_nodes_are_not_opened():
    rng = np.random.default_rng(0)
    points = np.concatenate([rng.integers(0, 50, (2000, 4)) + c for c in (0, 100_000)])
    tree = vector_codes.CoverTree.build(points)
    (low, high, _), (single, _) = tree.assign(np.array([[0] * 4, [100_000] * 4]))
    assert len(single) == 0 and len(low) < 100 and (high - low).sum() == 4000
