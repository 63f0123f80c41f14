"""Clustering against a plain computation, on small random vectors with odd rows."""

from hashlib import sha256

import numpy as np

from atelier.llm.clusters import clustered

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def _plain(rows, clusters, rounds, dimensions, scale=64):
    """Every distance computed on its own, in Python's whole numbers."""
    kept = [(i, [int(np.floor(x * scale)) for x in v]) for i, v, _ in rows
            if v is not None and len(v) == dimensions and all(x is not None and np.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centres))

    for _ in range(rounds):
        members = [[] for _ in centres]
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        centres = [[sum(x) // len(m) for x in zip(*m, strict=True)] if m else c for m, c in zip(members, centres, strict=True)]
    found = [(i, nearest(v)) for i, v in kept]
    total = sum(d for _, (d, _) in found)
    return sorted(((i, k, d, sum(e for _, (e, j) in found if j == k), total, centres[k]) for i, (d, k) in found), key=str)


def test_clusters_equal_a_plain_computation(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(i % 3, 0.4, 8).tolist(), "own column") for i in range(300)]
    rows += [rows[5], rows[5], (None, [0.5] * 8, None), (900, None, None), (901, [1.0] * 7, None), (902, [None] + [1.0] * 7, None),
             (903, [float("nan")] * 8, None), (904, [float("-inf")] + [0.0] * 7, None), (905, [], None), (906, [-0.001] * 8, None)]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for clusters in (1, 5, 400):
        found = clustered(vectors, clusters=clusters, dimensions=8)
        assert sorted((tuple(r) for r in found.collect()), key=str) == _plain(rows, clusters, 3, 8)


def test_tables_without_usable_vectors(spark):
    vectors = spark.createDataFrame([(1, None, None), (2, [1.0], None)], SCHEMA)
    assert clustered(vectors).count() == clustered(vectors.limit(0)).count() == 0
