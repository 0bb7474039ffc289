import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesboard.llm import centroids, queries


def brute_force(vectors, starts, many, rounds):
    """(cluster, distance) of each vector, in plain Python with whole numbers of any size."""
    middles = [vectors[k] for k in sorted(range(len(vectors)), key=lambda k: (starts[k], vectors[k]))[:many]]
    for step in range(rounds + 1):
        found = [min((sum((a - b) ** 2 for a, b in zip(v, m)), k) for k, m in enumerate(middles)) for v in vectors]
        if step < rounds:
            groups = {k: [v for v, (_, own) in zip(vectors, found) if own == k] for k in range(len(middles))}
            middles = [[sum(x) // len(groups[k]) for x in zip(*groups[k])] if groups[k] else m for k, m in enumerate(middles)]
    return [(k, distance) for distance, k in found], middles


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table_against_brute_force(spark, sf001, odd_dir, folder):
    data_dir = sf001 if folder == "sf0.01" else odd_dir
    rows = [r for r in spark.read.parquet(f"{data_dir}/embeddings.parquet").collect() if r.embedding and len(r.embedding) == 64 and all(x is not None and math.isfinite(x) for x in r.embedding)]
    vectors = [[math.floor(256 * x) for x in r.embedding] for r in rows]
    starts = [hashlib.sha256(f"2:{r.vec_id}".encode()).hexdigest() for r in rows]
    expected, middles = brute_force(vectors, starts, 40, 5)
    got = queries.embedding_clusters(spark, data_dir).collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == sorted((r.vec_id, *x) for r, x in zip(rows, expected))
    digests = [hashlib.sha256(",".join(map(str, m)).encode()).hexdigest() for m in middles]
    assert all(r.centroid_sha256 == digests[r.cluster] for r in got)
    assert {r.inertia for r in got} == {sum(x[1] for x in expected)}
    assert all(r.cluster_inertia == sum(d for k, d in expected if k == r.cluster) for r in got[:20])


def test_ties_go_to_the_smaller_number():
    random = np.random.default_rng(5)
    for size, many in ((1, 1), (2, 9), (3, 40), (8, 5)):
        vectors, middles = random.integers(-3, 4, (300, size)), random.integers(-3, 4, (many, size))
        number, distance = centroids.nearest(vectors, middles)
        every = ((vectors[:, None] - middles[None]) ** 2).sum(2)
        assert (number == every.argmin(1)).all() and (distance == every.min(1)).all()


def test_odd_vectors(spark):
    good = [(1, [0.0, 0.0]), (1, [0.0, 0.0]), (2, [0.5, -0.5]), (None, [9.0, 9.0])]
    odd = [(4, None), (5, []), (6, [1.0]), (7, [1.0, None]), (8, [math.nan, 0.0]), (9, [0.0, math.inf]), (10, [1e30, 0.0]), (11, [-math.inf, 0.0])]
    rows = spark.createDataFrame([(*row, 0) for row in good + odd], "vec_id int, embedding array<double>, cluster int")
    placed, middles = centroids.clusters(rows, F.col("vec_id"), size=2, many=3)
    assert sorted((r.id or 0, r.distance) for r in placed.collect()) == [(0, 0), (1, 0), (1, 0), (2, 0)] and len(middles) == 3
    placed, middles = centroids.clusters(rows.limit(0), F.col("vec_id"), size=2)
    assert placed.count() == 0 and len(middles) == 0
