"""Clusters of vectors around centroids, by the threshold algorithm.

The centroids are listed in order of each of their components. From a vector's
own value these lists are walked outward, one centroid in each list at a time,
and every centroid met is compared in full. One that has not been met is at
least as far away in every component as the last step there. So the walk ends
once these steps add up to more than the best distance; if they are equal, an
equally near centroid with a smaller number may still come.

Vectors are compared as whole numbers, so distances, sums and means are exact
and do not depend on how the rows are dealt out. Vectors of another length,
with a null or NaN, or with a component of ``LIMIT`` or more after scaling
(infinite ones too) are left out. Repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesboard.llm.tables import cut

#: Scaled components are smaller than this, so that squared distances fit a long.
LIMIT = 1 << 27

#: Vectors at one time; few enough for a processor's cache.
PART = 512


def usable(vector: Column, size: int, scale: int) -> Column:
    bound = LIMIT / scale
    # NaN is greater than any number here.
    return (F.size(vector) == size) & (F.size(F.array_compact(vector)) == size) & (F.array_max(vector) < bound) & (F.array_min(vector) > -bound)


def whole(vectors: pa.ListArray, size: int, scale: int) -> np.ndarray:
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(-1, size)
    return np.floor(values * scale).astype(np.int64)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each vector's nearest centroid, the smaller one if two are equally near, and the squared distance."""
    rows, (many, size) = len(vectors), centroids.shape
    order = np.argsort(centroids, axis=0, kind="stable")
    far = np.iinfo(np.int64).max
    # A border at both ends of each list, which is further away than any centroid.
    lists = np.pad(np.take_along_axis(centroids, order, 0), ((1, 1), (0, 0)), constant_values=((-4 * LIMIT, 4 * LIMIT), (0, 0)))
    component = np.arange(size)
    above = 1 + np.stack([np.searchsorted(lists[1:-1, k], vectors[:, k]) for k in component], 1)
    below = above - 1
    number, best = np.zeros(rows, np.int32), np.full(rows, far)
    met = np.zeros((rows, many), bool)
    left = np.arange(rows)
    while len(left):
        own = vectors[left]
        up, down = lists[above[left], component] - own, own - lists[below[left], component]
        upward = up < down
        place = np.where(upward, above[left], below[left])
        now = np.zeros((len(left), many), bool)
        now[np.arange(len(left))[:, None], order[place - 1, component]] = True
        row, centroid = np.nonzero(now & ~met[left])
        met[left] |= now
        distances = np.full((len(left), many), far)
        distances[row, centroid] = ((own[row] - centroids[centroid]) ** 2).sum(1)
        found = distances.argmin(1).astype(np.int32)
        distance = distances[np.arange(len(left)), found]
        better = (distance < best[left]) | ((distance == best[left]) & (found < number[left]))
        number[left[better]], best[left[better]] = found[better], distance[better]
        above[left] += upward
        below[left] -= ~upward
        steps = (np.minimum(up, down) ** 2).sum(1)
        left = left[(steps <= best[left]) & ~met[left].all(1)]
    return number, best


def assigned(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    parts = [nearest(vectors[at : at + PART], centroids) for at in range(0, len(vectors), PART)] or [(np.empty(0, np.int32), np.empty(0, np.int64))]
    return np.concatenate([x[0] for x in parts]), np.concatenate([x[1] for x in parts])


def sums(vectors: DataFrame, centroids: np.ndarray, scale: int) -> DataFrame:
    """(cluster, n, sums) of the vectors nearest to each centroid; each task sends one row for each centroid at most."""
    many, size = centroids.shape

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(many, np.int64), np.zeros((many, size), np.int64)
        for batch in batches:
            own = whole(batch["vector"], size, scale)
            number, _ = assigned(own, centroids)
            counts += np.bincount(number, minlength=many)
            np.add.at(totals, number, own)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(used, pa.int32()), "n": counts[used], "sums": pa.array(list(totals[used]), pa.list_(pa.int64()))})

    parts = vectors.select("vector").mapInArrow(added, "cluster int, n bigint, sums array<bigint>")
    return parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.get("sums", F.lit(k))) for k in range(size))).alias("sums"))


def fit(vectors: DataFrame, start: Column, size: int, many: int, rounds: int, scale: int) -> np.ndarray:
    """Centroids after some rounds, from the ``many`` vectors that come first by ``start``; fewer if there are fewer vectors."""
    first = vectors.select("vector", start.alias("start")).orderBy("start", "vector").limit(many).toArrow()
    centroids = whole(first["vector"].combine_chunks(), size, scale) if len(first) else np.empty((0, size), np.int64)
    for _ in range(rounds if len(centroids) else 0):
        moved = centroids.copy()
        for row in sums(vectors, centroids, scale).collect():
            moved[row.cluster] = np.array(row.sums) // row.n
        if (moved == centroids).all():  # and so it would stay
            break
        centroids = moved
    return centroids


def clusters(
    df: DataFrame, start: Column, vec_id: str = "vec_id", vector: str = "embedding", size: int = 64, many: int = 40, rounds: int = 5, scale: int = 256
) -> tuple[DataFrame, np.ndarray]:
    """(id, cluster, distance) of every usable vector, with its squared distance, and the centroids.

    Components are multiplied by ``scale`` and rounded down. A centroid
    without vectors stays where it is.
    """
    vectors = df.select(F.col(vec_id).alias("id"), F.col(vector).alias("vector"), start.alias("start")).where(usable(F.col("vector"), size, scale))
    centroids = fit(vectors, F.col("start"), size, many, rounds, scale)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, distance = assigned(whole(batch["vector"], size, scale), centroids)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(number), pa.array(distance)], ["id", "cluster", "distance"])

    kind = vectors.schema["id"].dataType.simpleString()
    return cut(vectors.select("id", "vector").mapInArrow(placed, f"id {kind}, cluster int, distance bigint")), centroids
