"""Group embeddings around centroids with exact integer arithmetic.

A few pivots span a simplex. The distances of a vector to them, measured once,
place it as the apex of that simplex: the coordinates of its projection, and
its height above it. Two such apexes bound the distance of their vectors from
below (both heights on the same side) and above (on opposite sides). Only
centroids that these bounds can't rule out are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embedsql.llm.arrays import store

#: Components beyond this would overflow 64-bit squared distances.
LARGEST = 1 << 27
#: Share of a squared length by which rounding may move a bound.
SLACK = 1e-7


class Simplex:
    """The base that some affinely independent integer vectors span."""

    def __init__(self, vectors: np.ndarray, most: int):
        """Choose up to ``most`` pivots, each the vector farthest from what
        the earlier ones span."""
        chosen, basis = [0], np.zeros((0, vectors.shape[1]))
        rest = (vectors - vectors[0]).astype(float)
        whole = (rest**2).sum(1).max()
        while len(chosen) < most:
            k = int((rest**2).sum(1).argmax())
            height = np.sqrt((rest[k] ** 2).sum())
            if height**2 <= whole * 1e-6:
                break
            basis = np.vstack([basis, rest[k] / height])
            rest -= np.outer(rest @ basis[-1], basis[-1])
            chosen.append(k)
        self.pivots = vectors[chosen]
        edges = (self.pivots[1:] - self.pivots[0]).astype(float)
        self.lengths = (edges**2).sum(1)
        self.inverse = np.linalg.inv(edges @ basis.T) if len(edges) else np.zeros((0, 0))

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Exact squared distances to the pivots."""
        return np.stack([((vectors - p) ** 2).sum(1) for p in self.pivots], 1)

    def apexes(self, distances: np.ndarray) -> np.ndarray:
        """Coordinates in the base, and last the height above it."""
        d = distances.astype(float)
        flat = (d[:, :1] + self.lengths - d[:, 1:]) / 2 @ self.inverse.T
        height = np.sqrt(np.maximum(d[:, 0] - (flat**2).sum(1), 0))
        return np.column_stack([flat, height])


def nearest(
    vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, centroid_apexes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (of equal ones the first) and its
    squared distance."""
    flat = ((apexes[:, None, :-1] - centroid_apexes[:, :-1]) ** 2).sum(2)
    a, c = apexes[:, -1:], centroid_apexes[:, -1]
    slack = SLACK * ((apexes**2).sum(1, keepdims=True) + (centroid_apexes**2).sum(1).max())
    reach = (flat + (a + c) ** 2).min(1, keepdims=True) + slack
    row, number = np.nonzero(flat + (a - c) ** 2 <= reach + slack)
    exact = np.full(flat.shape, np.iinfo(np.int64).max)
    exact[row, number] = ((vectors[row] - centroids[number]) ** 2).sum(1)
    best = exact.argmin(1)
    return best, exact[np.arange(len(best)), best]


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def grid_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """``vec_id`` and ``grid``: each component times ``scale``, rounded down.
    Left out are vectors of another length, with a null, infinite or undefined
    component, or too large for exact 64-bit distances."""
    grid = F.transform("embedding", lambda x: x.cast("double") * scale)
    usable = F.forall("grid", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))  # NaN is larger than any number
    return (
        vectors.where(F.size("embedding") == dimensions)
        .select("vec_id", grid.alias("grid"))
        .where(usable)
        .select("vec_id", F.transform("grid", lambda x: F.floor(x).cast("int")).alias("grid"))
    )


def cluster(
    vectors: DataFrame,
    k: int = 16,
    rounds: int = 3,
    dimensions: int = 64,
    scale: int = 64,
    seed: int = 1,
    pivots: int = 12,
) -> DataFrame:
    """Cluster the column ``embedding`` around ``k`` centroids.

    Returns for each usable vector (see ``grid_vectors``) ``vec_id``, its
    ``cluster``, the squared ``distance`` to the centroid, the sum of these
    over the cluster (``cluster_inertia``) and over all (``inertia``), and the
    SHA-256 of the centroid's components joined by commas.

    The first centroids are the vectors with the smallest SHA-256 of
    ``seed:vec_id``. Each round gives every vector to the nearest centroid, of
    equally near ones the one with the smaller number, and moves each centroid
    to its vectors' mean, rounded down; one without vectors stays. Repeated
    rows count as vectors of their own, a null vec_id as empty text. With
    fewer than ``k`` vectors each one is a centroid; an empty table gives an
    empty result. Other columns are left out.

    Only sums for each cluster reach the driver.
    """
    spark = vectors.sparkSession
    grid = store(grid_vectors(vectors, dimensions, scale))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit("")))
    first = grid.orderBy(F.sha2(name, 256), "grid").limit(k).collect()
    if not first:
        return spark.createDataFrame([], RESULT)
    centroids = np.array([r.grid for r in first], np.int64)
    base = Simplex(centroids, pivots)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apexes = base.apexes(base.distances(_matrix(batch.column("grid"), dimensions).astype(np.int64)))
            offsets = pa.array(np.arange(len(apexes) + 1) * apexes.shape[1], pa.int32())
            column = pa.ListArray.from_arrays(offsets, pa.array(apexes.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], ["vec_id", "grid", "apex"])

    placed = store(grid.mapInArrow(place, "vec_id long, grid array<int>, apex array<double>"))

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = _matrix(batch.column("grid"), dimensions).astype(np.int64)
        apexes = _matrix(batch.column("apex"), len(base.pivots))
        return vectors, *nearest(vectors, apexes, centroids, base.apexes(base.distances(centroids)))

    for _ in range(rounds):
        centroids = _moved(placed, assigned, centroids)

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, number, distance = assigned(batch, centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(number, pa.int32()), pa.array(distance)],
                ["vec_id", "cluster", "distance"],
            )

    result = store(placed.mapInArrow(final, "vec_id long, cluster int, distance long"))
    inertia = {r.cluster: r.d for r in result.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = [(c, d, sum(inertia.values()), digests[c]) for c, d in inertia.items()]
    known = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return result.join(F.broadcast(known), "cluster").select(*[c.split()[0] for c in RESULT.split(", ")])


RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def _moved(placed: DataFrame, assigned, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round. Every task adds up its own vectors first."""
    k, width = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(k, np.int64), np.zeros((k, width), np.int64)
        for batch in batches:
            vectors, number, _ = assigned(batch, centroids)
            counts += np.bincount(number, minlength=k)
            for c in np.unique(number):
                totals[c] += vectors[number == c].sum(0)
        offsets = pa.array(np.arange(k + 1) * width, pa.int32())
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(k)), pa.array(counts), pa.ListArray.from_arrays(offsets, pa.array(totals.ravel()))],
            ["cluster", "n", "total"],
        )

    whole = "decimal(20,0)"
    parts = placed.mapInArrow(sums, "cluster long, n long, total array<long>").where("n > 0")
    total = F.array(*[F.sum(F.col("total")[i].cast(whole)) for i in range(width)])
    moved = centroids.copy()
    for r in parts.groupBy("cluster").agg(F.sum("n").alias("n"), total.alias("total")).collect():
        moved[r.cluster] = [int(x) // r.n for x in r.total]
    return moved


def run_cluster(spark, tables_dir: str) -> DataFrame:
    """Clusters of all embeddings."""
    return cluster(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
