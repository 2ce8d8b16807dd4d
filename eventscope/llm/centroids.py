"""Clusters around centroids, each vector assigned by a tournament of bisectors.

Vectors are scaled to integers, so that every distance, sum and tie is exact. For two centroids, the vectors as near to
one as to the other form a plane: the side on which a vector lies, the sign of one product with an integer normal less a
threshold, says which centroid loses. All normals and thresholds are computed beforehand. A vector meets the centroids in
turn and keeps the winner, which takes one test less than there are centroids; zero keeps the smaller number. The distance
is computed for the last winner only.

Tasks return the sums of their clusters; a row for each centroid reaches Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventscope.llm.components import saved

SCALE = 64
# With larger numbers a squared distance of 64 components might not fit 64 bits.
MOST = 1 << 27
BLOCK_ROWS = 4_096


class Bisectors:
    """Normals and thresholds between all pairs of integer centroids."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.normals = 2 * (centroids[:, None] - centroids[None])
        lengths = (centroids**2).sum(axis=1)
        self.thresholds = lengths[:, None] - lengths[None]

    def winners(self, vectors: np.ndarray) -> np.ndarray:
        """The number of each vector's nearest centroid, the smaller one at equal distance."""
        best = np.zeros(len(vectors), np.int64)
        for other in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", vectors, self.normals[best, other]) - self.thresholds[best, other]
            best[side < 0] = other
        return best

    def distances(self, vectors: np.ndarray, number: np.ndarray) -> np.ndarray:
        return ((vectors - self.centroids[number]) ** 2).sum(axis=1)


def _scaled(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and integer vectors of the usable rows, a block at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            block = batch.slice(start, BLOCK_ROWS)
            block = block.filter(pc.fill_null(pc.equal(pc.list_value_length(block.column("embedding")), size), False))
            flat = block.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            vectors = np.floor(SCALE * flat.reshape(-1, size))
            fits = (np.abs(vectors) < MOST).all(axis=1)
            yield block.column("vec_id").filter(pa.array(fits)), vectors[fits].astype(np.int64)


def _vectors(ids: pa.Array, vectors: np.ndarray) -> pa.RecordBatch:
    cuts = np.arange(len(vectors) + 1, dtype=np.int32) * vectors.shape[1]
    return pa.record_batch([ids, pa.ListArray.from_arrays(cuts, vectors.ravel())], ["vec_id", "vector"])


def _sums(embeddings: DataFrame, bisectors: Bisectors, size: int) -> dict[int, tuple[int, list[int]]]:
    """Number of vectors and componentwise sums of each centroid's vectors."""
    count = len(bisectors.centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, sums = np.zeros(count, np.int64), np.zeros((count, size), np.int64)
        for _, vectors in _scaled(batches, size):
            number = bisectors.winners(vectors)
            members += np.bincount(number, minlength=count)
            for k in np.unique(number):
                sums[k] += vectors[number == k].sum(axis=0)
        place = np.tile(np.arange(size, dtype=np.int32), count)
        columns = [np.repeat(np.arange(count, dtype=np.int32), size), place, np.repeat(members, size), sums.ravel()]
        yield pa.record_batch(columns, ["cluster", "place", "members", "total"])

    parts = embeddings.mapInArrow(run, "cluster int, place int, members long, total long")
    wide = F.sum(F.col("total").cast("decimal(38,0)")).alias("total")
    out: dict[int, tuple[int, list[int]]] = {}
    for r in parts.groupBy("cluster", "place").agg(F.sum("members").alias("members"), wide).orderBy("cluster", "place").collect():
        out.setdefault(r.cluster, (r.members, []))[1].append(int(r.total))
    return out


def clusters(embeddings: DataFrame, count: int = 16, rounds: int = 3, size: int = 64, seed: int = 1) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid`` for the usable rows of ``embeddings(vec_id, embedding)``.

    Usable vectors have ``size`` components, none of them null or non-finite. Each component ``x`` counts as the integer
    ``floor(64 * x)``; vectors with a component beyond two million take no part, as their distances would not fit 64
    bits. The first centroids are the ``count`` vectors (all, if fewer) whose ``seed:vec_id`` has the smallest SHA-256.
    Each round assigns every vector to its nearest centroid and moves centroids to the rounded-down mean of their
    vectors; one without vectors stays. ``distance`` is squared; inertias add it up over the cluster and over all.
    Repeated rows count as often as they occur, a null ``vec_id`` as an empty one. Other columns are ignored.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select("vec_id", "embedding")
    id_type = rows.schema["vec_id"].dataType.simpleString()

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_vectors(*block) for block in _scaled(batches, size))

    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = rows.mapInArrow(scaled, f"vec_id {id_type}, vector array<long>").orderBy(order, "vector").limit(count).collect()
    schema = "vec_id {}, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"
    if not first:
        return spark.createDataFrame([], schema.format(id_type))
    bisectors = Bisectors(np.array([r.vector for r in first], np.int64))
    for _ in range(rounds):
        moved = bisectors.centroids.copy()
        for cluster, (members, sums) in _sums(rows, bisectors, size).items():
            if members:
                moved[cluster] = [s // members for s in sums]
        bisectors = Bisectors(moved)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, vectors in _scaled(batches, size):
            number = bisectors.winners(vectors)
            yield pa.record_batch([ids, number.astype(np.int32), bisectors.distances(vectors, number)], ["vec_id", "cluster", "distance"])

    found = saved(rows.mapInArrow(assigned, f"vec_id {id_type}, cluster int, distance long"))
    inertias = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    per_cluster = spark.createDataFrame(
        [(k, inertia, sum(inertias.values()), bisectors.centroids[k].tolist()) for k, inertia in inertias.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>",
    )
    return found.join(F.broadcast(per_cluster), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def centroid_digest(centroid: F.Column) -> F.Column:
    """SHA-256 of a centroid's components as decimal numbers joined by commas."""
    return F.sha2(F.array_join(centroid.cast("array<string>"), ","), 256)
