"""Nearest vectors through binary codes and multi-index hashing.

A learned rotation turns each vector into ``BITS`` signs. Codes within a Hamming radius of a query agree with it in at
least one of their bytes up to an eighth of the radius, so an index of every byte finds them all. Exact inner
products then rank what was found. The radius comes from the true neighbours of a sample.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BITS = 64
BYTES = BITS // 8
SAMPLE_ROWS = 8_000
SAMPLE_QUERIES = 400
COVERED = 0.97
ROTATION_ROUNDS = 20
SHARD_ROWS = 8_192
QUERY_ROWS = 4_096

_FLIPPED = np.bitwise_count(np.arange(256)[:, None] ^ np.arange(256)[None, :])


def learn_rotation(vectors: np.ndarray, bits: int = BITS) -> np.ndarray:
    """A matrix whose products' signs lose little of the vectors' angles (iterative quantisation).

    Fewer dimensions than bits are first spread over all bits by random directions.
    """
    rng = np.random.Generator(np.random.PCG64(3))
    size = vectors.shape[1]
    _, _, axes = np.linalg.svd(vectors, full_matrices=False)
    axes = axes[:bits].T
    if axes.shape[1] < bits:
        axes = np.column_stack([axes, rng.normal(size=(size, bits - axes.shape[1])) / np.sqrt(size)])
    rotation, _ = np.linalg.qr(rng.normal(size=(bits, bits)))
    flat = vectors @ axes
    for _ in range(ROTATION_ROUNDS):
        u, _, v = np.linalg.svd(np.sign(flat @ rotation).T @ flat)
        rotation = (u @ v).T
    return axes @ rotation


def codes(vectors: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """One row of ``BYTES`` bytes per vector."""
    return np.packbits(vectors @ projection > 0, axis=1)


def covering_radius(vectors: np.ndarray, projection: np.ndarray, nearest: int) -> int:
    """The Hamming radius that holds ``COVERED`` of the true neighbours within the sample.

    Neighbours among more vectors are nearer still, so the radius is on the safe side.
    """
    queries, own = vectors[:SAMPLE_QUERIES], codes(vectors, projection)
    products = queries @ vectors.T
    np.fill_diagonal(products, -np.inf)
    count = min(nearest, len(vectors) - 1)
    if count < 1:
        return BITS
    best = np.argpartition(-products, count - 1, axis=1)[:, :count]
    far = np.bitwise_count(own[: len(queries), None, :] ^ own[best]).sum(axis=2)
    return int(np.quantile(far, COVERED, method="higher"))


class ByteIndex:
    """Codes of one shard, listed by the value of each of their bytes."""

    def __init__(self, own: np.ndarray):
        self.codes = own.copy().view(np.uint64).ravel()
        self.order = np.argsort(own, axis=0, kind="stable")
        self.ends = np.stack([np.cumsum(np.bincount(own[:, k], minlength=256)) for k in range(BYTES)])

    def within(self, query: np.ndarray, radius: int) -> np.ndarray:
        """Rows whose code differs from the query's in ``radius`` bits at most: all of them, by the pigeonhole principle."""
        hit = np.zeros(len(self.codes), bool)
        share, rest = divmod(radius, BYTES)
        for k in range(BYTES):
            most = share if k <= rest else share - 1
            near = np.flatnonzero(_FLIPPED[query[k]] <= most)
            ends = self.ends[k]
            for value in near:
                hit[self.order[ends[value - 1] if value else 0 : ends[value], k]] = True
        rows = np.flatnonzero(hit)
        return rows[np.bitwise_count(self.codes[rows] ^ query.copy().view(np.uint64)[0]) <= radius]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def _nearest_in_shard(projection: np.ndarray, radius: int, nearest: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if vectors.num_rows and queries.num_rows:
            ids, rows = vectors.column("vec_id").to_numpy(), _matrix(vectors.column("embedding"))
            index, asked = ByteIndex(codes(rows, projection)), _matrix(queries.column("embedding"))
            for query_id, vector, code in zip(queries.column("vec_id").to_numpy(), asked, codes(asked, projection)):
                found = index.within(code, radius)
                found = found[ids[found] != query_id]
                if len(found) < nearest:  # a query with few codes around it is compared with the whole shard
                    found = np.flatnonzero(ids != query_id)
                score = np.einsum("ij,j->i", rows[found], vector)
                if len(found) > nearest:
                    keep = score >= np.partition(score, len(score) - nearest)[len(score) - nearest]
                    found, score = found[keep], score[keep]
                best = np.lexsort((ids[found], -score))[:nearest]
                out.append((np.full(len(best), query_id), ids[found[best]], score[best]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    return run


def usable(embeddings: DataFrame) -> DataFrame:
    """``vec_id, embedding`` without vectors that are null, all zero or hold a null or non-finite number.

    Of rows with one ``vec_id`` one stays.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    return rows.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)).dropDuplicates(["vec_id"])


def nearest_vectors(embeddings: DataFrame, queries: DataFrame, nearest: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the vectors with the largest inner products, from rank 1.

    Both tables hold ``vec_id, embedding``. A query is not its own neighbour; ties go to the smaller ``vec_id``; unusable
    vectors (see ``usable``) take no part. Only vectors of one length have an inner product, so each length that queries
    have is searched on its own; a table holds one or a few.
    """
    rows, asked = usable(embeddings), usable(queries)
    length = F.size("embedding")
    found = embeddings.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    for size in sorted(r.size for r in asked.select(length.alias("size")).distinct().collect()):
        found = found.union(_nearest_alike(rows.where(length == size), asked.where(length == size), nearest))
    return found


def _nearest_alike(rows: DataFrame, asked: DataFrame, nearest: int) -> DataFrame:
    """The search among vectors of one length.

    The rotation and the radius are learned from ``SAMPLE_ROWS`` vectors; all are indexed. Shards of vectors meet blocks of
    queries, and each pair returns its best.
    """
    schema = "query_id long, vec_id long, score double"
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("embedding").toArrow()
    if not sample.num_rows:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors = _matrix(sample.column("embedding"))
    projection = learn_rotation(vectors)
    radius = covering_radius(vectors, projection, nearest)
    shards, blocks = -(-rows.count() // SHARD_ROWS), max(1, -(-asked.count() // QUERY_ROWS))

    def dealt(frame: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        place = F.pmod(F.xxhash64("vec_id", F.lit(9)), F.lit(own_count)).cast("int")
        return frame.withColumn(own, place).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_count - 1))))

    found = (
        dealt(rows, "shard", shards, "block", blocks)
        .groupBy("shard", "block")
        .cogroup(dealt(asked, "block", blocks, "shard", shards).groupBy("shard", "block"))
        .applyInArrow(_nearest_in_shard(projection, radius, nearest), schema)
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")
