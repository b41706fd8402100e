"""Grouping vectors around centroids by Lloyd's rounds over a vector approximation file.

Components are whole numbers, so every distance and mean is exact. Beside each vector its approximation is stored: seven
bits per dimension that name the cell it lies in. For the centroids of a round, lookup tables hold the least and the
greatest squared distance of each cell in each dimension. Their sums bound the distance between a vector and a centroid,
and only the centroids whose interval reaches below the lowest upper limit are measured against the full vector.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import saved
from quarry.session import new_work_dir

#: Vectors, picked by a hash of their id, whose values place the cell limits. The result doesn't depend on them.
CELL_SAMPLE = 4_096
#: Components are kept within these limits, so that squared distances fit into 64 bits.
LARGEST = 2**27
_CELLS = 2**7
_FAR = 2**40
_ROWS = 2_048


@dataclass(frozen=True)
class Cells:
    """Per dimension the limits between equally wide cells; the first and the last cell are open."""

    limits: np.ndarray

    @classmethod
    def of(cls, sample: np.ndarray) -> Cells:
        return cls(np.floor(np.linspace(sample.min(axis=0), sample.max(axis=0) + 1, _CELLS - 1)).T.astype(np.int64))

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """The number of each component's cell."""
        found = [np.searchsorted(limits, own, "right") for limits, own in zip(self.limits, vectors.T, strict=True)]
        return np.stack(found, axis=1).astype(np.uint8)

    def tables(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest squared distance to each centroid, by dimension and cell."""
        open_end = np.full((len(self.limits), 1), _FAR)
        low = np.concatenate([-open_end, self.limits], axis=1)[:, :, None]
        high = np.concatenate([self.limits - 1, open_end], axis=1)[:, :, None]
        at = centroids.T[:, None, :]
        least = np.maximum(np.maximum(low - at, at - high), 0)
        most = np.maximum(at - low, high - at)
        return least**2, np.minimum(most, 2 * LARGEST) ** 2


def nearest(vectors: np.ndarray, codes: np.ndarray, centroids: np.ndarray,
            tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The nearest centroid of each vector, the smaller number if two are equally near."""
    least, most = (np.zeros((len(codes), len(centroids)), np.int64) for _ in tables)
    for k in range(codes.shape[1]):
        least += tables[0][k][codes[:, k]]
        most += tables[1][k][codes[:, k]]
    possible = least <= most.min(axis=1)[:, None]
    cluster = possible.argmax(axis=1)
    open_rows = np.flatnonzero(possible.sum(axis=1) > 1)
    row, centroid = np.nonzero(possible[open_rows])
    measured = np.full((len(open_rows), len(centroids)), np.iinfo(np.int64).max)
    difference = vectors[open_rows][row] - centroids[centroid]
    measured[row, centroid] = np.einsum("ij,ij->i", difference, difference)
    cluster[open_rows] = measured.argmin(axis=1)
    return cluster


def whole_numbers(rows: DataFrame, *, vec_id: str, vector: str, dimensions: int, scale: int) -> DataFrame:
    """(vec_id, vector): the rows whose vector has ``dimensions`` finite components, each as floor(scale x component)."""
    x = F.col(vector)
    complete = (F.size(x) == dimensions) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))

    def whole(v):
        return F.floor(F.least(F.greatest(v.cast("double") * scale, F.lit(-float(LARGEST))), F.lit(float(LARGEST))))

    return rows.where(complete).select(F.col(vec_id).alias("vec_id"),
                                       F.transform(x, lambda v: whole(v).cast("int")).alias("vector"))


def _matrix(column: pa.Array, kind: type, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(rows, -1)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            part = batch.slice(start, _ROWS)
            codes = np.frombuffer(b"".join(part["cells"].to_pylist()), np.uint8).reshape(part.num_rows, -1)
            yield part, _matrix(part["vector"], np.int64, part.num_rows), codes


def _with_cells(vectors: DataFrame, cells: Cells) -> DataFrame:
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes = cells.encode(_matrix(batch["vector"], np.int64, batch.num_rows))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([row.tobytes() for row in codes], pa.binary())],
                                                 names=["vec_id", "vector", "cells"])

    return vectors.mapInArrow(encoded, f"vec_id {dict(vectors.dtypes)['vec_id']}, vector array<int>, cells binary")


def _moved(vectors: DataFrame, centroids: np.ndarray, cells: Cells) -> np.ndarray:
    """The centroids after one round. Tasks add up their own vectors, so one row per task and cluster is shuffled."""
    count, dimensions = centroids.shape

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = cells.tables(centroids)
        sizes, sums = np.zeros(count, np.int64), np.zeros((count, dimensions), np.int64)
        for _, full, codes in _parts(batches):
            cluster = nearest(full, codes, centroids, tables)
            order = np.argsort(cluster, kind="stable")
            own, starts = np.unique(cluster[order], return_index=True)
            sums[own] += np.add.reduceat(full[order], starts, axis=0)
            sizes += np.bincount(cluster, minlength=count)
        held = np.flatnonzero(sizes)
        offsets = np.arange(len(held) + 1, dtype=np.int32) * dimensions
        yield pa.RecordBatch.from_arrays(
            [pa.array(held.astype(np.int32)), pa.array(sizes[held]),
             pa.ListArray.from_arrays(pa.array(offsets), pa.array(sums[held].ravel()))], names=["cluster", "n", "sums"])

    parts = vectors.mapInArrow(added, "cluster int, n long, sums array<long>")
    totals = parts.select("cluster", "n", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum("n"), F.sum("col"))
    after = centroids.copy()
    for cluster, k, size, total in totals.collect():  # one row per centroid and dimension at most
        after[cluster, k] = total // size
    return after


def cluster_vectors(rows: DataFrame, *, vec_id: str = "vec_id", vector: str = "embedding", clusters: int = 40,
                    rounds: int = 5, dimensions: int = 64, scale: int = 256, salt: str = "2:") -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) of each complete vector after ``rounds`` rounds and a last assignment; the centroids.

    Components become floor(scale x component), limited to +-2^27. Distances are squared. The first centroids are the
    vectors whose salted ids have the smallest SHA-256; with fewer vectors than ``clusters`` there are fewer centroids.
    A centroid without vectors stays where it is. Vectors that are missing, have another number of components or hold
    a missing or non-finite one are left out. Repeated rows count once each; a missing id comes last among the hashes.
    """
    whole = whole_numbers(rows, vec_id=vec_id, vector=vector, dimensions=dimensions, scale=scale)
    digest = F.sha2(F.concat(F.lit(salt), F.col("vec_id").cast("string")), 256)
    first = whole.select("vector", digest.alias("digest")).orderBy(F.asc_nulls_last("digest"), "vector").limit(
        max(clusters, CELL_SAMPLE)).collect()
    if not first:
        return whole.selectExpr("vec_id", "0 as cluster", "0L as distance"), np.empty((0, dimensions), np.int64)
    sample = np.array([r["vector"] for r in first], np.int64)
    centroids, cells = sample[:clusters], Cells.of(sample)

    spark = rows.sparkSession
    path = f"{new_work_dir(spark, 'vectors')}/approximated"
    _with_cells(whole, cells).write.parquet(path)
    stored = spark.read.parquet(path)
    for _ in range(rounds):
        centroids = _moved(stored, centroids, cells)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = cells.tables(centroids)
        for part, full, codes in _parts(batches):
            cluster = nearest(full, codes, centroids, tables)
            apart = full - centroids[cluster]
            yield pa.RecordBatch.from_arrays([part["vec_id"], pa.array(cluster.astype(np.int32)),
                                              pa.array(np.einsum("ij,ij->i", apart, apart))],
                                             names=["vec_id", "cluster", "distance"])

    return stored.mapInArrow(assigned, f"vec_id {dict(stored.dtypes)['vec_id']}, cluster int, distance long"), centroids


def with_inertia(placed: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Clustered vectors with the sum of distances in their cluster and over all, and a checksum of their centroid."""
    placed = saved(placed)
    sums = dict(placed.groupBy("cluster").agg(F.sum("distance")).collect())  # one row per centroid at most
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    named = placed.sparkSession.createDataFrame(
        [(k, n, sum(sums.values()), digests[k]) for k, n in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(named), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def run_centroids(spark: SparkSession, tables: str) -> DataFrame:
    """The embeddings around 40 centroids after five rounds."""
    embeddings = spark.read.parquet(f"{tables}/embeddings.parquet")
    return with_inertia(*cluster_vectors(embeddings, clusters=40, rounds=5, dimensions=64, scale=256))
