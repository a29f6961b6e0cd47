"""Clusters of vectors around centroids, with zone maps that spare comparisons.

Vectors are put in the order of a Hilbert curve, on which neighbours are near each other, and cut into blocks that
know the smallest and largest value of each component. From such a box alone it often follows that one centroid is
nearer than another to every vector inside. Only the centroids that no other one beats in this way are compared with
the block's vectors. The tighter the groups in the data, the more comparisons are spared; results never change.

All arithmetic is on integers, so results are exact and don't depend on how the data is partitioned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from belated.llm.common import real_id, stored, whole_id

#: Bits of each component that place a vector on the curve.
_CURVE_BITS = 4
#: Components from this size on could give squared distances beyond 64 bits.
_LARGEST = 1 << 27


@dataclass(frozen=True)
class Clustering:
    """``k`` centroids are moved ``rounds`` times; vectors have ``dims`` components, counted in steps of 1/``scale``.

    ``seed`` picks the first centroids, ``block`` is the number of vectors in a zone.
    """

    k: int = 16
    rounds: int = 3
    dims: int = 64
    scale: int = 64
    seed: int = 1
    block: int = 256


def curve_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on a Hilbert curve, as rows of bytes in order, for rows of cell coordinates below ``2 ** bits``."""
    x = cells.T.copy()
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for row in x:
            turned = row & bit != 0
            swapped = np.where(turned, 0, (x[0] ^ row) & below)
            x[0] ^= np.where(turned, below, swapped)
            row ^= swapped
    np.bitwise_xor.accumulate(x, axis=0, out=x)
    flips = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= flips
    planes = x[None] >> np.arange(bits - 1, -1, -1)[:, None, None] & 1
    return np.packbits(planes.reshape(bits * len(x), -1).astype(np.uint8), axis=0).T.copy()


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The numbers of those ``centroids`` that may be nearest to some vector between ``low`` and ``high``.

    How much farther one centroid is than another is a linear function of the vector, so its least value in the box
    lies at a corner.
    """
    apart = 2 * (centroids[None] - centroids[:, None])  # [a, b]: what a unit of x adds to |x - a|² - |x - b|²
    norms = (centroids ** 2).sum(axis=1)
    least = np.where(apart > 0, apart * low, apart * high).sum(axis=2) + norms[:, None] - norms[None]
    return np.flatnonzero(~(least > 0).any(axis=1))


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each vector's nearest centroid, the smaller one in a tie, and the squared distance."""
    away = (vectors ** 2).sum(axis=1)[:, None] - 2 * (vectors @ centroids.T) + (centroids ** 2).sum(axis=1)
    best = away.argmin(axis=1)
    return best, away[np.arange(len(vectors)), best]


def whole_vectors(df: DataFrame, how: Clustering, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector`` (array<int>, in steps) of the rows that have a usable vector.

    Left out are vectors with another number of components, with null, NaN or infinite ones, and with components
    so large (2 ** 27 steps) that squared distances would not fit 64 bits.
    """
    steps = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * how.scale))
    usable = (F.size(vector) == how.dims) & F.forall(
        vector, lambda x: F.coalesce(F.abs(x.cast("double") * how.scale) < _LARGEST - 1, F.lit(False)))
    return df.where(usable).select(whole_id(vec_id).alias("vec_id"), steps.cast("array<int>").alias("vector"))


def _matrix(vectors: pa.ChunkedArray | pa.Array, dims: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, dims)


def zones(vectors: DataFrame, how: Clustering) -> DataFrame:
    """``vectors`` in blocks along the curve: ``ids`` and ``vectors`` as bytes, and the box from ``low`` to ``high``."""
    largest = vectors.agg(F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))).first()[0] or 0
    half = 1 << (_CURVE_BITS - 1)

    @F.pandas_udf("binary")
    def curve(found: pd.Series) -> pd.Series:
        cells = np.stack(found.to_numpy()).astype(np.int64) * half // (largest + 1) + half
        return pd.Series([key.tobytes() for key in curve_keys(cells, _CURVE_BITS)])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, every = batch["vec_id"].to_numpy(), _matrix(batch["vector"], how.dims).astype(np.int32)
            starts = range(0, len(ids), how.block)
            parts = [every[s:s + how.block] for s in starts]
            yield pa.RecordBatch.from_pydict({
                "ids": [ids[s:s + how.block].tobytes() for s in starts], "vectors": [p.tobytes() for p in parts],
                "low": [p.min(axis=0) for p in parts], "high": [p.max(axis=0) for p in parts]})

    # Copies of one vector share their place on the curve; the id lets them spread over partitions.
    ordered = (vectors.withColumn("place", curve("vector")).repartitionByRange("place", F.xxhash64("vec_id"))
               .sortWithinPartitions("place").drop("place"))
    return ordered.mapInArrow(cut, "ids binary, vectors binary, low array<int>, high array<int>")


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray
              ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per zone: ids, vectors, numbers of the nearest centroids and squared distances."""
    for batch in batches:
        for ids, vectors, low, high in zip(*(batch[c] for c in ("ids", "vectors", "low", "high"))):
            found = np.frombuffer(vectors.as_py(), np.int32).reshape(-1, centroids.shape[1]).astype(np.int64)
            own = candidates(low.values.to_numpy(), high.values.to_numpy(), centroids)
            best, away = nearest(found, centroids[own])
            yield np.frombuffer(ids.as_py(), np.int64), found, own[best], away


def _totals(blocks: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, int, list[int]]]:
    """Per centroid with vectors: their number, the sum of squared distances and the sums of their components.

    Each task sends one row per centroid, and only as many rows as there are centroids reach the driver.
    """
    k, dims = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, inertia, sums = np.zeros(k, np.int64), np.zeros(k, np.int64), np.zeros((k, dims), np.int64)
        for _, vectors, best, away in _assigned(batches, centroids):
            np.add.at(count, best, 1)
            np.add.at(inertia, best, away)
            for c in np.unique(best):
                sums[c] += vectors[best == c].sum(axis=0)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_pydict({"cluster": used.astype(np.int32), "n": count[used], "inertia": inertia[used],
                                          "sums": pa.array(list(sums[used]), pa.list_(pa.int64()))})

    parts = blocks.mapInArrow(add, "cluster int, n bigint, inertia bigint, sums array<bigint>")
    rows = parts.groupBy("cluster").agg(F.sum("n"), F.sum("inertia"),
                                        F.array(*(F.sum(F.col("sums")[d]) for d in range(dims)))).collect()
    return {row[0]: (row[1], row[2], row[3]) for row in rows}


def cluster_vectors(df: DataFrame, how: Clustering = Clustering(), vec_id: str = "vec_id", vector: str = "embedding"
                    ) -> DataFrame:
    """``vec_id``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid_sha256`` per usable vector.

    The first centroids are the ``k`` vectors whose seeded id hashes are smallest. Each round gives every vector to
    the nearest centroid and moves each centroid to the rounded-down mean of its vectors; one without any stays.
    With fewer vectors than ``k``, each starts a cluster. Rows that :func:`whole_vectors` leaves out give no row,
    repeated rows count as often as they occur, a null id stays null, an empty table gives no rows, and other columns
    are ignored. Vectors are moved once, into their zones; a lost executor's zones are read again from shared storage.
    """
    vectors = whole_vectors(df, how, vec_id, vector)
    seeded = F.sha2(F.concat(F.lit(f"{how.seed}:"), real_id("vec_id").cast("string")), 256)
    first = vectors.orderBy(seeded.asc_nulls_last(), "vector").limit(how.k).collect()
    centroids = np.array([row.vector for row in first], np.int64).reshape(-1, how.dims)
    schema = "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    if not first:
        return df.sparkSession.createDataFrame([], schema)
    blocks = stored(zones(vectors, how), "vector-zones")
    for _ in range(how.rounds):
        for number, (count, _, sums) in _totals(blocks, centroids).items():
            centroids[number] = [total // count for total in sums]
    inertia = np.zeros(len(centroids), np.int64)
    for number, (_, total, _) in _totals(blocks, centroids).items():
        inertia[number] = total
    digests = np.array([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, best, away in _assigned(batches, centroids):
            yield pa.RecordBatch.from_pydict({
                "vec_id": ids, "cluster": best.astype(np.int32), "distance": away, "cluster_inertia": inertia[best],
                "inertia": np.full(len(ids), inertia.sum()), "centroid_sha256": digests[best]})

    found = blocks.mapInArrow(assign, schema)
    return found.select(real_id("vec_id"), *found.columns[1:])
