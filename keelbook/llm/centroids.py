"""Spherical k-means in Spark. The sample stays distributed; the driver collects only centroids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelbook.llm.batches import to_list_array, find_run_starts, broadcast_model
from keelbook.llm.steps import settle

# Maximum number of elements in a single vector-by-centroid matrix product.
MAX_MATMUL_ELEMENTS = 1 << 22

_KMEANS_ITERATIONS = 6
_LISTS_PER_GROUP = 8
# Unit vectors are summed as fixed-point integers so that the result is independent of row order.
_FIXED_POINT_SCALE = 1 << 20


def to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert a column of equal-length arrays to a float64 matrix with one row per array."""
    return (
        vectors.flatten()
        .to_numpy()
        .reshape(-1, dimensions)
        .astype(np.float64, copy=False)
    )


def normalize_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalised rows and their norms. Rows are scaled first to avoid overflow."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True)
    norms = np.linalg.norm(matrix / max_abs, axis=1, keepdims=True)
    return matrix / max_abs / norms, (max_abs * norms).ravel()


def find_nearest_centroids(
    unit_vectors: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    n_chunks = len(unit_vectors) * len(centroids) // MAX_MATMUL_ELEMENTS + 1
    chunks = np.array_split(unit_vectors.astype(np.float32), n_chunks)
    return np.concatenate([(chunk @ centroids.T).argmax(axis=1) for chunk in chunks])


def fit_centroids(sample: DataFrame, dimensions: int, n_centroids: int) -> np.ndarray:
    """Fit up to `n_centroids` unit centroids to distinct `vector` values, ordered by proximity."""
    distinct_vectors = settle(sample.select("vector").distinct())
    seeds = (
        distinct_vectors.orderBy(F.xxhash64("vector"))
        .limit(n_centroids)
        .toArrow()["vector"]
    )
    centroids = _to_unit_matrix(seeds.combine_chunks(), dimensions)
    for _ in range(_KMEANS_ITERATIONS if len(centroids) > 1 else 0):
        sums = _sum_directions_by_list(distinct_vectors, centroids).toArrow()
        centroids[sums["list"].to_numpy()] = _to_unit_matrix(
            sums["sum"].combine_chunks(), dimensions
        )
    return _order_by_proximity(centroids)


def _to_unit_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return normalize_rows(to_matrix(vectors, dimensions))[0].astype(np.float32)


def _sum_directions_by_list(sample: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return the `sum` of the unit vectors in each cluster (`list`), omitting zero sums."""
    get_centroids = broadcast_model(sample.sparkSession, centroids)
    dimensions = centroids.shape[1]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = _to_unit_matrix(batch["vector"], dimensions)
            fixed_point = np.rint(unit_vectors * _FIXED_POINT_SCALE).astype(np.int64)
            list_ids, sums = _sum_rows_by_list(
                find_nearest_centroids(unit_vectors, get_centroids()), fixed_point
            )
            yield pa.record_batch({"list": list_ids, "sum": to_list_array(sums)})

    def merge_partial_sums(partial_sums: pa.Table) -> pa.Table:
        fixed_point = (
            partial_sums["sum"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, dimensions)
        )
        list_ids, sums = _sum_rows_by_list(partial_sums["list"].to_numpy(), fixed_point)
        is_nonzero = sums.any(axis=1)
        return pa.table(
            {
                "list": list_ids[is_nonzero],
                "sum": to_list_array(sums[is_nonzero].astype(np.float32)),
            }
        )

    return (
        sample.mapInArrow(compute_partial_sums, "list long, sum array<long>")
        .groupBy(F.expr(f"list div {_LISTS_PER_GROUP}"))
        .applyInArrow(merge_partial_sums, "list long, sum array<float>")
    )


def _sum_rows_by_list(
    list_ids: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(list_ids)
    run_starts = find_run_starts(list_ids[order])
    return list_ids[order[run_starts]], np.add.reduceat(rows[order], run_starts)


def _order_by_proximity(centroids: np.ndarray) -> np.ndarray:
    """Order centroids by recursively bisecting them along their first principal component."""
    if len(centroids) <= 2:
        return centroids
    centred = centroids - centroids.mean(axis=0)
    axis = centred[0]
    for _ in range(_KMEANS_ITERATIONS):
        axis = centred @ axis @ centred
        axis /= np.abs(axis).max() or 1
    halves = np.array_split(centroids[np.argsort(centred @ axis, kind="stable")], 2)
    return np.concatenate([_order_by_proximity(half) for half in halves])
