"""Spherical k-means: cluster vectors into cells by cosine similarity, using centroids fitted on a bounded sample."""

import numpy as np

NO_CELL = -1

_MAX_PRODUCTS_PER_BATCH = 2**22


def l2_normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length in double precision, avoiding overflow. All-zero rows are left unchanged."""
    vectors = vectors.astype(np.float64)
    max_abs = np.abs(vectors).max(axis=1, keepdims=True, initial=0.0)
    vectors /= np.where(max_abs > 0, max_abs, 1.0)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1.0)


def fit_centroids(sample: np.ndarray, cells: int, iterations: int = 10) -> np.ndarray:
    """Fit up to ``cells`` unit-length centroids to ``sample``, whose rows must be in random order."""
    points = l2_normalise_rows(sample).astype(np.float32)
    centroids = points[:cells]
    for _ in range(iterations):
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest_cells(points, centroids, 1)[:, 0], points)
        centroids = np.where(
            sums.any(axis=1, keepdims=True),
            l2_normalise_rows(sums).astype(np.float32),
            centroids,
        )
    return centroids


def nearest_cells(points: np.ndarray, centroids: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of each point's ``count`` nearest centroids, in descending order of cosine similarity."""
    count = min(count, len(centroids))
    nearest = np.empty((len(points), count), np.int32)
    batch_size = max(_MAX_PRODUCTS_PER_BATCH // len(centroids), 1)
    for start in range(0, len(points), batch_size):
        similarities = points[start : start + batch_size] @ centroids.T
        for rank in range(count):
            best = nearest[start : start + batch_size, rank] = similarities.argmax(
                axis=1
            )
            similarities[np.arange(len(best)), best] = -np.inf
    return nearest


def nearest_cells_within_threshold(
    points: np.ndarray, centroids: np.ndarray, count: int, threshold: float
) -> np.ndarray:
    """Return :func:`nearest_cells`, with ``NO_CELL`` where the boundary is too far to meet the cosine ``threshold``."""
    nearest = nearest_cells(points, centroids, count)
    max_distance = np.sqrt(2 - 2 * threshold) + 1e-6
    for cells in nearest.T[1:]:
        normals = centroids[nearest[:, 0]] - centroids[cells]
        cells[
            (points * normals).sum(axis=1)
            > max_distance * np.linalg.norm(normals, axis=1)
        ] = NO_CELL
    return nearest
