"""An inverted-file index with product-quantized residuals (IVF-PQ), and distance bounds for exact search."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_CODEWORDS = 256
_POINTS_PER_CODEWORD = 32
_LLOYD_STEPS = 8
_ROWS_PER_MATMUL = 1024


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    distances = points @ (-2 * centroids.T)
    distances += np.square(centroids).sum(axis=1)
    distances += np.square(points).sum(axis=1, keepdims=True)
    return distances


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.split(points, range(_ROWS_PER_MATMUL, len(points), _ROWS_PER_MATMUL))
    return np.concatenate(
        [_squared_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def _k_means(points: np.ndarray, k: int) -> np.ndarray:
    """Fit at most k centroids with Lloyd's algorithm, initialized from the first k of the pre-shuffled points."""
    centroids = points[:k].copy()
    for _ in range(_LLOYD_STEPS):
        assignments = _find_nearest_centroids(points, centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.column_stack(
            [np.bincount(assignments, column, len(centroids)) for column in points.T]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def pad_or_truncate(vectors: np.ndarray, width: int) -> np.ndarray:
    """Zero-pad or truncate vectors to ``width``. Distances never increase, so lower bounds stay valid."""
    return np.pad(vectors[:, :width], ((0, 0), (0, max(width - vectors.shape[1], 0))))


@dataclass(frozen=True)
class ProductQuantizer:
    """IVF-PQ quantizer with ``centroids`` (list, dimension) and ``codebooks`` (subspace, codeword, dimension).

    A point is encoded as its nearest centroid and, for each subspace, the codeword nearest to its residual.
    """

    centroids: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, subspaces: int) -> ProductQuantizer:
        """Train on a pre-shuffled sample, padding its width to a multiple of ``subspaces``."""
        points = pad_or_truncate(sample, -(-sample.shape[1] // subspaces) * subspaces)
        centroids = _k_means(points, lists)
        points = points[: _CODEWORDS * _POINTS_PER_CODEWORD]
        residuals = points - centroids[_find_nearest_centroids(points, centroids)]
        return cls(
            centroids,
            np.stack(
                [
                    _k_means(subvector, _CODEWORDS)
                    for subvector in np.hsplit(residuals, subspaces)
                ]
            ),
        )

    @property
    def width(self) -> int:
        """The number of indexed dimensions."""
        return self.centroids.shape[1]

    def encode(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each point's inverted list id, PQ code (one byte per subspace) and L2 reconstruction error."""
        list_ids = _find_nearest_centroids(points, self.centroids)
        residuals = points - self.centroids[list_ids]
        subvectors = np.hsplit(residuals, len(self.codebooks))
        codes = [
            _find_nearest_centroids(subvector, codebook)
            for subvector, codebook in zip(subvectors, self.codebooks)
        ]
        decoded = np.hstack(
            [codebook[code] for code, codebook in zip(codes, self.codebooks)]
        )
        return (
            list_ids,
            np.column_stack(codes).astype(np.uint8),
            np.linalg.norm(residuals - decoded, axis=1),
        )

    def probes(
        self, points: np.ndarray, list_ids: np.ndarray, radius: float
    ) -> np.ndarray:
        """Return a (point, list) mask of the lists to probe so that every pair within ``radius`` is found.

        A pair in different lists lies on opposite sides of the hyperplane midway between their centroids, so
        one of the points is within half the radius of it. That point probes the other's list.
        """
        distances = _squared_distances(points, self.centroids)
        excess = distances - distances[np.arange(len(points)), list_ids, None]
        centroid_distances = np.sqrt(
            np.maximum(_squared_distances(self.centroids[list_ids], self.centroids), 0)
        )
        return excess <= radius * centroid_distances + 1e-9

    def distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric distances (query, code) from unquantized queries to the encoded points of one list.

        For each subspace, codes index a lookup table of squared distances from each query to every codeword.
        """
        subvectors = np.hsplit(queries - self.centroids[list_id], len(self.codebooks))
        squared = np.zeros((len(queries), len(codes)))
        for subvector, codebook, code in zip(subvectors, self.codebooks, codes.T):
            squared += _squared_distances(subvector, codebook).take(code, axis=1)
        return np.sqrt(np.maximum(squared, 0))
