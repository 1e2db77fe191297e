"""Product quantisation with inverted lists (Jégou, Douze and Schmid, 2011), for unit vectors.

Each vector is assigned to the inverted list of its nearest coarse centroid. Its residual is split
into subvectors, and each subvector is encoded as a one-byte codeword index.
"""

import math
from dataclasses import dataclass

import numpy as np

_SUBSPACE_WIDTH = 4
_CODEWORDS = 256
_K_MEANS_STEPS = 8


@dataclass(frozen=True)
class Quantiser:
    """Coarse ``centres`` (list, dimension) and ``codebooks`` (subspace, codeword, dimension)."""

    centres: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> "Quantiser":
        """Train the centroids and codebooks with k-means on a sample with one vector per row."""
        sample = _resize_vectors(
            sample, math.ceil(sample.shape[1] / _SUBSPACE_WIDTH) * _SUBSPACE_WIDTH
        )
        centroids = _k_means(sample, lists)
        residuals = sample - centroids[_nearest_centroids(sample, centroids)]
        return cls(
            centroids,
            np.stack(
                [
                    _k_means(subvectors, _CODEWORDS)
                    for subvectors in _split_subvectors(residuals)
                ]
            ),
        )

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's inverted list id, codes and reconstruction error (L2 distance)."""
        vectors = _resize_vectors(vectors, self.centres.shape[1])
        list_ids = _nearest_centroids(vectors, self.centres)
        subvectors = _split_subvectors(vectors - self.centres[list_ids])
        codes = np.stack(
            [_nearest_centroids(*pair) for pair in zip(subvectors, self.codebooks)]
        )
        errors = subvectors - np.take_along_axis(
            self.codebooks, codes[:, :, None], axis=1
        )
        return list_ids, codes.T.astype(np.uint8), np.sqrt((errors**2).sum(axis=(0, 2)))

    def probes(
        self, vectors: np.ndarray, list_ids: np.ndarray, margin: float
    ) -> np.ndarray:
        """Return a (vector, list) mask of the inverted lists to probe.

        A list is probed if the vector is within ``margin`` of the boundary between that list and
        its assigned list.
        """
        distances = _squared_distances(
            _resize_vectors(vectors, self.centres.shape[1]), self.centres
        )
        distance_gaps = (
            distances - distances[np.arange(len(list_ids)), list_ids][:, None]
        )
        centroid_distances = np.sqrt(
            _squared_distances(self.centres[list_ids], self.centres)
        )
        return distance_gaps <= 2 * margin * centroid_distances

    def distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric distances from a list's codes (rows) to queries by table lookup."""
        residuals = (
            _resize_vectors(queries, self.centres.shape[1]) - self.centres[list_id]
        )
        dot_products = np.zeros((len(codes), len(queries)))
        sq_norms = np.zeros((len(codes), 1))
        for subvectors, codebook, subcodes in zip(
            _split_subvectors(residuals), self.codebooks, codes.T
        ):
            dot_products += (codebook @ subvectors.T)[subcodes]
            sq_norms += (codebook**2).sum(axis=1, keepdims=True)[subcodes]
        return np.sqrt(
            np.maximum(sq_norms - 2 * dot_products + (residuals**2).sum(axis=1), 0)
        )


def _resize_vectors(vectors: np.ndarray, dim: int) -> np.ndarray:
    """Zero-pad or truncate vectors to ``dim`` dimensions. Neither increases pairwise distances."""
    return np.pad(vectors[:, :dim], [(0, 0), (0, max(dim - vectors.shape[1], 0))])


def _split_subvectors(vectors: np.ndarray) -> np.ndarray:
    return vectors.reshape(len(vectors), -1, _SUBSPACE_WIDTH).transpose(1, 0, 2).copy()


def _squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a**2).sum(axis=1)[:, None] - 2 * a @ b.T + (b**2).sum(axis=1), 0)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    chunks = np.array_split(points, len(points) // 512 + 1)
    return np.concatenate(
        [(chunk @ centroids.T - half_sq_norms).argmax(axis=1) for chunk in chunks]
    )


def _k_means(points: np.ndarray, k: int) -> np.ndarray:
    """Fit up to ``k`` centroids, initialised from the first points. Assumes shuffled input."""
    centroids = points[:k].copy()
    for _ in range(_K_MEANS_STEPS):
        labels = _nearest_centroids(points, centroids)
        counts = np.bincount(labels, minlength=len(centroids))
        sums = np.stack(
            [np.bincount(labels, coords, len(centroids)) for coords in points.T], axis=1
        )
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids
