"""Inverted file index with product quantisation (IVF-PQ; Jégou, Douze and Schmid, 2011) for unit vectors."""

from dataclasses import dataclass

import numpy as np

from wattloom.llm.vectors import squared_distances

CODES_PER_SUBSPACE = 256
MATMUL_BATCH_ROWS = 1024
# Allow for float32 rounding in the lookup tables so that pairs exactly at the threshold are not filtered out.
DISTANCE_TOLERANCE = 1e-3


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row. Prescaling by a power of two avoids overflow and underflow without rounding error."""
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.split(points, range(MATMUL_BATCH_ROWS, len(points), MATMUL_BATCH_ROWS))
    return np.concatenate(
        [squared_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def _k_means(points: np.ndarray, k: int, iterations: int = 8) -> np.ndarray:
    """Run Lloyd's algorithm seeded with the first ``k`` points. Assumes shuffled input and drops empty clusters."""
    centroids = points[:k]
    for _ in range(iterations):
        _, cluster_ids, sizes = np.unique(
            _find_nearest_centroids(points, centroids),
            return_inverse=True,
            return_counts=True,
        )
        centroids = (
            np.column_stack([np.bincount(cluster_ids, column) for column in points.T])
            / sizes[:, None]
        )
    return centroids


@dataclass(frozen=True)
class Quantiser:
    """An IVF-PQ quantiser with one centroid per inverted list and one codebook per residual subspace."""

    centroids: np.ndarray
    codebooks: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, n_lists: int, subspace_width: int) -> "Quantiser":
        centroids = _k_means(sample, n_lists)
        residuals = sample - centroids[_find_nearest_centroids(sample, centroids)]
        subspaces = np.array_split(
            residuals, -(-sample.shape[1] // subspace_width), axis=1
        )
        return cls(
            centroids,
            [_k_means(subspace, CODES_PER_SUBSPACE) for subspace in subspaces],
        )

    def probes(
        self, vectors: np.ndarray, radius: float, margin_scale: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's assigned inverted list and a boolean mask of the lists to probe.

        A list is probed if the vector is near the hyperplane separating it from the assigned list. Two vectors in
        different lists lie on opposite sides of that hyperplane, so one is within half their distance of it.
        A margin of half the search radius therefore finds every pair. Lists with centroids within ``2 * radius``,
        as in a dense cluster, use the full margin. For other lists it is multiplied by ``margin_scale``.
        """
        distances = squared_distances(vectors, self.centroids)
        list_ids = distances.argmin(axis=1)
        centroid_distances = np.sqrt(
            squared_distances(self.centroids[list_ids], self.centroids)
        )
        margins = np.where(distances <= (2 * radius) ** 2, 1, margin_scale) * radius / 2
        return list_ids, distances - distances.min(axis=1, keepdims=True) <= 2 * (
            centroid_distances + DISTANCE_TOLERANCE
        ) * (margins + DISTANCE_TOLERANCE)

    def encode(
        self, vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's residual PQ codes (one byte per subspace) and its reconstruction error."""
        codes, squared_errors = [], 0
        for subspace, codebook in self._subspaces(vectors - self.centroids[list_ids]):
            codes.append(_find_nearest_centroids(subspace, codebook))
            squared_errors += np.square(subspace - codebook[codes[-1]]).sum(axis=1)
        return np.column_stack(codes).astype(np.uint8), np.sqrt(squared_errors)

    def may_be_within(
        self,
        radius: float,
        queries: np.ndarray,
        list_id: int,
        codes: np.ndarray,
        errors: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the (encoded vector, query) pairs that may be within ``radius``, for one inverted list.

        The query's distance to an encoded vector is computed by summing lookup table entries. It exceeds the true
        distance by at most the reconstruction error, so the filter has no false negatives.
        """
        distances = np.zeros((len(codes), len(queries)), np.float32)
        for code, (subspace, codebook) in zip(
            codes.T, self._subspaces(queries - self.centroids[list_id])
        ):
            distances += squared_distances(codebook, subspace).astype(np.float32)[code]
        return distances <= np.square(radius + errors + DISTANCE_TOLERANCE)[:, None]

    def _subspaces(self, residuals: np.ndarray) -> zip:
        return zip(
            np.array_split(residuals, len(self.codebooks), axis=1), self.codebooks
        )
