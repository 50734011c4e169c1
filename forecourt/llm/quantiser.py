"""Inverted file index with product-quantised residuals (IVF-PQ) for unit vectors (Jégou, Douze and Schmid, 2011)."""

import math

import numpy as np

_CODEWORDS = 256
_SUBSPACE_WIDTH = 4
_ROWS_PER_CENTROID = 32
_BLOCK_CELLS = 1 << 22
_CONVERGENCE_TOLERANCE = 0.01
_TRIAL_PAIRS = 4000


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Return unit-length float32 rows, zero-padded to a multiple of the subspace width."""
    vectors = rescale_vectors(vectors)
    padding = (0, -vectors.shape[1] % _SUBSPACE_WIDTH)
    return np.pad(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), ((0, 0), padding)
    ).astype(np.float32)


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Return float64 rows, each scaled exactly by a power of two to avoid overflow or underflow when squared."""
    return np.ldexp(
        vectors.astype(float), -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )


class Quantiser:
    """IVF-PQ quantiser with up to ``lists`` inverted lists and one codebook per subspace, fitted on a sample.

    Each list centre is the sum of a centroid and an offset. Offsets are shared across centroids (Babenko and
    Lempitsky, 2016), so a sample large enough to fit k centroids supports up to k * k lists.
    """

    def __init__(self, sample: np.ndarray, lists: int):
        max_centroids = max(1, len(sample) // _ROWS_PER_CENTROID)
        self._centroids = _k_means(sample, min(lists, max_centroids))
        coarse_residuals = (
            sample - self._centroids[_find_nearest_centroids(sample, self._centroids)]
        )
        self._offsets = _k_means(
            coarse_residuals, min(lists // len(self._centroids), max_centroids)
        )
        self._cross_terms = 2 * self._centroids @ self._offsets.T
        codebook_sample = sample[: _CODEWORDS * _ROWS_PER_CENTROID]
        residuals = _split_subspaces(
            codebook_sample - self.centres(self.probes(codebook_sample, 1)[:, 0])
        )
        self._codebooks = np.stack(
            [_k_means(subvectors, _CODEWORDS) for subvectors in residuals]
        )

    @property
    def list_count(self) -> int:
        return self._cross_terms.size

    def centres(self, lists: np.ndarray | int) -> np.ndarray:
        centroid_idx, offset_idx = np.divmod(lists, len(self._offsets))
        return self._centroids[centroid_idx] + self._offsets[offset_idx]

    def probes(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the ids of the ``n_probes`` nearest lists for each vector, nearest first."""
        blocks = _split_into_blocks(vectors, self.list_count)
        return np.concatenate(
            [
                _smallest_k_indices(self._list_distances(block), n_probes)
                for block in blocks
            ]
        )

    def probes_needed(
        self, sample: np.ndarray, min_cosine: float, recall: float
    ) -> int:
        """Estimate the number of probes needed to reach ``recall`` on pairs at the similarity threshold.

        A pair is found if either vector probes the other's list. Trial pairs are generated by rotating
        sample vectors towards others until their cosine similarity to the original is ``min_cosine``.
        """
        rng = np.random.default_rng(0)
        left, directions = sample[rng.integers(len(sample), size=(2, _TRIAL_PAIRS))]
        directions = directions + 1e-3 * rng.standard_normal(left.shape)
        orthogonal = l2_normalise(
            directions - (directions * left).sum(axis=1, keepdims=True) * left
        )
        right = min_cosine * left + math.sqrt(1 - min_cosine**2) * orthogonal
        ranks = map(
            self._meeting_ranks,
            _split_into_blocks(left, self.list_count),
            _split_into_blocks(right, self.list_count),
        )
        return 1 + int(
            np.quantile(np.concatenate(list(ranks)), recall, method="higher")
        )

    def encode(
        self, vectors: np.ndarray, lists: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each residual's PQ code (one byte per subspace) and its L2 reconstruction error."""
        residuals = _split_subspaces(vectors - self.centres(lists))
        codes = np.stack(
            [
                _find_nearest_centroids(subvectors, codebook)
                for subvectors, codebook in zip(residuals, self._codebooks, strict=True)
            ]
        )
        errors = residuals - np.take_along_axis(
            self._codebooks, codes[:, :, None], axis=1
        )
        return codes.T.astype(np.uint8), np.sqrt((errors**2).sum(axis=(0, 2)))

    def distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric distances from per-query lookup tables, with shape (codes, queries)."""
        residuals = queries - self.centres(list_id)
        squared_distances = np.tile((residuals**2).sum(axis=1), (len(codes), 1))
        for subvectors, codebook, subspace_codes in zip(
            _split_subspaces(residuals), self._codebooks, codes.T, strict=True
        ):
            lookup_table = (codebook**2).sum(
                axis=1, keepdims=True
            ) - 2 * codebook @ subvectors.T
            squared_distances += lookup_table[subspace_codes]
        return np.sqrt(np.maximum(squared_distances, 0))

    def _list_distances(self, vectors: np.ndarray) -> np.ndarray:
        """Compute squared distances to all centres, minus each vector's squared norm, without materialising the centres."""
        to_centroids = _distances(vectors, self._centroids)
        to_offsets = _distances(vectors, self._offsets)
        return (
            to_centroids[:, :, None] + to_offsets[:, None, :] + self._cross_terms
        ).reshape(-1, self.list_count)

    def _meeting_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For each pair, count the lists probed before either vector probes the other's list."""
        left_dists = self._list_distances(left)
        right_dists = self._list_distances(right)
        pair_idx = np.arange(len(left))
        ranks = [
            (query < query[pair_idx, target.argmin(axis=1), None]).sum(axis=1)
            for query, target in ((left_dists, right_dists), (right_dists, left_dists))
        ]
        return np.minimum(*ranks)


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(
        vectors.reshape(len(vectors), -1, _SUBSPACE_WIDTH).swapaxes(0, 1)
    )


def _distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute squared distances to the centroids, minus each vector's squared norm."""
    return (centroids**2).sum(axis=1) - vectors @ (2 * centroids.T)


def _split_into_blocks(vectors: np.ndarray, n_targets: int) -> list[np.ndarray]:
    """Split vectors into blocks to bound the size of each distance matrix against ``n_targets`` points."""
    return np.array_split(vectors, 1 + len(vectors) * n_targets // _BLOCK_CELLS)


def _smallest_k_indices(distances: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` smallest values, in ascending order of value."""
    columns = np.argpartition(distances, k - 1, axis=1)[:, :k]
    return np.take_along_axis(
        columns, np.take_along_axis(distances, columns, axis=1).argsort(axis=1), axis=1
    )


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            _distances(block, centroids).argmin(axis=1)
            for block in _split_into_blocks(vectors, len(centroids))
        ]
    )


def _k_means(vectors: np.ndarray, n_clusters: int) -> np.ndarray:
    """Run Lloyd's algorithm until an iteration reduces the squared error by less than 1%."""
    centroids = vectors[np.random.default_rng(0).permutation(len(vectors))[:n_clusters]]
    error = np.inf
    while True:
        assignments = _find_nearest_centroids(vectors, centroids)
        previous_error = error
        error = ((vectors - centroids[assignments]) ** 2).sum()
        if error >= (1 - _CONVERGENCE_TOLERANCE) * previous_error:
            return centroids
        sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.stack(
            [np.bincount(assignments, column, len(centroids)) for column in vectors.T],
            axis=1,
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
