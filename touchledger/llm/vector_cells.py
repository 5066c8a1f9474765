"""Locality-sensitive hashing (LSH) of vectors into cells, so that only a small fraction of all pairs is compared.

A vector's cell (hash bucket) is the random direction it is most aligned with, relative to a centre (cross-polytope LSH;
Andoni et al., 2015). The collision probability of two vectors depends only on their angle, so the probability of
colliding in at least one of several independent *bands* is known in advance, regardless of the data.

Real embeddings are often anisotropic, which skews them into a few cells. In that case they are mean-centred before
hashing. Near the mean, even close neighbours can have a large angle after centring, so those vectors, and only those,
are also hashed without centring.
"""

from dataclasses import dataclass, replace
from math import ceil, log, sqrt

import numpy as np

# Target average number of vectors per cell.
CELL_VECTORS = 80

# Maximum directions per hash function, each used with both signs. Finer cells concatenate several hashes.
_MAX_DIRECTIONS = 512
_SIMULATED_PAIRS = 8_000
# Fraction of vectors treated as close to the mean.
_INNER_FRACTION = 0.05


@dataclass(frozen=True)
class Bands:
    """``count`` independent LSH bands, each concatenating ``choices`` hashes over ``directions`` signed directions."""

    count: int
    choices: int
    directions: int
    seed: int

    @classmethod
    def reaching(
        cls, recall: float, cosine: float, n_vectors: float, seed: int
    ) -> "Bands":
        """Size the cells for ``n_vectors``, with enough bands to reach ``recall`` at the given cosine similarity."""
        n_cells = max(n_vectors / CELL_VECTORS, 2)
        n_hashes = ceil(log(n_cells, 2 * _MAX_DIRECTIONS))
        n_directions = ceil(n_cells ** (1 / n_hashes) / 2)
        # In any dimension, a pair's projections onto a Gaussian direction are normal with the cosine as correlation.
        projections, noise = np.random.default_rng(seed).standard_normal(
            (2, _SIMULATED_PAIRS, n_directions), np.float32
        )
        collision_rate = np.mean(
            _cross_polytope_hash(projections)
            == _cross_polytope_hash(cosine * projections + sqrt(1 - cosine**2) * noise)
        )
        min_collision_rate = max(
            collision_rate - 1 / sqrt(_SIMULATED_PAIRS), 1 / (2 * n_directions)
        )
        return cls(
            ceil(log(1 - recall) / log(1 - min_collision_rate**n_hashes)),
            n_hashes,
            n_directions,
            seed,
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector in each band."""
        cell_ids = np.zeros((len(vectors), self.count), np.int64)
        vectors = vectors.astype(np.float32)
        rng = np.random.default_rng([self.seed, vectors.shape[1]])
        for band in np.repeat(np.arange(self.count), self.choices):
            projections = vectors @ rng.standard_normal(
                (vectors.shape[1], self.directions), np.float32
            )
            cell_ids[:, band] = cell_ids[
                :, band
            ] * 2 * self.directions + _cross_polytope_hash(projections)
        return cell_ids


@dataclass(frozen=True)
class Cells:
    """LSH scheme with uncentred ``plain`` bands and, when they reduce the work, mean-``centred`` bands.

    The centred bands apply to vectors with the same dimension as ``centre``. Of those vectors, only the ones within
    ``radius`` of the centre are also hashed in the plain bands.
    """

    plain: Bands
    centred: Bands | None = None
    centre: np.ndarray | None = None
    radius: float = 0.0

    @classmethod
    def fitted(
        cls, sample: np.ndarray, count: int, threshold: float, recall: float, seed: int
    ) -> "Cells":
        """Fit the cells for ``count`` unit vectors from ``sample``. The sample affects cost but not recall."""
        uncentred = cls(Bands.reaching(recall, threshold, count, seed))
        if len(sample) < 2:
            return uncentred
        centre = sample.mean(axis=0)
        max_distance = sqrt(2 - 2 * threshold)
        radius = float(
            np.quantile(np.linalg.norm(sample - centre, axis=1), _INNER_FRACTION)
        )
        if radius < 1.25 * max_distance:
            return uncentred
        # If either vector of a match is outside the radius, the sine of their angle is at most max_distance / radius.
        centred_bands = Bands.reaching(
            recall, sqrt(1 - (max_distance / radius) ** 2), count, seed + 1
        )
        centred = replace(
            uncentred, centred=centred_bands, centre=centre, radius=radius
        )
        return (
            centred
            if centred.pair_share(sample) < uncentred.pair_share(sample) / 2
            else uncentred
        )

    @property
    def bands(self) -> int:
        """The total number of bands."""
        return self.plain.count + (self.centred.count if self.centred else 0)

    def of(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each unit vector in each band, or -1 where the band does not apply."""
        cell_ids = np.full((len(unit_vectors), self.bands), -1)
        plain_rows = slice(None)
        if self.centred and unit_vectors.shape[1] == len(self.centre):
            cell_ids[:, self.plain.count :] = self.centred.cells(
                unit_vectors - self.centre
            )
            plain_rows = (
                np.linalg.norm(unit_vectors - self.centre, axis=1) < self.radius
            )
        cell_ids[plain_rows, : self.plain.count] = self.plain.cells(
            unit_vectors[plain_rows]
        )
        return cell_ids

    def pair_share(self, unit_vectors: np.ndarray) -> float:
        """Return the ratio of candidate pairs across all cells to the pairs in a brute-force comparison."""
        cell_sizes = np.concatenate(
            [
                np.unique(band[band >= 0], return_counts=True)[1]
                for band in self.of(unit_vectors).T
            ]
        )
        return float(
            (cell_sizes * (cell_sizes - 1)).sum()
            / (len(unit_vectors) * (len(unit_vectors) - 1))
        )


def _cross_polytope_hash(projections: np.ndarray) -> np.ndarray:
    """Hash each row to twice the index of its largest-magnitude projection, plus one if that projection is negative."""
    max_indices = np.abs(projections).argmax(axis=1)
    return 2 * max_indices + (projections[np.arange(len(max_indices)), max_indices] < 0)
