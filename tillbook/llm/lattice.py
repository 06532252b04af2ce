"""Locality-sensitive hashing with the E8 lattice.

See Jégou et al., "Query Adaptative Locality Sensitive Hashing" (2008). Each hash table randomly
projects a unit vector onto 8-dimensional blocks and decodes each block to its nearest lattice
point. Those points identify the vector's cell; adding a root to one gives a neighbouring cell.
"""

import math
from dataclasses import dataclass
from functools import lru_cache
from itertools import product

import numpy as np

# The 240 shortest vectors of E8. Each points to a cell that shares a face with the origin's cell.
E8_ROOTS = np.array(
    [root for root in product((-1, 0, 1), repeat=8) if root.count(0) == 6]
    + [root for root in product((-0.5, 0.5), repeat=8) if sum(root) % 2 == 0]
)

# Candidate cell widths, in standard deviations of a projected coordinate. Each step doubles the
# number of cells per block. Ties go to the first (widest) candidate, as every cell costs a call.
_CANDIDATE_WIDTHS = [4 / 2 ** (step / 8) for step in range(15)]
_N_TRIALS = 2000


def nearest_point(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point to each point. The last axis must have length 8."""
    integer = _nearest_with_even_sum(points)
    half_integer = _nearest_with_even_sum(points - 0.5) + 0.5
    sq_dist_diff = ((points - integer) ** 2 - (points - half_integer) ** 2).sum(
        axis=-1, keepdims=True
    )
    return np.where(sq_dist_diff <= 0, integer, half_integer)


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH: `n_tables` independent tables each map a vector to `1 + n_probes` cells."""

    n_tables: int
    n_blocks: int
    width: float
    n_probes: int
    seed: int

    @classmethod
    def tuned(
        cls,
        n_vectors: int,
        cosine: float,
        recall: float,
        cell_size: int,
        n_probes: int,
        seed: int,
    ) -> "LatticeHash":
        """Return the hash with the fewest tables that achieves `recall` for pairs at this `cosine`.

        The number of blocks is chosen so that about `cell_size` unrelated vectors share a cell.
        With Gaussian projections, both collision probabilities depend only on the angle, so they
        are simulated rather than sampled from the data.
        """
        rng = np.random.default_rng(seed)
        candidates = []
        for width in _CANDIDATE_WIDTHS:
            random_pairs = rng.normal(size=(2, 10 * _N_TRIALS, 8)) / width
            points = nearest_point(
                random_pairs + rng.uniform(0, 2, random_pairs.shape[1:])
            )
            random_collision_prob = ((points[0] == points[1]).all(axis=1).sum() + 1) / (
                len(points[0]) + 2
            )
            target_cells = max(n_vectors * (1 + n_probes) / cell_size, 1)
            n_blocks = max(
                1, math.ceil(math.log(target_cells) / -math.log(random_collision_prob))
            )
            collision_prob = _estimate_collision_probability(
                cosine, n_blocks, width, n_probes, rng
            )
            n_tables = max(
                2, math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
            )
            candidates.append(cls(n_tables, n_blocks, width, n_probes, seed))
        return min(candidates, key=lambda candidate: candidate.n_tables)

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's 64-bit cell ids across all tables, one row per vector."""
        projection, shifts, hash_coeffs, table_salts = _generate_hash_tables(
            self, unit_vectors.shape[1]
        )
        batch_size = max(1, 4096 // (self.n_tables * self.n_blocks))
        cell_ids = []
        for batch in np.split(
            unit_vectors, range(batch_size, len(unit_vectors), batch_size)
        ):
            points = (batch @ projection).reshape(-1, *shifts.shape) + shifts
            cell_ids.append(_compute_cell_ids(points, hash_coeffs, self.n_probes))
        return (np.concatenate(cell_ids) + table_salts).reshape(len(unit_vectors), -1)


@lru_cache(maxsize=8)
def _generate_hash_tables(
    lattice: LatticeHash, n_dimensions: int
) -> tuple[np.ndarray, ...]:
    rng = np.random.default_rng([lattice.seed, n_dimensions])
    shape = (lattice.n_tables, lattice.n_blocks, 8)
    return (
        rng.normal(size=(n_dimensions, math.prod(shape))) / lattice.width,
        rng.uniform(0, 2, shape),
        rng.integers(2**63, size=shape),
        rng.integers(2**63, size=(lattice.n_tables, 1)),
    )


def _compute_cell_ids(
    points: np.ndarray, hash_coeffs: np.ndarray, n_probes: int
) -> np.ndarray:
    """Return each point's cell id, followed by the ids of the nearest neighbouring cells.

    `points` has shape (vector, table, block, 8). An id is a random linear combination of the
    doubled coordinates, so moving by a root just adds an offset to it.
    """
    decoded = nearest_point(points)
    base_ids = ((2 * decoded).astype(np.int64) * hash_coeffs).sum(axis=(2, 3))[
        ..., None
    ]
    probe_scores = ((points - decoded).reshape(-1, 8) @ E8_ROOTS.T).reshape(
        *points.shape[:2], -1
    )
    top_probes = np.argpartition(-probe_scores, n_probes, axis=-1)[..., :n_probes]
    block, root = np.divmod(top_probes, len(E8_ROOTS))
    block_coeffs = hash_coeffs[np.arange(len(hash_coeffs))[:, None], block]
    id_offsets = ((2 * E8_ROOTS[root]).astype(np.int64) * block_coeffs).sum(axis=-1)
    return np.concatenate([base_ids, base_ids + id_offsets], axis=-1)


def _estimate_collision_probability(
    cosine: float, n_blocks: int, width: float, n_probes: int, rng: np.random.Generator
) -> float:
    """Conservatively estimate the probability that a pair at this cosine collides in one table."""
    shape = (_N_TRIALS, 1, n_blocks, 8)
    left, noise = rng.normal(size=(2, *shape)) / width
    right = cosine * left + math.sqrt(1 - cosine**2) * noise
    shifts = rng.uniform(0, 2, shape)
    hash_coeffs = rng.integers(2**63, size=shape[1:])
    left_ids, right_ids = (
        _compute_cell_ids(side + shifts, hash_coeffs, n_probes)
        for side in (left, right)
    )
    n_collisions = (left_ids == right_ids.transpose(0, 2, 1)).any(axis=(1, 2)).sum()
    return max(n_collisions - math.sqrt(n_collisions), 1e-3) / _N_TRIALS


def _nearest_with_even_sum(points: np.ndarray) -> np.ndarray:
    """Round each coordinate; if the sum is odd, flip the rounding with the largest error."""
    rounded = np.rint(points)
    errors = points - rounded
    is_max_error = np.arange(8) == np.abs(errors).argmax(axis=-1)[..., None]
    is_odd = rounded.sum(axis=-1, keepdims=True) % 2 == 1
    return rounded + np.copysign(is_max_error & is_odd, errors)
