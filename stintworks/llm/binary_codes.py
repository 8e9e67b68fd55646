"""Binary codes for unit vectors by iterative quantisation (ITQ; Gong and Lazebnik, 2011).

Vectors are centred, projected onto their principal components and aligned with hypercube vertices
by a learned rotation, so that their signs give balanced bits. Each code is split into substrings,
each the key for one hash table of a multi-index (Norouzi, Punjani and Fleet, 2012).
"""

import math
from dataclasses import dataclass

import numpy as np

_BITS_PER_ROTATION = 64
_ROTATION_STEPS = 20
# Cap the centre's norm: centring on a single tight cluster would give its members opposite codes.
_MAX_CENTRE_NORM = 0.5
_NUM_PROBES = 4096


@dataclass(frozen=True)
class CodeIndex:
    """Encoding parameters and the Hamming `radius` within which two codes are a candidate pair."""

    centre: np.ndarray
    projection: np.ndarray
    tables: int
    radius: int

    @property
    def substring_bits(self) -> int:
        return self.projection.shape[1] // self.tables

    @property
    def substring_type(self) -> np.dtype:
        return np.min_scalar_type(2**self.substring_bits - 1)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector as a row of substrings, one per hash table."""
        signs = (vectors - self.centre) @ self.projection > 0
        bits = signs.reshape(len(vectors), self.tables, self.substring_bits)
        return (bits @ 2 ** np.arange(self.substring_bits)).astype(self.substring_type)


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row without overflow, leaving zero rows unchanged."""
    epsilon = np.finfo(float).smallest_subnormal
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=epsilon)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), epsilon)


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit the ITQ rotation by alternating sign quantisation and orthogonal Procrustes updates."""
    rotation = _nearest_orthogonal(
        rng.normal(size=(points.shape[1], _BITS_PER_ROTATION))
    )
    for _ in range(_ROTATION_STEPS):
        codes = np.sign(points @ rotation)
        # A small regularisation term keeps directions outside the sample's span unchanged.
        rotation = _nearest_orthogonal(points.T @ codes + 1e-6 * rotation)
    return rotation


def learn_index(
    sample: np.ndarray,
    threshold: float,
    target_recall: float,
    substring_bits: int,
    seed: int = 0,
) -> CodeIndex:
    """Fit the index with the fewest tables that reaches `target_recall` at the cosine `threshold`.

    Half of the sample's unit vectors train the codes. Recall is measured on the other half, using
    synthetic neighbours at exactly that similarity; closer pairs have higher recall. If the target
    is not met, substrings are shortened, at worst to zero bits, where all pairs are compared.
    """
    rng = np.random.default_rng(seed)
    training = sample[: (len(sample) + 1) // 2]
    held_out = sample[len(sample) // 2 :]
    mean = training.mean(axis=0)
    centre = mean * _MAX_CENTRE_NORM / max(np.linalg.norm(mean), _MAX_CENTRE_NORM)
    centred = training - centre
    components = np.linalg.eigh(centred.T @ centred).eigenvectors[
        :, -_BITS_PER_ROTATION:
    ]

    collision_prob = (1 - math.acos(threshold) / math.pi) ** substring_bits
    max_tables = min(2 * math.ceil(-math.log(1 - target_recall) / collision_prob), 256)
    rotations = range(math.ceil(max_tables * substring_bits / _BITS_PER_ROTATION))
    points = centred @ components
    projection = components @ np.hstack(
        [learn_rotation(points, rng) for _ in rotations]
    )

    probes, neighbours = _sample_pairs_at_cosine(threshold, held_out, rng)
    bit_flips = ((probes - centre) @ projection > 0) != (
        (neighbours - centre) @ projection > 0
    )
    for bits in range(substring_bits, 0, -1):
        distances = (
            bit_flips[:, : max_tables * bits]
            .reshape(_NUM_PROBES, max_tables, bits)
            .sum(axis=2)
        )
        cumulative_recall = np.logical_or.accumulate(distances == 0, axis=1).mean(
            axis=0
        )
        if cumulative_recall[-1] >= target_recall:
            num_tables = int(np.argmax(cumulative_recall >= target_recall)) + 1
            radius = int(distances[:, :num_tables].sum(axis=1).max())
            return CodeIndex(
                centre, projection[:, : num_tables * bits], num_tables, radius
            )
    return CodeIndex(centre, projection[:, :0], tables=1, radius=0)


def _nearest_orthogonal(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt


def _sample_pairs_at_cosine(
    cosine: float, sample: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample probe vectors and generate a neighbour for each at the given cosine similarity.

    Perturbations are based on differences between sampled vectors, so they resemble real data.
    """
    probes, left, right = sample[rng.integers(len(sample), size=(3, _NUM_PROBES))]
    directions = left - right + 0.1 * normalise_rows(rng.normal(size=probes.shape))
    directions = normalise_rows(
        directions - probes * (directions * probes).sum(axis=1, keepdims=True)
    )
    return probes, cosine * probes + math.sqrt(1 - cosine**2) * directions
