"""Binary codes for vectors, learned by iterative quantization (ITQ; Gong and Lazebnik, 2011).

Vectors are centred and projected onto their principal components, then rotated to minimize their distance to the
hypercube vertices, which balances the bits. Rotations from different random initializations are concatenated until
the code is long enough to split into substrings for multi-index hashing (Norouzi, Punjani and Fleet, 2012).
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketloom.operators.arrays import expand_ranges, list_lengths, normalise_rows

_MAX_AXES = 256
_MIN_CODE_BITS = 256
_ROTATION_STEPS = 20
# Subtracting a centre with a larger norm would widen the angle between similar vectors and give them different codes.
_MAX_CENTRE_NORM = 0.4
_CALIBRATION_PAIRS = 10_000


@dataclass(frozen=True)
class BinaryCoder:
    """Encodes vectors as binary codes whose first ``tables`` substrings of ``key_bits`` bits are hash table keys.

    Two vectors are a candidate pair if they collide in any table and the Hamming distance between their full
    codes is at most ``radius``.
    """

    centre: np.ndarray
    projection: np.ndarray
    key_bits: int
    tables: int
    radius: int

    def bits(self, vectors: np.ndarray) -> np.ndarray:
        return (normalise_rows(vectors) - self.centre) @ self.projection > 0

    def table_keys(self, bits: np.ndarray) -> np.ndarray:
        substrings = bits[:, : self.tables * self.key_bits].reshape(
            len(bits), self.tables, self.key_bits
        )
        return substrings @ (1 << np.arange(self.key_bits))

    def retrieved_in(self, table_index: int, bits: np.ndarray) -> np.ndarray:
        """Return a square mask of the candidate pairs in one bucket, excluding pairs found by an earlier table."""
        signs = bits.astype(np.float32) * 2 - 1
        candidate_mask = signs @ signs.T >= bits.shape[1] - 2 * self.radius
        for keys in self.table_keys(bits).T[:table_index]:
            candidate_mask &= keys[:, None] != keys
        return candidate_mask


def fold_to_width(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert variable-length lists to a matrix, zero-padding short ones and summing long ones by index mod width."""
    lengths = list_lengths(vectors)
    positions, row_indices = expand_ranges(np.zeros_like(lengths), lengths)
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return np.bincount(
        row_indices * width + positions % width, values, len(lengths) * width
    ).reshape(-1, width)


def fit_coder(
    sample: np.ndarray, threshold: float, key_bits: int, recall: float, seed: int
) -> BinaryCoder:
    """Fit a coder that reaches the target ``recall`` for pairs with cosine similarity equal to ``threshold``.

    The table count and Hamming radius are calibrated on synthetic pairs generated from the sample. Falls back
    to shorter keys if keys of ``key_bits`` bits can't reach the target recall.
    """
    rng = np.random.default_rng(seed)
    sample = normalise_rows(sample)
    centre = sample.mean(axis=0)
    centre *= _MAX_CENTRE_NORM / max(np.linalg.norm(centre), _MAX_CENTRE_NORM)
    centred = sample - centre
    axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -_MAX_AXES:]

    collision_prob = (1 - math.acos(threshold) / math.pi) ** key_bits
    code_bits = max(
        _MIN_CODE_BITS, 1.25 * key_bits * -math.log1p(-recall) / collision_prob
    )
    rotations = [
        fit_rotation(centred @ axes, rng)
        for _ in range(math.ceil(code_bits / axes.shape[1]))
    ]
    projection = axes @ np.hstack(rotations)

    # Fitting pushes the sample away from the hyperplanes, so both vectors of a calibration pair are out-of-sample.
    anchors = _perturb_to_cosine(
        sample[rng.integers(len(sample), size=_CALIBRATION_PAIRS)], threshold, rng
    )
    coder = BinaryCoder(centre, projection, key_bits=0, tables=1, radius=0)
    bit_diffs = coder.bits(anchors) != coder.bits(
        _perturb_to_cosine(anchors, threshold, rng)
    )
    coder = replace(coder, radius=int(bit_diffs.sum(axis=1).max()))
    for num_bits in range(key_bits, 0, -1):
        max_tables_coder = replace(
            coder, key_bits=num_bits, tables=projection.shape[1] // num_bits
        )
        recall_curve = np.logical_or.accumulate(
            max_tables_coder.table_keys(bit_diffs) == 0, axis=1
        ).mean(axis=0)
        if recall_curve[-1] >= recall:
            return replace(
                max_tables_coder, tables=int(np.argmax(recall_curve >= recall)) + 1
            )
    return coder


def fit_rotation(
    points: np.ndarray, rng: np.random.Generator, steps: int = _ROTATION_STEPS
) -> np.ndarray:
    """Fit an ITQ rotation by alternating sign quantization and orthogonal Procrustes updates."""
    rotation = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2)).Q
    for _ in range(steps):
        u, _, vt = np.linalg.svd(
            points.T @ np.sign(points @ rotation) + 1e-6 * rotation
        )
        rotation = u @ vt
    return rotation


def _perturb_to_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each unit vector in a random direction so that its cosine similarity to the original is ``cosine``."""
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalise_rows(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return normalise_rows(cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal)
