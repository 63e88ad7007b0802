"""The subsequence string kernel, and an SVM trained on its Nyström approximation.

The kernel measures word similarity by shared character subsequences, with a decay penalty for each gap
(Lodhi, Saunders, Shawe-Taylor, Cristianini and Watkins, 2002), so "idiiot" and "idot" stay close to "idiot".
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from marketloom.operators.arrays import expand_ranges, run_starts

# The kernel counts subsequences of these lengths with up to MAX_SKIPPED skipped characters, applying DECAY per skip.
SUBSEQUENCE_LENGTHS = (3, 4)
MAX_SKIPPED = 2
DECAY = 0.7
# Subsequences are hashed to feature indices of this many bits.
FEATURE_BITS = 21

_SKIP_BITS = 3
_ODD_MULTIPLIER = np.uint32(0x9E3779B1)
_WORDS_PER_STEP = 256
_NEWTON_STEPS = 25


class SparseFeatures(NamedTuple):
    """A sparse matrix in COO format, with one L2-normalised row per word and one column per hashed subsequence."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def extract_subsequence_features(words: Sequence[str]) -> SparseFeatures:
    """Build the feature vectors whose dot products give the kernel. Word boundaries count as characters."""
    padding = max(SUBSEQUENCE_LENGTHS) + MAX_SKIPPED
    code_points = np.frombuffer(
        ("^" + "$^".join(words) + "$" * (1 + padding)).encode("utf-32-le"), np.uint32
    )
    word_lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    positions, rows = expand_ranges(np.zeros_like(word_lengths), word_lengths)
    chars_left = word_lengths[rows] - positions
    row_keys = rows << FEATURE_BITS + _SKIP_BITS

    keys, prefixes = [], [(code_points[: len(rows)] * _ODD_MULTIPLIER, 0)]
    for length in range(2, max(SUBSEQUENCE_LENGTHS) + 1):
        prefixes = [
            (
                (
                    (hashes ^ hashes >> 15)
                    + code_points[length - 1 + skipped :][: len(rows)]
                )
                * _ODD_MULTIPLIER,
                skipped,
            )
            for hashes, prefix_skipped in prefixes
            for skipped in range(prefix_skipped, MAX_SKIPPED + 1)
        ]
        for hashes, skipped in prefixes if length in SUBSEQUENCE_LENGTHS else ():
            keys.append(
                (row_keys | (hashes >> 32 - FEATURE_BITS << _SKIP_BITS | skipped))[
                    chars_left >= length + skipped
                ]
            )

    keys = np.sort(np.concatenate(keys))
    flat_indices = keys >> _SKIP_BITS
    starts = run_starts(flat_indices)
    decay_factors = (DECAY ** np.arange(1 << _SKIP_BITS)).astype(np.float32)
    values = np.add.reduceat(decay_factors[keys & len(decay_factors) - 1], starts)
    flat_indices = flat_indices[starts]
    rows = flat_indices >> FEATURE_BITS
    return SparseFeatures(
        rows,
        flat_indices & (1 << FEATURE_BITS) - 1,
        values / np.sqrt(np.bincount(rows, values**2))[rows],
    )


def kernel_matrix(words: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
    """Compute the kernel between each word (row) and each landmark (column). Values range from 0 to 1."""
    landmark_features = extract_subsequence_features(landmarks)
    landmark_features = SparseFeatures(
        *(
            field[np.argsort(landmark_features.columns, kind="stable")]
            for field in landmark_features
        )
    )
    matrix = np.zeros((len(words), len(landmarks)))
    for start in range(0, len(words), _WORDS_PER_STEP):
        word_features, block = (
            extract_subsequence_features(words[start : start + _WORDS_PER_STEP]),
            matrix[start : start + _WORDS_PER_STEP],
        )
        landmark_idx, word_idx = expand_ranges(
            *(
                landmark_features.columns.searchsorted(word_features.columns, side)
                for side in ("left", "right")
            )
        )
        flat_indices = (
            word_features.rows[word_idx] * len(landmarks)
            + landmark_features.rows[landmark_idx]
        )
        block.flat = np.bincount(
            flat_indices,
            word_features.values[word_idx] * landmark_features.values[landmark_idx],
            block.size,
        )
    return matrix


def fit_svm(
    words: Sequence[str],
    labels: np.ndarray,
    sample_weights: np.ndarray,
    landmarks: Sequence[str],
) -> np.ndarray:
    """Fit a squared-hinge SVM to words labelled 1 or -1, and return its weights for ``compute_margins``.

    The Nyström map projects each word onto the span of the landmarks (Williams and Seeger, 2001), where the SVM
    is linear. The decision function is a weighted sum of landmark kernels, which is collapsed into one weight per
    subsequence so that scoring time does not depend on the number of landmarks.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(kernel_matrix(landmarks, landmarks))
    whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
        eigenvalues[eigenvalues > 1e-6]
    )
    features = kernel_matrix(words, landmarks) @ whitening
    inside_margin = np.ones(len(words), bool)
    for _ in range(_NEWTON_STEPS):
        weighted_features = features[inside_margin].T * sample_weights[inside_margin]
        hessian = weighted_features @ features[inside_margin] + np.eye(
            features.shape[1]
        )
        coefficients = np.linalg.solve(
            hessian, weighted_features @ (labels[inside_margin] + 1)
        )
        inside_margin, prev_inside_margin = (
            labels * (features @ coefficients - 1) < 1,
            inside_margin,
        )
        if (inside_margin == prev_inside_margin).all():
            break
    landmark_features = extract_subsequence_features(landmarks)
    weights = np.bincount(
        landmark_features.columns,
        landmark_features.values * (whitening @ coefficients)[landmark_features.rows],
        1 << FEATURE_BITS,
    )
    return weights.astype(np.float32)


def compute_margins(
    words: Sequence[str], svm_weights: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the margin of each SVM (row) for each word (column). A word with no similarity to any landmark gets -1."""
    margins = np.empty((len(svm_weights), len(words)), np.float32)
    for start in range(0, len(words), _WORDS_PER_STEP):
        features = extract_subsequence_features(words[start : start + _WORDS_PER_STEP])
        for weights, block in zip(
            svm_weights, margins[:, start : start + _WORDS_PER_STEP]
        ):
            block[:] = (
                np.bincount(
                    features.rows,
                    weights[features.columns] * features.values,
                    len(block),
                )
                - 1
            )
    return margins
