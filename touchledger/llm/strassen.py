"""Exact integer matrix multiplication with Strassen's algorithm (1969): seven half-size products instead of eight."""

import numpy as np

# Recursion cutoff: split only while all three dimensions remain at least this large after halving.
LEAF = 16


def multiply(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply two int64 matrices of any compatible shape, zero-padding them so that they split evenly.

    Uses integer arithmetic only. Intermediate sums may overflow, but wraparound is exact modulo 2^64, so every
    result entry that fits in 64 bits is correct.
    """
    levels = max((min(*left.shape, right.shape[1]) // LEAF).bit_length() - 1, 0)
    padded = (
        np.pad(matrix, [(0, -size % (1 << levels)) for size in matrix.shape])
        for matrix in (left, right)
    )
    return _multiply_recursive(*padded, levels)[: len(left), : right.shape[1]]


def _multiply_recursive(left: np.ndarray, right: np.ndarray, levels: int) -> np.ndarray:
    if levels == 0:
        return np.einsum("ik,kj->ij", left, right)
    (a, b, c, d), (e, f, g, h) = _split_quadrants(left), _split_quadrants(right)
    factors = (
        (a + d, e + h),
        (c + d, e),
        (a, f - h),
        (d, g - e),
        (a + b, h),
        (c - a, e + f),
        (b - d, g + h),
    )
    m1, m2, m3, m4, m5, m6, m7 = (
        _multiply_recursive(*pair, levels - 1) for pair in factors
    )
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])


def _split_quadrants(matrix: np.ndarray) -> tuple[np.ndarray, ...]:
    mid_row = matrix.shape[0] // 2
    mid_col = matrix.shape[1] // 2
    return (
        matrix[:mid_row, :mid_col],
        matrix[:mid_row, mid_col:],
        matrix[mid_row:, :mid_col],
        matrix[mid_row:, mid_col:],
    )
