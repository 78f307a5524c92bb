"""Inverse iteration for the eigenvectors of a symmetric integer matrix, given a high-precision eigenvalue.

Shifting the matrix by the eigenvalue makes it nearly singular, so solving the shifted system amplifies a
vector's null-space component far more than the others. Decimal arithmetic with guard digits preserves this
even when the eigenvalues differ widely in magnitude or are tightly clustered.
"""

from decimal import Decimal, localcontext
from fractions import Fraction

import numpy as np

_GUARD_DIGITS = 75
_ITERATIONS = 2


def compute_eigenvectors(
    matrix: np.ndarray, eigenvalue: Fraction, num_vectors: int
) -> np.ndarray:
    """Return orthonormal eigenvectors for a positive eigenvalue, as rows whose largest-magnitude entry is positive."""
    size = len(matrix)
    with localcontext(
        prec=_GUARD_DIGITS + len(str(int(np.trace(matrix) / eigenvalue)))
    ):
        shift = Decimal(eigenvalue.numerator) / eigenvalue.denominator
        shifted = matrix - shift * np.identity(size, object)
        lu, permutation = _lu_factorize(shifted, tiny=shift.scaleb(-_GUARD_DIGITS))
        basis = (
            np.random.default_rng(0)
            .integers(-(2**40), 2**40, (size, num_vectors))
            .astype(object)
        )
        for _ in range(_ITERATIONS):
            basis = _orthonormalize(_lu_solve(lu, basis[permutation]))
    eigenvectors = basis.T.astype(np.float64)
    return (
        eigenvectors
        * np.sign(
            eigenvectors[np.arange(num_vectors), np.abs(eigenvectors).argmax(axis=1)]
        )[:, None]
    )


def _lu_factorize(matrix: np.ndarray, tiny: Decimal) -> tuple[np.ndarray, np.ndarray]:
    """Factorize in place and return the LU factors and row permutation. Zero pivots are replaced with ``tiny``."""
    permutation = np.arange(len(matrix))
    for step in range(len(matrix)):
        swap = [step, step + np.abs(matrix[step:, step]).argmax()]
        trailing = slice(step + 1, None)
        matrix[swap], permutation[swap] = matrix[swap[::-1]], permutation[swap[::-1]]
        matrix[step, step] = matrix[step, step] or tiny
        matrix[trailing, step] /= matrix[step, step]
        matrix[trailing, trailing] -= np.outer(
            matrix[trailing, step], matrix[step, trailing]
        )
    return matrix, permutation


def _lu_solve(lu: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    for row in range(1, len(lu)):
        rhs[row] -= lu[row, :row] @ rhs[:row]
    for row in reversed(range(len(lu))):
        rhs[row] /= lu[row, row]
        rhs[:row] -= np.outer(lu[:row, row], rhs[row])
    return rhs


def _orthonormalize(columns: np.ndarray) -> np.ndarray:
    for index, column in enumerate(columns.T):
        column /= (column @ column).sqrt()
        for later_column in columns.T[index + 1 :]:
            later_column -= (later_column @ column) * column
    return columns
