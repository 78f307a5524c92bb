"""Compute the exact characteristic polynomial of an integer matrix, and its roots to arbitrary precision.

Polynomials are lists of integer coefficients, constant term first. Matrices must be symmetric positive
semidefinite, like any scatter matrix, so all roots are real and non-negative.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, count, pairwise

import numpy as np

# The product of two residues must fit in a signed 64-bit integer.
_MAX_MODULUS = 2**31 - 1


def select_crt_primes(matrix: np.ndarray) -> list[int]:
    """Select primes whose product exceeds twice any coefficient, using Maclaurin's inequality on the eigenvalues."""
    bound = 2 * (2 + int(np.trace(matrix)) // len(matrix)) ** len(matrix)
    divisors = np.arange(3, math.isqrt(_MAX_MODULUS) + 1, 2)
    primes, product = [], 1
    for candidate in count(_MAX_MODULUS, -2):
        if product > bound:
            break
        if (candidate % divisors).all():
            primes.append(candidate)
            product *= candidate
    return primes


def modulo(matrix: np.ndarray, prime: int) -> list[int]:
    """Compute the characteristic polynomial modulo a prime, by recurrence over a Hessenberg form's leading blocks."""
    hessenberg = _reduce_to_hessenberg((matrix % prime).astype(np.int64), prime)
    size = len(matrix)
    block_polys = np.zeros((size + 1, size + 1), np.int64)
    block_polys[0, 0] = 1
    # For each row, the product of the subdiagonal entries from that row to the current column.
    subdiag_products = np.ones(size, np.int64)
    for column in range(size):
        subdiag_products[:column] = (
            subdiag_products[:column] * hessenberg[column, column - 1] % prime
        )
        weights = (
            subdiag_products[: column + 1] * hessenberg[: column + 1, column] % prime
        )
        cofactors = (weights[:, None] * block_polys[: column + 1] % prime).sum(axis=0)
        block_polys[column + 1] = (np.roll(block_polys[column], 1) - cofactors) % prime
    return block_polys[size].tolist()


def reconstruct_from_residues(residues: Mapping[int, Sequence[int]]) -> list[int]:
    """Recover the smallest-magnitude coefficients matching each prime's residues, by the Chinese remainder theorem."""
    modulus = math.prod(residues)
    basis = [modulus // prime * pow(modulus // prime, -1, prime) for prime in residues]
    sums = (
        sum(map(math.prod, zip(basis, column, strict=True)))
        for column in zip(*residues.values(), strict=True)
    )
    return [(total + modulus // 2) % modulus - modulus // 2 for total in sums]


def find_positive_roots(polynomial: Sequence[int], bits: int) -> Iterator[Fraction]:
    """Yield the positive roots in descending order, with multiplicity, to a relative error below ``2**-bits``.

    Since all roots are real, Descartes' rule of signs gives the exact number of roots above any point. Bisection
    uses that count to isolate a root, then refines it using only the polynomial's sign.
    """
    lowest_power = next(
        power for power, coefficient in enumerate(polynomial) if coefficient
    )
    polynomial, degree = polynomial[lowest_power:], len(polynomial) - 1 - lowest_power
    if not degree:
        return
    # Scale so that the smallest root exceeds 2**bits and every root can be bracketed with integers.
    scale = bits + (abs(polynomial[1]) // abs(polynomial[0]) + 1).bit_length()
    coeffs_desc = [
        coefficient << scale * i for i, coefficient in enumerate(reversed(polynomial))
    ]
    intervals = [(0, degree, -coeffs_desc[1], 0)]
    while intervals:
        low, above_low, high, above_high = intervals.pop()
        if above_low == above_high:
            continue
        if high - low <= max(low >> bits, 1):
            yield from [Fraction(low + high, 2 << scale)] * (above_low - above_high)
            continue
        mid = (low + high) // 2
        if above_low - above_high == 1:
            above_mid = (
                above_low
                if _synthetic_divide(coeffs_desc, mid)[-1] * (-1) ** above_high < 0
                else above_high
            )
        else:
            above_mid = _count_roots_above(coeffs_desc, mid)
        intervals += [
            (low, above_low, mid, above_mid),
            (mid, above_mid, high, above_high),
        ]


def _reduce_to_hessenberg(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Zero all entries below the subdiagonal in place, applying each row operation's inverse to the columns."""
    for row in range(1, len(matrix) - 1):
        (pivot_offsets,) = matrix[row:, row - 1].nonzero()
        if not len(pivot_offsets):
            continue
        swap = [row, row + pivot_offsets[0]]
        matrix[swap] = matrix[swap[::-1]]
        matrix[:, swap] = matrix[:, swap[::-1]]
        factors = (
            matrix[row + 1 :, row - 1]
            * pow(int(matrix[row, row - 1]), -1, prime)
            % prime
        )
        matrix[row + 1 :] = (matrix[row + 1 :] - factors[:, None] * matrix[row]) % prime
        matrix[:, row] = (
            matrix[:, row] + (matrix[:, row + 1 :] * factors % prime).sum(axis=1)
        ) % prime
    return matrix


def _synthetic_divide(coeffs_desc: Sequence[int], point: int) -> list[int]:
    """Divide by ``x - point`` with Horner's method. Return the quotient (highest power first), then the remainder."""
    return list(
        accumulate(coeffs_desc, lambda acc, coefficient: acc * point + coefficient)
    )


def _count_roots_above(coeffs_desc: Sequence[int], point: int) -> int:
    """Count the roots above ``point`` from the sign changes in the polynomial's Taylor coefficients at that point."""
    signs = []
    while coeffs_desc:
        *coeffs_desc, coefficient = _synthetic_divide(coeffs_desc, point)
        if coefficient:
            signs.append(coefficient > 0)
    return sum(left != right for left, right in pairwise(signs))
