"""Exact inner products of integer vectors, several per multiplication, using Kronecker substitution.

Each word packs one dimension of several candidates into separate bit fields, with a bias added to keep the
values non-negative. Multiplying the word by an anchor's component multiplies all its fields at once, and
summing over the dimensions leaves one inner product in each field.
"""

import math

import numpy as np

_MACHINE_BITS = 64
_FIELDS_OF_A_LONG_WORD = 16


class PackedCandidates:
    """Candidate vectors, bit-packed for scoring against the given anchors.

    By the Cauchy-Schwarz inequality, the largest candidate and anchor norms bound every score, which determines
    the field width. Words are ``uint64`` if at least two fields fit, and arbitrary-precision integers otherwise.
    """

    def __init__(self, candidates: np.ndarray, anchors: np.ndarray):
        self._count, num_dims = candidates.shape
        self._bias = int(np.abs(candidates).max(initial=0))
        self._bound = _max_norm_bound(candidates) * _max_norm_bound(anchors)
        field_bits = (2 * self._bound).bit_length()
        self._word = np.uint64 if 2 * field_bits <= _MACHINE_BITS else object
        self.fields = (
            _FIELDS_OF_A_LONG_WORD
            if self._word is object
            else _MACHINE_BITS // field_bits
        )
        self._shifts = (field_bits * np.arange(self.fields)).astype(self._word)[:, None]
        self._mask = (1 << field_bits) - 1
        self._ones = sum(1 << field_bits * field for field in range(self.fields))

        biased = np.pad(
            candidates + self._bias, ((0, -self._count % self.fields), (0, 0))
        ).astype(self._word)
        self._words = (
            biased.reshape(self.fields, -1, num_dims) << self._shifts[:, :, None]
        ).sum(axis=0)

    def scores(self, anchor: np.ndarray) -> np.ndarray:
        """Return each candidate's inner product with ``anchor``, which must be one of the constructor's anchors."""
        # Replace the bias term with an offset of the score bound, so every value fits its field. Intermediate
        # carries and borrows between fields, and any uint64 overflow, cancel out.
        correction = (self._bound - self._bias * sum(anchor.tolist())) * self._ones
        if self._word is object:
            fields = (
                self._words @ anchor.astype(object) + correction
            ) >> self._shifts & self._mask
        else:
            sums = self._words @ anchor.astype(np.uint64) + correction % (
                1 << _MACHINE_BITS
            )
            fields = (sums >> self._shifts & self._mask).view(np.int64)
        return fields.ravel()[: self._count] - self._bound


def _max_norm_bound(vectors: np.ndarray) -> int:
    """Return a positive integer upper bound on the vectors' L2 norms, with a margin for rounding error."""
    return math.floor(np.linalg.norm(vectors, axis=1).max(initial=0) * (1 + 1e-9)) + 1
