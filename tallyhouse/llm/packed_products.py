"""Compute several exact integer inner products per multiplication using Kronecker substitution.

The same component of several candidates is biased to be non-negative and packed into separate bit fields of one 64-bit
word. Multiplying the word by an anchor's component multiplies every field, and summing over the components leaves one
inner product in each field. Arithmetic wraps modulo 2**64, so carries between fields cancel and only the final sums
must fit.
"""

import numpy as np

WORD_BITS = 64
# Below this squared norm, the inner product of two vectors fits in one field of a word and in a signed 64-bit integer.
MAX_SQUARED_LENGTH = 2.0**62


def _max_norm(vectors: np.ndarray) -> float:
    return np.linalg.norm(vectors.astype(float), axis=1).max(initial=0)


def score_bound(anchors: np.ndarray, candidates: np.ndarray) -> int:
    """Return the Cauchy-Schwarz upper bound on the absolute inner product, with a margin for rounding error."""
    return int(_max_norm(anchors) * _max_norm(candidates) * (1 + 1e-9)) + 1


class PackedCandidates:
    """Integer vectors bit-packed into the narrowest fields that hold inner products between ``-bound`` and ``bound``."""

    def __init__(self, candidates: np.ndarray, bound: int):
        self.count, dimensions = candidates.shape
        self.bound = bound
        self.bias = -int(candidates.min(initial=0))
        self.field_bits = (2 * bound).bit_length()
        self.shifts = (
            np.arange(WORD_BITS // self.field_bits, dtype=np.uint64) * self.field_bits
        )

        num_fields = len(self.shifts)
        biased = (
            np.pad(candidates, ((0, -self.count % num_fields), (0, 0))) + self.bias
        ).view(np.uint64)
        self.words = (
            biased.reshape(len(biased) // num_fields, num_fields, dimensions)
            << self.shifts[:, None]
        ).sum(axis=1)

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """Compute ``anchors @ candidates.T``."""
        sums = anchors.view(np.uint64) @ self.words.T
        # Remove the bias contribution from each field and add the bound, so that every field is non-negative.
        correction = (self.bound - self.bias * anchors.sum(axis=1)).view(np.uint64)
        sums += (correction[:, None] << self.shifts).sum(axis=1, keepdims=True)
        fields = sums[:, :, None] >> self.shifts & np.uint64((1 << self.field_bits) - 1)
        return (
            fields.view(np.int64).reshape(len(anchors), -1)[:, : self.count]
            - self.bound
        )
