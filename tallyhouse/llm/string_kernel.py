"""Gap-weighted subsequence kernel (Lodhi et al., 2002) between words and a fixed set of landmarks.

A word's features are its three-character subsequences, including boundary markers, that skip at most two characters.
Each skip multiplies the weight by ``DECAY``, so "idiiot" and "idxiot" share most of the features of "idiot".
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    split_rows_by_size,
)
from tallyhouse.llm.blocks import flatten_binary_array
from tallyhouse.llm.words import to_code_points, hash_windows

DECAY = 0.7
SUBSEQUENCES = (0, 1, 2), (0, 1, 3), (0, 2, 3), (0, 1, 4), (0, 2, 4), (0, 3, 4)
_FEATURE_BITS, _SKIP_BITS = 44, 2
_BYTES_PER_BATCH = 1 << 13


def _extract_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised sparse feature vectors in COO format: ``(word index, feature, weight)``."""
    code_points, offsets = to_code_points(words)
    padded = np.insert(code_points.astype(np.uint64), np.repeat(offsets, 2)[1:-1], 0)
    word_ids = offsets_to_row_indices(offsets + 2 * np.arange(len(offsets)))
    entries = []
    for pattern in SUBSEQUENCES:
        starts = np.flatnonzero(word_ids[: -pattern[-1]] == word_ids[pattern[-1] :])
        features = (hash_windows(padded, pattern)[starts] >> 64 - _FEATURE_BITS).view(
            np.int64
        )
        entries.append(
            (word_ids[starts] << _FEATURE_BITS | features) << _SKIP_BITS
            | pattern[-1] + 1 - len(pattern)
        )

    entries = np.sort(np.concatenate(entries))
    run_starts = run_offsets(keys := entries >> _SKIP_BITS)[:-1]
    weights = np.add.reduceat(
        (DECAY ** np.arange(1 << _SKIP_BITS))[entries & (1 << _SKIP_BITS) - 1],
        run_starts,
    )
    word_ids = keys[run_starts] >> _FEATURE_BITS
    features = keys[run_starts] & (1 << _FEATURE_BITS) - 1
    return (
        word_ids,
        features,
        weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
    )


class Landmarks:
    """Landmark words for the Nystroem approximation, with an inverted index of their subsequences."""

    def __init__(self, words: Sequence[str]):
        self.words = pa.array(words, pa.string())
        landmark_ids, features, weights = _extract_features(self.words)
        order = np.argsort(features, kind="stable")
        self.postings = run_offsets(features[order])
        self.features = pa.array(features[order][self.postings[:-1]])
        self.landmark = landmark_ids[order]
        self.weights = weights[order]

    def _portions(self, words: pa.Array) -> Iterator[np.ndarray]:
        yield np.zeros((0, len(self.words)))
        for start, stop in split_rows_by_size(
            flatten_binary_array(words)[1], _BYTES_PER_BATCH
        ):
            word_ids, features, weights = _extract_features(words[start:stop])
            feature_indices = (
                pc.index_in(features, self.features).fill_null(-1).to_numpy()
            )
            matched = np.flatnonzero(feature_indices >= 0)
            posting_counts = np.diff(self.postings)[feature_indices[matched]]
            postings = concat_ranges(
                self.postings[feature_indices[matched]], posting_counts
            )
            flat_indices = (
                np.repeat(word_ids[matched] * len(self.words), posting_counts)
                + self.landmark[postings]
            )
            products = (
                np.repeat(weights[matched], posting_counts) * self.weights[postings]
            )
            cosines = np.bincount(
                flat_indices, products, (stop - start) * len(self.words)
            )
            yield (cosines * cosines * cosines).reshape(stop - start, len(self.words))

    def kernel(self, words: pa.Array) -> np.ndarray:
        """Return the word-by-landmark kernel matrix: cosine similarity, cubed to suppress spurious matches."""
        return np.concatenate(
            [batch.astype(np.float32) for batch in self._portions(words)]
        )

    def combine(self, words: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        """Compute ``kernel(words) @ coefficients`` without materialising the full kernel matrix."""
        return np.concatenate([batch @ coefficients for batch in self._portions(words)])

    def whitening(self) -> np.ndarray:
        """Return the matrix mapping kernel values to Nystroem features, whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.kernel(self.words).astype(float)
        )
        is_significant = eigenvalues > 1e-6
        return eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
