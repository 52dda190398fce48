"""Brute-force reference implementations for verifying job results."""

import numpy as np


def find_exact_neighbours(
    vectors: dict, limit: int, floor: float
) -> dict[tuple, float]:
    """Return each vector's cosine similarity to its nearest neighbours of the same dimension, keyed by id pair."""
    pairs = {}
    for dimension in {len(vector) for vector in vectors.values()}:
        ids = sorted(
            vector_id
            for vector_id, vector in vectors.items()
            if len(vector) == dimension
        )
        unit_vectors = np.array([vectors[vector_id] for vector_id in ids], dtype=float)
        unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
        for row, cosines in enumerate((unit_vectors @ unit_vectors.T).round(12)):
            neighbours = [
                column
                for column in np.argsort(-cosines, kind="stable")[: limit + 1]
                if column != row
            ][:limit]
            pairs |= {
                (ids[row], ids[column]): cosines[column]
                for column in neighbours
                if cosines[column] >= floor
            }
    return pairs


def macro_f1(label_prediction_pairs: list[tuple]) -> float:
    """Return the mean F1 score over all classes that appear in the labels or predictions."""
    scores = []
    for label in {label for pair in label_prediction_pairs for label in pair}:
        true_positives = label_prediction_pairs.count((label, label))
        scores.append(
            2
            * true_positives
            / sum(pair.count(label) for pair in label_prediction_pairs)
        )
    return float(np.mean(scores))
