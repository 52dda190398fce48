"""BagMinHash (Ertl, 2018): signatures whose per-component collision probability is the weighted Jaccard similarity.

Each element has a unit-rate Poisson process for every integer weight level up to its weight. Each point is assigned
to a random component, which keeps its earliest point. The processes are seeded only by element and level, so
two bags select the same point exactly when it belongs to a level they share.
"""

from collections.abc import Iterator

import numpy as np

from tallyhouse.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    salted_hash,
)

_EMPTY = np.iinfo(np.uint64).max
_TAG_MASK = np.uint64(0xFFFFFFFF)
_ROOT, _SPLIT, _LEAF = range(3)


def _sample_exponential(states: np.ndarray) -> np.ndarray:
    """Draw an Exp(1) waiting time from the upper 32 bits of each RNG state. The lower 32 bits are the point's tag."""
    return -np.log(((states >> 32).view(np.int64) + 0.5) / 2**32)


def _generate_first_points(
    elements: np.ndarray, weights: np.ndarray, horizon: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (element index, RNG state, arrival time) arrays for each level's first point within the time horizon.

    Each level range ``(low, high]`` is one merged process, starting from ``(0, 1], (1, 2], (2, 4]`` and so on. On a
    split, a random half inherits the first point and the other half samples a later one. Ranges above the weight
    or past the horizon are pruned, which avoids enumerating every weight level.
    """
    root_counts = np.frexp(weights - 1)[1] + 1
    index = np.repeat(np.arange(len(elements)), root_counts)
    high = 1 << concat_ranges(0, root_counts)
    low = high >> 1
    time = _sample_exponential(salted_hash(elements[index], 3 * high + _ROOT)) / (
        high - low
    )
    while len(index):
        is_active = (time <= horizon[index]) & (low < weights[index])
        is_leaf = high - low == 1
        leaves = np.flatnonzero(is_active & is_leaf)
        internal_nodes = np.flatnonzero(is_active > is_leaf)
        yield index[leaves], salted_hash(
            elements[index[leaves]], 3 * high[leaves] + _LEAF
        ), time[leaves]

        index = index[internal_nodes]
        low = low[internal_nodes]
        high = high[internal_nodes]
        time = time[internal_nodes]
        middle = low + high >> 1
        split_hash = salted_hash(elements[index], 3 * middle + _SPLIT)
        next_time = time + _sample_exponential(split_hash) / (middle - low)
        in_lower_half = split_hash & 1 == 1
        time = np.concatenate(
            (
                np.where(in_lower_half, time, next_time),
                np.where(in_lower_half, next_time, time),
            )
        )
        index = np.tile(index, 2)
        low = np.concatenate((low, middle))
        high = np.concatenate((middle, high))


def compute_signatures(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Compute a signature of ``num_hashes`` tags for each bag.

    Bags must be non-empty and contain distinct 64-bit ``elements`` with positive integer ``weights``.
    Points are generated only up to a time horizon that usually fills every component, which takes about
    ``num_hashes * log(num_hashes)`` points per bag regardless of weight. Bags with an empty component are
    retried with the horizon doubled.
    """
    min_points = np.full((len(offsets) - 1, num_hashes), _EMPTY)
    horizon = num_hashes * (np.log(num_hashes) + 2) / row_sums(weights, offsets)
    bag_ids = offsets_to_row_indices(offsets)
    while len(bag_ids):
        index, state, time = map(
            np.concatenate,
            zip(
                *_generate_first_points(elements, weights, horizon[bag_ids]),
                strict=True
            ),
        )
        point_bag_ids = bag_ids[index]
        while len(point_bag_ids):
            tag = state & _TAG_MASK
            point = (
                time.astype(np.float32).view(np.uint32).astype(np.uint64) << 32 | tag
            )
            np.minimum.at(
                min_points.ravel(),
                point_bag_ids * num_hashes + (tag * num_hashes >> 32).view(np.int64),
                point,
            )
            state = mix64(state + GOLDEN_GAMMA)
            time = time + _sample_exponential(state)
            active_indices = np.flatnonzero(time <= horizon[point_bag_ids])
            point_bag_ids = point_bag_ids[active_indices]
            state = state[active_indices]
            time = time[active_indices]

        needs_retry = (min_points == _EMPTY).any(axis=1)[bag_ids]
        bag_ids = bag_ids[needs_retry]
        elements = elements[needs_retry]
        weights = weights[needs_retry]
        horizon = 2 * horizon
    return min_points & _TAG_MASK
