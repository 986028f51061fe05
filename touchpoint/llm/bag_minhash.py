"""Compute BagMinHash signatures for bags (multisets) of word shingles, following Ertl (2018).

An element with weight w covers the levels 1 to w. Each level of each element generates points from
a Poisson process, and each point maps to a signature slot. A slot keeps the minimum arrival time
over all levels covered by the bag. The probability that two bags match in a slot is then exactly
their weighted Jaccard similarity.

Levels are not sampled individually. They form a hierarchy of the ranges 1, 2, 3-4, 5-8 and so on,
each with one process whose rate is its width; uniform binary splits assign a point to its level.
Ranges above the weight are skipped, and a process stops once it exceeds its bag's maximum slot
value. The cost per element is therefore about O(log w), and most generate a single point.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from touchpoint.llm.words import GOLDEN_GAMMA, mix64

_BAG_BATCH_SIZE = 64


class Bag(NamedTuple):
    """A multiset stored as sorted 64-bit elements and their counts."""

    elements: np.ndarray
    weights: np.ndarray


def build_shingle_bag(text: str, shingle_size: int) -> Bag:
    """Build a bag of lowercase word shingles. Text too short for one, even if empty, yields one."""
    words = text.lower().split()
    hashes = np.zeros(max(len(words), shingle_size), np.uint64)
    hashes[: len(words)] = np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, words)), np.uint64
    )
    shingles = np.zeros(len(hashes) - shingle_size + 1, np.uint64)
    for offset in range(shingle_size):
        shingles = shingles * GOLDEN_GAMMA + hashes[offset : offset + len(shingles)]
    return Bag(*np.unique(shingles, return_counts=True))


def weighted_jaccard(left: Bag, right: Bag) -> float:
    """Return the sum of element-wise minimum weights divided by the sum of maximum weights."""
    indices = np.searchsorted(right.elements[:-1], left.elements)
    is_shared = right.elements[indices] == left.elements
    intersection = np.minimum(left.weights, right.weights[indices])[is_shared].sum()
    return intersection / (left.weights.sum() + right.weights.sum() - intersection)


def compute_signatures(bags: Sequence[Bag], num_slots: int) -> np.ndarray:
    """Return one signature row per bag, with a 16-bit hash of each slot's minimum."""
    batches = (
        bags[start : start + _BAG_BATCH_SIZE]
        for start in range(0, len(bags), _BAG_BATCH_SIZE)
    )
    minima = np.concatenate(
        [_compute_slot_minima(batch, num_slots) for batch in batches]
    )
    return mix64(minima.view(np.uint64)).astype("<u2")


def _compute_slot_minima(bags: Sequence[Bag], num_slots: int) -> np.ndarray:
    bag_ids, seeds, widths, residual_weights = _init_poisson_processes(bags)
    minima = np.full((len(bags), num_slots), np.inf)
    last_times = np.zeros(len(seeds))
    num_drawn = 0
    while len(seeds):
        # Batch sizes follow a fixed schedule, so a point's time is summed identically in every bag.
        counters = np.arange(
            num_drawn, num_drawn := num_drawn + num_drawn // 2 + 1, dtype=np.uint64
        )
        time_bits = mix64(seeds + counters[:, None] * GOLDEN_GAMMA)
        slot_level_bits = mix64(time_bits)
        uniform = ((time_bits >> np.uint64(11)).view(np.int64) + 1) * 2.0**-53
        times = last_times - np.cumsum(np.log(uniform), axis=0) / widths
        is_covered = slot_level_bits.view(np.int64) & (widths - 1) < residual_weights
        flat_indices = bag_ids * num_slots + (
            (slot_level_bits >> np.uint64(32)).view(np.int64) * num_slots >> 32
        )
        np.minimum.at(minima.reshape(-1), flat_indices[is_covered], times[is_covered])
        active = np.flatnonzero(times[-1] < minima.max(axis=1)[bag_ids])
        bag_ids = bag_ids[active]
        seeds = seeds[active]
        widths = widths[active]
        residual_weights = residual_weights[active]
        last_times = times[-1][active]
    return minima


def _init_poisson_processes(bags: Sequence[Bag]) -> tuple[np.ndarray, ...]:
    """Return the bag index, seed, width and residual weight for each level range in use."""
    bag_ids = np.repeat(np.arange(len(bags)), [len(bag.elements) for bag in bags])
    seeds, weights = map(np.concatenate, zip(*bags))
    ranges, lower_bound = [], 0
    while len(bag_ids):
        seeds = mix64(seeds + GOLDEN_GAMMA)
        width = max(lower_bound, 1)
        ranges.append(
            (bag_ids, ~seeds, np.full(len(bag_ids), width), weights - lower_bound)
        )
        lower_bound += width
        has_more_levels = weights > lower_bound
        bag_ids = bag_ids[has_more_levels]
        seeds = seeds[has_more_levels]
        weights = weights[has_more_levels]
    return tuple(map(np.concatenate, zip(*ranges)))
