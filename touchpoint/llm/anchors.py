"""Select the suffixes that must be sorted to find every duplicate byte window.

A window's anchor is the position of its minimizer: the seed (short substring) that ranks lowest by
hash. Selection depends only on the window's content, so identical windows have anchors at the same
offset, and adjacent windows usually share one. With 200-byte windows, about 90 share each anchor.

Frequent seeds rank after all others. A window that partially overlaps a heavily duplicated passage
is therefore anchored in its own rare bytes, which avoids skew from all copies sharing one seed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from touchpoint.llm.words import GOLDEN_GAMMA, sliding_uint64_view
from touchpoint.llm.workers import Batches, map_batches
from touchpoint.operators.lineage import materialize

# Sampling stride for counting seeds. The counts only affect load balancing, not results.
PROBE_STRIDE = 1021
MIN_FREQUENT_SEED_COUNT = 4
MAX_FREQUENT_SEEDS = 1 << 20

_CHUNK_WINDOWS = 1 << 16
_POSITION_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class AnchorSelector:
    window: int
    is_frequent: np.ndarray

    @classmethod
    def avoiding(cls, frequent_hashes: np.ndarray, window: int) -> AnchorSelector:
        is_frequent = np.zeros(1 << (16 * len(frequent_hashes)).bit_length(), bool)
        is_frequent[frequent_hashes & (len(is_frequent) - 1)] = True
        return cls(window, is_frequent)

    def stretches(self, data: bytes, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Yield arrays of (text index, start, anchor, end) spans.

        All windows in ``data[start:end]`` share the anchor. Text ``i`` is
        ``data[offsets[i]:offsets[i + 1]]``, and each of its windows belongs to exactly one span.
        """
        num_windows = int(offsets[-1]) - self.window + 1
        boundaries = np.union1d(offsets, offsets - self.window + 1)
        for chunk_start in range(int(offsets[0]), num_windows, _CHUNK_WINDOWS):
            chunk_end = min(chunk_start + _CHUNK_WINDOWS, num_windows)
            anchors = self._anchors(data[chunk_start : chunk_end + self.window - 1])
            anchor_changes = (
                np.flatnonzero(anchors[1:] != anchors[:-1]) + chunk_start + 1
            )
            boundaries_in_chunk = boundaries[
                slice(*np.searchsorted(boundaries, [chunk_start, chunk_end]))
            ]
            split_points = np.unique(
                np.concatenate(
                    [[chunk_start, chunk_end], anchor_changes, boundaries_in_chunk]
                )
            )
            starts = split_points[:-1]
            ends = split_points[1:] + self.window - 1
            text_indices = np.searchsorted(offsets, starts, "right") - 1
            spans = np.column_stack(
                [
                    text_indices,
                    starts,
                    anchors[starts - chunk_start] + chunk_start,
                    ends,
                ]
            )
            yield spans[ends <= offsets[text_indices + 1]]

    def _anchors(self, data: bytes) -> np.ndarray:
        """Return each window's anchor, using a sliding minimum computed by doubling."""
        seed_len = seed_length(self.window)
        hashes = hash_seeds(data, slice(len(data) - seed_len + 1), seed_len)
        frequent_mask = self.is_frequent.take(
            hashes.view(np.int64) & (len(self.is_frequent) - 1)
        )
        ranks = (hashes >> np.uint64(1)) & ~_POSITION_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        ranks[frequent_mask] |= np.uint64(1 << 63)
        covered = 1
        seeds_per_window = self.window - seed_len + 1
        while covered < seeds_per_window:
            step = min(covered, seeds_per_window - covered)
            ranks = np.minimum(ranks[:-step], ranks[step:])
            covered = covered + step
        return (ranks & _POSITION_MASK).view(np.int64)


def seed_length(window: int) -> int:
    """Return about 1/8 of the window: long enough for rare seeds, short enough for sparse anchors."""
    return 8 * min(max(window // 64, 1), 4)


def hash_seeds(data: bytes, positions: slice | np.ndarray, seed_len: int) -> np.ndarray:
    hashes = np.uint64(0)
    for offset in range(0, seed_len, 8):
        hashes = (hashes + sliding_uint64_view(data)[offset:][positions]) * GOLDEN_GAMMA
        hashes ^= hashes >> np.uint64(32)
    return hashes


def flatten_binary_array(contents: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated values of a binary array and their boundary offsets."""
    values = contents.to_pylist()
    return b"".join(values), np.cumsum([0, *map(len, values)])


def probe_corpus(texts: DataFrame, window: int) -> tuple[AnchorSelector, int]:
    """Sample ``content``; return a selector that avoids frequent seeds and the estimated byte size."""
    seed_len = seed_length(window)

    def sample_seeds(batches: Batches) -> Batches:
        for batch in batches:
            seeds = b"".join(
                content[start : start + seed_len]
                for value, digest in zip(batch["content"], batch["digest"].to_pylist())
                for content in [value.as_py()]
                for start in range(
                    digest % PROBE_STRIDE, len(content) - seed_len + 1, PROBE_STRIDE
                )
            )
            hashes = hash_seeds(seeds, np.arange(0, len(seeds), seed_len), seed_len)
            yield pa.record_batch({"seed": hashes.view(np.int64)})

    samples = map_batches(texts.select("digest", "content"), sample_seeds, "seed long")
    seed_counts = materialize(samples.groupBy("seed").count())
    frequent_seeds = seed_counts.filter(
        col("count") >= MIN_FREQUENT_SEED_COUNT
    ).orderBy(desc("count"), "seed")
    frequent_hashes = (
        frequent_seeds.limit(MAX_FREQUENT_SEEDS).toArrow()["seed"].to_numpy()
    )
    estimated_bytes = (seed_counts.agg(F.sum("count")).first()[0] or 0) * PROBE_STRIDE
    return AnchorSelector.avoiding(frequent_hashes, window), estimated_bytes
