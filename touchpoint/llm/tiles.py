"""Compare rows within buckets of any size without materializing all pairs.

Each row has a ``key`` and a binary ``sketch`` of equal-width bands, and is assigned one bucket per
band. Buckets are split into blocks of bounded load, and each pair of blocks forms a tile. Tiles are
prefiltered on sketches, so content is only shuffled to rows that have a candidate match. To avoid
duplicate comparisons, each pair is only processed in its first matching band.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby, pairwise
from operator import itemgetter
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    shiftleft,
    signum,
    substr,
    when,
    xxhash64,
)

from touchpoint.llm.workers import Batches, map_batches

BLOCK_LOAD = 256
BUCKET_KEY = ["band", "bucket"]
# Sentinel for buckets not derived from sketches. Their pairs skip the first-matching-band check.
NO_BAND = -1

# Takes a tile's rows and its candidate pairs of row indices, and returns rows of integers.
PairVerifier = Callable[[pa.RecordBatch, np.ndarray], np.ndarray]

_TILE_KEY = [*BUCKET_KEY, "tile"]
_TILE_SCHEMA = "band int, bucket long, tile long, side int, key long, sketch binary"
_TILES_PER_BATCH = 256


class CandidateFilter(Protocol):
    def decode(self, sketches: bytes) -> np.ndarray:
        """Decode concatenated sketches into an array of shape (rows, bands, values per band)."""

    def is_likely(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of candidate pairs, given a column of sketches and a row of sketches."""


def assign_buckets(sketches_df: DataFrame, num_bands: int) -> DataFrame:
    """Explode each row into one row per band, adding ``band`` and its ``bucket`` hash."""
    band_width = (length("sketch") / num_bands).cast("int")
    banded_df = sketches_df.withColumn(
        "band", explode(sequence(lit(0), lit(num_bands - 1)))
    )
    band_bytes = substr("sketch", col("band") * band_width + 1, band_width)
    return banded_df.withColumn("bucket", xxhash64(band_bytes))


def assign_tiles(
    members_df: DataFrame,
    bucket_load: Column,
    resolved_load: Column,
    is_resolved: Column,
    block_load: int,
) -> DataFrame:
    """Explode each bucket member into one row per tile it belongs to.

    ``bucket_load`` is the bucket's total load. Members matching ``is_resolved``, whose combined
    load is ``resolved_load``, are compared with all other members but not with each other.
    """
    unresolved_blocks = ceil((bucket_load - resolved_load) / block_load)
    resolved_blocks = ceil(resolved_load / block_load)
    block = when(is_resolved, unresolved_blocks + pmod("key", resolved_blocks))
    num_partner_blocks = when(is_resolved, unresolved_blocks).otherwise(
        unresolved_blocks + resolved_blocks
    )
    exploded_df = members_df.select(
        *BUCKET_KEY,
        "key",
        "sketch",
        block.otherwise(pmod("key", unresolved_blocks)).alias("block"),
        explode(sequence(lit(0), num_partner_blocks - 1)).alias("partner"),
    )
    tile = shiftleft(least("block", "partner"), 32) + greatest("block", "partner")
    side = signum(col("block") - col("partner")).cast("int")
    return exploded_df.select(
        *BUCKET_KEY, tile.alias("tile"), side.alias("side"), "key", "sketch"
    )


def compare_in_tiles(
    tiled: DataFrame,
    screen: CandidateFilter,
    contents: DataFrame,
    verify: PairVerifier,
    names: list[str],
) -> DataFrame:
    """Find candidate pairs, join their ``contents`` on key and return the output of ``verify``."""

    def filter_candidates(batches: Batches) -> Batches:
        candidates = (
            tile.take(np.unique(pairs))
            for tile, pairs in _find_candidate_pairs(batches, screen)
        )
        return map(pa.concat_batches, batched(candidates, _TILES_PER_BATCH))

    def verify_candidates(batches: Batches) -> Batches:
        results = (
            verify(tile, pairs)
            for tile, pairs in _find_candidate_pairs(batches, screen)
        )
        for rows in map(np.concatenate, batched(results, _TILES_PER_BATCH)):
            yield pa.record_batch(list(rows.T), names)

    candidates_df = map_batches(
        _repartition_by_tile(tiled), filter_candidates, _TILE_SCHEMA
    )
    schema = ", ".join(f"{name} long" for name in names)
    return map_batches(
        _repartition_by_tile(candidates_df.join(contents, "key")),
        verify_candidates,
        schema,
    )


def find_spanning_pairs(
    pairs: np.ndarray, is_match: Callable[[int, int], bool] = lambda *_: True
) -> np.ndarray:
    """Return a spanning forest of the matching ``pairs``. Already connected pairs are not tested."""
    parents = list(range(pairs.max(initial=0) + 1))
    edges = []

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for left, right in pairs.tolist():
        if find_root(left) != find_root(right) and is_match(left, right):
            parents[find_root(right)] = find_root(left)
            edges.append((left, right))
    return np.array(edges, np.int64).reshape(-1, 2)


def _repartition_by_tile(tiled: DataFrame) -> DataFrame:
    return tiled.repartition(*_TILE_KEY).sortWithinPartitions(*_TILE_KEY, "key")


def _find_candidate_pairs(
    batches: Batches, screen: CandidateFilter
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for (band, *_), chunks in groupby(_split_batches_by_tile(batches), itemgetter(0)):
        tile = pa.concat_batches([chunk for _, chunk in chunks])
        if len(tile) < 2:
            continue
        sides = tile["side"].to_numpy()
        left_indices = np.flatnonzero(sides <= 0)
        right_indices = np.flatnonzero(sides >= 0)
        sketches = screen.decode(b"".join(tile["sketch"].to_pylist()))
        left, right = np.nonzero(
            screen.is_likely(
                sketches[left_indices, None], sketches[None, right_indices]
            )
        )
        pairs = np.column_stack([left_indices[left], right_indices[right]])
        pairs = pairs[(sides[pairs[:, 0]] != 0) | (pairs[:, 0] < pairs[:, 1])]
        if band != NO_BAND and len(pairs):
            left_bands, right_bands = sketches[:, : band + 1][pairs.T]
            is_band_match = (left_bands == right_bands).all(axis=2)
            pairs = pairs[is_band_match[:, band] & ~is_band_match[:, :band].any(axis=1)]
        if len(pairs):
            yield tile, pairs


def _split_batches_by_tile(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    for batch in filter(len, batches):
        tile_keys = np.column_stack([batch[name] for name in _TILE_KEY])
        boundaries = np.flatnonzero((tile_keys[1:] != tile_keys[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            yield tile_keys[start].tolist(), batch[start:end]
