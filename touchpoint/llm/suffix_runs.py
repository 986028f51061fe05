"""Sorted suffix runs, front-coded for the shuffle and merged with an LCP loser tree.

Based on Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020). An LCP is
the length of the longest common prefix of two strings.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, chain

import numpy as np
import zstandard

_EXHAUSTED = -1
_COMPRESSION_LEVEL = 5


def common_prefix(first: bytes, second: bytes, known: int = 0) -> int:
    """Return the LCP of two strings, skipping the first ``known`` bytes, which must be equal."""
    end = min(len(first), len(second))
    if known == end or first[known] != second[known]:
        return known
    difference = int.from_bytes(first[known:end]) ^ int.from_bytes(second[known:end])
    return end - (difference.bit_length() + 7) // 8


def compute_lcp_array(strings: Sequence[bytes]) -> list[int]:
    """Return the LCP of each string with its predecessor."""
    return list(map(common_prefix, [b"", *strings], strings))


@dataclass
class Run:
    """Sorted suffixes, each with its LCP, preceding bytes (``leads``) and a row of ``places``."""

    suffixes: list[bytes]
    lcps: list[int]
    leads: list[bytes]
    places: np.ndarray

    @classmethod
    def of(
        cls,
        indices: list[int],
        suffixes: list[bytes],
        leads: list[bytes],
        places: np.ndarray,
    ) -> Run:
        """Build a run from the rows at ``indices``, which must already be sorted by suffix."""
        sorted_suffixes = [suffixes[i] for i in indices]
        return cls(
            sorted_suffixes,
            compute_lcp_array(sorted_suffixes),
            [leads[i] for i in indices],
            places[indices],
        )

    def encode(self) -> dict:
        """Front-code and compress the run, omitting prefixes shared with the previous suffix."""
        tails = [suffix[lcp:] for suffix, lcp in zip(self.suffixes, self.lcps)]
        lengths = [self.lcps, list(map(len, self.leads)), list(map(len, tails))]
        numbers = np.ascontiguousarray(np.column_stack([*lengths, self.places]), "<i8")
        strings = b"".join(chain.from_iterable(zip(self.leads, tails)))
        return {
            "size": len(tails),
            "numbers": zstandard.compress(
                numbers.view(np.uint8).T.tobytes(), _COMPRESSION_LEVEL
            ),
            "strings": zstandard.compress(strings, _COMPRESSION_LEVEL),
        }

    @classmethod
    def decode(cls, size: int, numbers: bytes, strings: bytes) -> Run:
        byte_planes = np.frombuffer(zstandard.decompress(numbers), np.uint8).reshape(
            -1, size
        )
        table = byte_planes.T.copy().view("<i8")
        lcps, lead_lengths, tail_lengths = table[:, :3].T.tolist()
        data = zstandard.decompress(strings)
        offset = 0
        suffix = b""
        suffixes, leads = [], []
        for lcp, lead_length, tail_length in zip(lcps, lead_lengths, tail_lengths):
            tail_start = offset + lead_length
            leads.append(data[offset:tail_start])
            offset = tail_start + tail_length
            suffix = suffix[:lcp] + data[tail_start:offset]
            suffixes.append(suffix)
        return cls(suffixes, lcps, leads, table[:, 3:])


def merge(runs: Sequence[Run]) -> Run:
    """Merge non-empty runs into one sorted run and compute its LCP array.

    Each tree node stores the loser of its last comparison and that loser's LCP with the winner.
    When the overall winner is emitted, its LCP is already known for every loser on its path and
    for the next suffix in its run. The string with the larger LCP then sorts first, with no byte
    comparison. Bytes are only compared when the LCPs are equal, starting after the known prefix.
    """
    suffixes = [suffix for run in runs for suffix in run.suffixes]
    run_lcps = [lcp for run in runs for lcp in run.lcps]
    ends = list(accumulate(len(run.suffixes) for run in runs))
    heads, num_leaves = [0, *ends[:-1]], len(runs)

    def compare_heads(first: int, second: int, known: int) -> tuple[int, int, int]:
        first_suffix = suffixes[heads[first]]
        second_suffix = suffixes[heads[second]]
        lcp = common_prefix(first_suffix, second_suffix, known)
        if first_suffix[lcp : lcp + 1] <= second_suffix[lcp : lcp + 1]:
            return first, second, lcp
        return second, first, lcp

    winners = [0] * num_leaves + list(range(num_leaves))
    losers = [0] * num_leaves
    loser_lcps = [0] * num_leaves
    for node in range(num_leaves - 1, 0, -1):
        winners[node], losers[node], loser_lcps[node] = compare_heads(
            *winners[2 * node : 2 * node + 2], 0
        )

    winner, lcp, order, lcps = winners[1], 0, [], []
    for _ in suffixes:
        order.append(heads[winner])
        lcps.append(lcp)
        heads[winner] += 1
        lcp = run_lcps[heads[winner]] if heads[winner] < ends[winner] else _EXHAUSTED
        node = (num_leaves + winner) >> 1
        while node:
            loser_lcp = loser_lcps[node]
            if loser_lcp > lcp:
                winner, losers[node], lcp, loser_lcps[node] = (
                    losers[node],
                    winner,
                    loser_lcp,
                    lcp,
                )
            elif loser_lcp == lcp != _EXHAUSTED:
                winner, losers[node], loser_lcps[node] = compare_heads(
                    winner, losers[node], lcp
                )
            node >>= 1

    leads = [lead for run in runs for lead in run.leads]
    places = np.concatenate([run.places for run in runs])
    return Run(
        [suffixes[i] for i in order], lcps, [leads[i] for i in order], places[order]
    )
