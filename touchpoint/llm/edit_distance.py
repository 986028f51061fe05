"""Word-level edit distance between a pattern and the passages of a text."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence


def edit_distances(pattern: Sequence[str], words: Sequence[str]) -> Iterator[int]:
    """Yield, for each word, the minimum edit distance from ``pattern`` to a passage ending there.

    Myers, "A Fast Bit-Vector Algorithm for Approximate String Matching" (1999): each column of the
    distance matrix is stored as two bit vectors marking its positive and negative vertical deltas.
    """
    match_masks: dict[str, int] = defaultdict(int)
    for row, word in enumerate(pattern):
        match_masks[word] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    for word in words:
        match_mask = match_masks.get(word, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        yield distance


def find_closest_passage(
    pattern: Sequence[str], words: Sequence[str]
) -> tuple[int, int, int]:
    """Return (edits, start, end) of the best match. Ties go to the earliest end, then shortest."""
    edits, end = min(
        (d, end) for end, d in enumerate(edit_distances(pattern, words), 1)
    )
    reversed_words = words[max(end - len(pattern) - edits, 0) : end][::-1]
    length = list(edit_distances(pattern[::-1], reversed_words)).index(edits) + 1
    return edits, end - length, end


def merge_padded_ranges(
    positions: Iterable[int], pad_before: int, pad_after: int
) -> list[list[int]]:
    """Pad each position into a range and merge the ranges that overlap or are adjacent."""
    ranges: list[list[int]] = []
    for pos in sorted(positions):
        low = max(pos - pad_before, 0)
        high = pos + pad_after
        if ranges and low <= ranges[-1][1]:
            ranges[-1][1] = high
        else:
            ranges.append([low, high])
    return ranges
