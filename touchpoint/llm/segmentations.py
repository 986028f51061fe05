"""Forward-backward inference over all subword segmentations under a fixed vocabulary.

Under a unigram model, a segmentation's probability is the product of its piece probabilities (Kudo,
"Subword Regularization", 2018). The forward pass sums over all segmentations, and the backward pass
computes the expected count of each piece. Both are vectorised over batches of words.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

# Longer words are split into chunks of this size. Combined with the per-byte scaling below, this
# keeps the probability products within a chunk in the range of a double.
PART_BYTES = 48
_BYTE_SCALE = 1e4


class PieceTrie:
    """Trie of vocabulary pieces. Includes every single byte so that any text can be segmented."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        self.pieces = sorted(
            {*filter(None, pieces), *(bytes([byte]) for byte in range(256))}
        )
        self.lengths = np.array(list(map(len, self.pieces)))
        children: dict[int, int] = {}
        terminal_nodes = []
        for piece in self.pieces:
            node = -1
            for byte in piece:
                node = children.setdefault(node * 256 + byte, len(children))
            terminal_nodes.append(node)
        self._children = pd.Index(list(children))
        self.piece_at = np.full(len(children), -1)
        self.piece_at[terminal_nodes] = np.arange(len(terminal_nodes))

    @classmethod
    def from_ranks(cls, content: str) -> PieceTrie:
        """Parse a ``.tiktoken`` file, which has one base64-encoded piece and its rank per line."""
        return cls(
            [base64.b64decode(line.split(" ")[0]) for line in content.splitlines()]
        )

    def step(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return each node's child for the next byte, or -1 if none. The root is also -1."""
        return self._children.get_indexer(nodes * 256 + next_bytes)

    def scaled(self, probabilities: np.ndarray) -> np.ndarray:
        """Scale piece probabilities (one column per model) for use with ``Lattice``."""
        return (
            probabilities * _BYTE_SCALE ** np.minimum(self.lengths, PART_BYTES)[:, None]
        )


class Lattice:
    """Segmentation lattice for a batch of words. Nodes are positions in a chunk; edges are pieces."""

    def __init__(self, trie: PieceTrie, words: Sequence[bytes]) -> None:
        self._lengths = np.fromiter(map(len, words), np.int64, len(words))
        chunk_counts = -(-self._lengths // PART_BYTES)
        self._owners = np.repeat(np.arange(len(words)), chunk_counts)
        chunk_indices = np.arange(chunk_counts.sum()) - np.repeat(
            np.cumsum(chunk_counts) - chunk_counts, chunk_counts
        )
        chunk_sizes = np.minimum(
            self._lengths[self._owners] - chunk_indices * PART_BYTES, PART_BYTES
        )
        self._lasts = np.cumsum(chunk_sizes + 1) - 1
        self._firsts = self._lasts - chunk_sizes
        data = np.frombuffer(b"".join(words), np.uint8)
        self._edges = list(
            self._find_edges(
                trie, np.insert(data, np.cumsum(chunk_sizes), 0), chunk_sizes
            )
        )

    def log_likelihoods(self, scaled_probs: np.ndarray) -> np.ndarray:
        """Return the log probability of each word under each model."""
        chunk_log_probs = np.log(self._forward(scaled_probs)[self._lasts])
        word_log_probs = [
            np.bincount(self._owners, column, len(self._lengths))
            for column in chunk_log_probs.T
        ]
        return np.column_stack(word_log_probs) - self._lengths[:, None] * np.log(
            _BYTE_SCALE
        )

    def expected_counts(
        self, scaled_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece across all words under a single model."""
        forward = self._forward(scaled_probs)
        backward = np.zeros_like(forward)
        counts = np.zeros_like(scaled_probs)
        backward[self._lasts] = word_counts[self._owners] / forward[self._lasts]
        for starts, length, pieces in reversed(self._edges):
            backward_terms = scaled_probs[pieces] * backward[starts + length]
            backward[starts] += backward_terms
            np.add.at(counts, pieces, forward[starts] * backward_terms)
        return counts

    def _forward(self, scaled_probs: np.ndarray) -> np.ndarray:
        forward = np.zeros((self._lasts[-1] + 1, *scaled_probs.shape[1:]))
        forward[self._firsts] = 1
        for starts, length, pieces in self._edges:
            ends = starts + length
            forward[ends] = forward.take(ends, 0) + forward.take(
                starts, 0
            ) * scaled_probs.take(pieces, 0)
        return forward

    def _find_edges(
        self, trie: PieceTrie, data: np.ndarray, chunk_sizes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Yield (start nodes, length, piece ids), ordered by start offset within a chunk."""
        is_in_chunk = np.ones(len(data), bool)
        is_in_chunk[self._lasts] = False
        for offset in range(chunk_sizes.max()):
            starts = self._firsts[chunk_sizes > offset] + offset
            nodes, length = np.full(len(starts), -1), 0
            while len(starts):
                nodes = trie.step(nodes, data[starts + length])
                length = length + 1
                starts = starts[nodes >= 0]
                nodes = nodes[nodes >= 0]
                pieces = trie.piece_at[nodes]
                yield starts[pieces >= 0], length, pieces[pieces >= 0]
                can_extend = is_in_chunk[starts + length]
                starts = starts[can_extend]
                nodes = nodes[can_extend]
