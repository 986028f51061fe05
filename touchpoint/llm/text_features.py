"""Extract hashed text features from words, word prefixes and style statistics.

Features are binary, so an informative word has the same weight regardless of document length. A
frequent word or prefix adds a second feature to distinguish repeated use from incidental use.
"""

import numpy as np
from xxhash import xxh3_64_intdigest

from touchpoint.llm.words import (
    GOLDEN_GAMMA,
    normalize_text,
    sliding_uint64_view,
    mix64,
)

FEATURE_BITS = 22

# Prefix lengths in bytes. Prefix features let inflected forms of a word share a weight.
_PREFIX_LENGTHS = (4, 5, 6, 7, 8)
# A word or prefix is frequent if it occurs at least twice, and more than once per this many words.
_REPETITION_WINDOW_WORDS = 400
# Style statistics range from 0 to 1. Each edge yields either an "above" or a "not above" feature.
_BIN_EDGES = np.linspace(0.05, 0.95, 19)
_LONG_WORD = 20
_LONG_TEXT_BITS = 16


def text_features(text: str) -> np.ndarray:
    """Return the full text's sorted, distinct feature indices, each below ``2 ** FEATURE_BITS``."""
    normalized_text = normalize_text(text)
    words = normalized_text.encode().split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    leading_bytes = sliding_uint64_view(b"".join(words) + bytes(8))[
        np.cumsum(lengths) - lengths
    ]
    prefixes = [
        leading_bytes[lengths >= size] << np.uint64(64 - 8 * size)
        for size in _PREFIX_LENGTHS
    ]
    is_above_edge = (
        _compute_text_stats(text, normalized_text, word_hashes)[:, None] > _BIN_EDGES
    ).ravel()
    style_features = (2 * np.arange(len(is_above_edge)) + is_above_edge).astype(
        np.uint64
    )
    terms, term_counts = np.unique(
        np.concatenate([word_hashes, *prefixes]), return_counts=True
    )
    frequent_terms = ~terms[
        term_counts > max(1, len(words) // _REPETITION_WINDOW_WORDS)
    ]
    feature_indices = mix64(
        np.concatenate([terms, frequent_terms, style_features])
    ) >> np.uint64(64 - FEATURE_BITS)
    return _deduplicate_sorted(feature_indices.astype(np.int32))


def _compute_text_stats(
    text: str, normalized_text: str, word_hashes: np.ndarray
) -> np.ndarray:
    raw_chars, normalized_chars = (
        np.frombuffer(t.encode("utf-32-le"), np.uint32) for t in (text, normalized_text)
    )
    is_word_char = normalized_chars != ord(" ")
    num_word_chars = np.count_nonzero(is_word_char)
    num_visible_chars = np.count_nonzero(raw_chars > ord(" "))
    trigrams = (
        word_hashes[:-2] * GOLDEN_GAMMA + word_hashes[1:-1]
    ) * GOLDEN_GAMMA + word_hashes[2:]
    uppercase_ratio = np.count_nonzero(
        is_word_char & (raw_chars != normalized_chars)
    ) / max(num_word_chars, 1)
    symbol_ratio = (num_visible_chars - num_word_chars) / max(num_visible_chars, 1)
    adjacent_repeat_ratio = np.count_nonzero(word_hashes[1:] == word_hashes[:-1]) / max(
        len(word_hashes), 1
    )
    duplicate_trigram_ratio = (
        len(trigrams) - len(_deduplicate_sorted(trigrams))
    ) / max(len(trigrams), 1)
    scaled_word_length = num_word_chars / max(len(word_hashes), 1) / _LONG_WORD
    scaled_text_length = np.log2(len(word_hashes) + 1) / _LONG_TEXT_BITS
    return np.array(
        [
            uppercase_ratio,
            symbol_ratio,
            adjacent_repeat_ratio,
            duplicate_trigram_ratio,
            scaled_word_length,
            scaled_text_length,
        ]
    )


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
