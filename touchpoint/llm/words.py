"""Text normalization, word splitting and hashing that is deterministic across machines."""

import re
import sys
import unicodedata
from functools import cache

import numpy as np

# Unicode general category prefixes: letters (L), combining marks (M) and numbers (N).
LETTERS = "LM"
LETTERS_AND_DIGITS = "LMN"

# Scripts written without spaces: Thai, Lao, kana and CJK ideographs.
_UNSPACED_SCRIPT_RANGES = (
    "\u0e00-\u0eff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U000323af"
)
_UNSPACED_CHARACTER = re.compile(f"[{_UNSPACED_SCRIPT_RANGES}]")
_WORD_PATTERN = re.compile(
    f"[{_UNSPACED_SCRIPT_RANGES}]|[^ {_UNSPACED_SCRIPT_RANGES}]+"
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def normalize_text(text: str, keep: str = LETTERS_AND_DIGITS) -> str:
    """Lowercase characters in the ``keep`` categories and replace all others with spaces.

    Character offsets are preserved.
    """
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return (
        _build_normalization_table(keep).take(code_points).tobytes().decode("utf-32-le")
    )


def split_words(normalized_text: str) -> list[str]:
    """Split normalized text into words. In scripts without spaces, each character is a word."""
    is_space_delimited = normalized_text.isascii() or not _UNSPACED_CHARACTER.search(
        normalized_text
    )
    return (
        normalized_text.split()
        if is_space_delimited
        else _WORD_PATTERN.findall(normalized_text)
    )


def word_spans(normalized_text: str) -> list[tuple[int, int]]:
    """Return the (start, end) offsets of each word produced by ``split_words``."""
    return [match.span() for match in _WORD_PATTERN.finditer(normalized_text)]


@cache
def _build_normalization_table(keep: str) -> np.ndarray:
    characters = map(chr, range(sys.maxunicode + 1))
    normalized_chars = (
        c.lower()[0] if unicodedata.category(c)[0] in keep else " " for c in characters
    )
    return np.fromiter(map(ord, normalized_chars), np.uint32)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to turn 64-bit values into well-distributed hashes."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a zero-copy view of every 8-byte sliding window as a little-endian uint64."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))
