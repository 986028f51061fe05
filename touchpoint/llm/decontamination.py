"""Detect benchmark contamination in a corpus using approximate string matching.

An item that allows k edits is split into k + 1 segments. At least one segment must match exactly
(pigeonhole principle), so a single Aho-Corasick pass over a text finds every candidate position.
Candidates are verified with Myers' bit-parallel edit distance. Matching is word-level and ignores
case, punctuation and whitespace. Every excerpt of a long item is also searched for, since a text
may quote only part of it. The corpus is never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise
from typing import NamedTuple

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, pmod, size, sort_array, xxhash64

from touchpoint.llm.corpus import text_size
from touchpoint.llm.edit_distance import find_closest_passage, merge_padded_ranges
from touchpoint.llm.words import normalize_text, split_words, word_spans
from touchpoint.llm.workers import make_text_udf

ERROR_RATE = 0.2
BLOCK_BYTES = 4 << 20
EXCERPT_WORDS = 28

_MATCHES_SCHEMA = "array<struct<item_id: long, edits: int, start: int, end: int>>"


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    block_bytes: int = BLOCK_BYTES,
    excerpt_words: int = EXCERPT_WORDS,
) -> DataFrame:
    """Add ``benchmark_matches``: the items of ``benchmark`` (item_id, text) found in each text.

    An item of n words matches if it is within ``error_rate * n`` word insertions, deletions or
    substitutions of a passage in the text. Each item is listed once, ordered by ID, with its
    minimum ``edits`` and the passage's zero-based character offsets ``start`` and ``end``
    (exclusive). Ties are broken by earliest end, then by shortest passage.

    If the full item does not match, its excerpts are matched by the same rule, and the edits and
    offsets of the best match are reported. Excerpts are sliding windows of ``excerpt_words``
    words, so a quotation can start anywhere in the item.

    Texts and items that are null or contain no words never match, and an empty benchmark yields no
    matches. Items are deduplicated. Each row of ``docs`` is scanned independently and in full. The
    benchmark's size is computed, and it is broadcast in blocks of about ``block_bytes``.
    """
    matches = _find_matches(benchmark, error_rate, block_bytes, excerpt_words)
    return docs.withColumn("benchmark_matches", matches)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    block_bytes: int = BLOCK_BYTES,
    excerpt_words: int = EXCERPT_WORDS,
) -> DataFrame:
    """Drop the rows of ``docs`` that match a benchmark item (see ``with_benchmark_matches``)."""
    return docs.filter(
        size(_find_matches(benchmark, error_rate, block_bytes, excerpt_words)) == 0
    )


def _find_matches(
    benchmark: DataFrame, error_rate: float, block_bytes: int, excerpt_words: int
) -> Column:
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    if excerpt_words < 2:
        raise ValueError("excerpt_words must be at least 2")
    spark = benchmark.sparkSession
    items = benchmark.select(col("item_id").cast("long"), "text").filter("text <> ''")
    num_blocks = (items.agg(F.sum(text_size())).first()[0] or 0) // block_bytes + 1

    def match_block(block_id: int) -> Column:
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        )
        index = BenchmarkIndex(
            list(map(tuple, block_items.distinct().collect())),
            error_rate,
            excerpt_words,
        )
        index_bc = spark.sparkContext.broadcast(index)
        match_udf = make_text_udf(
            spark, lambda texts: list(map(index_bc.value.find, texts)), _MATCHES_SCHEMA
        )
        return match_udf("text")

    return sort_array(concat(*map(match_block, range(num_blocks))))


class _BenchmarkItem(NamedTuple):
    """A tokenized benchmark item. ``budget`` is the maximum edit distance for a full match."""

    item_id: int
    words: list[str]
    budget: int


class BenchmarkIndex:
    """Benchmark items and an Aho-Corasick automaton of their segments, built once per worker."""

    def __init__(
        self,
        items: Sequence[tuple[int, str]],
        error_rate: float,
        excerpt_words: int = EXCERPT_WORDS,
    ) -> None:
        rate = Fraction(str(error_rate))
        self.items = [
            _BenchmarkItem(item_id, words, int(rate * len(words)))
            for item_id, text in items
            if (words := split_words(normalize_text(text)))
        ]
        self.excerpt_words = excerpt_words
        self.excerpt_budget = int(rate * excerpt_words)
        # All excerpts of an item share one segmentation. This segment length ensures that every
        # excerpt contains more complete segments than allowed edits, regardless of its offset.
        self.piece_words = (excerpt_words + 1) // (self.excerpt_budget + 2)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Automaton mapping each segment to its (item index, end offset, is_excerpt) postings."""
        inverted_index = defaultdict(list)
        for item_idx, (_, words, max_edits) in enumerate(self.items):
            full_bounds = [
                len(words) * i // (max_edits + 1) for i in range(max_edits + 2)
            ]
            is_long = len(words) > self.excerpt_words
            excerpt_bounds = (
                range(0, len(words) + 1, self.piece_words) if is_long else []
            )
            for is_excerpt, bounds in ((False, full_bounds), (True, excerpt_bounds)):
                for start, end in pairwise(bounds):
                    inverted_index[f" {' '.join(words[start:end])} "].append(
                        (item_idx, end, is_excerpt)
                    )
        automaton = ahocorasick.Automaton()
        for segment, postings in inverted_index.items():
            automaton.add_word(segment, postings)
        automaton.make_automaton()
        return automaton

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        if not self.items:
            return []
        normalized = normalize_text(text)
        words, matches = split_words(normalized), []
        for item_idx, (full_hits, excerpt_hits) in self._hits(words).items():
            item_id, item_words, max_edits = self.items[item_idx]
            full_match = _find_best_match(
                item_words, max_edits, words, (start for start, _ in full_hits)
            )
            if best_match := full_match or self._closest_excerpt(
                item_words, words, excerpt_hits
            ):
                matches.append((item_id, *best_match))
        spans = word_spans(normalized) if matches else []
        return [
            (item_id, edits, spans[start][0], spans[end - 1][1])
            for item_id, edits, start, end in matches
        ]

    def _hits(self, words: list[str]) -> dict[int, tuple[list, list]]:
        """Return the full-item and excerpt segment hits, keyed by item index.

        Each hit is a pair of word offsets: the item's implied start in the text, and the segment's
        end in the item.
        """
        text = f" {' '.join(words)} "
        hits = defaultdict(lambda: ([], []))
        char_offset = word_offset = 0
        for match_end, postings in self._automaton.iter(text):
            char_offset, word_offset = match_end, word_offset + text.count(
                " ", char_offset, match_end
            )
            for item_idx, segment_end, is_excerpt in postings:
                hits[item_idx][is_excerpt].append(
                    (word_offset - segment_end, segment_end)
                )
        return hits

    def _closest_excerpt(
        self, item_words: list[str], words: list[str], hits: list[tuple[int, int]]
    ) -> tuple[int, int, int] | None:
        """Return the best match among the excerpts that contain a matched segment."""
        window_size = self.excerpt_words
        max_edits = self.excerpt_budget
        starts = defaultdict(set)
        for item_start, segment_end in hits:
            context_start = max(segment_end - window_size, 0)
            context = item_words[
                context_start : segment_end - self.piece_words + window_size
            ]
            # A word missing from the text near its expected position costs an edit in any alignment.
            is_missing = (
                word not in words[max(pos - max_edits, 0) : max(pos + max_edits + 1, 0)]
                for pos, word in enumerate(context, item_start + context_start)
            )
            prefix_sums = [0, *accumulate(is_missing)]
            for offset, (start_sum, end_sum) in enumerate(
                zip(prefix_sums, prefix_sums[window_size:]), context_start
            ):
                if end_sum - start_sum <= max_edits:
                    starts[offset].add(item_start + offset)
        matches = (
            _find_best_match(
                item_words[i : i + window_size], max_edits, words, starts[i]
            )
            for i in starts
        )
        return min(filter(None, matches), default=None)


def _find_best_match(
    pattern: list[str], max_edits: int, words: list[str], starts: Iterable[int]
) -> tuple[int, int, int] | None:
    """Return (edits, start, end) of the best match near ``starts`` within ``max_edits``, if any."""
    matches = (
        (edits, low + start, low + end)
        for low, high in merge_padded_ranges(
            starts, max_edits, len(pattern) + max_edits
        )
        for edits, start, end in [find_closest_passage(pattern, words[low:high])]
        if edits <= max_edits
    )
    return min(matches, default=None)
