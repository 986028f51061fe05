"""Detect license notices using conditional compression.

Blocks of words around keywords such as "licensed" are compressed once as a baseline and once with
each template as a zstandard raw dictionary. A block that contains the template compresses much
better. Templates with enough compression gain are then verified with a word-level diff against the
block. Matching ignores case, punctuation and line breaks. The corpus is never shuffled.
"""

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import cached_property
from typing import NamedTuple

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, sort_array

from touchpoint.llm.corpus import unique_column_name
from touchpoint.llm.edit_distance import find_closest_passage, merge_padded_ranges
from touchpoint.llm.license_templates import (
    LICENSE_KEYWORDS,
    DISTINGUISHING_WORDS,
    NEGATIONS,
    RESERVED,
    TEMPLATES,
    TERMS,
    LicenseTemplate,
)
from touchpoint.llm.words import normalize_text, split_words, word_spans
from touchpoint.llm.workers import make_text_udf

MAX_DIFFERENCE = 0.2

_MIN_COMPRESSION_GAIN = 0.2
_NEGATION_WORDS, _NEGATION_CHARACTERS = 3, 80
# In templates longer than this, a missing number is treated as list numbering, not a version.
_NOTICE_WORDS = 50
# Negative zstandard levels leave literals uncompressed, so the savings reflect matches only.
_COMPRESSION_LEVEL = -1

_SCAN_SCHEMA = """terms string, notices array<struct<license: string, terms: string, start: int, end: int,
    saved_bytes: int, missing_words: array<string>, added_words: array<string>>>"""


class LicenseNotice(NamedTuple):
    license: str
    terms: str
    start: int
    end: int
    saved_bytes: int
    missing_words: list[str]
    added_words: list[str]


def with_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    keywords: Sequence[str] = LICENSE_KEYWORDS,
    max_difference: float = MAX_DIFFERENCE,
) -> DataFrame:
    """Add ``license_notices``, their distinct ``licenses``, and the strictest ``license_terms``.

    Each notice has zero-based character offsets ``start`` and ``end`` (exclusive), the bytes saved
    by its template, and its missing and added words. Edits are limited to ``max_difference`` times
    the template length and must not affect a version, license name or negation. "All rights
    reserved" determines the terms only if no license is granted.

    Text that is null, empty or has no notice yields empty lists and null terms. Each row is
    scanned independently and in full. Ties go to the first template.
    """
    spark = docs.sparkSession
    scan_col = unique_column_name(docs, "scan")
    scanner_bc = spark.sparkContext.broadcast(
        LicenseScanner(templates, keywords, max_difference)
    )

    def scan_batch(texts: list[str]) -> list[tuple]:
        return [
            (_get_strictest_terms(matches), matches)
            for matches in map(scanner_bc.value.notices, texts)
        ]

    notices = col(scan_col)["notices"]
    output_cols = {
        "license_notices": notices,
        "licenses": sort_array(array_distinct(notices["license"])),
        "license_terms": col(scan_col)["terms"],
    }
    scanned = docs.withColumn(
        scan_col, make_text_udf(spark, scan_batch, _SCAN_SCHEMA)("text")
    )
    return scanned.withColumns(output_cols).drop(scan_col)


def _get_strictest_terms(notices: list[LicenseNotice]) -> str | None:
    terms = {notice.terms for notice in notices}
    return max(terms - {RESERVED} or terms, key=TERMS.index, default=None)


class LicenseScanner:
    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        keywords: Sequence[str],
        max_difference: float,
    ) -> None:
        self.templates = templates
        self.cues = keywords
        self.max_difference = max_difference
        self.wordings = [
            split_words(normalize_text(template.wording)) for template in templates
        ]
        keyword_distances = []
        for template, words in zip(templates, self.wordings):
            if not (keyword_positions := self._cued(words)):
                raise ValueError(
                    f"a wording of {template.license} holds none of the cues"
                )
            keyword_distances += [
                min(abs(i - pos) for pos in keyword_positions)
                for i in range(len(words))
            ]
        self.margin = 2 * max(keyword_distances, default=0)
        self.stride = 2 * max(map(len, self.wordings), default=1)

    def notices(self, text: str) -> list[LicenseNotice]:
        normalized = f"{normalize_text(text)} "
        if not any(keyword in normalized for keyword in self.cues):
            return []
        words, matches = split_words(normalized), []
        for low, high in self._blocks(words):
            while notice := self._best_notice(words[low:high]):
                start, end = low + notice.start, low + notice.end
                matches.append((start, end, notice))
                words[start:end] = [""] * (end - start)
        spans = word_spans(normalized) if matches else []
        with_char_offsets = (
            n._replace(start=spans[a][0], end=spans[b - 1][1])
            for a, b, n in sorted(matches)
        )
        return [
            notice
            for notice in with_char_offsets
            if not _is_negated(text, notice.start)
        ]

    def _cued(self, words: list[str]) -> list[int]:
        text = f" {' '.join(words)} "
        positions = []
        char_offset = 0
        word_offset = -1
        for match in re.finditer("|".join(map(re.escape, self.cues)), text):
            char_offset, word_offset = match.start() + 1, word_offset + text.count(
                " ", char_offset, match.start() + 1
            )
            positions.append(word_offset)
        return positions

    def _blocks(self, words: list[str]) -> Iterator[tuple[int, int]]:
        """Yield word ranges around keywords, splitting long ones with a full notice of overlap."""
        for low, high in merge_padded_ranges(
            self._cued(words), self.margin, self.margin + 1
        ):
            for start in range(low, max(high - self.stride, low + 1), self.stride):
                yield start, min(start + 2 * self.stride, high)

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        """A baseline compressor with no template, followed by one compressor per template."""
        dict_type = zstandard.DICT_TYPE_RAWCONTENT
        contents = map(_encode_padded, [[], *self.wordings])
        dictionaries = [
            zstandard.ZstdCompressionDict(content, dict_type) for content in contents
        ]
        return [
            zstandard.ZstdCompressor(_COMPRESSION_LEVEL, dictionary)
            for dictionary in dictionaries
        ]

    def _best_notice(self, block: list[str]) -> LicenseNotice | None:
        """Return the verified notice matching the most words of the block, with word offsets."""
        if not self._cued(block):
            return None
        content = _encode_padded(block)
        baseline_size, *sizes = (
            len(compressor.compress(content)) for compressor in self._compressors
        )
        candidates = sorted(
            (-saved_bytes * gain, template_idx, saved_bytes)
            for template_idx, saved_bytes in enumerate(
                baseline_size - size for size in sizes
            )
            if (gain := saved_bytes / len(" ".join(self.wordings[template_idx])))
            >= _MIN_COMPRESSION_GAIN
        )
        matches = (
            self._confirm(template_idx, saved_bytes, block)
            for _, template_idx, saved_bytes in candidates
        )
        return max(filter(None, matches), key=_score_notice, default=None)

    def _confirm(
        self, template_idx: int, saved_bytes: int, block: list[str]
    ) -> LicenseNotice | None:
        template = self.templates[template_idx]
        template_words = self.wordings[template_idx]
        edits, start, end = find_closest_passage(template_words, block)
        if edits > self.max_difference * len(template_words):
            return None
        missing, added, passage = [], [], block[start:end]
        for tag, *bounds in SequenceMatcher(
            None, template_words, passage, False
        ).get_opcodes():
            if tag != "equal":
                missing += template_words[slice(*bounds[:2])]
                added += passage[slice(*bounds[2:])]
        changes_version = (
            len(template_words) <= _NOTICE_WORDS
            and not "".join(missing + added).isalpha()
        )
        if edits and (
            changes_version or not DISTINGUISHING_WORDS.isdisjoint(missing + added)
        ):
            return None
        return LicenseNotice(
            template.license, template.terms, start, end, saved_bytes, missing, added
        )


def _is_negated(text: str, start: int) -> bool:
    """Return whether a negation occurs shortly before ``start`` in the same sentence and line."""
    prefix = re.split(r"[.!?\n]", text[max(start - _NEGATION_CHARACTERS, 0) : start])[
        -1
    ]
    return not NEGATIONS.isdisjoint(normalize_text(prefix).split()[-_NEGATION_WORDS:])


def _encode_padded(words: list[str]) -> bytes:
    """Encode and pad words, since zstandard skips matches at the end of a block or dictionary."""
    return f" {' '.join(words)} ".encode() + bytes(16)


def _score_notice(notice: LicenseNotice) -> int:
    return (
        notice.end
        - notice.start
        - 2 * len(notice.added_words)
        - len(notice.missing_words)
    )
