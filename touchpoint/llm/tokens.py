"""Count byte-level BPE tokens without materializing the token sequence.

Each word starts as a linked list of bytes. The lowest-ranked adjacent pair is popped from a heap
and merged, and the new adjacent pairs are pushed. The token count is bytes minus merges.
"""

import json
import sys
from functools import cache
from heapq import heapify, heappop, heappush

import regex
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from touchpoint.llm.vocabularies import read_vocabulary_file
from touchpoint.llm.workers import make_text_udf

REMEMBERED_WORDS = 400_000
_MAX_CACHED_WORD_LENGTH = 40
_PART_CHARACTERS = 1 << 18

# Byte-level pre-tokenization splits text into words. BPE merges never cross word boundaries.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Positions where text can be split without affecting pre-tokenization.
_SAFE_SPLIT_PATTERN = regex.compile(r"(?<=\S)(?=\s)|\Z")
# Bytes that map to themselves in a tokenizer file. The rest map to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def with_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, matching the ``tokenizers`` library's count for ``tokenizer_path``.

    No BOS or EOS token is added, and a special token appearing in the text counts as one token.
    Null and empty texts have 0 tokens. Each row is counted independently, without truncation.
    """
    spark = docs.sparkSession
    counter = TokenCounter(json.loads(read_vocabulary_file(spark, tokenizer_path)))
    broadcast_counter = spark.sparkContext.broadcast(counter)
    count_udf = make_text_udf(
        spark, lambda texts: list(map(broadcast_counter.value.count, texts)), "long"
    )
    return docs.withColumn("n_tokens", count_udf("text"))


def count_bpe_tokens(word: str, ranks: dict[tuple[str, str], int]) -> int:
    """Count the tokens in ``word`` after all BPE merges. On ties, the leftmost pair merges first."""
    num_bytes = len(word)
    symbols = [*word, None]
    next_indices = list(range(1, num_bytes + 2))
    prev_indices = list(range(-1, num_bytes))
    pair_ranks = map(ranks.get, zip(word, word[1:]))
    heap = [(rank, left) for left, rank in enumerate(pair_ranks) if rank is not None]
    heapify(heap)
    num_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_indices[left]
        if ranks.get((symbols[left], symbols[right])) != rank:
            continue
        num_merges += 1
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        prev_index = prev_indices[left]
        next_index = next_indices[right]
        next_indices[left], prev_indices[next_index] = next_index, left
        if (rank := ranks.get((symbols[prev_index], merged))) is not None:
            heappush(heap, (rank, prev_index))
        if (rank := ranks.get((merged, symbols[next_index]))) is not None:
            heappush(heap, (rank, left))
    return num_bytes - num_merges


class _TokenCountCache(dict):
    """Lazy cache of per-word token counts. Rotates when full, retaining one older generation."""

    def __init__(self, ranks: dict[tuple[str, str], int]) -> None:
        self.ranks, self.earlier = ranks, {}

    def __missing__(self, word: str) -> int:
        count = self.earlier.get(word) or count_bpe_tokens(
            word.encode().decode("latin-1"), self.ranks
        )
        if len(self) >= REMEMBERED_WORDS:
            self.earlier = dict(self)
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = count
        return count


class TokenCounter:
    def __init__(self, settings: dict) -> None:
        _validate_byte_level_bpe(settings)
        non_printable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        unicode_to_byte = {
            0x100 + offset: byte for offset, byte in enumerate(non_printable_bytes)
        }
        ranks = {}
        for rank, pair in enumerate(settings["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            ranks[left.translate(unicode_to_byte), right.translate(unicode_to_byte)] = (
                rank
            )
        self._counts = _TokenCountCache(ranks)
        added_tokens = sorted(
            (token["content"] for token in settings["added_tokens"]), key=len
        )
        self._added = regex.compile(
            "|".join(map(regex.escape, reversed(added_tokens))) or "(?!)"
        )
        self._too_new = _get_unsupported_characters()
        unsupported_chars = "".join(sorted(self._too_new)) or "!"
        fallback_pattern = regex.sub(
            r"\\p\{.\}",
            lambda match: f"[{match[0]}--[{unsupported_chars}]]",
            _PRETOKENIZE_PATTERN,
        )
        self._word = regex.compile(_PRETOKENIZE_PATTERN)
        self._older_word = regex.compile(fallback_pattern, regex.V1)

    def count(self, text: str) -> int:
        segments = self._added.split(text)
        return len(segments) - 1 + sum(map(self._count_plain, segments))

    def _count_plain(self, text: str) -> int:
        total = start = 0
        while start < len(text):
            end = _SAFE_SPLIT_PATTERN.search(
                text, min(start + _PART_CHARACTERS, len(text))
            ).start()
            chunk, start = text[start:end], end
            is_supported = chunk.isascii() or self._too_new.isdisjoint(chunk)
            words = (self._word if is_supported else self._older_word).findall(chunk)
            total += sum(map(self._counts.__getitem__, words))
        return total


@cache
def _get_unsupported_characters() -> frozenset[str]:
    """Return letters and digits from newer Unicode versions that ``tokenizers`` treats as symbols."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    characters = "".join(map(chr, range(sys.maxunicode + 1)))
    return frozenset(
        character
        for category_pattern, example in ((r"\p{L}", "a"), (r"\p{N}", "1"))
        for character in regex.findall(category_pattern, characters)
        if len(pre_tokenize(example + character)) > 1
    )


def _validate_byte_level_bpe(settings: dict) -> None:
    model = settings["model"]
    pre_tokenizer = settings.get("pre_tokenizer") or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or settings.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_model_options)
        or any(
            token.get(option)
            for token in settings["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers can be counted")
