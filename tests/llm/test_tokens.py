import json
import os
import sys
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    assert_extra_columns_unchanged,
    make_corpus,
    make_edge_case_corpus,
    generate_text,
)
from touchpoint.llm import tokens
from touchpoint.llm.tokens import TokenCounter, count_bpe_tokens, with_token_counts
from touchpoint.llm.vocabularies import get_tokenizer_path

NAME = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = ["<|endoftext|>", "'s", "'LL", "aa", "12", *" \n\x1c\x85\xa0a²é"]


def read_tokenizer_file(name: str) -> str:
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def counter() -> TokenCounter:
    return TokenCounter(json.loads(read_tokenizer_file(NAME)))


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_str(read_tokenizer_file(NAME))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    assert count_bpe_tokens("abc", {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 2
    assert count_bpe_tokens("aaa", {("a", "a"): 0, ("aa", "a"): 1}) == 1
    assert count_bpe_tokens("aaa", {("a", "a"): 0, ("a", "aa"): 1}) == 2


@settings(deadline=None)
@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=6)).map("".join)
)
def test_counts_match_reference_tokenizer(counter, library_count, text):
    assert counter.count(text) == library_count(text)


def test_character_classes_match_reference_tokenizer(counter, library_count):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, sys.maxunicode, 97),
    ]
    for start in range(0, len(code_points), 2000):
        text = "".join(
            f"{chr(code_point)}'s\n\n{chr(code_point)}"
            for code_point in code_points[start : start + 2000]
        )
        assert counter.count(text) == library_count(text), hex(code_points[start])


def test_cache_eviction_and_text_chunking_preserve_counts(
    counter, library_count, monkeypatch
):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 10)
    monkeypatch.setattr(tokens, "_PART_CHARACTERS", 7)
    text = generate_text(1, 500).replace("a ", "a's  \n\n ")
    assert counter.count(text) == library_count(text)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(json.loads(read_tokenizer_file("word_bpe_49k.json")))


def test_edge_case_rows(spark, library_count):
    rows = with_token_counts(
        make_edge_case_corpus(spark), get_tokenizer_path(NAME)
    ).collect()
    assert [row.n_tokens for row in rows] == [library_count(row.text) for row in rows]
    assert_extra_columns_unchanged(rows)


def test_empty_table(spark):
    assert (
        with_token_counts(make_corpus(spark, []), get_tokenizer_path(NAME)).collect()
        == []
    )
