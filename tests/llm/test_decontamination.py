import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    assert_extra_columns_unchanged,
    collect_by_id,
    make_corpus,
    make_edge_case_corpus,
    get_physical_plan,
    generate_text,
)
from touchpoint.llm.decontamination import (
    BenchmarkIndex,
    drop_contaminated,
    with_benchmark_matches,
)
from touchpoint.llm.edit_distance import edit_distances

ITEMS_SCHEMA = "item_id long, text string"


def word_lists(min_size: int, max_size: int):
    return st.lists(
        st.sampled_from(["a", "b", "ab"]), min_size=min_size, max_size=max_size
    )


def reference_edit_distances(pattern: list[str], text: list[str]) -> list[int]:
    column = list(range(len(pattern) + 1))
    distances = []
    for word in text:
        previous, column = column, [0]
        for row, pattern_word in enumerate(pattern):
            column.append(
                min(
                    previous[row] + (pattern_word != word),
                    previous[row + 1] + 1,
                    column[row] + 1,
                )
            )
        distances.append(column[-1])
    return distances


@settings(deadline=None)
@given(word_lists(1, 80), word_lists(0, 120))
def test_bit_vector_edit_distances_match_reference(pattern, text):
    assert list(edit_distances(pattern, text)) == reference_edit_distances(
        pattern, text
    )


@settings(deadline=None)
@given(word_lists(1, 16), word_lists(1, 60), st.sampled_from([0, 0.25, 0.5]))
def test_index_lookup_matches_brute_force(item, text, error_rate):
    matches = BenchmarkIndex([(7, " ".join(item))], error_rate).find(" ".join(text))
    edits = min(reference_edit_distances(item, text))
    assert [match[:2] for match in matches] == (
        [(7, edits)] * (edits <= error_rate * len(item))
    )


def test_matches_items_within_max_edit_distance(spark):
    item = generate_text(1, 30).split()

    def substitute_words(count: int) -> str:
        positions = random.Random(count).sample(range(1, 29), count)
        return " ".join(
            "other" if i in positions else word for i, word in enumerate(item)
        )

    reformatted = "!!\n".join(item).upper()
    texts = [
        f"Some words: {variant}, and more"
        for variant in (reformatted, substitute_words(6), substitute_words(7))
    ]
    benchmark_df = spark.createDataFrame(
        [(5, " ".join(item)), (6, generate_text(4, 30))], ITEMS_SCHEMA
    )
    annotated_df = with_benchmark_matches(make_corpus(spark, texts), benchmark_df)
    actual = {
        doc_id: list(map(tuple, v))
        for doc_id, v in collect_by_id(annotated_df, "benchmark_matches").items()
    }
    end_offsets = [text.index(", and more") for text in texts]
    assert actual == {
        0: [(5, 0, 12, end_offsets[0])],
        1: [(5, 6, 12, end_offsets[1])],
        2: [],
    }

    clean_df = drop_contaminated(make_corpus(spark, texts), benchmark_df)
    assert [row.doc_id for row in clean_df.collect()] == [2]
    assert "Exchange" not in get_physical_plan(clean_df)


def test_matches_long_excerpts_but_not_short_phrases():
    item = generate_text(2, 200).split()
    index = BenchmarkIndex([(3, " ".join(item))], 0.2)

    def match_excerpts(length: int) -> set[tuple]:
        excerpts = (
            item[start : start + length] for start in range(len(item) - length + 1)
        )
        texts = (
            " ".join([generate_text(5, 30), *excerpt, generate_text(6, 30)])
            for excerpt in excerpts
        )
        return {tuple(match[:2] for match in index.find(text)) for text in texts}

    assert match_excerpts(42) == {((3, 0),)}
    assert match_excerpts(20) == {()}


def test_excerpt_matching_is_independent_of_start_offset():
    item = generate_text(2, 75).split()
    index = BenchmarkIndex([(3, " ".join(item))], 0.2)
    for length in range(22, 32):
        expected = [(3, max(28 - length, 0))] if length >= 23 else []
        for start in range(len(item) - length + 1):
            text = " ".join(["before", *item[start : start + length], "after"])
            assert [match[:2] for match in index.find(text)] == expected


@settings(deadline=None, max_examples=300)
@given(
    word_lists(1, 30),
    word_lists(1, 40),
    st.sampled_from([0, 0.25, 0.5, 0.75]),
    st.integers(2, 12),
)
def test_excerpt_lookup_matches_brute_force(item, text, error_rate, size):
    def distances_within_threshold(patterns: list[list[str]]) -> list[int]:
        distances = (
            (min(reference_edit_distances(pattern, text)), len(pattern))
            for pattern in patterns
        )
        return [edits for edits, length in distances if edits <= error_rate * length]

    excerpts = [item[start : start + size] for start in range(len(item) - size + 1)]
    edits = distances_within_threshold([item]) or distances_within_threshold(excerpts)
    matches = BenchmarkIndex([(7, " ".join(item))], error_rate, size).find(
        " ".join(text)
    )
    assert [match[:2] for match in matches] == ([(7, min(edits))] if edits else [])


def test_full_item_match_reports_full_span():
    item = generate_text(2, 200).split()
    text = " ".join([*item[:100], "other", *item[100:]])
    assert BenchmarkIndex([(3, " ".join(item))], 0.2).find(text) == [
        (3, 1, 0, len(text))
    ]


def test_unspaced_scripts_are_tokenized_by_character():
    index = BenchmarkIndex([(1, "一二三四五六七八九十")], 0.2)
    assert index.find("前言一二三四零六七八九十后记") == [(1, 1, 2, 12)]


def test_finds_matches_across_multiple_benchmark_blocks(spark):
    items = [(item_id, generate_text(item_id, 20)) for item_id in range(12)]
    docs = make_corpus(
        spark, [" ".join(text for _, text in items[start::2]) for start in (0, 1)]
    )
    annotated_df = with_benchmark_matches(
        docs, spark.createDataFrame(items, ITEMS_SCHEMA), block_bytes=500
    )
    assert collect_by_id(annotated_df, "benchmark_matches.item_id") == {
        0: list(range(0, 12, 2)),
        1: list(range(1, 12, 2)),
    }


def test_handles_edge_case_rows_and_items(spark):
    suffix = " ".join(generate_text(4, 60_000).split()[-20:])
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, suffix),
        (4, suffix),
        (None, generate_text(6, 80)),
    ]
    rows = with_benchmark_matches(
        make_edge_case_corpus(spark), spark.createDataFrame(items, ITEMS_SCHEMA)
    ).collect()
    actual = [
        (r.doc_id, m.item_id, m.end - len(r.text))
        for r in rows
        for m in r.benchmark_matches
    ]
    assert sorted(actual) == [(4, 4, 0), (6, None, 0), (6, None, 0)]
    assert_extra_columns_unchanged(rows)


def test_handles_empty_tables(spark):
    empty_benchmark_df, benchmark_df = (
        spark.createDataFrame(rows, ITEMS_SCHEMA) for rows in ([], [(1, "a b")])
    )
    assert (
        drop_contaminated(make_corpus(spark, ["a b", None]), empty_benchmark_df).count()
        == 2
    )
    assert with_benchmark_matches(make_corpus(spark, []), benchmark_df).collect() == []
