import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    assert_extra_columns_unchanged,
    make_corpus,
    make_edge_case_corpus,
    generate_text,
    brute_force_repeats,
)
from touchpoint.llm.anchors import AnchorSelector, hash_seeds, seed_length
from touchpoint.llm.repeats import (
    _ShuffleStage,
    _build_sorted_runs,
    remove_repeated_substrings,
)
from touchpoint.llm.suffix_runs import Run, merge

short_strings = st.lists(
    st.text("ab\x00", max_size=9).map(str.encode), min_size=1, max_size=12
)


def make_run(strings: list[bytes]) -> Run:
    order = sorted(range(len(strings)), key=strings.__getitem__)
    locations = np.array(
        [[len(string), -(2**63), index] for index, string in enumerate(strings)]
    )
    return Run.of(order, strings, [string[::-1] for string in strings], locations)


def assert_matches_brute_force(rows: list, window: int) -> None:
    expected = brute_force_repeats([(row.text or "").encode() for row in rows], window)
    assert [
        (list(map(tuple, r.removed_spans)), bytes(r.kept_bytes)) for r in rows
    ] == expected
    assert [row.kept_text for row in rows] == [
        kept_bytes.decode(errors="ignore") for _, kept_bytes in expected
    ]


@settings(deadline=None)
@given(st.lists(short_strings, min_size=1, max_size=9))
def test_merged_runs_are_sorted_with_correct_lcps(groups):
    merged = merge([Run.decode(**make_run(strings).encode()) for strings in groups])
    expected = sorted(string for strings in groups for string in strings)
    assert merged.suffixes == expected
    assert merged.lcps == [
        len(os.path.commonprefix(p)) for p in zip([b"", *expected], expected)
    ]
    assert merged.leads == [string[::-1] for string in expected]
    assert merged.places[:, :2].tolist() == [
        [len(string), -(2**63)] for string in expected
    ]


def test_windows_overlapping_frequent_passage_avoid_frequent_anchors():
    passage = generate_text(1, 25).encode()
    seed_len = seed_length(200)
    frequent_hashes = hash_seeds(
        passage, slice(len(passage) - seed_len + 1), seed_len
    ).view(np.int64)
    texts = [
        generate_text(i, 60).encode() + passage + generate_text(-i, 60).encode()
        for i in range(2, 60)
    ]
    data = b"".join(texts)
    offsets = np.cumsum([0, *map(len, texts)])
    spans = np.concatenate(
        list(AnchorSelector.avoiding(frequent_hashes, 200).stretches(data, offsets))
    )
    assert not any(
        data[anchor : anchor + seed_len] in passage for anchor in spans[:, 2]
    )
    assert (spans[:, 3] - spans[:, 1] - 199).sum() == sum(len(t) - 199 for t in texts)


def test_removes_overlapping_excerpts_at_exact_byte_offsets(spark):
    rng = random.Random(1)
    original = generate_text(1, 300).replace("a", "ä")

    def sample_excerpt() -> str:
        start = rng.randrange(len(original) - 150)
        return original[start : start + rng.randint(150, 260)]

    texts = [
        generate_text(seed, rng.randrange(30)) + sample_excerpt() + sample_excerpt()
        for seed in range(2, 40)
    ]
    texts += [
        f"{delimiter}{generate_text(50, 60)[:size]}{delimiter}"
        for size in (199,)
        for delimiter in "<>"
    ]
    texts += [
        f"{delimiter}{generate_text(51, 60)[:size]}{delimiter}"
        for size in (200,)
        for delimiter in "<>"
    ]
    texts += [
        "x" * 200,
        "y" * 201,
        "ab" * 300,
        generate_text(52, 99)[:120],
        generate_text(52, 99)[120:240],
    ]
    texts += [generate_text(52, 99)]
    rows = (
        remove_repeated_substrings(make_corpus(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert_matches_brute_force(rows, 200)
    assert [len(row.removed_spans) for row in rows[38:]] == [
        0,
        0,
        1,
        1,
        0,
        1,
        1,
        0,
        0,
        0,
    ]


@pytest.mark.parametrize(
    "window, shape",
    [(8, {}), (14, {"run_suffixes": 5}), (17, {"bucket_bytes": 100, "fan_out": 5})],
)
def test_matches_brute_force_across_sort_configurations(spark, window, shape):
    rng = random.Random(window)
    texts = ["".join(rng.choices("ab", k=rng.randrange(200))) for _ in range(40)]
    texts += texts[:3] * 5
    assert_matches_brute_force(
        remove_repeated_substrings(
            make_corpus(spark, texts), window, **shape
        ).collect(),
        window,
    )


def test_retried_task_writes_same_blocks_regardless_of_row_order(spark):
    rows = [
        (doc_id, doc_id % 4, generate_text(doc_id % 4, 90).encode())
        for doc_id in range(12)
    ]
    selector_broadcast = spark.sparkContext.broadcast(
        AnchorSelector.avoiding(np.arange(0), 200)
    )

    def build_blocks(input_rows: list) -> list:
        texts_df = spark.createDataFrame(
            input_rows, "doc_id long, digest long, content binary"
        )
        return _build_sorted_runs(
            texts_df.coalesce(1), selector_broadcast, _ShuffleStage(24, 4, 1), 1000
        ).collect()

    assert build_blocks(rows) == build_blocks(rows[::-1])


def test_edge_case_rows(spark):
    rows = remove_repeated_substrings(make_edge_case_corpus(spark)).collect()
    assert len(rows) == make_edge_case_corpus(spark).count()
    assert_matches_brute_force(rows, 200)
    assert_extra_columns_unchanged(rows)


@pytest.mark.parametrize("texts", [[], [None, "", "short"]])
def test_empty_table_or_texts_shorter_than_window(spark, texts):
    rows = (
        remove_repeated_substrings(make_corpus(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept_text for row in rows] == [text or "" for text in texts]
