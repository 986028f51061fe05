import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pytest

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_extra_columns_unchanged,
    collect_by_id,
    make_corpus,
    make_edge_case_corpus,
    generate_text,
)
from touchpoint.llm.language import fit_language_model, with_language
from touchpoint.llm.segmentations import PART_BYTES, Lattice, PieceTrie

PIECES = PieceTrie(
    [b"ab", b"ba", b"aba", b"abab", b"bb", b" k", b"ka", b"sch", "é".encode()]
)
WORDS = [b"a", b"ababab", b"bbabba", b"\x00c\xff"]
PIECE_PROBABILITIES = (
    np.random.default_rng(1).dirichlet(np.ones(len(PIECES.pieces)), 2).T
)
SYLLABLES = {
    "xa": "ka lo mi ab".split(),
    "xb": "sch lo um ba".split(),
    "xc": "é mi ou".split(),
}


def iter_segmentations(word: bytes) -> Iterator[list[int]]:
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES.pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest] for rest in iter_segmentations(word[len(piece) :])
            )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 40, SYLLABLES[lang]), lang, "", 0)
        for lang in SYLLABLES
        for n in range(5)
    ]
    return fit_language_model(spark.createDataFrame(rows, DOCUMENTS_SCHEMA), PIECES)


def test_forward_pass_sums_over_all_segmentations():
    expected = [
        sum(
            PIECE_PROBABILITIES[piece_ids].prod(axis=0)
            for piece_ids in iter_segmentations(word)
        )
        for word in WORDS
    ]
    actual = Lattice(PIECES, WORDS).log_likelihoods(PIECES.scaled(PIECE_PROBABILITIES))
    assert actual == pytest.approx(np.log(expected))


def test_expected_counts_weight_segmentations_by_probability():
    expected = np.zeros(len(PIECES.pieces))
    word_counts = np.array([1, 2, 3, 4])
    for word, count in zip(WORDS, word_counts):
        segmentations = list(iter_segmentations(word))
        probabilities = np.array(
            [PIECE_PROBABILITIES[piece_ids, 0].prod() for piece_ids in segmentations]
        )
        for piece_ids, probability in zip(segmentations, probabilities):
            np.add.at(expected, piece_ids, count * probability / probabilities.sum())
    actual = Lattice(PIECES, WORDS).expected_counts(
        PIECES.scaled(PIECE_PROBABILITIES)[:, 0], word_counts
    )
    assert actual == pytest.approx(expected)


def test_scores_long_word_without_truncation_or_underflow():
    length = 1000 * PART_BYTES + 7
    probability = PIECE_PROBABILITIES[PIECES.pieces.index(b"z"), 0]
    actual = Lattice(PIECES, [b"z" * length]).log_likelihoods(
        PIECES.scaled(PIECE_PROBABILITIES)
    )
    assert actual[0, 0] == pytest.approx(length * math.log(probability))


def test_prediction_uses_full_text_and_ignores_label_and_case(spark, model):
    texts = [
        generate_text(90, 30, syllables).upper() for syllables in SYLLABLES.values()
    ]
    texts.append(
        f"{generate_text(91, 500, SYLLABLES['xa'])} {generate_text(92, 5000, SYLLABLES['xb'])}"
    )
    predictions = collect_by_id(
        with_language(make_corpus(spark, texts), model), "lang_pred"
    )
    assert predictions == {0: "xa", 1: "xb", 2: "xc", 3: "xb"}


def test_breaks_ties_alphabetically(spark):
    docs = spark.createDataFrame(
        [(1, "same", "xb", "", 0), (2, "same", "xa", "", 0)], DOCUMENTS_SCHEMA
    )
    predictions_df = with_language(docs, fit_language_model(docs, PIECES, passes=1))
    assert {(row.lang_pred, row.lang_score) for row in predictions_df.collect()} == {
        ("xa", 0.5)
    }


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_corpus(spark)
    rows = with_language(docs, fit_language_model(docs, PIECES, passes=1)).collect()
    undetermined = [
        (row.doc_id, row.lang_score) for row in rows if row.lang_pred == "und"
    ]
    assert Counter(undetermined) == Counter([(None, 0), (1, 0), (2, 0), (3, 0)])
    assert [row.lang_pred for row in rows if row.doc_id in (4, 5)] == ["en", "fr"]
    assert all(0 <= row.lang_score <= 1 for row in rows)
    assert_extra_columns_unchanged(rows)


def test_handles_empty_tables(spark, model):
    assert with_language(make_corpus(spark, []), model).collect() == []
    empty_model = fit_language_model(make_corpus(spark, []), PIECES, passes=1)
    assert collect_by_id(
        with_language(make_corpus(spark, ["text"]), empty_model), "lang_pred"
    ) == {0: "und"}
