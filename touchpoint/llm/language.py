"""Language identification with one unigram model per language over a public subword vocabulary.

A text's likelihood under a language is the sum over all its segmentations (see ``segmentations``).
Words are lowercased runs of letters with a leading space, and pieces never cross word boundaries.
The likelihood therefore factorizes over words, and a repeated word is segmented only once.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from touchpoint.llm.corpus import unique_column_name
from touchpoint.llm.segmentations import Lattice, PieceTrie
from touchpoint.llm.words import LETTERS, normalize_text
from touchpoint.llm.workers import Batches, map_batches, slice_by_bytes, make_text_udf
from touchpoint.operators.lineage import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_DEFAULT_PREDICTION = (UNDETERMINED, 0.0)
# Fraction of each language's probability mass spread uniformly, so no piece has zero probability.
_SMOOTHING = 1e-3
_SLICE_BYTES = 4 << 20
_LATTICE_CELLS = 1 << 17


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``probabilities`` has shape (vocabulary pieces, languages)."""

    vocabulary: PieceTrie
    languages: list[str]
    priors: np.ndarray
    probabilities: np.ndarray

    def identify(self, texts: list[str]) -> list[tuple[str, float]]:
        words, word_indices, text_indices = _index_words(texts)
        if not (self.languages and len(words)):
            return [_DEFAULT_PREDICTION] * len(texts)
        scaled_probs = self.vocabulary.scaled(self.probabilities)
        lattices = _build_lattices(self.vocabulary, words, len(self.languages))
        word_log_probs = np.concatenate(
            [lattice.log_likelihoods(scaled_probs) for lattice, _ in lattices]
        )
        text_log_probs = [
            np.bincount(text_indices, column.take(word_indices), len(texts))
            for column in word_log_probs.T
        ]
        log_joint = np.column_stack(text_log_probs) + np.log(self.priors)
        posteriors = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        return [
            (
                (self.languages[lang_id], posterior)
                if any(map(str.isalpha, text))
                else _DEFAULT_PREDICTION
            )
            for text, lang_id, posterior in zip(
                texts, log_joint.argmax(axis=1), posteriors
            )
        ]


def fit_language_model(
    docs: DataFrame, vocabulary: PieceTrie, passes: int = 3
) -> LanguageModel:
    """Fit a model on the ``text`` of rows with a non-null ``lang``, treating null text as empty.

    The corpus is read once to count words. Each of the ``passes`` of expectation-maximization
    then runs over the distinct words, and only piece counts are collected to update the model.
    """
    labeled_docs = docs.select("lang", "text").filter("lang IS NOT NULL")
    lang_counts = (
        labeled_docs.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = [name for name, _ in lang_counts]
    doc_counts = np.array([count for _, count in lang_counts])
    word_counts = materialize(_count_words(labeled_docs.dropna(), languages))
    trie_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)
    uniform_prob = 1 / len(vocabulary.pieces)
    probabilities = np.full((len(vocabulary.pieces), len(languages)), uniform_prob)
    for _ in range(passes):
        counts = _compute_expected_counts(
            word_counts, trie_bc, vocabulary.scaled(probabilities)
        )
        frequencies = counts / np.maximum(counts.sum(axis=0), 1)
        probabilities = (1 - _SMOOTHING) * frequencies + _SMOOTHING * uniform_prob
    return LanguageModel(
        vocabulary, languages, doc_counts / doc_counts.sum(), probabilities
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each text's most likely language, ``lang_pred``, and its probability, ``lang_score``.

    The result is 'und' with a score of 0 if the text is null or has no letters, or if the model has
    no languages. Ties go to the first language in sort order. The prediction is based on the full
    text and uses no other column.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    identify_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: model_bc.value.identify(texts),
        "lang string, score double",
        _SLICE_BYTES,
    )
    prediction_col = unique_column_name(docs, "guess")
    output_cols = {
        "lang_pred": col(prediction_col)["lang"],
        "lang_score": col(prediction_col)["score"],
    }
    return (
        docs.withColumn(prediction_col, identify_udf("text"))
        .withColumns(output_cols)
        .drop(prediction_col)
    )


def _index_words(texts: list[str]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, plus the word index and text index of each occurrence."""
    normalized = [normalize_text(text, LETTERS).strip() or None for text in texts]
    word_lists = pc.ascii_split_whitespace(pa.array(normalized, pa.large_string()))
    encoded = word_lists.flatten().dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        word_lists.value_parent_indices().to_numpy(),
    )


def _build_lattices(
    trie: PieceTrie, words: pa.Array, num_models: int
) -> Iterator[tuple[Lattice, slice]]:
    chunk_size = _LATTICE_CELLS // max(num_models, 4)
    for start in range(0, len(words), chunk_size):
        chunk = slice(start, start + chunk_size)
        word_bytes = words[chunk].cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        yield Lattice(trie, [b" " + word for word in word_bytes]), chunk


def _split_by_language(
    batch: pa.RecordBatch,
) -> Iterator[tuple[object, pa.RecordBatch]]:
    for language in batch["lang"].unique():
        yield language.as_py(), batch.filter(pc.equal(batch["lang"], language))


def _count_words(labeled_docs: DataFrame, languages: list[str]) -> DataFrame:
    def count_batch_words(batches: Batches) -> Batches:
        for language, rows in (
            group for batch in batches for group in _split_by_language(batch)
        ):
            for chunk in slice_by_bytes(rows["text"], _SLICE_BYTES):
                words, word_indices, _ = _index_words(rows["text"][chunk].to_pylist())
                lang_ids = np.full(len(words), languages.index(language), np.int32)
                columns = [lang_ids, words.cast(pa.string()), np.bincount(word_indices)]
                yield pa.record_batch(columns, ["lang", "word", "count"])

    partial_counts = map_batches(
        labeled_docs, count_batch_words, "lang int, word string, count long"
    )
    return partial_counts.groupBy("lang", "word").agg(F.sum("count").alias("count"))


def _compute_expected_counts(
    word_counts: DataFrame, trie_bc: Broadcast, scaled_probs: np.ndarray
) -> np.ndarray:
    probs_bc = word_counts.sparkSession.sparkContext.broadcast(
        np.ascontiguousarray(scaled_probs.T)
    )

    def run_e_step(batches: Batches) -> Batches:
        counts = np.zeros_like(probs_bc.value)
        for lang_id, rows in (
            group for batch in batches for group in _split_by_language(batch)
        ):
            for lattice, chunk in _build_lattices(trie_bc.value, rows["word"], 1):
                occurrences = rows["count"][chunk].to_numpy()
                counts[lang_id] += lattice.expected_counts(
                    probs_bc.value[lang_id], occurrences
                )
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "count": counts.flat[nonzero_indices]}
        )

    partial_counts = map_batches(word_counts, run_e_step, "cell long, count double")
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(scaled_probs.T.shape)
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return counts.T
