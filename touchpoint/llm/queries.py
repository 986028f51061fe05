"""Queries that run each corpus operator on a full source table with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_min, col, crc32, lit, octet_length, sha2, size

from touchpoint.llm.corpus import load_documents, read_table, text_bytes, text_size
from touchpoint.llm.decontamination import with_benchmark_matches
from touchpoint.llm.language import fit_language_model, with_language
from touchpoint.llm.licenses import with_licenses
from touchpoint.llm.mixing import mix_sources
from touchpoint.llm.near_duplicates import with_duplicate_clusters
from touchpoint.llm.quality import fit_quality_model, grades_from_labels, with_quality
from touchpoint.llm.repeats import remove_repeated_substrings
from touchpoint.llm.segmentations import PieceTrie
from touchpoint.llm.sharding import DIMENSIONS, assign_shards
from touchpoint.llm.similar_vectors import with_vector_components
from touchpoint.llm.tokens import with_token_counts
from touchpoint.llm.vocabularies import read_vocabulary_file, get_tokenizer_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and summarise the result for each document."""
    cleaned = remove_repeated_substrings(load_documents(spark, source))
    return cleaned.select(
        "doc_id",
        text_size().alias("n_bytes"),
        (text_size() - octet_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's contamination flag, benchmark matches and minimum edit distance."""
    docs = load_documents(spark, source)
    benchmark = read_table(spark, source, "benchmark")
    matches = col("benchmark_matches")
    return with_benchmark_matches(docs, benchmark).select(
        "doc_id",
        (size(matches) > 0).alias("contaminated"),
        size(matches).cast("long").alias("n_items"),
        matches["item_id"].alias("item_ids"),
        array_min(matches["edits"]).alias("fewest_edits"),
    )


def language_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language with a model trained using a deterministic 25% holdout."""
    docs = load_documents(spark, source)
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    trie = PieceTrie.from_ranks(
        read_vocabulary_file(spark, get_tokenizer_path(LANGUAGE_VOCABULARY))
    )
    return with_language(
        docs, fit_language_model(docs.filter(~is_held_out), trie)
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    docs = load_documents(spark, source)
    return with_token_counts(docs, get_tokenizer_path(COUNTING_TOKENIZER)).select(
        "doc_id",
        text_size().alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def source_mixture(spark: SparkSession, source: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, source, "documents"))


def shard_assignment(spark: SparkSession, source: str) -> DataFrame:
    """Assign documents to eight shards of equal row count, with each one's size and checksum."""
    doc_metadata = read_table(spark, source, "documents").select(
        "doc_id",
        *DIMENSIONS,
        (text_size() + 1).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
    )
    return assign_shards(doc_metadata).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def embedding_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each vector's match count at cosine similarity >= 0.95, component and ``kept`` flag."""
    clustered = with_vector_components(read_table(spark, source, "embeddings"))
    return clustered.select("vec_id", "n_links", "component_id", "kept")


def text_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and its ``kept`` flag."""
    clustered = with_duplicate_clusters(load_documents(spark, source))
    return clustered.select("doc_id", "class_id", "kept")


def license_findings(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's declared licenses, their most restrictive terms and all notices."""
    scanned = with_licenses(load_documents(spark, source))
    return scanned.select("doc_id", "licenses", "license_terms", "license_notices")


def quality_grades(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's expected grade, from 0 (toxic) to 2 (clean), and its ``keep`` flag."""
    docs = load_documents(spark, source)
    model = fit_quality_model(
        docs, grades_from_labels(read_table(spark, source, "labels"))
    )
    return with_quality(docs, model).select(
        "doc_id", "quality_score", "expected_grade", "tail_probability", "keep"
    )
