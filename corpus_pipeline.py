"""Pipeline that turns raw documents into training shards.

Each stage takes a SparkSession, the output of the previous stage, and the source table
directory. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from touchpoint.llm.corpus import load_documents, read_table
from touchpoint.llm.decontamination import drop_contaminated
from touchpoint.llm.mixing import mix_sources
from touchpoint.llm.near_duplicates import drop_near_duplicates
from touchpoint.llm.quality import (
    fit_quality_model,
    grades_from_labels,
    select_by_quality,
)
from touchpoint.llm.sharding import assign_shards
from touchpoint.operators.lineage import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic, low-quality and blank documents using a model trained on ``labels``."""
    grades_df = grades_from_labels(read_table(spark, sf_dir, "labels"))
    return select_by_quality(docs, fit_quality_model(docs, grades_df))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest document ID in each cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(docs, annotate=False)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a position in eight shards clustered by language, source and length."""
    return assign_shards(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("minhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = load_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
