"""Corpus table readers and column helpers shared by the operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, octet_length

from touchpoint.operators.lineage import materialize
from touchpoint.operators.sizing import broadcast_if_small, estimate_parse_tasks
from touchpoint.sources.folder import Folder, input_bytes, count_input_files

_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet((Folder(spark, source) / f"{name}.parquet").path)


def load_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read ``documents``, repartitioning a single row group so it is not processed by one task."""
    docs = read_table(spark, source, "documents")
    if (
        count_input_files(docs) > 1
        or (size_bytes := input_bytes(docs)) > _ROW_GROUP_BYTES
    ):
        return docs
    return docs.repartition(estimate_parse_tasks(spark, size_bytes), "doc_id")


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text"), lit("")).cast("binary")


def text_size() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("long")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize the unique-key side of a join whose other side may be skewed.

    Once materialized, its size is known and it is broadcast if small. Otherwise, both sides come
    directly from a shuffle, which lets adaptive query execution split the skewed partitions.
    """
    return broadcast_if_small(materialize(df))
