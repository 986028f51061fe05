"""Compare queries with their brute-force SQL definitions, which check every window and pair."""

import math

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import generate_text
from tests.support import assert_same_rows, collect_sorted_rows, sample
from touchpoint.definitions import load_definition
from touchpoint.llm.queries import embedding_duplicates, repeated_passages

TABLES = {repeated_passages: "documents", embedding_duplicates: "embeddings"}


@pytest.fixture(scope="module")
def odd_source(tmp_path_factory) -> str:
    # The two accented letters share their first UTF-8 byte, so the duplicate span ends mid-character.
    passage = generate_text(1, 60)
    texts = [
        None,
        "",
        f"{passage}é",
        f"{passage}è",
        "a" * 200,
        "b" * 201,
        "c" * 199,
        "c" * 199,
    ]
    invalid_vectors = [None, [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 0.0]]
    unit_vectors = [
        [math.cos(angle), math.sin(angle)] for angle in (0.6, 0.0, 0.3, 0.3, 1.0)
    ]
    vectors = [*invalid_vectors, *invalid_vectors, *unit_vectors, [1.0, 0.0, 0.0]]
    source_dir = tmp_path_factory.mktemp("odd")
    documents = pa.table({"doc_id": list(range(len(texts))), "text": texts})
    embeddings = pa.table({"vec_id": list(range(len(vectors))), "embedding": vectors})
    pq.write_table(documents, source_dir / "documents.parquet")
    pq.write_table(embeddings, source_dir / "embeddings.parquet")
    return str(source_dir)


@pytest.mark.parametrize("query", TABLES)
@pytest.mark.parametrize("inputs", ["sample", "odd"])
def test_corpus_query_matches_sql_definition(spark, odd_source, query, inputs):
    source = odd_source if inputs == "odd" else sample("sf0.01")
    table = TABLES[query]
    with duckdb.connect() as connection:
        connection.read_parquet(f"{source}/{table}.parquet").create_view(table)
        reference = connection.sql(load_definition(query.__name__))
        expected_columns = reference.columns
        expected_rows = reference.fetchall()
    actual_df = query(spark, source)
    assert actual_df.columns == expected_columns
    assert_same_rows(collect_sorted_rows(actual_df), expected_rows)
