from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_extra_columns_unchanged,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from touchpoint.llm.corpus import read_table
from touchpoint.operators.lineage import materialize

BENCHMARK_ITEM = generate_text(900, 30)


def write_source(spark, folder, documents: list, labels: list, items: list) -> str:
    tables = {
        "documents": with_conflicting_columns(
            spark.createDataFrame(documents, DOCUMENTS_SCHEMA)
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame(items, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    # The made-up word 'zorgle' is a placeholder for a toxic term.
    toxic = {
        doc_id: f"{generate_text(doc_id, 90)} zorgle" for doc_id in range(100, 130)
    }
    low_quality = {
        doc_id: generate_text(doc_id, 90).upper().replace(" ", "!! ")
        for doc_id in range(130, 160)
    }
    clean = {doc_id: generate_text(doc_id, 90) for doc_id in range(160, 260)}
    duplicates = {300: clean[160], 301: f"{clean[161]} more", 302: f"also {clean[161]}"}
    contaminated = {
        310: f"{generate_text(310, 40)} {BENCHMARK_ITEM} {generate_text(311, 20)}"
    }
    texts = toxic | low_quality | clean | duplicates | contaminated
    documents = [
        (k, t, "en", "books" if k % 10 == 0 else "web", len(t))
        for k, t in texts.items()
    ]
    labels = [
        (k, int(k not in low_quality), int(k in toxic))
        for k in range(100, 260)
        if k % 4
    ]
    source = write_source(spark, tmp_path, documents, labels, [(1, BENCHMARK_ITEM)])

    results = [read_table(spark, source, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], source)))
    assert all(df.dtypes == results[0].dtypes for df in results[:-1])
    _, filtered, deduplicated, decontaminated, mixed, sharded = (
        Counter(row.doc_id for row in df.collect()) for df in results
    )
    assert filtered == Counter([*clean, *duplicates, *contaminated])
    assert deduplicated == Counter([*clean, *contaminated])
    assert decontaminated == Counter([*clean])
    assert (
        set(mixed) < set(clean)
        and sum(mixed[doc_id] for doc_id in range(160, 260, 10)) > 15
    )
    assert sharded == mixed
    assert {row.shard for row in results[-1].collect()} == set(range(8))


@pytest.fixture(scope="module")
def odd_source(spark, tmp_path_factory) -> str:
    labels = [
        (None, None, None),
        (4, 1, 0),
        (5, 0, 0),
        (6, 1, 0),
        (7, 1, 0),
        (7, 1, None),
    ]
    items = [(None, None), (1, ""), (2, BENCHMARK_ITEM)]
    return write_source(
        spark, tmp_path_factory.mktemp("odd"), make_edge_case_rows(), labels, items
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, odd_source, name, stage):
    docs_df = read_table(spark, odd_source, "documents")
    result_df = stage(spark, docs_df, odd_source)
    assert result_df.columns[: len(docs_df.columns)] == docs_df.columns
    rows = result_df.collect()
    assert {row[: len(docs_df.columns)] for row in rows} <= set(docs_df.collect())
    assert_extra_columns_unchanged(rows)


def test_empty_tables_produce_no_shards(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_source(spark, tmp_path, [], [], []))
    assert result_df.collect() == [] and result_df.columns[-2:] == ["shard", "slot"]
