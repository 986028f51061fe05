"""Check query results on sample data against independent reference implementations."""

import os
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.support import brute_force_repeats
from tests.support import read_source, sample
from touchpoint.llm import queries


@pytest.fixture(scope="module")
def source() -> str:
    return sample("sf0.01")


@pytest.fixture(scope="module")
def documents(source) -> list[dict]:
    return sorted(read_source(source, "documents"), key=lambda row: row["doc_id"])


def collect_sorted(df) -> list:
    return sorted(df.collect(), key=lambda row: row[0])


def test_repeated_passages(spark):
    texts = [
        row["text"].encode() for row in read_source(sample("sf0.001"), "documents")
    ]
    expected = [
        (
            len(text),
            len(text) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for text, (spans, kept_bytes) in zip(texts, brute_force_repeats(texts, 200))
    ]
    actual = queries.repeated_passages(spark, sample("sf0.001")).collect()
    assert Counter(row[1:] for row in actual) == Counter(expected)


def test_benchmark_contamination(spark, source, documents):
    items = read_source(source, "benchmark")
    expected = [
        sorted(
            item["item_id"]
            for item in items
            if item["text"].lower() in row["text"].lower()
        )
        for row in documents
    ]
    rows = collect_sorted(queries.benchmark_contamination(spark, source))
    assert any(expected) and [row.item_ids for row in rows] == expected


def test_language_predictions(spark, source, documents):
    rows = collect_sorted(queries.language_predictions(spark, source))
    assert [r.held_out for r in rows] == [
        crc32(b"%d" % r.doc_id) % 4 == 2 for r in rows
    ]
    assert (
        np.mean(
            [r.lang_pred == d["lang"] for r, d in zip(rows, documents) if r.held_out]
        )
        > 0.97
    )


def test_token_counts(spark, source, documents):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.COUNTING_TOKENIZER}"
    )
    texts = [row["text"] for row in documents]
    counts = [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]
    expected = [
        (len(text.encode()), count, count > 1024) for text, count in zip(texts, counts)
    ]
    assert [
        row[1:] for row in collect_sorted(queries.token_counts(spark, source))
    ] == expected


def test_shard_assignment(spark, source, documents):
    rows = collect_sorted(queries.shard_assignment(spark, source))
    contents = [row["text"].encode() for row in documents]
    assert [(r.size, r.text_crc32) for r in rows] == [
        (len(c) + 1, crc32(c)) for c in contents
    ]
    counts = Counter(row.shard for row in rows)
    assert len(counts) == 8 and max(counts.values()) - min(counts.values()) <= 1


def test_license_findings(spark, source, documents):
    keywords = {
        "Apache-2.0": "apache license",
        "CC-BY-NC-4.0": "cc by-nc",
        "GPL-3.0": "gnu general",
        "LicenseRef-All-Rights-Reserved": "rights reserved",
        "MIT": "mit license",
    }
    expected = [
        [spdx_id for spdx_id in keywords if keywords[spdx_id] in row["text"].lower()]
        for row in documents
    ]
    assert [
        row.licenses for row in collect_sorted(queries.license_findings(spark, source))
    ] == expected
