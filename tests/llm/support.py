"""Small test corpora and helpers. All text in this directory is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use internally for temporary columns.
CONFLICTING_COLUMN_NAMES = (
    "owner digest found content plan rate size weight tie KEY section rank value count id node "
    "bucket tile member component features grade fingerprint row"
).split()

_SYLLABLES = "ka lo mi ne su ta ri po ve du an el or is um".split()


def generate_text(
    seed: int, num_words: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_corpus(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and long texts, and duplicate rows and IDs."""
    duplicate_row = (6, generate_text(6, 80), "en", "web", 500)
    return [
        (None, None, None, None, None),
        (None, generate_text(0, 60), "en", "web", 400),
        (1, None, "en", "web", 0),
        (2, "", "de", None, 0),
        (3, " \n\t?! 42 ", None, "books", 9),
        (4, generate_text(4, 60_000), "en", "books", 360_000),
        (5, "é" * 70_000, "fr", "books", None),
        duplicate_row,
        duplicate_row,
        (7, generate_text(7, 50), "en", "web", 300),
        (7, generate_text(8, 50), "en", "web", 300),
        (-8, "a\x00b 😀 中文", "en", "web", 8),
    ]


def make_edge_case_corpus(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(
        spark.createDataFrame(make_edge_case_rows(), DOCUMENTS_SCHEMA)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMN_NAMES, "with.dot"]}
    )


def assert_extra_columns_unchanged(rows: Sequence) -> None:
    assert rows
    assert all(
        row[name] == name
        for row in rows
        for name in [*CONFLICTING_COLUMN_NAMES, "with.dot"]
    )


def collect_by_id(df: DataFrame, column: str, id_column: str = "doc_id") -> dict:
    return dict(df.select(id_column, column).collect())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def brute_force_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node in ``range(num_nodes)`` to the lowest node ID in its connected component."""
    components = dict(enumerate(range(num_nodes)))
    for left, right in edges:
        low, high = sorted((components[left], components[right]))
        if low != high:
            components = {
                node: low if label == high else label
                for node, label in components.items()
            }
    return components


def brute_force_repeats(texts: list[bytes], window: int) -> list[tuple[list, bytes]]:
    """Return each text's duplicate spans and remaining bytes by counting every sliding window."""
    window_counts = Counter(
        t[i : i + window] for t in texts for i in range(len(t) - window + 1)
    )
    results = []
    for text in texts:
        is_duplicate = np.zeros(len(text), bool)
        for i in range(len(text) - window + 1):
            if window_counts[text[i : i + window]] > 1:
                is_duplicate[i : i + window] = True
        runs = [
            list(run)
            for flag, run in groupby(range(len(text)), is_duplicate.__getitem__)
            if flag
        ]
        remaining_bytes = np.frombuffer(text, np.uint8)[~is_duplicate].tobytes()
        results.append(([(run[0], run[-1] + 1) for run in runs], remaining_bytes))
    return results
