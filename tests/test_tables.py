"""Tests for table writes: overwrite scope, upserts, atomicity and concurrency."""

from dataclasses import replace
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from tests.awkward import SPECIAL_CHARS_GAME_CODE, EDGE_CASE_TEXTS
from tests.support import timestamp_at, day, collect_sorted_rows
from touchpoint.parallel import run_concurrently
from touchpoint.scope import Scope
from touchpoint.sources.folder import Folder
from touchpoint.sources.formats import CSV
from touchpoint.sources.keyed_table import ConcurrentUpdateError, KeyedTable
from touchpoint.sources.partitioned_table import PartitionedTable
from touchpoint.sources.schema import Schema

SCHEMA = Schema("game_code string, id int, day date, note string")
KEYED_TABLE = KeyedTable("keyed", SCHEMA, ("game_code", "id"), "day")
PARTITIONED_TABLE = PartitionedTable("by_day", SCHEMA, ("game_code", "day"), "day")


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCHEMA.ddl)


def with_failing_column(df):
    return df.withColumn("note", raise_error(col("note")).cast("string"))


@pytest.mark.parametrize("table", [KEYED_TABLE, PARTITIONED_TABLE])
def test_missing_table_reads_as_empty(store, table):
    assert not table.exists(store)
    assert table.read(store).dtypes == list(SCHEMA.types.items())
    assert table.read(store).count() == 0


def test_replace_preserves_rows_outside_scope(store, frame):
    other_rows = [("a", 1, day(0), "x"), (SPECIAL_CHARS_GAME_CODE, 2, day(1), "x")]
    PARTITIONED_TABLE.replace(
        store, frame(*other_rows, (SPECIAL_CHARS_GAME_CODE, 3, day(0), "old"))
    )
    for _ in range(2):
        new_df = frame((SPECIAL_CHARS_GAME_CODE, 4, day(0), "new"))
        PARTITIONED_TABLE.replace(
            store, new_df, Scope.on(day(0), game_code=SPECIAL_CHARS_GAME_CODE)
        )
        assert collect_sorted_rows(PARTITIONED_TABLE.read(store)) == [
            *other_rows,
            (SPECIAL_CHARS_GAME_CODE, 4, day(0), "new"),
        ]


def test_replace_with_empty_input_clears_scope(store, frame):
    PARTITIONED_TABLE.replace(
        store,
        frame(
            (SPECIAL_CHARS_GAME_CODE, 1, day(0), ""),
            ("", 2, day(0), ""),
            ("a", 3, day(1), ""),
        ),
    )
    PARTITIONED_TABLE.replace(store, frame(), Scope.on(day(0)))
    assert collect_sorted_rows(PARTITIONED_TABLE.read(store), "id") == [(3,)]


def test_replace_supports_scope_narrower_than_partition(store, frame):
    PARTITIONED_TABLE.replace(
        store,
        frame(("a", 1, day(0), "ios"), ("a", 2, day(0), "pc"), ("a", 3, day(0), None)),
    )
    PARTITIONED_TABLE.replace(
        store, frame(("a", 4, day(0), "ios")), Scope.on(day(0), note="ios")
    )
    assert collect_sorted_rows(PARTITIONED_TABLE.read(store), "id") == [
        (2,),
        (3,),
        (4,),
    ]


def test_csv_round_trip_preserves_values(spark, store):
    schema = Schema(
        "id int, text string, time timestamp_ntz, amount double, game_code string"
    )
    table = PartitionedTable("csv", schema, ("game_code",), file_format=CSV)
    texts = [*EDGE_CASE_TEXTS, '"', "\r", "\n", "null", "x" * 100_000]
    rows = [
        (n, text, timestamp_at(6, hours=2, microseconds=n), n / 3, "007")
        for n, text in enumerate(texts)
    ]
    table.replace(store, spark.createDataFrame(rows, schema.ddl))
    assert collect_sorted_rows(table.read(store)) == rows


@pytest.mark.parametrize(
    "write",
    [KEYED_TABLE.merge, KEYED_TABLE.reload, PARTITIONED_TABLE.replace],
    ids=["merge", "reload", "replace"],
)
def test_failed_write_preserves_existing_data(store, frame, write):
    write(store, frame(("a", 1, day(0), "good")))
    with pytest.raises(Exception, match="made to fail"):
        write(store, with_failing_column(frame(("a", 1, day(0), "made to fail"))))
    assert collect_sorted_rows(write.__self__.read(store), "note") == [("good",)]


def test_failure_before_commit_leaves_table_unchanged(store, frame, monkeypatch):
    KEYED_TABLE.merge(store, frame(("a", 1, day(0), "good")))

    def fail_commit(*_):
        raise PySparkException("stopped")

    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        patch.setattr(Folder, "create_text", fail_commit)
        KEYED_TABLE.merge(store, frame(("a", 1, day(0), "new")))
    assert collect_sorted_rows(KEYED_TABLE.read(store), "note") == [("good",)]
    KEYED_TABLE.merge(store, frame(("a", 1, day(0), "new")))
    assert collect_sorted_rows(KEYED_TABLE.read(store), "note") == [("new",)]


def test_corrupt_table_raises_instead_of_being_reinitialized(store, frame):
    KEYED_TABLE.merge(store, frame(("a", 1, day(0), "good")))
    # Simulate a corrupt version file.
    Path(store.path, "keyed/versions/00000002.json").write_text("{")
    with pytest.raises(ValueError):
        KEYED_TABLE.merge(store, frame(("a", 2, day(0), "new")))


def test_merge_rewrites_only_affected_partitions(store, frame):
    KEYED_TABLE.merge(
        store, frame(*(("a", week, day(7 * week), "old") for week in range(4)))
    )
    previous_writes = KEYED_TABLE.version(store).writes
    snapshot_df = KEYED_TABLE.read(store)
    KEYED_TABLE.merge(store, frame(("a", 0, day(21), "moved")))
    unchanged_partitions = {
        partition
        for partition, write in KEYED_TABLE.version(store).writes.items()
        if previous_writes[partition] == write
    }
    assert unchanged_partitions == {
        f"game_code=a/week={day(7)}",
        f"game_code=a/week={day(14)}",
    }
    assert collect_sorted_rows(KEYED_TABLE.read(store), "id", "note") == [
        (0, "moved"),
        (1, "old"),
        (2, "old"),
        (3, "old"),
    ]
    assert collect_sorted_rows(snapshot_df, "note") == [("old",)] * 4
    assert len(KEYED_TABLE.superseded_folders(store)) == 2


@pytest.mark.parametrize("game", ["a", "", SPECIAL_CHARS_GAME_CODE])
def test_reload_replaces_target_game_only(store, frame, game):
    KEYED_TABLE.merge(
        store,
        frame((game, 1, day(0), ""), (game, 2, None, ""), ("other", 3, day(0), "")),
    )
    KEYED_TABLE.reload(store, frame((game, 4, day(30), "")), [game])
    assert collect_sorted_rows(KEYED_TABLE.read(store), "id") == [(3,), (4,)]


def test_rows_are_stored_in_key_order(store, frame):
    KEYED_TABLE.merge(
        store, frame(*(("a", 37 * n % 101, day(n % 7), "") for n in range(101)))
    )
    (path,) = Path(store.path).rglob("*.parquet")
    assert pq.ParquetFile(path).read()["id"].to_pylist() == list(range(101))


def test_concurrent_merges_for_different_games_succeed(spark, store, frame):
    games = ["a", "b", "c", "d"]
    run_concurrently(
        spark,
        *(
            partial(KEYED_TABLE.merge, store, frame((game, 1, day(0), "")))
            for game in games
        ),
    )
    assert collect_sorted_rows(KEYED_TABLE.read(store), "game_code") == [
        (game,) for game in games
    ]


def test_conflicting_merge_raises_instead_of_losing_update(store, frame):
    KEYED_TABLE.merge(store, frame(("a", 1, day(0), "")))

    def get_precedence_after_concurrent_merge():
        KEYED_TABLE.merge(store, frame(("a", 2, day(0), "")))
        return KEYED_TABLE.precedence()

    conflicting_table = replace(
        KEYED_TABLE, precedence=get_precedence_after_concurrent_merge
    )
    with pytest.raises(ConcurrentUpdateError):
        conflicting_table.merge(store, frame(("a", 3, day(0), "")))
    assert collect_sorted_rows(KEYED_TABLE.read(store), "id") == [(1,), (2,)]


_BATCH_STRATEGY = st.dictionaries(
    st.tuples(st.sampled_from(["a", ""]), st.integers(0, 2)),
    st.sampled_from([None, day(0), day(9)]),
)


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(loads=st.lists(_BATCH_STRATEGY, min_size=2, max_size=3))
def test_merge_upserts_by_key(spark, tmp_path_factory, frame, loads):
    store = Folder(spark, str(tmp_path_factory.mktemp("merges")))
    expected = {}
    for batch_id, batch in enumerate(loads):
        rows = {key: (*key, row_date, str(batch_id)) for key, row_date in batch.items()}
        KEYED_TABLE.merge(store, frame(*rows.values()))
        expected |= rows
    assert set(collect_sorted_rows(KEYED_TABLE.read(store))) == set(expected.values())
    assert KEYED_TABLE.read(store).count() == len(expected)
