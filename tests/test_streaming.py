"""Tests for streaming jobs: restarts, late-arriving files and skewed join keys."""

import os
import random
from pathlib import Path

import pytest
from tests.support import (
    assert_matches_reference_sql,
    timestamp_at,
    day,
    read_source,
    collect_sorted_rows,
    write_table,
)
from touchpoint.sources.raw import APP_EVENTS
from touchpoint.streaming import app_events


def write_half_to_inbox(source: str, inbox: Path, tables, half_index: int) -> None:
    for table in tables:
        rows = read_source(source, table.name)
        random.Random(3).shuffle(rows)
        write_table(
            inbox / table.name / f"{half_index}.parquet", table, rows[half_index::2]
        )


@pytest.mark.parametrize("files", [1, 2, 5])
def test_restarted_stream_ingests_late_files_regardless_of_age(
    spark, awkward_source, tmp_path, store, files
):
    events = read_source(awkward_source, "app_events")
    folder = tmp_path / "app_events.parquet"
    for part in range(files):
        write_table(folder / f"{part}.parquet", APP_EVENTS, events[part :: files + 1])
    app_events.stream_app_event_routing(spark, str(tmp_path), store.path)
    write_table(folder / "late.parquet", APP_EVENTS, events[files :: files + 1])
    os.utime(folder / "late.parquet", (10**9, 10**9))
    routed_df = app_events.stream_app_event_routing(spark, str(tmp_path), store.path)
    assert_matches_reference_sql(routed_df, awkward_source, "stream_app_event_routing")


def test_skewed_device_is_joined_across_enough_salt_buckets(spark):
    events_df = spark.range(90).selectExpr(
        "id < 30 AS is_install",
        "'a' AS game_code",
        "'rig' AS device_id",
        "id AS line_id",
        f"TIMESTAMP_NTZ '{timestamp_at(0)}' AS event_time",
        "0 AS batch",
    )
    pairs_df = app_events.match_installs_to_registrations(events_df, lane_lines=10)
    actual = collect_sorted_rows(pairs_df, "install_line_id", "registration_line_id")
    assert actual == [
        (install, registration)
        for install in range(30)
        for registration in range(30, 90)
    ]
    assert (
        len(set(collect_sorted_rows(pairs_df, "install_lane", "registration_lane")))
        == 4 * 7
    )
