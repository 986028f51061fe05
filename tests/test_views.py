"""Tests for ingesting and profiling each game's source views."""

import math
from types import SimpleNamespace

import pytest

from tests.support import (
    assert_same_rows,
    timestamp_at,
    day,
    read_source,
    collect_sorted_rows,
)
from touchpoint.ingest.views import (
    ingest_game_views,
    load_views,
    profile_views,
    read_view,
)
from touchpoint.parallel import RunFailedError

TABLES = {
    "characters": "cms_characters",
    "logins": "account_logins",
    "sales": "topups",
    "tiers": "vip_tiers",
}


def make_stub_view(spark, schema: str, *rows: tuple) -> SimpleNamespace:
    return SimpleNamespace(read=lambda game: spark.createDataFrame(list(rows), schema))


def test_every_stored_column_is_profiled(spark, awkward_source):
    expected = []
    for game in (row["game_code"] for row in read_source(awkward_source, "games")):
        for view, table in TABLES.items():
            rows = [
                r
                for r in read_source(awkward_source, table)
                if r.pop("game_code") == game
            ]
            latest_snapshot_date = max(
                (row.get("snapshot_date", 0) for row in rows), default=0
            )
            rows = [
                row
                for row in rows
                if row.get("snapshot_date", 0) == latest_snapshot_date
            ]
            for ordinal, column in enumerate(rows[0] if rows else [], start=1):
                values = [repr(row[column]) for row in rows if row[column] is not None]
                counts = len(rows), len(rows) - len(values), len(set(values))
                expected.append((game, view, column, ordinal, *counts))
    profile_df = ingest_game_views(spark, awkward_source)
    assert_same_rows(collect_sorted_rows(profile_df.drop("warehouse_type")), expected)
    time_columns_df = profile_df.filter(
        "game_code = 'alpha' AND view_name = 'characters' AND ordinal > 8"
    )
    assert collect_sorted_rows(time_columns_df, "column_name", "warehouse_type") == [
        ("banned_until", "DateTime"),
        ("created_at", "Date"),
        ("last_active_at", "DateTime"),
    ]


def test_distinct_count_normalizes_signed_zeros_and_nans(spark, lake_of):
    lake = lake_of()
    values = [0.0, -0.0, math.nan, math.nan, None]
    views = {"power": make_stub_view(spark, "`the.power` double", *zip(values))}
    load_views(lake, "a", views)
    profile = collect_sorted_rows(profile_views(lake.store, {"a": views}))
    assert profile == [("a", "power", "the.power", 1, "Float64", 5, 1, 2)]


def test_load_overwrites_target_game_only_and_isolates_view_failures(spark, lake_of):
    lake = lake_of()
    for game in "ab":
        old_view = make_stub_view(spark, "id int", (1,))
        load_views(
            lake, game, {"guilds": old_view, "items": old_view, "pets": old_view}
        )
    views = {
        "items": SimpleNamespace(read=lambda game: 1 / 0),
        "guilds": make_stub_view(
            spark, "name string, founded timestamp_ntz", ("x", timestamp_at(6))
        ),
        "pets": make_stub_view(spark, "id int"),
    }
    with pytest.raises(RunFailedError, match="a/items"):
        load_views(lake, "a", views)
    stored = {
        game: [collect_sorted_rows(read_view(lake.store, game, name)) for name in views]
        for game in "ab"
    }
    assert stored == {"a": [[(1,)], [("x", day(6))], []], "b": [[(1,)]] * 3}
