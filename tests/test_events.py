"""Tests for daily incremental runs of the event, install and registration jobs."""

from functools import partial
from pathlib import Path

import pytest

from tests.awkward import REPORT_DAYS
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    day,
    get_reference_rows,
    collect_sorted_rows,
)
from touchpoint.events.app import APP_CHANNEL, APP_LOGIN, load_app_table_day
from touchpoint.events.installs import INSTALL_TABLE, load_install_day
from touchpoint.events.registrations import (
    APP_USER_STATE,
    CHANGE_LOG,
    WEB_USER_STATE,
    log_state_changes,
    read_published,
    register_app_day,
    register_web_day,
    upsert_app_users,
)
from touchpoint.events.web import WEB_PURCHASE, WEB_CHANNEL, load_web_table_day
from touchpoint.parallel import run_concurrently
from touchpoint.scope import Scope
from touchpoint.settings import GameSettings, SettingsError

ALPHA = GameSettings("alpha", android_app_id="a", ios_app_id="i")


def get_filtered_reference_rows(source: str, name: str, **filters) -> list[tuple]:
    rows = get_reference_rows(source, name)
    matching_rows = [
        tuple(row.values()) for row in rows if filters.items() <= row.items()
    ]
    assert matching_rows
    return matching_rows


def test_daily_load_overwrites_only_its_own_platform(lake, awkward_source):
    for platform in ("android", "ios", "android"):
        load_app_table_day(lake, "login", ALPHA, platform, day(6))
        load_install_day(lake, ALPHA, platform, day(6))
    tables = {
        "app_login_events": APP_CHANNEL.table(APP_LOGIN),
        "app_install_first_touch": INSTALL_TABLE,
    }
    for name, table in tables.items():
        expected = get_filtered_reference_rows(
            awkward_source, name, game_code="alpha", report_date=day(6)
        )
        assert_same_rows(collect_sorted_rows(table.read(lake.store)), expected)


@pytest.mark.parametrize(
    "settings, platform", [(ALPHA, "pc"), (GameSettings("alpha", "a"), "ios")]
)
def test_app_jobs_reject_unconfigured_platform(lake, settings, platform):
    with pytest.raises(SettingsError):
        load_app_table_day(lake, "level", settings, platform, day(6))
    with pytest.raises(SettingsError):
        load_install_day(lake, settings, platform, day(6))


def test_daily_web_load_is_idempotent(lake, awkward_source):
    for _ in range(2):
        load_web_table_day(lake, "purchase", "007", day(6))
    expected = get_filtered_reference_rows(
        awkward_source, "web_purchase_events", game_code="007", drop_date=day(6)
    )
    assert_same_rows(
        collect_sorted_rows(WEB_CHANNEL.table(WEB_PURCHASE).read(lake.store)), expected
    )


@pytest.mark.parametrize("game", ["idle", "missing"])
def test_web_jobs_reject_game_without_connector(lake, game):
    with pytest.raises(SettingsError):
        load_web_table_day(lake, "level", game, day(6))
    with pytest.raises(SettingsError):
        register_web_day(lake, game, day(6))


@pytest.mark.parametrize(
    "register, state, name",
    [
        (register_app_day, APP_USER_STATE, "app_registration_upsert"),
        (register_web_day, WEB_USER_STATE, "web_registration_upsert"),
    ],
)
def test_incremental_upserts_match_full_refresh(
    lake, awkward_source, register, state, name
):
    for offset in (*REPORT_DAYS, REPORT_DAYS[1]):
        register(lake, "alpha", day(offset))
    expected = get_filtered_reference_rows(awkward_source, name, game_code="alpha")
    assert_same_rows(collect_sorted_rows(state.read(lake.store)), expected)
    assert_same_rows(collect_sorted_rows(read_published(lake.store, state)), expected)


def test_upsert_replaces_only_unknown_media_source(lake_of):
    media_sources = {1: "unknown", 2: None, 3: "net_a", 4: "net_b", 0: "net_c"}
    base_row = dict(game_code="a", report="r", platform="pc", event_name="af_login")
    lake = lake_of(
        app_events=[
            dict(
                base_row,
                event_value='{"af_fid": 1}',
                report_date=day(offset),
                media_source=media_source,
            )
            for offset, media_source in media_sources.items()
        ]
    )
    state_history = []
    for offset in media_sources:
        register_app_day(lake, "a", day(offset))
        state_history += collect_sorted_rows(
            APP_USER_STATE.read(lake.store), "report_date", "media_source"
        )
    assert state_history == [(day(1), "unknown")] * 2 + [(day(3), "net_a")] * 3


def test_incremental_change_log_matches_reference_sql(lake, awkward_source):
    for offset in (*REPORT_DAYS, REPORT_DAYS[1]):
        log_state_changes(lake, Scope.on(day(offset)))
    assert_matches_reference_sql(
        CHANGE_LOG.read(lake.store), awkward_source, "registration_state_changes"
    )


def list_stored_files(lake, substring: str = "") -> set[str]:
    return {
        str(path)
        for path in Path(lake.store.path).rglob("*.parquet")
        if substring in str(path)
    }


def test_both_platforms_can_load_same_day_concurrently(spark, lake, awkward_source):
    for _ in range(2):
        jobs = (
            partial(load_app_table_day, lake, "login"),
            partial(load_install_day, lake),
        )
        platform_jobs = [
            partial(job, ALPHA, platform, day(6))
            for job in jobs
            for platform in ("android", "ios")
        ]
        run_concurrently(spark, *platform_jobs)
    tables = {
        "app_login_events": APP_CHANNEL.table(APP_LOGIN),
        "app_install_first_touch": INSTALL_TABLE,
    }
    for name, table in tables.items():
        expected = get_filtered_reference_rows(
            awkward_source, name, game_code="alpha", report_date=day(6)
        )
        assert_same_rows(collect_sorted_rows(table.read(lake.store)), expected)


def test_publish_catches_up_using_only_latest_version(lake_of):
    def make_login(user_id: int, offset: int, media_source: str) -> dict:
        base_row = dict(
            game_code="a", report="r", platform="pc", report_date=day(offset)
        )
        payload = f'{{"af_fid": {user_id}}}'
        return dict(
            base_row,
            event_name="af_login",
            event_value=payload,
            media_source=media_source,
        )

    lake = lake_of(
        app_events=[
            make_login(1, 0, "unknown"),
            make_login(1, 7, "net_a"),
            make_login(2, 14, "net_b"),
        ]
    )
    register_app_day(lake, "a", day(0))
    upsert_app_users(lake, Scope.on(day(7), game_code="a"))
    Path(lake.store.path, APP_USER_STATE.name, "versions", "00000001.json").unlink()
    register_app_day(lake, "a", day(14))
    published = collect_sorted_rows(
        read_published(lake.store, APP_USER_STATE), "report_date", "media_source"
    )
    assert sorted(published) == [(day(7), "net_a"), (day(14), "net_b")]


def test_daily_upsert_writes_only_changed_week_partitions(lake_of):
    def make_login(user_id: int, offset: int) -> dict:
        base_row = dict(
            game_code="a", report="r", platform="pc", report_date=day(offset)
        )
        return dict(
            base_row, event_name="af_login", event_value=f'{{"af_fid": {user_id}}}'
        )

    lake = lake_of(
        app_events=[
            make_login(1, 0),
            make_login(2, 7),
            make_login(1, 14),
            make_login(3, 14),
        ]
    )
    for offset in (0, 7):
        register_app_day(lake, "a", day(offset))
    before = list_stored_files(lake)
    register_app_day(lake, "a", day(14))
    after = list_stored_files(lake)
    assert (
        after == before | list_stored_files(lake, f"week={day(14)}")
        and len(after - before) == 2
    )
    register_app_day(lake, "a", day(14))
    assert (
        list_stored_files(lake) == after
        and APP_USER_STATE.version(lake.store).number == 3
    )
