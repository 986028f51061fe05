"""Tests for daily runs, model refreshes and backfills: ordering, failures, resuming and idempotency."""

from dataclasses import replace
from datetime import date

import pytest

from tests.awkward import GAMES
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    timestamp_at,
    day,
    collect_sorted_rows,
)
from touchpoint.events.installs import INSTALLS, load_installs
from touchpoint.events.registrations import APP_USERS, upsert_app_users
from touchpoint.ingest.logs import LOGIN_LOG, load_logins
from touchpoint.models.loading import load_model
from touchpoint.models.logins import FACT_LOGIN
from touchpoint.models.revenue import FACT_VIP_LEVEL
from touchpoint.parallel import RunFailedError, Step, run_steps
from touchpoint.plans.backfill import backfill_logins, get_completed_run_dates
from touchpoint.sources.folder import Folder

DAILY_COLUMNS = ("login_date", "number_login")


def login(log_id: int, day_offset: int, game: str = "alpha") -> dict:
    time_fields = dict(
        login_date=day(day_offset), loaded_at=timestamp_at(day_offset + 1)
    )
    return dict(log_id=log_id, account_id=1, game_code=game, **time_fields)


def make_topup(trans_id: int, topup_date: date, amount: int) -> dict:
    payer = dict(account_id=1, game_code="alpha")
    return dict(
        trans_id=trans_id,
        topup_date=topup_date,
        topup_amount=amount,
        loaded_at=timestamp_at(40),
        **payer
    )


def fail(*_):
    raise OSError("made to fail")


def test_failure_skips_only_downstream_steps(spark):
    completed = []
    steps = [
        Step("bad", fail),
        Step("good", lambda: completed.append("good")),
        Step("child", lambda: completed.append("child"), ["bad", "good"]),
        Step("grandchild", lambda: completed.append("grandchild"), ["child"]),
        Step("after good", lambda: completed.append("after good"), ["good"]),
    ]
    with pytest.raises(RunFailedError) as exc_info:
        run_steps(spark, steps)
    assert completed == ["good", "after good"]
    assert (list(exc_info.value.failed), exc_info.value.skipped) == (
        ["bad"],
        ["child", "grandchild"],
    )


def test_refresh_covers_eight_days_of_one_game(lake_of):
    logins = [login(offset, offset) for offset in (2, 3, 10, 11)] + [
        login(99, 10, "007")
    ]
    lake = lake_of(games=GAMES, account_logins=logins)
    for _ in range(2):
        load_model(lake, FACT_LOGIN, "alpha", day(10))
        stored = collect_sorted_rows(
            FACT_LOGIN.table.read(lake.store), "game_code", *DAILY_COLUMNS
        )
        assert stored == [("alpha", day(3), 1), ("alpha", day(10), 1)]


def test_reload_deletes_stale_keys_for_target_game_only(lake_of):
    load_model(
        lake_of(games=GAMES, account_logins=[login(1, 0), login(2, 0, "007")]),
        FACT_LOGIN,
    )
    lake = lake_of(games=GAMES, account_logins=[login(3, 20), login(4, 20, "007")])
    load_model(lake, FACT_LOGIN, "alpha")
    stored = collect_sorted_rows(
        FACT_LOGIN.table.read(lake.store), "game_code", "login_date"
    )
    assert stored == [("007", day(0)), ("alpha", day(20))]


def test_refresh_computes_running_totals_over_full_history(lake_of):
    tiers = [dict(game_code="alpha", tier=1, min_revenue=1500)]
    topups = [
        make_topup(1, day(0), 1),
        make_topup(2, day(19), 1),
        make_topup(3, day(20), 1),
        make_topup(4, day(21), -1),
    ]
    lake = lake_of(games=GAMES, vip_tiers=tiers, topups=topups)
    load_model(lake, FACT_VIP_LEVEL, "alpha", day(21))
    levels_df = FACT_VIP_LEVEL.table.read(lake.store)
    stored = collect_sorted_rows(
        levels_df, "topup_date", "total_revenue", "current_vip_level"
    )
    assert stored == [(day(19), 1000, 0), (day(20), 1500, 1), (day(21), 1000, 0)]


def test_backfill_resumes_without_reprocessing_completed_dates(
    lake, awkward_source, monkeypatch
):
    assert backfill_logins(lake, day(12), day(16)) == [(day(12), day(16))]

    original_create_text = Folder.create_text

    def fail_before_recording_progress(folder, name, text):
        return (
            fail()
            if name.startswith(str(day(8)))
            else original_create_text(folder, name, text)
        )

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "create_text", fail_before_recording_progress)
        backfill_logins(lake, day(0), day(36), days_per_commit=8)
    assert get_completed_run_dates(lake.store) == {
        day(n) for n in [*range(8), *range(12, 17)]
    }

    assert backfill_logins(lake, day(0), day(36)) == [
        (day(8), day(11)),
        (day(17), day(36)),
    ]
    assert backfill_logins(lake, day(0), day(36)) == []
    assert_matches_reference_sql(
        FACT_LOGIN.table.read(lake.store), awkward_source, "login_backfill_resume"
    )


@pytest.mark.parametrize(
    "dataset, load",
    [
        (LOGIN_LOG, load_logins),
        (INSTALLS, load_installs),
        (APP_USERS, upsert_app_users),
    ],
)
def test_read_combines_stored_and_newly_arrived_rows(lake, dataset, load):
    expected_df = lake.rows(dataset)
    load(lake.as_of(day(7)))
    combined_df = lake.rows(dataset)
    assert_same_rows(collect_sorted_rows(combined_df), collect_sorted_rows(expected_df))
    assert {lake.store.path in path for path in combined_df.inputFiles()} == {
        True,
        False,
    }

    load(*lake.due(day(60), dataset))
    assert_same_rows(
        collect_sorted_rows(lake.rows(dataset), *expected_df.columns),
        collect_sorted_rows(expected_df),
    )
    assert all(lake.store.path in path for path in lake.rows(dataset).inputFiles())
