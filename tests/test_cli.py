"""Tests for the command-line interface."""

import pytest

from tests.support import assert_matches_reference_sql, day
from touchpoint.cli import main
from touchpoint.quality.screening import ACCEPTED, QUARANTINE
from touchpoint.scope import Scope
from touchpoint.sources.raw import APP_EVENTS


@pytest.fixture
def run(spark, awkward_source, store):
    def run_command(command: str) -> None:
        main(
            ["--source", awkward_source, "--store", store.path, *command.split()], spark
        )

    return run_command


def test_screening_rerun_does_not_drop_or_duplicate_rows(run, lake, store):
    run(f"screen-events --date {day(0)} --until {day(6)}")
    run(f"screen-events --date {day(6)}")
    screened_df = ACCEPTED.read(store).union(QUARANTINE.read(store).drop("reason"))
    raw_df = lake.raw(APP_EVENTS, Scope.between(day(0), day(6)))
    assert (
        screened_df.exceptAll(raw_df).isEmpty()
        and raw_df.exceptAll(screened_df).isEmpty()
    )


def test_query_command_writes_result(run, spark, awkward_source, tmp_path):
    run(f"query daily_game_kpis --output {tmp_path}/kpis")
    assert_matches_reference_sql(
        spark.read.parquet(f"{tmp_path}/kpis"), awkward_source, "daily_game_kpis"
    )


@pytest.mark.parametrize(
    "command, message",
    [
        (f"installs --game 007 --platform ios --date {day(6)}", "has no ios_app_id"),
        ("installs --game alpha --platform ios", "--date"),
        ("logins --date yesterday", "invalid"),
    ],
)
def test_invalid_arguments_exit_with_error_message(run, capsys, command, message):
    with pytest.raises(SystemExit) as exc_info:
        run(command)
    assert exc_info.value.code == 2 and message in capsys.readouterr().err
