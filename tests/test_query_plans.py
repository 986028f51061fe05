"""Tests for the physical plan properties required to run at scale."""

import re

import pytest
from pyspark.sql import DataFrame

from tests.support import timestamp_at, day, collect_sorted_rows, sample
from touchpoint import queries
from touchpoint.events.app import APP_LEVEL, app_table
from touchpoint.events.registrations import APP_USERS
from touchpoint.ingest.logs import LOGIN_LOG, load_logins
from touchpoint.lake import Lake
from touchpoint.models.loading import load_model
from touchpoint.models.logins import FACT_LOGIN
from touchpoint.models.revenue import FACT_TRANSACTION, FACT_VIP_LEVEL
from touchpoint.operators import sizing
from touchpoint.operators.matching import range_pruned_semi_join
from touchpoint.plans.backfill import replay_login_runs
from touchpoint.scope import Scope
from touchpoint.session import session_settings
from touchpoint.sources.raw import ACCOUNT_LOGINS, APP_EVENTS, GAMES
from touchpoint.streaming.web_sessions import WEB_SESSIONS, read_adjacent_sessions

REPORTS = [
    name
    for name in queries.__all__
    if getattr(queries, name).__module__.startswith("touchpoint.analytics")
]


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df: DataFrame) -> str:
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_and_row_wise_python_udfs(spark, plan_of, name):
    plan = plan_of(getattr(queries, name)(spark, sample("sf0.001")))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


def test_each_payload_level_is_parsed_once_even_with_filter(lake, plan_of):
    # The user ID is either at the top level of the payload or nested one level deep.
    assert plan_of(lake.rows(APP_USERS)).count("from_json(") == 2


def test_scans_use_predicate_pushdown_and_column_pruning(lake, plan_of):
    plan = plan_of(app_table(lake, APP_LEVEL, "user_id").select("line_id", "user_id"))
    assert plan.count("from_json(") == 2
    assert "StringStartsWith(event_name,af_lev_)" in plan
    assert (
        "struct<line_id:bigint,platform:string,event_name:string,event_value:string>"
        in plan
    )


def test_date_and_game_filters_are_pushed_down(lake, plan_of):
    plan = plan_of(lake.raw(APP_EVENTS, Scope.on(day(6), game_code="alpha")))
    pushed_filters = re.search(r"PushedFilters: \[(.*?)\]", plan)[1]
    assert (
        f"LessThanOrEqual(report_date,{day(6)})" in pushed_filters
        and "(game_code,alpha)" in pushed_filters
    )


def get_scanned_partitions(df: DataFrame, column: str) -> set[str]:
    return set(re.findall(f"/{column}=([^/]*)/", " ".join(df.inputFiles())))


def test_single_game_model_prunes_partitions_of_other_games(lake):
    load_model(lake, FACT_TRANSACTION)
    levels_df = lake.derive(FACT_VIP_LEVEL, Scope.lookback(day(22), game_code="alpha"))
    assert get_scanned_partitions(levels_df, "game_code") == {"alpha"}
    assert str(day(0)) in get_scanned_partitions(levels_df, "week")


def test_login_refresh_scans_only_two_weekly_partitions(lake):
    load_logins(lake)
    logins_df = lake.derive(FACT_LOGIN, Scope.lookback(day(22)))
    assert get_scanned_partitions(logins_df, "week") == {str(day(14)), str(day(21))}


def test_batch_key_range_is_pushed_down_to_table_scan(spark, lake, plan_of):
    load_logins(lake)
    batch_df = spark.range(20, 31, 5).withColumnRenamed("id", "log_id")
    matched_df = range_pruned_semi_join(lake.rows(LOGIN_LOG), batch_df, ["log_id"])
    assert "GreaterThanOrEqual(log_id,20), LessThanOrEqual(log_id,30)" in plan_of(
        matched_df
    )
    assert collect_sorted_rows(matched_df, "log_id") == [(20,), (25,), (30,)]


def test_lookup_is_broadcast_only_within_size_limit(
    spark, awkward_source, plan_of, monkeypatch
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        small_lookup_plan = plan_of(queries.geo_carrier_cleanup(spark, awkward_source))
        monkeypatch.setattr(sizing, "BROADCAST_LIMIT_BYTES", 10)
        large_lookup_plan = plan_of(queries.geo_carrier_cleanup(spark, awkward_source))
    assert (
        small_lookup_plan.count("BroadcastHashJoin") == 3
        and "hashpartitioning" not in small_lookup_plan
    )
    assert "Broadcast" not in large_lookup_plan


def test_input_is_repartitioned_for_parsing_only_if_cores_would_be_idle(
    spark, plan_of, monkeypatch
):
    events_df = Lake.open(spark, sample("sf0.1")).raw(APP_EVENTS)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 16)
    assert "Exchange" in plan_of(sizing.repartition_if_small(events_df, "line_id"))
    monkeypatch.setattr(sizing, "input_bytes", lambda _: 2**30)
    assert sizing.repartition_if_small(events_df, "line_id") is events_df


def is_below_operator(plan: str, operator: str, pattern: str) -> bool:
    """Return whether the plan has ``operator`` nodes and each one's subtree matches ``pattern``."""
    lines = plan.splitlines()
    depths = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    starts = [index for index, line in enumerate(lines) if re.search(operator, line)]

    def get_subtree(start: int) -> str:
        end_candidates = (
            n for n in range(start + 1, len(lines)) if depths[n] <= depths[start]
        )
        return "\n".join(lines[start : next(end_candidates, None)])

    return bool(starts) and all(
        re.search(pattern, get_subtree(start)) for start in starts
    )


def test_backfill_filters_log_by_date_before_window_functions(lake, plan_of):
    plan = plan_of(
        replay_login_runs(lake.raw(ACCOUNT_LOGINS), lake.raw(GAMES), day(22), day(22))
    )
    assert is_below_operator(
        plan, "Window", rf"GreaterThanOrEqual\(login_date,{day(15)}"
    )


def test_batch_time_range_is_pushed_down_to_sessions_scan(spark, store, plan_of):
    batch_df = spark.createDataFrame(
        [("site", "w", timestamp_at(1), timestamp_at(2), 1)], WEB_SESSIONS.schema.ddl
    )
    WEB_SESSIONS.merge(store, batch_df)
    plan = plan_of(read_adjacent_sessions(store, batch_df))
    assert f"GreaterThanOrEqual(session_end,{day(0)}T23:30)" in plan
    assert f"LessThanOrEqual(session_start,{day(2)}T00:30)" in plan
