"""Backfill the login table to the state that one refresh per day would have produced.

Running each day sequentially would scan the log once per day. However, the runs that count a given
version of a login form a contiguous date range, so the last run to write each key, and the count
it writes, can be computed for a whole range of run dates in one pass.
"""

from collections.abc import Iterator
from dataclasses import replace
from datetime import date, timedelta
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    desc,
    greatest,
    lead,
    least,
    lit,
)

from touchpoint.functions.labels import os_platform
from touchpoint.lake import RUN_DELAY_DAYS, Lake
from touchpoint.models.loading import LAST_RUN_DATE
from touchpoint.models.logins import FACT_LOGIN, LOGIN_KEY, clean_player_rows
from touchpoint.operators.matching import range_pruned_semi_join
from touchpoint.operators.ranking import first_per_key
from touchpoint.scope import LOOKBACK_DAYS, Scope
from touchpoint.sources.folder import Folder
from touchpoint.sources.keyed_table import incoming_wins
from touchpoint.sources.raw import ACCOUNT_LOGINS, GAMES

# By default, progress is committed every four weeks, but at most MAX_COMMITS times.
MIN_DAYS_PER_COMMIT = 28
MAX_COMMITS = 12

# Later runs take precedence, so gaps can be backfilled in any order.
_BACKFILLED_LOGINS = replace(
    FACT_LOGIN.table, precedence=lambda: [desc(LAST_RUN_DATE), *incoming_wins()]
)


def replay_login_runs(
    extracts: DataFrame, games: DataFrame, first_run: date, last_run: date
) -> DataFrame:
    """Return each key's login count and run date from the last run in the range to write it."""
    # A version dated outside this range can still supersede one dated inside it.
    date_filter = Scope(first_run - timedelta(days=LOOKBACK_DAYS), last_run).condition(
        "login_date"
    )
    extracts = range_pruned_semi_join(
        extracts, extracts.filter(date_filter).select("log_id").distinct(), ["log_id"]
    )
    seen_from = date_sub(col("loaded_at").cast("date"), RUN_DELAY_DAYS)
    versions = extracts.withColumn("seen_from", seen_from).filter(
        col("seen_from") <= last_run
    )
    # Deduplicate to the latest version per day to bound the size of each window partition below.
    versions = first_per_key(versions, ["log_id", "seen_from"], [desc("loaded_at")])
    superseded_on = lead("seen_from").over(
        Window.partitionBy("log_id").orderBy("seen_from")
    )
    valid_from = greatest("seen_from", "login_date", lit(first_run))
    valid_to = least(
        date_sub(superseded_on, 1), date_add("login_date", LOOKBACK_DAYS), lit(last_run)
    )
    valid_versions = versions.withColumn(LAST_RUN_DATE, valid_to)
    valid_versions = valid_versions.filter(valid_from <= col(LAST_RUN_DATE))
    # The last run to write a key counts exactly the versions whose validity ends on that run date.
    counts_by_end_date = (
        clean_player_rows(valid_versions, games)
        .groupBy(*LOGIN_KEY, LAST_RUN_DATE)
        .agg(count("*").alias("number_login"))
    )
    latest_counts = first_per_key(counts_by_end_date, LOGIN_KEY, [desc(LAST_RUN_DATE)])
    return latest_counts.withColumn("platform", os_platform(col("os_type")))


def backfill_logins(
    lake: Lake, first_run: date, last_run: date, days_per_commit: int | None = None
) -> list[tuple[date, date]]:
    """Backfill the login table for the pending run dates in a range.

    Returns the date ranges processed. Each range is checkpointed only after its rows are written,
    and reprocessing a range is idempotent.
    """
    if first_run > last_run:
        raise ValueError(f"the first run {first_run} is after the last run {last_run}")
    run_dates = _date_range(first_run, last_run)
    days_per_commit = days_per_commit or max(
        MIN_DAYS_PER_COMMIT, len(run_dates) // MAX_COMMITS + 1
    )
    ranges = list(
        _get_pending_ranges(
            run_dates, get_completed_run_dates(lake.store), days_per_commit
        )
    )
    for start, end in ranges:
        login_counts = replay_login_runs(
            lake.raw(ACCOUNT_LOGINS), lake.raw(GAMES), start, end
        )
        _BACKFILLED_LOGINS.merge(lake.store, login_counts)
        _checkpoint_folder(lake.store).create_text(f"{start}_{end}", "")
    return ranges


def backfill_all_logins(lake: Lake) -> None:
    """Backfill every run date from the earliest to the latest login date."""
    start, end = (
        lake.raw(ACCOUNT_LOGINS).agg(F.min("login_date"), F.max("login_date")).first()
    )
    if start is not None:
        backfill_logins(lake, start, end)


def get_completed_run_dates(store: Folder) -> set[date]:
    ranges = (
        map(date.fromisoformat, name.split("_"))
        for name in _checkpoint_folder(store).names()
    )
    return {day for start, end in ranges for day in _date_range(start, end)}


def _checkpoint_folder(store: Folder) -> Folder:
    return store / FACT_LOGIN.table.name / "finished_runs"


def _date_range(start: date, end: date) -> list[date]:
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def _get_pending_ranges(
    run_dates: list[date], completed_dates: set[date], max_days: int
) -> Iterator[tuple[date, date]]:
    for is_completed, group in groupby(run_dates, key=completed_dates.__contains__):
        if not is_completed:
            pending = list(group)
            for offset in range(0, len(pending), max_days):
                batch = pending[offset : offset + max_days]
                yield batch[0], batch[-1]


def login_backfill_resume(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Backfill the login table over all login dates, resuming an interrupted run."""
    lake = Lake.open(spark, source, store)
    backfill_all_logins(lake)
    return FACT_LOGIN.table.read(lake.store)
