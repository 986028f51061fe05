"""Tests for erasing accounts from the archive."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import timestamp_at, day, collect_sorted_rows
from touchpoint.operators import sizing
from touchpoint.plans.erasure import (
    ARCHIVE_TABLES,
    archive_tables,
    erase_accounts,
    build_erasure_report,
)
from touchpoint.session import session_settings
from touchpoint.sources.partitioned_table import PartitionedTable
from touchpoint.sources.raw import APP_EVENTS, APP_INSTALLS


def test_interrupted_erasure_resumes_and_leaves_no_erased_rows_on_disk(
    spark, lake_of, monkeypatch
):
    base_row = dict(game_code="a", report="r", platform="ios", report_date=day(0))
    lake = lake_of(
        account_logins=[
            dict(
                log_id=n,
                account_id=account,
                login_date=day(n),
                loaded_at=timestamp_at(3),
            )
            for n, account in enumerate([7007, 8008, 9])
        ],
        app_events=[
            dict(base_row, device_id="own7007", event_value='{"user_id": 7007}'),
            dict(base_row, device_id="shared", customer_user_id="7007"),
            dict(base_row, device_id="shared", customer_user_id="9"),
            dict(base_row, customer_user_id="8008"),
        ],
        app_installs=[
            dict(base_row, device_id=device) for device in ("own7007", "shared", None)
        ],
    )

    def erase(account: int) -> None:
        erase_accounts(
            lake, spark.createDataFrame([(account,), (None,)], "account_id long")
        )

    original_replace = PartitionedTable.replace

    def drop_installs_and_fail(table, store, df, scope):
        original_replace(
            table,
            store,
            df.limit(0) if table is ARCHIVE_TABLES[APP_INSTALLS] else df,
            scope,
        )
        raise OSError("made to fail")

    archive_tables(lake)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(PartitionedTable, "replace", drop_installs_and_fail)
        erase(7007)
    for account in (7007, 8008):
        erase(account)

    assert collect_sorted_rows(build_erasure_report(lake.store)) == [
        ("account_logins", day(0), 1, 0),
        ("account_logins", day(1), 1, 0),
        ("account_logins", day(2), 0, 1),
        ("app_events", day(0), 3, 1),
        ("app_installs", day(0), 1, 2),
    ]
    files = Path(lake.store.path).rglob("*.parquet")
    file_contents = repr([pq.ParquetFile(path).read().to_pylist() for path in files])
    assert (
        "shared" in file_contents
        and "7007" not in file_contents
        and "8008" not in file_contents
    )


@pytest.mark.parametrize("lists_are_small", [True, False])
def test_retained_rows_are_shuffled_only_when_id_list_exceeds_broadcast_limit(
    spark, lake_of, monkeypatch, plans_of_writes, lists_are_small
):
    base_row = dict(game_code="a", report="r", platform="ios", report_date=day(0))
    lake = lake_of(
        app_events=[
            dict(base_row, customer_user_id="7"),
            dict(base_row, customer_user_id="9", event_value='{"user_id": 7}'),
            dict(base_row, customer_user_id="07", event_value='{"user_id": 9}'),
            base_row,
        ]
    )
    if not lists_are_small:
        monkeypatch.setattr(sizing, "BROADCAST_LIMIT_BYTES", 0)
    archive_tables(lake)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        erase_accounts(lake, spark.createDataFrame([(7,)], "account_id long"))

    assert (
        collect_sorted_rows(ARCHIVE_TABLES[APP_EVENTS].read(lake.store))
        == collect_sorted_rows(lake.raw(APP_EVENTS))[2:]
    )
    archive_plan, overwrite_plan = plans_of_writes("personal/app_events")
    staging_plan, _ = plans_of_writes("kept/app_events")
    has_shuffle = [
        "hashpartitioning" in plan
        for plan in (archive_plan, staging_plan, overwrite_plan)
    ]
    assert has_shuffle == [True, not lists_are_small, False]
