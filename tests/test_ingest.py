"""Tests for incremental ingestion, one delivery or one day at a time."""

import csv
import logging
from dataclasses import replace
from pathlib import Path

import pytest
from tests.support import (
    assert_matches_reference_sql,
    timestamp_at,
    day,
    collect_sorted_rows,
)
from touchpoint.ingest.exports import EXPORT_TABLES, load_export, load_exports
from touchpoint.ingest.logs import (
    LOGIN_LOG,
    TOPUP_LOG,
    load_login_day,
    load_logins,
    load_topup_day,
    load_topups,
)
from touchpoint.scope import Scope
from touchpoint.sources.exports import (
    MAX_COLUMNS,
    ExportError,
    ParsedExports,
    ExportSource,
)
from touchpoint.sources.folder import Folder
from touchpoint.sources.raw import APP_INSTALLS


@pytest.mark.parametrize(
    "log, load, load_day, name",
    [
        (LOGIN_LOG, load_logins, load_login_day, "ingest_account_logins"),
        (TOPUP_LOG, load_topups, load_topup_day, "ingest_topups"),
    ],
)
def test_extract_loads_are_order_independent_and_idempotent(
    lake, awkward_source, log, load, load_day, name
):
    load_day(lake, day(14))
    assert set(
        collect_sorted_rows(log.table.read(lake.store), log.table.day_column)
    ) == {(day(14),)}
    load(lake, Scope.between(day(14), None))
    load(lake, Scope.between(None, day(15)))
    load_day(lake, day(21))
    assert_matches_reference_sql(log.table.read(lake.store), awkward_source, name)


def write_exports(folder: Path, files: dict[str, str]) -> str:
    for relative_path, csv_text in files.items():
        path = folder / "exports" / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(csv_text.encode())
    return str(folder / "exports")


def install_export_path(offset: int, report: str = "installs_report") -> str:
    return f"app_installs/game_code=a/platform=ios/report={report}/report_date={day(offset)}/x.csv"


def test_missing_required_column_raises_error_with_file_path(spark, lake_of, tmp_path):
    csv_text = f"Tracker ID,Event Name,Event Time,Media Source\nphone,install,{timestamp_at(0)},net\n"
    folder = write_exports(tmp_path, {install_export_path(0): csv_text})
    lake = lake_of()
    with pytest.raises(ExportError, match=f"{day(0)}/x.csv lacks device_id"):
        ExportSource(Folder(spark, folder), lake.source).read(APP_INSTALLS, Scope())
    with pytest.raises(ExportError, match="lacks device_id"):
        load_export(lake, folder, "a", "ios", "installs_report", day(0))
    assert not lake.store.exists()

    aliased_source = ExportSource(
        Folder(spark, folder), lake.source, {"tracker_id": "device_id"}
    )
    assert collect_sorted_rows(
        aliased_source.read(APP_INSTALLS, Scope()), "device_id"
    ) == [("phone",)]
    load_export(
        lake, folder, "a", "ios", "installs_report", day(0), {"installs_report": []}
    )
    assert collect_sorted_rows(
        EXPORT_TABLES[APP_INSTALLS].read(lake.store), "device_id"
    ) == [(None,)]


def test_export_record_ids_are_unique_and_stable_across_reruns(lake_of, tmp_path):
    csv_text = (
        "Device Id,Event Name,Event Time\n"
        + f'"two\nlines",install,{timestamp_at(6, hours=2)}\n' * 2
    )
    organic_report = "organic_installs_report"
    paths = [
        install_export_path(0, organic_report),
        install_export_path(1, organic_report),
        install_export_path(1),
    ]
    folder = write_exports(tmp_path, dict.fromkeys(paths, csv_text))
    lake = lake_of()
    assert collect_sorted_rows(
        load_exports(lake, folder).drop("source_table", "game_code", "platform")
    ) == [
        ("installs_report", day(1), 2, ["media_source"], "refused", 0),
        (organic_report, day(0), 2, [], "loaded", 2),
        (organic_report, day(1), 2, [], "loaded", 2),
    ]

    def read_stored_rows() -> list[tuple]:
        df = EXPORT_TABLES[APP_INSTALLS].read(lake.store)
        return collect_sorted_rows(df, "line_id", "device_id", "event_time")

    before = read_stored_rows()
    assert len(set(before)) == 4 and {row[1:] for row in before} == {
        ("two\nlines", timestamp_at(6, hours=2))
    }
    load_export(lake, folder, "a", "ios", organic_report, day(1))
    assert read_stored_rows() == before


def test_exports_load_without_padding_or_shuffle(
    spark, lake_of, tmp_path, plans_of_writes
):
    csv_text = f'Device Id,Event Name,Event Time\nshort\n,,\n\nlong,,{timestamp_at(0)},"x\n""y"""\nlast,install,'
    folder = write_exports(
        tmp_path, {install_export_path(0, "organic_installs"): csv_text}
    )
    lake = lake_of()
    lines_df = ParsedExports.parse(
        Folder(spark, folder) / "app_installs", APP_INSTALLS
    ).lines
    assert [len(row.cells) for row in lines_df.orderBy("line").collect()] == [
        3,
        1,
        0,
        4,
        2,
    ]

    assert collect_sorted_rows(load_exports(lake, folder), "records", "stored_ids") == [
        (4, 4)
    ]
    stored_df = EXPORT_TABLES[APP_INSTALLS].read(lake.store)
    assert collect_sorted_rows(stored_df, "device_id", "event_name", "event_time") == [
        (None, None, None),
        ("last", "install", None),
        ("long", None, timestamp_at(0)),
        ("short", None, None),
    ]
    (plan,) = plans_of_writes("exports/app_installs")
    assert "Exchange hashpartitioning" not in plan


def test_parses_export_at_max_columns_and_rejects_wider_export(spark, tmp_path):
    def parse_export(num_columns: int) -> ParsedExports:
        csv_text = "X," * (num_columns - 3) + "Event Name,Event Time,Device Id\n"
        csv_text += (
            "," * (num_columns - 1) + 'phone,"one\ntoo","""many"",\ncells"\n'
        ) * 2
        folder = write_exports(
            tmp_path, {install_export_path(0, "organic_installs"): csv_text}
        )
        return ParsedExports.parse(Folder(spark, folder) / "app_installs", APP_INSTALLS)

    assert (
        collect_sorted_rows(parse_export(MAX_COLUMNS).records(), "device_id")
        == [("phone",)] * 2
    )
    with pytest.raises(ExportError, match="x.csv has more than"):
        parse_export(MAX_COLUMNS + 5)
