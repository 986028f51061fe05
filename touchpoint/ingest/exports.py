"""Load report exports into tables, rejecting files that are missing required columns."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    count_distinct,
    lit,
    size,
    to_date,
    when,
    zeroifnull,
)

from touchpoint.ingest.reports import REPORTS
from touchpoint.lake import Lake
from touchpoint.parallel import run_concurrently
from touchpoint.scope import Scope
from touchpoint.session import wide_row_settings
from touchpoint.sources.exports import REQUIRED_COLUMNS, ExportError, ParsedExports
from touchpoint.sources.folder import Folder
from touchpoint.sources.partitioned_table import PartitionedTable
from touchpoint.sources.raw import APP_EVENTS, APP_INSTALLS, RawTable

# Partition columns that identify one export within its table.
EXPORT_KEY = ("game_code", "platform", "report", "report_date")

# Each export comes from one file, so its records are already co-located and need no shuffle.
EXPORT_TABLES = {
    table: PartitionedTable(
        f"exports/{table.name}", table.schema, EXPORT_KEY, "report_date", gathers=False
    )
    for table in (APP_EVENTS, APP_INSTALLS)
}

_LOAD_RESULT_SCHEMA = """source_table string, game_code string, platform string, report string,
    report_date date, records bigint, missing_columns array<string>, status string,
    stored_ids bigint"""

RequiredColumns = Mapping[str, Sequence[str]]


def load_export(
    lake: Lake,
    folder: str,
    game: str,
    platform: str,
    report: str,
    day: date,
    needed: RequiredColumns = REQUIRED_COLUMNS,
) -> None:
    """Load one export, overwriting its partition.

    If required columns are missing, raise an error that names the file and the columns.
    """
    table = REPORTS[report]
    scope = Scope.on(day, game_code=game, platform=platform, report=report)
    exports = ParsedExports.parse(
        Folder(lake.spark, folder) / table.name, table, scope, needed=needed
    )
    if exports.files.isEmpty():
        raise ExportError(f"{folder} has no {report} of {game} on {platform} for {day}")
    exports.require_complete()
    EXPORT_TABLES[table].replace(lake.store, exports.records(), scope)


def load_exports(
    lake: Lake, folder: str, needed: RequiredColumns = REQUIRED_COLUMNS
) -> DataFrame:
    """Load all exports in a folder and return each one's record count, status and stored ID count.

    A rejected export writes no rows and does not block the others.
    """
    root = Folder(lake.spark, folder)
    source_tables = [table for table in EXPORT_TABLES if (root / table.name).names()]
    tasks = (
        partial(_load_table, lake.store, root, table, needed) for table in source_tables
    )
    with wide_row_settings(lake.spark):
        results = run_concurrently(lake.spark, *tasks)
    return reduce(
        DataFrame.union, results, lake.spark.createDataFrame([], _LOAD_RESULT_SCHEMA)
    )


def _load_table(
    store: Folder, root: Folder, table: RawTable, needed: RequiredColumns
) -> DataFrame:
    exports = ParsedExports.parse(root / table.name, table, needed=needed)
    EXPORT_TABLES[table].overwrite(store, exports.records())

    record_counts = exports.lines.groupBy("path").agg((count("*") - 1).alias("records"))
    files = exports.files.join(record_counts, "path").withColumn(
        "report_date", to_date("report_date")
    )
    stored_by_export = EXPORT_TABLES[table].read(store).groupBy(*EXPORT_KEY)
    id_counts = stored_by_export.agg(count_distinct("line_id").alias("ids"))
    return files.join(id_counts, list(EXPORT_KEY), "left").select(
        lit(table.name),
        *EXPORT_KEY,
        "records",
        "missing_columns",
        when(size("missing_columns") == 0, "loaded").otherwise("refused"),
        zeroifnull("ids"),
    )
