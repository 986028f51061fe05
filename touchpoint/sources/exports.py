"""Read CSV exports from an attribution service, mapping columns by each file's own header.

Values missing from the files come from ``column=value`` partition folders, for example
``app_events/game_code=a/report=in_app_events_report/report_date=2025-01-01/events.csv``. Tasks
parse each file once, including its header, into Parquet, which is splittable unlike the CSV.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    expr,
    get,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    replace,
    shiftrightunsigned,
    size,
    sort_array,
    substring_index,
    transform,
    when,
    xxhash64,
)

from touchpoint.operators.columns import standard_name_of
from touchpoint.operators.lineage import materialize
from touchpoint.operators.sizing import broadcast_if_small
from touchpoint.scope import FULL_SCOPE, Scope
from touchpoint.session import session_settings
from touchpoint.sources.folder import Folder
from touchpoint.sources.formats import CSV_DIALECT, PARQUET_CODEC
from touchpoint.sources.partitioned_table import get_listing_conf
from touchpoint.sources.raw import RawTable, Source
from touchpoint.sources.schema import Schema

# Maps standardised export headers to column names where the two differ.
HEADER_ALIASES = {
    "date": "report_date",
    "agency/pmd_(af_prt)": "partner",
    "media_source_(pid)": "media_source",
    "campaign_(c)": "campaign",
    "loyal_users/installs": "loyal_users_installs_rate",
    "af_web_id": "web_id",
}

_EVENT_COLUMNS = ("device_id", "event_name", "event_time")

# A file is rejected if it lacks any of its required columns. They are looked up by report name,
# then by table name, preferring the 'organic' entry when the report name contains that word.
REQUIRED_COLUMNS = {
    "app_events": (*_EVENT_COLUMNS, "event_value", "media_source"),
    "organic app_events": (*_EVENT_COLUMNS, "event_value"),
    "app_installs": (*_EVENT_COLUMNS, "media_source"),
    "organic app_installs": _EVENT_COLUMNS,
    "web_events": ("bundle_id", "event_name", "event_time"),
    "account_logins": ("log_id", "account_id", "login_date"),
    "topups": ("trans_id", "account_id", "topup_date", "topup_amount"),
    "partner_reports": ("report_date",),
    "cohort_exports": ("cohort_day",),
}

MAX_COLUMNS = 200

_NO_PARTITION_TYPE_INFERENCE_CONF = {
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false"
}
_MAX_FILES_IN_ERROR = 10


class ExportError(ValueError):
    """Raised when an export file fails validation."""


@dataclass(frozen=True)
class ParsedExports:
    """Parsed exports of one raw table.

    ``files`` has one row per file with a header: its ``path``, partition values, ``column_names``
    and ``missing_columns``. ``lines`` holds the cells of every line, with trailing nulls
    trimmed.
    """

    table: RawTable
    files: DataFrame
    lines: DataFrame

    @classmethod
    def parse(
        cls,
        table_folder: Folder,
        table: RawTable,
        scope: Scope = FULL_SCOPE,
        aliases: Mapping[str, str] = HEADER_ALIASES,
        needed: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS,
    ) -> ParsedExports:
        """Parse the files under ``table_folder`` whose partitions match ``scope``."""
        lines_df = materialize(
            _read_numbered_lines(table_folder, table, scope), PARQUET_CODEC
        )
        metadata_columns = lines_df.drop("path", "line", "cells").columns
        alias_map = map_from_arrays(
            _to_string_array(aliases), _to_string_array(aliases.values())
        )

        def resolve_column_name(header: Column) -> Column:
            name = standard_name_of(replace(header, lit("\N{BYTE ORDER MARK}")))
            return coalesce(alias_map[name], name)

        header_ids_df = materialize(
            lines_df.groupBy("path").agg(F.min("line").alias("line")).drop("path")
        )
        headers_df = lines_df.join(
            broadcast_if_small(header_ids_df), "line", "left_semi"
        ).select(lines_df.columns)
        headers_df = headers_df.withColumnRenamed("line", "header_line")
        files_df = headers_df.withColumn(
            "column_names", transform("cells", resolve_column_name)
        ).drop("cells")
        report = col("report") if "report" in metadata_columns else lit("")
        present_columns = concat("column_names", _to_string_array(metadata_columns))
        missing_columns = sort_array(
            array_except(_get_required_columns(table, report, needed), present_columns)
        )
        files_df = materialize(
            files_df.withColumn("missing_columns", missing_columns).hint("rebalance")
        )
        if too_wide_file := files_df.filter(
            get("column_names", MAX_COLUMNS).isNotNull()
        ).first():
            raise ExportError(
                f"{too_wide_file.path} has more than {MAX_COLUMNS} columns"
            )
        return cls(table, files_df, lines_df)

    def require_complete(self) -> None:
        invalid_files_df = self.files.filter(size("missing_columns") > 0).orderBy(
            "path"
        )
        if files := invalid_files_df.take(_MAX_FILES_IN_ERROR):
            errors = (
                f"{file.path} lacks {', '.join(file.missing_columns)}" for file in files
            )
            raise ExportError(
                f"{'; '.join(errors)}; a header of another name needs an alias"
            )

    def records(self) -> DataFrame:
        """Return the records of files with all required columns, cast to the table's schema.

        Missing columns and values that fail to cast become null. ``line_id`` increments from a
        62-bit hash of the file's path relative to the table folder, so it is stable across reads.
        """
        valid_files_df = self.files.filter(size("missing_columns") == 0)
        data_columns = [
            name
            for name in self.table.schema.names
            if name not in valid_files_df.columns
        ]
        column_indexes = array(
            *(array_position("column_names", name) - 1 for name in data_columns)
        )
        relative_path = substring_index("path", f"/{self.table.name}/", -1)
        layouts_df = valid_files_df.drop("missing_columns").withColumns(
            {
                "column_names": column_indexes.cast("array<int>"),
                "modified_at": col("modified_at").cast("string"),
                "first_id": shiftrightunsigned(xxhash64(relative_path), 2),
            }
        )
        layouts_df = broadcast_if_small(
            layouts_df.withColumnRenamed("column_names", "places")
        )
        lines_df = self.lines.select("path", "line", "cells").join(layouts_df, "path")
        line_offset = col("line") - col("header_line")
        columns = {
            name: get("cells", col("places")[i]) for i, name in enumerate(data_columns)
        }
        if (arrival_column := self.table.arrival_column) in columns:
            columns[arrival_column] = coalesce(columns[arrival_column], "modified_at")
        columns["line_id"] = col("first_id") + line_offset
        return self.table.schema.parse(
            lines_df.filter(line_offset > 0).withColumns(columns)
        )


@dataclass(frozen=True)
class ExportSource:
    """Source that reads a table from ``<folder>/<table>/`` if it exists, else from ``others``.

    ``aliases`` extends ``HEADER_ALIASES``, and ``needed`` extends ``REQUIRED_COLUMNS``. If a file
    lacks a required column, the read fails with an error naming that file.
    """

    folder: Folder
    others: Source
    aliases: Mapping[str, str] = field(default_factory=dict)
    needed: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def read(self, table: RawTable, scope: Scope) -> DataFrame:
        table_folder = self.folder / table.name
        if not table_folder.exists():
            return self.others.read(table, scope)
        aliases = {**HEADER_ALIASES, **self.aliases}
        required_columns = {**REQUIRED_COLUMNS, **self.needed}
        exports = ParsedExports.parse(
            table_folder, table, scope, aliases, required_columns
        )
        exports.require_complete()
        return exports.records().filter(scope.condition(table.day_column))

    def is_live(self, table: RawTable) -> bool:
        return self.others.is_live(table) and not (self.folder / table.name).exists()


def _read_numbered_lines(
    table_folder: Folder, table: RawTable, scope: Scope
) -> DataFrame:
    """Read CSV lines with IDs that are consecutive per file, since one task reads each file."""
    cell_schema = Schema.text(*(f"_c{position}" for position in range(MAX_COLUMNS + 1)))
    reader = table_folder.spark.read.options(**CSV_DIALECT).options(
        header=False, multiLine=True
    )
    # Declare an unused column to force column pruning, so the parser pads short lines with nulls.
    # When all columns are selected, Spark throws and catches an exception for every missing cell.
    reader = reader.option("columnPruning", True).schema(
        (cell_schema + Schema.text("_unread")).ddl
    )
    with session_settings(
        table_folder.spark,
        _NO_PARTITION_TYPE_INFERENCE_CONF | get_listing_conf(table_folder),
    ):
        raw_df = reader.csv(table_folder.path).drop("_unread")
    width_exprs = [
        f"IF({name} IS NULL, NULL, {position})"
        for position, name in enumerate(cell_schema.names, start=1)
    ]
    width = expr(f"COALESCE({', '.join(reversed(width_exprs))}, 0)")
    partition_columns = raw_df.drop(*cell_schema.names).columns
    partition_scope = (
        scope if table.day_column in partition_columns else scope.on_all_days()
    ).only_by(partition_columns)
    lines_df = raw_df.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_modification_time").alias("modified_at"),
        *(
            coalesce(col(name).cast("string"), lit("")).alias(name)
            for name in partition_columns
        ),
        F.slice(array(*cell_schema.names), 1, width).alias("cells"),
    )
    in_scope_df = lines_df.filter(partition_scope.condition(table.day_column))
    return in_scope_df.withColumn("line", monotonically_increasing_id())


def _get_required_columns(
    table: RawTable, report: Column, needed: Mapping[str, Sequence[str]]
) -> Column:
    default_columns = needed.get(table.name, ())
    organic_columns = needed.get(f"organic {table.name}", default_columns)
    return coalesce(
        *(
            when(report == name, _to_string_array(columns))
            for name, columns in needed.items()
        ),
        when(report.contains("organic"), _to_string_array(organic_columns)).otherwise(
            _to_string_array(default_columns)
        ),
    )


def _to_string_array(values) -> Column:
    return lit(list(values)).cast("array<string>")
