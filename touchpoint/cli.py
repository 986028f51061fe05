"""Command-line interface: ``python -m touchpoint --source DIR --store DIR <job> [options]``."""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from touchpoint import queries
from touchpoint.analytics.estimates import store_device_sketches
from touchpoint.events.app import load_app_table_day, load_app_tables
from touchpoint.events.installs import load_install_day
from touchpoint.events.registrations import (
    log_state_changes,
    register_app_day,
    register_web_day,
)
from touchpoint.events.web import load_web_table_day, load_web_tables
from touchpoint.ingest.characters import load_characters
from touchpoint.ingest.cohorts import load_cohort_day
from touchpoint.ingest.exports import load_export, load_exports
from touchpoint.ingest.feeds import ingest_drop
from touchpoint.ingest.logs import load_login_day, load_topup_day
from touchpoint.ingest.partners import load_partner_pull
from touchpoint.ingest.reports import (
    REPORTS,
    LandedSource,
    land_partner_pull,
    land_report,
)
from touchpoint.ingest.views import DatabaseView, load_views
from touchpoint.lake import Lake
from touchpoint.models.catalog import MODELS
from touchpoint.plans.backfill import backfill_logins
from touchpoint.plans.daily import run_daily, run_model
from touchpoint.plans.erasure import archive_tables, erase_accounts
from touchpoint.plans.platforms import load_platform, run_platforms
from touchpoint.plans.publishing import publish_table
from touchpoint.plans.refreshes import refresh_touched_users
from touchpoint.plans.warehouse_run import run_into_warehouse
from touchpoint.quality.screening import screen_lines
from touchpoint.scope import Scope
from touchpoint.session import build_session
from touchpoint.settings import SettingsError, get_game_settings
from touchpoint.sources.database import Database, DatabaseSource, TableOptions
from touchpoint.sources.exports import ExportError, ExportSource
from touchpoint.sources.folder import Folder
from touchpoint.sources.raw import GAMES

# Maps each job name to its function and the parameters set from the command line.
JOBS: dict[str, tuple[Callable, str]] = {
    "daily": (run_daily, "run_date warehouse"),
    "warehouse-run": (run_into_warehouse, "warehouse run_date"),
    "platform": (load_platform, "platform game day"),
    "platforms": (run_platforms, "game day"),
    "land-report": (land_report, "game platform report day"),
    "land-partner-pull": (land_partner_pull, "game platform day"),
    "export": (load_export, "folder game platform report day"),
    "exports": (load_exports, "folder"),
    "views": (load_views, "game views"),
    "feed-drop": (ingest_drop, "connector feed day"),
    "logins": (load_login_day, "day"),
    "topups": (load_topup_day, "day"),
    "characters": (load_characters, "game day"),
    "cohorts": (load_cohort_day, "game day"),
    "partner-figures": (load_partner_pull, "game platform day"),
    "screen-events": (screen_lines, "scope"),
    "app-table": (load_app_table_day, "table settings platform day"),
    "app-tables": (load_app_tables, "scope"),
    "web-table": (load_web_table_day, "table game day"),
    "web-tables": (load_web_tables, "scope"),
    "installs": (load_install_day, "settings platform day"),
    "app-registrations": (register_app_day, "game day"),
    "web-registrations": (register_web_day, "game day"),
    "registration-changes": (log_state_changes, "scope"),
    "device-sketches": (store_device_sketches, "scope"),
    "model": (run_model, "name game run_date"),
    "touched-users": (refresh_touched_users, "game day since"),
    "backfill-logins": (backfill_logins, "first_run last_run days_per_commit"),
    "archive": (archive_tables, ""),
    "erase": (erase_accounts, "accounts"),
    "publish": (publish_table, "table warehouse day"),
}

_DATE_ARG_OPTIONS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

# Maps each job parameter to its CLI option, which is required unless the parameter has a default.
_OPTIONS: dict[str, tuple[str, dict]] = {
    "accounts": (
        "--accounts",
        {"metavar": "PARQUET", "help": "a table with account_id"},
    ),
    "connector": ("--connector", {}),
    "day": ("--date", _DATE_ARG_OPTIONS),
    "days_per_commit": ("--days-per-commit", {"type": int}),
    "feed": ("--feed", {}),
    "first_run": ("--date", _DATE_ARG_OPTIONS),
    "folder": ("--from", {"metavar": "DIR"}),
    "game": ("--game", {}),
    "last_run": ("--until", _DATE_ARG_OPTIONS),
    "name": ("--name", {"choices": list(MODELS)}),
    "platform": ("--platform", {}),
    "report": ("--report", {"choices": list(REPORTS)}),
    "run_date": (
        "--date",
        {"metavar": "YYYY-MM-DD|all", "help": "yesterday by default"},
    ),
    "scope": ("--date", _DATE_ARG_OPTIONS),
    "settings": ("--game", {"metavar": "GAME"}),
    "since": ("--since", _DATE_ARG_OPTIONS),
    "table": ("--table", {}),
    "views": (
        "--view",
        {"metavar": "NAME=DATABASE_VIEW:NUMBER_COLUMN", "action": "append"},
    ),
    "warehouse": ("--to", {"metavar": "JDBC_URL"}),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="touchpoint", description="Run one job or query."
    )
    parser.add_argument(
        "--source", required=True, help="folder of the raw Parquet tables"
    )
    parser.add_argument("--store", help="folder of the stored tables; jobs need one")
    parser.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    parser.add_argument(
        "--landed", action="store_true", help="read reports from landed files"
    )
    parser.add_argument(
        "--exports", help="folder of CSV exports that replace raw tables"
    )
    parser.add_argument("--database", metavar="JDBC_URL", help="operational database")
    key_value_kwargs = {"action": "append", "default": [], "type": _parse_key_value}
    parser.add_argument(
        "--database-table", metavar="RAW_TABLE=NAME", **key_value_kwargs
    )
    parser.add_argument("--header-alias", metavar="HEADER=COLUMN", **key_value_kwargs)
    parser.add_argument("--conf", metavar="SPARK_SETTING=VALUE", **key_value_kwargs)

    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (job, parameters) in JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=inspect.getdoc(job).splitlines()[0]
        )
        signature_params = inspect.signature(job).parameters
        for parameter in parameters.split():
            flag, option_kwargs = _OPTIONS[parameter]
            required = signature_params[parameter].default is inspect.Parameter.empty
            job_parser.add_argument(
                flag, dest=parameter, required=required, **option_kwargs
            )
            if parameter == "scope":
                job_parser.add_argument(
                    "--until", help="last day of a range", **_DATE_ARG_OPTIONS
                )
            if parameter == "warehouse":
                job_parser.add_argument("--no-transactions", action="store_true")
                job_parser.add_argument(
                    "--create-with", metavar="TABLE=CLAUSE", **key_value_kwargs
                )
                job_parser.add_argument(
                    "--type-name", metavar="WAREHOUSE_TYPE=SQL_TYPE", **key_value_kwargs
                )

    query_parser = subparsers.add_parser(
        "query", help="Run a query over all games and days."
    )
    query_parser.add_argument("name", choices=queries.__all__, metavar="NAME")
    query_parser.add_argument(
        "--output", help="new folder for the result; without it rows are shown"
    )
    return parser


def open_lake(spark: SparkSession, options: argparse.Namespace) -> Lake:
    lake = Lake.open(spark, options.source, options.store)
    source = lake.source
    if options.exports:
        source = ExportSource(
            Folder(spark, options.exports), source, dict(options.header_alias)
        )
    if options.database:
        database = Database(spark, options.database)
        source = DatabaseSource(database, dict(options.database_table), source)
    if options.landed:
        source = LandedSource(lake.store, source)
    return replace(lake, source=source)


def open_warehouse(spark: SparkSession, options: argparse.Namespace) -> Database:
    return Database(
        spark,
        options.warehouse,
        transactions=not options.no_transactions,
        tables={table: TableOptions(clause) for table, clause in options.create_with},
        type_names=dict(options.type_name),
    )


def build_database_views(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, DatabaseView]:
    matches = [re.fullmatch(r"(\w+)=(.+):(.+)", text) for text in options.views]
    if not (options.database and all(matches)):
        raise SettingsError(
            "views need --database, and the form NAME=DATABASE_VIEW:NUMBER_COLUMN"
        )
    database = Database(spark, options.database)
    return {match[1]: DatabaseView(database, match[2], match[3]) for match in matches}


def run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    lake = open_lake(spark, options)
    job, parameters = JOBS[options.command]
    job_kwargs = {
        parameter: getattr(options, parameter) for parameter in parameters.split()
    }
    if "settings" in job_kwargs:
        job_kwargs["settings"] = get_game_settings(lake.raw(GAMES), options.settings)
    if "scope" in job_kwargs:
        job_kwargs["scope"] = Scope.between(
            options.scope, options.until or options.scope
        )
    if job_kwargs.get("warehouse"):
        job_kwargs["warehouse"] = open_warehouse(spark, options)
    if "accounts" in job_kwargs:
        job_kwargs["accounts"] = spark.read.parquet(options.accounts)
    if "views" in job_kwargs:
        job_kwargs["views"] = build_database_views(spark, options)
    result = job(lake, **job_kwargs)
    if isinstance(result, DataFrame):
        result.orderBy(result.columns).show(1000, truncate=False)


def run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = getattr(queries, options.name)
    takes_store = "store" in inspect.signature(query).parameters
    result = query(spark, options.source, *([options.store] if takes_store else []))
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = build_parser()
    options = parser.parse_args(argv)
    is_query = options.command == "query"
    if not (is_query or options.store):
        parser.error(f"{options.command} needs --store")
    if is_query and (options.landed or options.exports or options.database):
        parser.error("queries read --source and --store only")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("touchpoint").setLevel(logging.INFO)
    run = run_query if is_query else run_job
    try:
        run(spark or build_session(options.master, dict(options.conf)), options)
    except (SettingsError, ExportError) as error:
        parser.exit(2, f"touchpoint: {error}\n")


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return key, value
