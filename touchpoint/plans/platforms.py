"""The Android, iOS and registration jobs, which can run concurrently against one store.

Every table that both platforms write is partitioned by platform, so neither job ever overwrites
the other's files.
"""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from touchpoint.events.app import APP_CHANNEL, load_app_tables
from touchpoint.events.installs import INSTALLS, load_installs
from touchpoint.events.registrations import APP_USERS, upsert_app_users
from touchpoint.ingest.partners import PARTNER_FIGURES, load_partner_figures
from touchpoint.lake import Lake
from touchpoint.parallel import Step, run_steps, run_concurrently
from touchpoint.scope import Scope
from touchpoint.settings import APP_PLATFORMS, SettingsError

# Output tables of the three jobs, keyed by the name of the query that defines each.
TABLES = {
    **{
        f"app_{route.name}_events": APP_CHANNEL.table(route)
        for route in APP_CHANNEL.routes
    },
    "app_install_first_touch": INSTALLS.table,
    "partner_report_load": PARTNER_FIGURES.table,
    "app_registration_upsert": APP_USERS.table,
}


def load_platform(
    lake: Lake, platform: str, game: str | None = None, day: date | None = None
) -> None:
    """Load one platform's events, installs and partner metrics, optionally for one game or day."""
    if platform not in APP_PLATFORMS:
        raise SettingsError(f"platform {platform!r} is not one of {APP_PLATFORMS}")
    scope = Scope.on(day, game_code=game, platform=platform)
    loaders = (load_app_tables, load_installs, load_partner_figures)
    run_concurrently(lake.spark, *(partial(loader, lake, scope) for loader in loaders))


def run_platforms(lake: Lake, game: str | None = None, day: date | None = None) -> None:
    """Run the platform and registration jobs concurrently; if one fails, the others continue."""
    platform_steps = [
        Step(name, partial(load_platform, lake, name, game, day))
        for name in APP_PLATFORMS
    ]
    upsert_registrations = partial(
        upsert_app_users, lake, Scope.on(day, game_code=game)
    )
    run_steps(
        lake.spark, [*platform_steps, Step("registrations", upsert_registrations)]
    )


def count_stored_rows(lake: Lake) -> DataFrame:
    group_columns = ("game_code", "platform", "report_date")
    table_dfs = (
        table.read(lake.store).select(lit(name).alias("table_name"), *group_columns)
        for name, table in TABLES.items()
    )
    df = reduce(DataFrame.union, table_dfs)
    return df.groupBy("table_name", *group_columns).agg(count("*").alias("row_count"))


def parallel_platform_run(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Run the three jobs concurrently over all games and days, and count the stored rows."""
    lake = Lake.open(spark, source, store)
    run_platforms(lake)
    return count_stored_rows(lake)
