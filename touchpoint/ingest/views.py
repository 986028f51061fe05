"""Load full copies of the source views configured for each game, regardless of schema."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, stack, when

from touchpoint.lake import Lake
from touchpoint.operators.lineage import checkpoint
from touchpoint.parallel import Step, run_steps, run_concurrently
from touchpoint.settings import filter_configured_games
from touchpoint.sources.column_types import warehouse_type_of, with_midnights_as_dates
from touchpoint.sources.database import Database
from touchpoint.sources.folder import Folder
from touchpoint.sources.partitioned_table import parse_partition_values
from touchpoint.sources.raw import GAMES

# Partition column that separates each game's copy of a view.
_GAME_COLUMN = "view_of_game"

_PROFILE_SCHEMA = """game_code string, view_name string, column_name string, ordinal int,
    warehouse_type string, value string"""


class View(Protocol):
    def read(self, game: str) -> DataFrame:
        """Return all rows of the view for one game."""


@dataclass(frozen=True)
class SharedTableView:
    """A per-game view of a shared Parquet table. ``newest_by`` limits it to the latest rows."""

    table: Folder
    newest_by: str | None = None

    def all_games(self) -> DataFrame:
        return self.table.spark.read.parquet(self.table.path)

    def read(self, game: str) -> DataFrame:
        df = self.all_games().filter(col("game_code") == game).drop("game_code")
        if self.newest_by is None:
            return df
        return df.filter(
            col(self.newest_by) == df.select(F.max(self.newest_by)).scalar()
        )


@dataclass(frozen=True)
class DatabaseView:
    """A database view, read in range partitions of ``split_by``. ``name`` may contain ``{game}``."""

    database: Database
    name: str
    split_by: str

    def read(self, game: str) -> DataFrame:
        # The database keeps changing, so checkpoint to stop task retries from re-reading it.
        return checkpoint(
            self.database.read(self.name.format(game=game), self.split_by)
        )


def load_views(lake: Lake, game: str, views: Mapping[str, View]) -> None:
    """Overwrite a game's stored views. Failed views are reported by name and do not block others."""
    run_steps(lake.spark, _build_copy_steps(lake.store, game, views))


def read_view(store: Folder, game: str, name: str) -> DataFrame:
    if (partition := _find_copy(store, game, name)) is None:
        raise FileNotFoundError(f"game {game!r} has no stored rows of the view {name}")
    return store.spark.read.parquet(partition.as_pattern())


def profile_views(
    store: Folder, views_by_game: Mapping[str, Mapping[str, View]]
) -> DataFrame:
    """Return the type and the row, null and distinct counts per game, stored view and column."""
    read_tasks = (
        partial(_unpivot_view, store, game, name)
        for game in views_by_game
        for name in views_by_game[game]
    )
    empty_df = store.spark.createDataFrame([], _PROFILE_SCHEMA)
    unpivoted = reduce(
        DataFrame.union, run_concurrently(store.spark, *read_tasks), empty_df
    )
    value_counts = unpivoted.groupBy(unpivoted.columns).count()
    return value_counts.groupBy(unpivoted.drop("value").columns).agg(
        F.sum("count").alias("row_count"),
        F.sum(when(col("value").isNull(), col("count")).otherwise(0)).alias(
            "null_rows"
        ),
        count("value").alias("distinct_values"),
    )


def _build_copy_steps(
    store: Folder, game: str, views: Mapping[str, View]
) -> list[Step]:
    def copy_view(name: str) -> None:
        df = with_midnights_as_dates(views[name].read(game))
        if (existing_partition := _find_copy(store, game, name)) and df.isEmpty():
            df.write.mode("overwrite").parquet(existing_partition.path)
        writer = (
            df.withColumn(_GAME_COLUMN, lit(game))
            .write.partitionBy(_GAME_COLUMN)
            .mode("overwrite")
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            (store / "views" / name).path
        )

    return [Step(f"{game}/{name}", partial(copy_view, name)) for name in views]


def _find_copy(store: Folder, game: str, name: str) -> Folder | None:
    view_folder = store / "views" / name
    partitions = (
        part
        for part in view_folder.names()
        if parse_partition_values(part) == {_GAME_COLUMN: game}
    )
    return next((view_folder / part for part in partitions), None)


def _unpivot_view(store: Folder, game: str, name: str) -> DataFrame:
    """Unpivot a view to one row per value, cast to string. Adding zero normalises -0.0 to 0.0."""
    df, stack_args = read_view(store, game, name), []
    for ordinal, (column, dtype) in enumerate(df.dtypes, start=1):
        value = col(f"`{column}`")
        value = value + 0 if dtype in ("double", "float") else value
        stack_args += [
            *map(lit, (column, ordinal, warehouse_type_of(dtype))),
            value.cast("string"),
        ]
    return df.select(lit(game), lit(name), stack(lit(len(df.columns)), *stack_args))


def ingest_game_views(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Copy each game's characters, logins, sales and tiers, and profile every stored column."""
    lake = Lake.open(spark, source, store)
    source_folder = Folder(spark, source)
    views = {
        "characters": SharedTableView(
            source_folder / "cms_characters.parquet", "snapshot_date"
        ),
        "logins": SharedTableView(source_folder / "account_logins.parquet"),
        "sales": SharedTableView(source_folder / "topups.parquet"),
        "tiers": SharedTableView(source_folder / "vip_tiers.parquet"),
    }
    available_views = (
        view.all_games().select("game_code", lit(name)) for name, view in views.items()
    )
    configured_views = filter_configured_games(
        reduce(DataFrame.union, available_views).distinct(), lake.raw(GAMES)
    )
    views_by_game: dict[str, dict[str, View]] = {}
    for game, name in configured_views.collect():
        views_by_game.setdefault(game, {})[name] = views[name]
    steps = [
        step
        for game in views_by_game
        for step in _build_copy_steps(lake.store, game, views_by_game[game])
    ]
    run_steps(spark, steps)
    return profile_views(lake.store, views_by_game)
