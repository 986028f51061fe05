"""Load model tables with a full reload or an incremental refresh of the last eight days."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from touchpoint.lake import Dataset, Lake
from touchpoint.parallel import run_concurrently
from touchpoint.scope import FilterValues, Scope
from touchpoint.sources.keyed_table import KeyedTable
from touchpoint.sources.schema import Schema

# Run date of the incremental refresh that last wrote the row; null if written by a full reload.
LAST_RUN_DATE = "last_run_date"

# Composite key identifying an account's activity in one game.
PLAYER_KEY = ("account_id", "game_code")


def model_table(
    name: str, schema: Schema, key_columns: tuple[str, ...], date_column: str
) -> KeyedTable:
    return KeyedTable(
        f"models/{name}",
        schema + Schema(f"{LAST_RUN_DATE} date"),
        key_columns,
        date_column,
    )


def load_model(
    lake: Lake, model: Dataset, game: FilterValues = None, run_date: date | None = None
) -> None:
    """Load a model for one, several or all games, leaving other games' rows unchanged.

    Without ``run_date``, overwrite the selected games' full history. With it, upsert the last
    eight days without deleting existing rows. Both modes use all raw rows received, including
    late-arriving data, regardless of what earlier jobs have staged.
    """
    scope = Scope.lookback(run_date, game_code=game)
    if run_date is None:
        with lake.loading(scope, model):
            model.table.reload(
                lake.store, with_last_run_date(lake.derive(model, scope), None), game
            )
    else:
        model.table.merge(
            lake.store, with_last_run_date(lake.derive(model, scope), run_date)
        )


def with_last_run_date(df: DataFrame, run_date: date | None) -> DataFrame:
    return df.withColumn(LAST_RUN_DATE, lit(run_date).cast("date"))


def build_model(
    lake: Lake, model: Dataset, after: Collection[Dataset] = ()
) -> DataFrame:
    """Reload the upstream models in ``after``, then reload ``model`` and return its stored rows."""
    run_concurrently(
        lake.spark, *(partial(load_model, lake, upstream) for upstream in after)
    )
    load_model(lake, model)
    return model.table.read(lake.store).drop(LAST_RUN_DATE)
