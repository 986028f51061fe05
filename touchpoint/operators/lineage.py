"""Materialize results in the shared folder so they are computed once and survive executor loss."""

from pyspark.sql import DataFrame

from touchpoint.sources.folder import create_temp_folder, get_shared_folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``. The cheapest option for a result that is read a few times."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read it back. ``compression`` defaults to the session's codec.

    Unlike a checkpoint, the result has accurate size statistics and supports column pruning.
    Iterative algorithms need this: size estimates carried through checkpoints multiply with every
    join.
    """
    folder = create_temp_folder(rows.sparkSession) / "rows"
    rows.write.parquet(folder.path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
