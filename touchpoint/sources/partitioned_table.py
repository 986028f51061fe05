"""Hive-style (``column=value``) partitioned tables that a rerun can rebuild from their inputs."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col

from touchpoint.scope import FULL_SCOPE, Scope
from touchpoint.session import session_settings
from touchpoint.sources.folder import Folder
from touchpoint.sources.formats import PARQUET, FileFormat
from touchpoint.sources.schema import Schema

# Parallel partition discovery launches a separate Spark job, which only pays off on remote storage.
_DRIVER_LISTING_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000000"
}

_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Shuffle data compresses better when string columns whose length varies by row come last.
_SHUFFLED_LAST = ("event_name", "event_value")


def parse_partition_values(partition_path: str) -> dict[str, str]:
    """The columns of a path such as ``game_code=a/week=2024-01-01``, with '' for no value."""
    segments = (segment.partition("=") for segment in partition_path.split("/"))
    return {
        name: "" if value == _HIVE_DEFAULT_PARTITION else unquote(value)
        for name, _, value in segments
    }


def get_listing_conf(base_folder: Folder) -> dict[str, str]:
    return _DRIVER_LISTING_CONF if base_folder.is_local() else {}


def read_partitions(
    base_folder: Folder,
    paths: list[str],
    schema: Schema,
    partition_by: tuple[str, ...],
    file_format: FileFormat = PARQUET,
    path_column: str | None = None,
) -> DataFrame:
    """Read ``paths`` under ``base_folder``, deriving partition columns from the folder names."""
    reader = base_folder.spark.read.format(file_format.name).schema(schema.ddl)
    reader = reader.options(basePath=base_folder.path, **file_format.read_options)
    with session_settings(base_folder.spark, get_listing_conf(base_folder)):
        df = reader.load(paths)
    metadata_columns = (
        [col("_metadata.file_path").alias(path_column)] if path_column else []
    )
    # String partition values are never null, but Spark reads the partition for '' back as null.
    string_partition_columns = [
        name for name in partition_by if schema.types.get(name) == "string"
    ]
    return df.select(*schema.names, *metadata_columns).fillna(
        "", string_partition_columns
    )


def rebalance_partitions(df: DataFrame, partition_by: tuple[str, ...]) -> DataFrame:
    """Rebalance ``df`` so that tasks do not each write a small file to every partition.

    Small partitions get a single file and large ones are split across tasks. When partitioning
    only by game, the files are already large enough, so the shuffle is skipped.
    """
    if partition_by == ("game_code",):
        return df
    reordered_df = df.select(
        sorted(df.columns, key=lambda name: name in _SHUFFLED_LAST)
    )
    return reordered_df.hint("rebalance", *partition_by).select(df.columns)


@dataclass(frozen=True, eq=False)
class PartitionedTable:
    """A table written with dynamic partition overwrite and readable by any engine.

    Spark stages the new files and swaps them in when the job commits, so a failed or repeated
    run never duplicates rows. Runs must not write to the same partition concurrently.

    If ``gathers`` is false, writes skip the shuffle. Each partition's rows should then already be
    concentrated in a few tasks, since every task writes its own file to the partition.
    """

    name: str
    schema: Schema
    partition_by: tuple[str, ...]
    day_column: str | None = None
    file_format: FileFormat = PARQUET
    gathers: bool = True

    def exists(self, store: Folder) -> bool:
        return bool((store / self.name).names())

    def read(
        self, store: Folder, scope: Scope = FULL_SCOPE, path_column: str | None = None
    ) -> DataFrame:
        """Read the rows in ``scope``. A single-day scope prunes other days before file listing."""
        pattern = self._pattern(scope) if scope.only_day else ""
        return self.scan(store, pattern, path_column).filter(
            scope.condition(self.day_column)
        )

    def scan(
        self, store: Folder, pattern: str = "", path_column: str | None = None
    ) -> DataFrame:
        """Read the whole table, or only the subfolders that match the glob ``pattern``.

        If ``path_column`` is set, add a column of that name with each row's source file path.
        """
        table_folder = store / self.name
        paths = table_folder.matches(pattern) if self.exists(store) else []
        if not paths:
            schema = (
                self.schema + Schema.text(path_column) if path_column else self.schema
            )
            return schema.empty(store.spark)
        return read_partitions(
            table_folder,
            paths,
            self.schema,
            self.partition_by,
            self.file_format,
            path_column,
        )

    def overwrite(self, store: Folder, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving all others unchanged."""
        df = self.schema.conform(df)
        output_df = rebalance_partitions(df, self.partition_by) if self.gathers else df
        writer = self._writer(output_df).option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*self.partition_by).save((store / self.name).path)

    def replace(self, store: Folder, df: DataFrame, scope: Scope = FULL_SCOPE) -> None:
        """Replace all rows in ``scope`` with ``df``, including in partitions absent from ``df``."""
        if not self.exists(store):
            self.overwrite(store, df)
            return
        partition_scope = scope.only_by(self.partition_by)
        if partition_scope != scope:
            in_scope = scope.condition(self.day_column).eqNullSafe(True)
            out_of_scope_df = self.read(store, partition_scope).filter(~in_scope)
            df = self.schema.conform(df).unionByName(out_of_scope_df)
        sample_files = [
            (partition, partition.any_file())
            for partition in self._partitions(store, partition_scope)
        ]
        self.overwrite(store, df)
        # Dynamic overwrite skips partitions with no new rows, so truncate those explicitly.
        empty_df = self.schema.without(*self.partition_by).empty(store.spark)
        for partition, old_file in sample_files:
            if old_file and old_file.exists():
                self._writer(empty_df).save(partition.path)

    def _pattern(self, scope: Scope) -> str:
        fixed_values = {self.day_column: scope.only_day}
        return "/".join(
            f"{name}={fixed_values.get(name) or '*'}" for name in self.partition_by
        )

    def _partitions(self, store: Folder, scope: Scope) -> Iterator[Folder]:
        """Yield the partition folders that match ``scope``, based only on their paths."""
        table_folder = store / self.name
        for path in table_folder.matches(self._pattern(scope)):
            partition_path = "/".join(path.split("/")[-len(self.partition_by) :])
            partition_values = parse_partition_values(partition_path)
            day = partition_values.get(self.day_column)
            in_date_range = not day or scope.includes(date.fromisoformat(day))
            if in_date_range and all(
                scope.allows(*item) for item in partition_values.items()
            ):
                yield table_folder / partition_path

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write.format(self.file_format.name).mode("overwrite")
        return writer.options(**self.file_format.write_options)
