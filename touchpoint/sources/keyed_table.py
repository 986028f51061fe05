"""Versioned Parquet tables that hold one row per key and support upserts.

These tables depend on their previous state, so updates are copy-on-write. A run writes the
changed partitions to a new folder, then commits a small version file that maps every partition
to its folder. Readers use the latest version file, so a run that fails partway leaves the last
committed version readable::

    <table>/versions/00000002.json
    <table>/data/write=<id>/game_code=<game>/week=<Monday>/part-....parquet

Tables are partitioned by week because the eight-day refresh window always spans exactly two.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterable
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, desc, first, lit, trunc

from touchpoint.operators.lineage import checkpoint
from touchpoint.operators.matching import range_pruned_semi_join
from touchpoint.operators.ranking import first_per_key
from touchpoint.scope import FULL_SCOPE, FilterValues, Scope
from touchpoint.sources.folder import Folder
from touchpoint.sources.formats import PARQUET_CODEC
from touchpoint.sources.partitioned_table import (
    parse_partition_values,
    rebalance_partitions,
    read_partitions,
)
from touchpoint.sources.schema import Schema

# Flag column that distinguishes incoming rows (true) from existing rows (false) during a merge.
IS_INCOMING = "is_incoming"

_MAX_COMMIT_ATTEMPTS = 20


class ConcurrentUpdateError(RuntimeError):
    """Raised when another run committed to the same partitions first. The job is safe to retry."""


def incoming_wins() -> list[Column]:
    return [desc(IS_INCOMING)]


@dataclass(frozen=True)
class TableVersion:
    """Manifest of each partition's write folder and the last committed streaming batch ID."""

    number: int = 0
    writes: dict[str, str] = field(default_factory=dict)
    batch_id: int = -1


@dataclass(frozen=True, eq=False)
class KeyedTable:
    """A table with one row per key. A merge keeps each key's first row in ``precedence`` order.

    The table is partitioned by the key columns listed in ``folders``, then by week. Runs that
    write to different partitions can execute concurrently.
    """

    name: str
    schema: Schema
    key: tuple[str, ...]
    day_column: str | None = None
    precedence: Callable[[], list[Column]] = incoming_wins
    folders: tuple[str, ...] = ("game_code",)

    def exists(self, store: Folder) -> bool:
        return (store / self.name / "versions").last_match("*.json") is not None

    def version(self, store: Folder) -> TableVersion:
        """Return the latest version, which points to the last committed write of each partition."""
        versions_folder = store / self.name / "versions"
        latest_file = versions_folder.last_match("*.json")
        return (
            TableVersion(**json.loads(versions_folder.read_text(latest_file)))
            if latest_file
            else TableVersion()
        )

    def read(self, store: Folder, scope: Scope = FULL_SCOPE) -> DataFrame:
        """Return a snapshot of the rows in ``scope``, unaffected by later writes.

        Partitions for other games and weeks are pruned before file listing.
        """
        version = self.version(store)
        partitions = [
            partition
            for partition in version.writes
            if _partition_matches_scope(partition, scope)
        ]
        return self._read(store, version, partitions).filter(
            scope.condition(self.day_column)
        )

    def reload(self, store: Folder, df: DataFrame, game: FilterValues = None) -> None:
        """Overwrite the whole table, or only the partitions of the given games, with ``df``."""
        base_version = self.version(store)
        replaced_partitions = [
            partition
            for partition in base_version.writes
            if _partition_matches_scope(partition, Scope.of(game_code=game))
        ]
        self._commit(store, base_version, df, replaced_partitions)

    def merge(self, store: Folder, df: DataFrame) -> None:
        """Upsert ``df``, which must have unique keys, resolving conflicts by ``precedence``.

        Only partitions with changed rows are rewritten. If no row changes, nothing is written.
        """
        base_version = self.version(store)
        df = self.schema.conform(df)
        affected_partitions = []
        if base_version.writes:
            changes_df = df = checkpoint(df)
            if self.day_column and self.day_column not in self.key:
                changes_df = checkpoint(
                    self._moves(
                        self._read(store, base_version, base_version.writes), df
                    )
                )
                df = df.join(changes_df, list(self.key), "left_semi")
            if changes_df.isEmpty():
                return
            affected_partitions = self._partitions_of(base_version, changes_df)
        if affected_partitions:
            existing_df = self._read(
                store, base_version, affected_partitions
            ).withColumn(IS_INCOMING, lit(False))
            combined_df = existing_df.unionByName(df.withColumn(IS_INCOMING, lit(True)))
            df = first_per_key(combined_df, self.key, self.precedence())
        self._commit(store, base_version, df, affected_partitions)

    def swap(
        self,
        store: Folder,
        keys_df: DataFrame,
        df: DataFrame,
        batch_id: int | None = None,
    ) -> None:
        """Delete the rows matching ``keys_df`` and insert ``df`` in a single commit.

        ``keys_df`` must contain the key and day of every inserted or deleted row.
        """
        base_version = self.version(store)
        affected_partitions = (
            self._partitions_of(base_version, keys_df) if base_version.writes else []
        )
        retained_df = self._read(store, base_version, affected_partitions).join(
            keys_df, list(self.key), "left_anti"
        )
        self._commit(
            store,
            base_version,
            retained_df.unionByName(self.schema.conform(df)),
            affected_partitions,
            batch_id,
        )

    def superseded_folders(self, store: Folder) -> list[str]:
        """List folders the latest version does not reference, for a retention policy to expire."""
        data_folder = store / self.name / "data"
        current_writes = self.version(store).writes
        return [
            (data_folder / write_name / partition).path
            for write_name in data_folder.names()
            for partition in self._partitions_in(data_folder / write_name)
            if current_writes.get(partition) != write_name
        ]

    def _moves(self, existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        """Return the keys whose incoming row takes precedence, with their new and previous days."""
        matched_df = range_pruned_semi_join(
            existing_df, incoming_df, self.key
        ).withColumn(IS_INCOMING, lit(False))
        combined_df = matched_df.unionByName(
            incoming_df.withColumn(IS_INCOMING, lit(True))
        )
        is_incoming_first = first(IS_INCOMING).over(
            Window.partitionBy(*self.key).orderBy(*self.precedence())
        )
        return combined_df.select(
            *self.key, self.day_column, is_incoming_first.alias("wins")
        ).filter("wins")

    def _partition_columns(self) -> dict[str, Column]:
        columns = {name: col(name) for name in self.folders if name in self.key}
        if self.day_column:
            columns["week"] = trunc(col(self.day_column).cast("date"), "week")
        return columns

    def _partitions_in(self, write_folder: Folder) -> list[str]:
        prefixes = [""]
        for _ in self._partition_columns():
            prefixes = [
                f"{prefix}{name}/"
                for prefix in prefixes
                for name in (write_folder / prefix).names()
            ]
        return [prefix.rstrip("/") for prefix in prefixes]

    def _read(
        self, store: Folder, version: TableVersion, partitions: Iterable[str]
    ) -> DataFrame:
        data_folder = store / self.name / "data"
        paths = [
            (data_folder / version.writes[partition] / partition).path
            for partition in partitions
        ]
        if not paths:
            return self.schema.empty(store.spark)
        return read_partitions(
            data_folder, paths, self.schema, tuple(self._partition_columns())
        )

    def _partitions_of(self, base_version: TableVersion, df: DataFrame) -> list[str]:
        """Return the existing partitions that the rows of ``df`` belong to."""
        partition_exprs = [
            coalesce(column.cast("string"), lit("")).alias(name)
            for name, column in self._partition_columns().items()
        ]
        partition_values = {
            tuple(row) for row in df.select(*partition_exprs).distinct().collect()
        }
        return [
            partition
            for partition in base_version.writes
            if tuple(parse_partition_values(partition).values()) in partition_values
        ]

    def _commit(
        self,
        store: Folder,
        base_version: TableVersion,
        df: DataFrame,
        replaced_partitions: Collection[str],
        batch_id: int | None = None,
    ) -> None:
        new_writes = self._write(store, df)
        changed_partitions = {*replaced_partitions, *new_writes}
        for _ in range(_MAX_COMMIT_ATTEMPTS):
            latest_version = self.version(store)
            if any(
                latest_version.writes.get(partition)
                != base_version.writes.get(partition)
                for partition in changed_partitions
            ):
                break
            retained_writes = {
                partition: write_name
                for partition, write_name in latest_version.writes.items()
                if partition not in changed_partitions
            }
            new_version = TableVersion(
                latest_version.number + 1,
                retained_writes | new_writes,
                latest_version.batch_id if batch_id is None else batch_id,
            )
            versions_folder = store / self.name / "versions"
            if versions_folder.create_text(
                f"{new_version.number:08d}.json", json.dumps(asdict(new_version))
            ):
                return
        raise ConcurrentUpdateError(f"{self.name} was changed by another run")

    def _write(self, store: Folder, df: DataFrame) -> dict[str, str]:
        write_name = f"write=w{uuid.uuid4().hex}"
        write_folder = store / self.name / "data" / write_name
        partition_columns = self._partition_columns()
        rebalanced_df = rebalance_partitions(
            self.schema.conform(df).withColumns(partition_columns),
            tuple(partition_columns),
        )
        sorted_df = rebalanced_df.sortWithinPartitions(
            *dict.fromkeys([*partition_columns, *self.key])
        )
        sorted_df.write.partitionBy(*partition_columns).parquet(
            write_folder.path, compression=PARQUET_CODEC
        )
        return dict.fromkeys(self._partitions_in(write_folder), write_name)


def _partition_matches_scope(partition: str, scope: Scope) -> bool:
    partition_values = parse_partition_values(partition)
    if partition_values.get("week") and not scope.touches_week(
        date.fromisoformat(partition_values["week"])
    ):
        return False
    return all(scope.allows(name, value) for name, value in partition_values.items())
