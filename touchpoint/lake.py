"""Data access for every job: the raw input source and the folder that stores output tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from touchpoint.operators.lineage import materialize
from touchpoint.operators.ranking import first_per_key
from touchpoint.scope import FULL_SCOPE, LOOKBACK_DAYS, Scope
from touchpoint.sources.coverage import Coverage, read_coverage, record_coverage
from touchpoint.sources.folder import Folder, generate_work_folder_path
from touchpoint.sources.keyed_table import IS_INCOMING, KeyedTable
from touchpoint.sources.partitioned_table import PartitionedTable
from touchpoint.sources.raw import ParquetSource, RawTable, Source

# The run for a date starts a day later and includes the extracts loaded during that day.
RUN_DELAY_DAYS = 1

_DAY = timedelta(days=1)
_INSTANT = timedelta(microseconds=1)


@dataclass(frozen=True, eq=False)
class Dataset:
    """A table and its transformation: ``build`` takes one DataFrame per dependency in ``needs``.

    ``day_by_day`` means each day's rows depend only on the same day of the upstream datasets.
    ``incremental`` means rows built from newly arrived data alone can be merged into the table.
    """

    table: KeyedTable | PartitionedTable
    build: Callable[..., DataFrame]
    needs: tuple[RawTable | Dataset, ...]
    day_by_day: bool = False
    incremental: bool = False

    def inputs(self) -> list[RawTable]:
        """Return the direct and transitive raw dependencies that have an arrival column."""
        upstream_tables = (
            dep.inputs() if isinstance(dep, Dataset) else [dep] for dep in self.needs
        )
        return list(
            dict.fromkeys(
                raw
                for tables in upstream_tables
                for raw in tables
                if raw.arrival_column
            )
        )


@dataclass(frozen=True)
class Lake:
    """Access to stored tables and to raw rows that arrived in the interval ``[since, cut)``.

    Logs are extracted after their event date, so their cutoff is extended by ``log_delay``.
    """

    source: Source
    store: Folder
    since: date | None = None
    cut: date | None = None
    log_delay: timedelta = timedelta()
    held: Mapping[Dataset, DataFrame] = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, source: str, store: str | None = None) -> Lake:
        """Open a lake that reads raw Parquet tables from ``source`` and writes to ``store``.

        Without ``store``, tables are written to a new folder under ``spark.checkpoint.dir``.
        """
        folder = (
            Folder(spark, store) if store else generate_work_folder_path(spark, "store")
        )
        return cls(ParquetSource(Folder(spark, source)), folder)

    @property
    def spark(self) -> SparkSession:
        return self.store.spark

    def as_of(self, cutoff: date) -> Lake:
        """Return a lake limited to the raw rows that arrived before 00:00 on ``cutoff``."""
        return replace(self, cut=cutoff, log_delay=timedelta(), held={})

    def seen_by(self, run_date: date) -> Lake:
        """Return a lake limited to the data available to the scheduled run for ``run_date``."""
        return replace(
            self.as_of(run_date + _DAY), log_delay=timedelta(days=RUN_DELAY_DAYS)
        )

    def raw(self, table: RawTable, scope: Scope = FULL_SCOPE) -> DataFrame:
        if table.arrival_column is None or self.source.is_live(table):
            return self.source.read(table, scope)
        if table.is_dated_by_arrival:
            arrival_scope = Scope(
                self.since and _as_date(self.since), self.cut and self.cut - _DAY
            )
            return self.source.read(table, scope.within(arrival_scope))
        df = self.source.read(table, scope)
        df = df.filter(~table.arrived_before(self.since)) if self.since else df
        return (
            df.filter(table.arrived_before(self.cut + self.log_delay))
            if self.cut
            else df
        )

    def rows(self, dataset: Dataset, scope: Scope = FULL_SCOPE) -> DataFrame:
        """Return a dataset's up-to-date rows, reusing its stored table where coverage allows."""
        in_scope = scope.condition(dataset.table.day_column)
        if dataset in self.held:
            return self.held[dataset].filter(in_scope)
        coverage = read_coverage(self.store, dataset.table.name)
        if self._is_complete(dataset, coverage):
            return dataset.table.read(self.store, scope)
        if not (coverage and dataset.incremental):
            return self.derive(dataset, scope)
        watermark = min(coverage.values())
        incoming = replace(self, since=watermark).derive(dataset)
        table = dataset.table
        stored = table.read(self.store, scope).select(incoming.columns)
        if isinstance(table, PartitionedTable):
            return (
                stored.filter(col(table.day_column) < watermark.date())
                .union(incoming)
                .filter(in_scope)
            )
        combined = stored.withColumn(IS_INCOMING, lit(False)).union(
            incoming.select("*", lit(True))
        )
        return (
            first_per_key(combined, table.key, table.precedence())
            .drop(IS_INCOMING)
            .filter(in_scope)
        )

    def has_stored(self, dataset: Dataset) -> bool:
        """Return whether any load of the dataset has completed, even an empty one."""
        table = dataset.table
        return (
            table.exists(self.store)
            or read_coverage(self.store, table.name) is not None
        )

    def derive(self, dataset: Dataset, scope: Scope = FULL_SCOPE) -> DataFrame:
        """Recompute a dataset's rows in ``scope`` from its dependencies."""
        upstream_scope = (scope if dataset.day_by_day else scope.on_all_days()).only_by(
            ["game_code"]
        )
        # Read raw inputs in full: a correction may move a row to another game or day.
        inputs = (
            (
                self.rows(dep, upstream_scope)
                if isinstance(dep, Dataset)
                else self.raw(dep)
            )
            for dep in dataset.needs
        )
        return dataset.build(*inputs).filter(scope.condition(dataset.table.day_column))

    def holding(self, *datasets: Dataset) -> Lake:
        """Return a lake that materializes these datasets as needed to avoid recomputing them."""
        lake = self
        for dataset in datasets:
            if not self._is_complete(
                dataset, read_coverage(self.store, dataset.table.name)
            ):
                lake = lake.with_rows(dataset, materialize(lake.rows(dataset)))
        return lake

    def with_rows(self, dataset: Dataset, df: DataFrame) -> Lake:
        """Return a lake that serves reads of ``dataset`` from ``df``."""
        return replace(self, held={**self.held, dataset: df})

    def due(self, run_date: date | None, *datasets: Dataset) -> tuple[Lake, Scope]:
        """Return the lake and scope that a run must load for datasets sharing one raw input.

        This includes the data for ``run_date`` and any earlier arrivals not yet loaded.
        """
        if run_date is None:
            return self, FULL_SCOPE
        (raw,) = {raw for dataset in datasets for raw in dataset.inputs()}
        watermarks = [
            (read_coverage(self.store, d.table.name) or {}).get(raw.name)
            for d in datasets
        ]
        start_date = min(run_date, min(watermarks).date()) if all(watermarks) else None
        if self.source.is_live(raw):
            return self, Scope(
                start_date and start_date - timedelta(days=LOOKBACK_DAYS), run_date
            )
        if raw.is_dated_by_arrival:
            return self, Scope(start_date, run_date)
        return replace(self.seen_by(run_date), since=start_date), FULL_SCOPE

    @contextmanager
    def loading(self, scope: Scope, *datasets: Dataset) -> Iterator[None]:
        """Wrap a load of ``scope`` and record its watermarks if it succeeds and leaves no gap."""
        prior_coverage = {
            d: read_coverage(self.store, d.table.name) or {} for d in datasets
        }
        contiguous = [
            d
            for d in datasets
            if all(self._adjoins(r, scope, prior_coverage[d]) for r in d.inputs())
        ]
        watermarks = {
            raw: self._end_of(raw, scope)
            for raw in {r for d in contiguous for r in d.inputs()}
        }
        yield
        for dataset in contiguous:
            coverage = (
                dict(prior_coverage[dataset])
                if dataset.incremental or scope.first_day
                else {}
            )
            for raw in filter(watermarks.get, dataset.inputs()):
                coverage[raw.name] = max(
                    watermarks[raw], coverage.get(raw.name, watermarks[raw])
                )
            record_coverage(self.store, dataset.table.name, coverage)

    def _is_complete(self, dataset: Dataset, coverage: Coverage | None) -> bool:
        """Return whether the stored table is up to date with its inputs.

        Live inputs have no change tracking, so only their staged copies can count as complete.
        """
        return coverage is not None and all(
            (
                raw in dataset.needs
                if self.source.is_live(raw)
                else replace(self, since=coverage.get(raw.name)).raw(raw).isEmpty()
            )
            for raw in dataset.inputs()
        )

    def _adjoins(self, raw: RawTable, scope: Scope, coverage: Coverage) -> bool:
        """Return whether loading ``scope`` leaves no gap after the watermark in ``coverage``."""
        filters_by_arrival = raw.is_dated_by_arrival or self.source.is_live(raw)
        if scope.values or not (filters_by_arrival or scope == FULL_SCOPE):
            return False
        start_date = scope.within(Scope(self.since and _as_date(self.since))).first_day
        return start_date is None or (
            raw.name in coverage and start_date <= coverage[raw.name].date()
        )

    def _end_of(self, raw: RawTable, scope: Scope) -> datetime | None:
        """Return the exclusive high watermark of the arrivals in ``scope``."""
        if self.source.is_live(raw):
            return datetime.combine((scope.last_day or date.today()) + _DAY, time())
        max_arrival_expr = F.max(raw.arrival_column).cast("string")
        if (
            max_arrival := self.raw(raw, scope).select(max_arrival_expr).first()[0]
        ) is None:
            return None
        return datetime.fromisoformat(max_arrival) + (
            _DAY if raw.is_dated_by_arrival else _INSTANT
        )


def _as_date(value: date) -> date:
    return value.date() if isinstance(value, datetime) else value
