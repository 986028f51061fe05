"""Erase closed accounts from the archived logs, events, installs and character snapshots.

The archive is unversioned Parquet partitioned by day, so overwritten rows cannot be recovered. An
erasure first writes the retained rows of each affected partition to its own staging folder, then
overwrites those partitions, and finally clears the staged rows. An interruption at any point loses
no data, and the next call completes the erasure, even if the events that identified its devices
have already been deleted.

Rows are repartitioned by day when they are archived. An erasure preserves that partitioning, and
shuffles them only if a set of keys to erase is too large to broadcast.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count_if, expr, lit

from touchpoint.events.payloads import with_app_fields, with_web_fields
from touchpoint.functions.labels import is_non_empty
from touchpoint.functions.numbers import total
from touchpoint.ingest.characters import newest_reads
from touchpoint.lake import Lake
from touchpoint.operators.lineage import materialize
from touchpoint.operators.sizing import broadcast_if_small, is_broadcastable
from touchpoint.parallel import run_concurrently
from touchpoint.scope import Scope
from touchpoint.session import wide_row_settings
from touchpoint.sources.folder import Folder
from touchpoint.sources.formats import PARQUET_CODEC
from touchpoint.sources.partitioned_table import PartitionedTable, rebalance_partitions
from touchpoint.sources.raw import (
    ACCOUNT_LOGINS,
    APP_EVENTS,
    APP_INSTALLS,
    CMS_CHARACTERS,
    TOPUPS,
    WEB_EVENTS,
    RawTable,
)
from touchpoint.sources.schema import Schema

ARCHIVE_TABLES = {
    raw: PartitionedTable(
        f"personal/{raw.name}",
        raw.schema,
        (raw.day_column,),
        raw.day_column,
        gathers=False,
    )
    for raw in (
        ACCOUNT_LOGINS,
        TOPUPS,
        CMS_CHARACTERS,
        APP_EVENTS,
        WEB_EVENTS,
        APP_INSTALLS,
    )
}

_PAYLOAD_READERS = {APP_EVENTS: with_app_fields, WEB_EVENTS: with_web_fields}
_COUNTS_SCHEMA = Schema("table_name string, day date, erased_rows bigint")
_PLANNED = "planned"
_APPLIED = "applied"
_FINISHED = "finished"

# A join key expression and a single-column DataFrame of the key values to erase.
_Match = tuple[Column, DataFrame]


def archive_tables(lake: Lake) -> None:
    """Copy the six tables that contain account or device IDs into the archive."""

    def archive_table(table: RawTable) -> None:
        target = ARCHIVE_TABLES[table]
        target.replace(
            lake.store, rebalance_partitions(lake.raw(table), target.partition_by)
        )

    _for_each_table(lake.store, archive_table)


def find_closed_accounts(snapshots: DataFrame) -> DataFrame:
    """Return accounts that once had a character but have none in any game's latest snapshot."""
    return (
        snapshots.select("account_id")
        .dropna()
        .subtract(newest_reads(snapshots).select("account_id"))
    )


def erase_accounts(lake: Lake, accounts: DataFrame) -> None:
    """Erase the archived rows of each ``account_id``, along with the installs of their devices.

    A device belongs to these accounts if it appears in an erased in-app event and in no retained
    event that has a ``customer_user_id``.
    """
    erasures_root = lake.store / "erasures"
    for name in erasures_root.names():
        _finalize_erasure(lake.store, erasures_root / name)
    erasure_dir = erasures_root / f"{len(erasures_root.names()) + 1:06d}"
    _plan_erasure(lake.store, erasure_dir, accounts)
    _finalize_erasure(lake.store, erasure_dir)


def build_erasure_report(store: Folder) -> DataFrame:
    """Count the rows erased so far and the rows remaining, per table and day."""
    erasure_dirs = [store / "erasures" / name for name in (store / "erasures").names()]
    applied_dirs = [folder for folder in erasure_dirs if (folder / _APPLIED).exists()]
    df = _COUNTS_SCHEMA.empty(store.spark)
    for table, archive in ARCHIVE_TABLES.items():
        df = reduce(
            DataFrame.union, (_counts(folder, table) for folder in applied_dirs), df
        )
        retained = archive.read(store).select(
            lit(table.name), table.day_column, lit(None)
        )
        df = df.union(retained)
    return df.groupBy("table_name", "day").agg(
        total("erased_rows").alias("erased_rows"),
        count_if(col("erased_rows").isNull()).alias("kept_rows"),
    )


def _plan_erasure(store: Folder, erasure_dir: Folder, accounts: DataFrame) -> None:
    archived = {table: ARCHIVE_TABLES[table].read(store) for table in ARCHIVE_TABLES}
    account_ids = _materialize_values(
        accounts.select(col("account_id").cast("string")).dropna().distinct()
    )

    def build_account_matches(table: RawTable) -> list[_Match]:
        if table not in _PAYLOAD_READERS:
            return [(col("account_id").cast("string"), account_ids)]
        # The table is scanned several times, but payloads are parsed only here. To keep the set of
        # line IDs small, omit rows that a broadcast join on the account IDs already matches.
        customer_match = (col("customer_user_id"), account_ids)
        direct_matches = [customer_match] if is_broadcastable(account_ids) else []
        unmatched = _with_erasure_flag(archived[table], *direct_matches).filter(
            ~col("is_erased")
        )
        parsed = _PAYLOAD_READERS[table](unmatched, "user_id")
        matched = _with_erasure_flag(
            parsed, customer_match, (col("user_id"), account_ids)
        ).filter("is_erased")
        return [
            *direct_matches,
            (col("line_id"), _materialize_values(matched.select("line_id"))),
        ]

    matches = {
        table: build_account_matches(table)
        for table in ARCHIVE_TABLES
        if table is not APP_INSTALLS
    }
    has_retained_account = ~col("is_erased") & is_non_empty("customer_user_id")
    is_erasable = (bool_or("is_erased") & ~bool_or(has_retained_account)).alias(
        "is_own"
    )
    events = _with_erasure_flag(archived[APP_EVENTS], *matches[APP_EVENTS])
    devices = (
        events.filter(is_non_empty("device_id")).groupBy("device_id").agg(is_erasable)
    )
    device_ids = _materialize_values(devices.filter("is_own").select("device_id"))
    matches[APP_INSTALLS] = [(col("device_id"), device_ids)]

    def stage_table(table: RawTable) -> None:
        flagged = _with_erasure_flag(archived[table], *matches[table])
        erased_counts = (
            flagged.filter("is_erased")
            .groupBy(lit(table.name), table.day_column)
            .count()
        )
        erased_counts.toDF(*_COUNTS_SCHEMA.names).write.parquet(
            (erasure_dir / "counts" / table.name).path
        )
        retained = flagged.filter(
            _get_affected_scope(erasure_dir, table).condition() & ~col("is_erased")
        )
        retained = table.schema.conform(retained)
        if not all(is_broadcastable(erased_keys) for _, erased_keys in matches[table]):
            retained = rebalance_partitions(
                retained, ARCHIVE_TABLES[table].partition_by
            )
        retained.write.parquet(
            (erasure_dir / "kept" / table.name).path, compression=PARQUET_CODEC
        )

    _for_each_table(store, stage_table)
    erasure_dir.create_text(_PLANNED, "")


def _finalize_erasure(store: Folder, erasure_dir: Folder) -> None:
    """Apply an erasure if its planning completed, and clear its staged rows either way."""

    def overwrite_partitions(table: RawTable) -> None:
        reader = store.spark.read.schema(table.schema.ddl)
        retained = reader.parquet((erasure_dir / "kept" / table.name).path)
        ARCHIVE_TABLES[table].replace(
            store, retained, _get_affected_scope(erasure_dir, table)
        )

    def clear_staged_rows(table: RawTable) -> None:
        empty_df = table.schema.empty(store.spark)
        empty_df.write.mode("overwrite").parquet(
            (erasure_dir / "kept" / table.name).path
        )

    if (erasure_dir / _PLANNED).exists() and not (erasure_dir / _APPLIED).exists():
        _for_each_table(store, overwrite_partitions)
        erasure_dir.create_text(_APPLIED, "")
    if not (erasure_dir / _FINISHED).exists():
        _for_each_table(store, clear_staged_rows)
        erasure_dir.create_text(_FINISHED, "")


def _materialize_values(values: DataFrame) -> DataFrame:
    """Rebalance and materialize values, so the file count depends on size, not on task count."""
    return materialize(values.hint("rebalance"))


def _with_erasure_flag(df: DataFrame, *matches: _Match) -> DataFrame:
    """Add ``is_erased``, which is true if any join key matches one of its values to erase."""
    df = df.withColumn("is_erased", lit(False))
    for join_key, erased_keys in matches:
        df = df.join(
            broadcast_if_small(erased_keys.toDF("found")),
            join_key == col("found"),
            "left",
        )
        df = df.withColumn("is_erased", expr("is_erased OR found IS NOT NULL")).drop(
            "found"
        )
    return df


def _counts(erasure_dir: Folder, table: RawTable) -> DataFrame:
    return erasure_dir.spark.read.schema(_COUNTS_SCHEMA.ddl).parquet(
        (erasure_dir / "counts" / table.name).path
    )


def _get_affected_scope(erasure_dir: Folder, table: RawTable) -> Scope:
    days = [str(row.day) for row in _counts(erasure_dir, table).collect()]
    return Scope.of(**{table.day_column: days})


def _for_each_table(store: Folder, job: Callable[[RawTable], None]) -> None:
    with wide_row_settings(store.spark):
        run_concurrently(
            store.spark, *(partial(job, table) for table in ARCHIVE_TABLES)
        )


def account_erasure(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Archive the six tables once, erase closed accounts from the archive, and report row counts."""
    lake = Lake.open(spark, source, store)
    if not (lake.store / "personal" / _FINISHED).exists():
        archive_tables(lake)
        (lake.store / "personal").create_text(_FINISHED, "")
    erase_accounts(lake, find_closed_accounts(lake.raw(CMS_CHARACTERS)))
    return build_erasure_report(lake.store)
