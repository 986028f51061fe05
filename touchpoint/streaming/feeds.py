"""Ingest feed files as they arrive, instead of waiting for the complete daily drop."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from touchpoint.ingest.feeds import DROP, parse_files
from touchpoint.lake import Lake
from touchpoint.operators.lineage import materialize
from touchpoint.operators.matching import range_pruned_semi_join
from touchpoint.sources.folder import Folder
from touchpoint.sources.keyed_table import KeyedTable
from touchpoint.sources.raw import FEED_FILES
from touchpoint.sources.schema import Schema
from touchpoint.streaming.running import BatchedTable, replay, start_batches

FEED_RECORDS = BatchedTable(
    "live/feed_records",
    FEED_FILES.schema.pick("file_id", *DROP)
    + Schema(
        "column_names array<string>, cell_values array<string>, is_ragged boolean"
    ),
    DROP,
)

DROP_COUNTS = KeyedTable(
    "live/drop_tally",
    FEED_FILES.schema.pick(*DROP)
    + Schema(
        "files bigint, records bigint, ragged_records bigint, last_arrived_at timestamp_ntz"
    ),
    DROP,
    "drop_date",
)


def aggregate_drop_counts(records: DataFrame) -> DataFrame:
    """Count files, records and ragged records per drop. Empty files have a null ``position``."""
    return records.groupBy(*DROP).agg(
        count_if(zeroifnull("position") == 0).alias("files"),
        count("position").alias("records"),
        count_if(col("position").isNotNull() & col("is_ragged")).alias(
            "ragged_records"
        ),
        F.max("arrived_at").alias("last_arrived_at"),
    )


def add_files(store: Folder, files: DataFrame, batch_id: int) -> None:
    """Parse a micro-batch once, then append its records and update the drop counts.

    Counts are additive, so committed batches are skipped to avoid double counting.
    """
    if batch_id <= DROP_COUNTS.version(store).batch_id:
        return
    records = materialize(parse_files(files, keep_empty=True))
    FEED_RECORDS.add(store, records.filter("position IS NOT NULL"), batch_id)
    batch_counts = materialize(aggregate_drop_counts(records))
    combined_counts = range_pruned_semi_join(
        DROP_COUNTS.read(store), batch_counts, DROP
    ).unionByName(batch_counts)
    totals = combined_counts.groupBy(*DROP).agg(
        *(F.sum(name).alias(name) for name in ("files", "records", "ragged_records")),
        F.max("last_arrived_at").alias("last_arrived_at"),
    )
    DROP_COUNTS.swap(store, batch_counts, totals, batch_id)


def start_feed_ingest(
    lake: Lake, files: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    return start_batches(
        lake, DROP_COUNTS.name, files, partial(add_files, lake.store), trigger_interval
    )


def stream_feed_ingest(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Ingest records from feed files as they arrive and maintain running counts per drop."""
    lake = Lake.open(spark, source, store)
    start_feed_ingest(lake, replay(lake, FEED_FILES)).awaitTermination()
    return DROP_COUNTS.read(lake.store)
