"""Data quality checks on delivered feeds: headers, type drift and missing file drops."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    date_add,
    explode,
    get,
    inline,
    lag,
    lit,
    posexplode,
    sequence,
    when,
)

from touchpoint.functions.csv_text import first_record, split_fields
from touchpoint.ingest.feeds import DROP, parse_files
from touchpoint.lake import Lake
from touchpoint.operators.columns import standard_name_of
from touchpoint.operators.lineage import checkpoint
from touchpoint.sources.raw import FEED_FILES, GAMES

# Regexes for inferring a cell's type, narrowest first. Only the first two overlap.
TYPE_PATTERNS = {
    "bigint": r"-?[0-9]{1,18}",
    "double": r"-?[0-9]+(?:\.[0-9]+)?",
    "boolean": r"(?i:true|false)",
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "timestamp": r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}

# The run for a date starts when that day ends, and waits another day for its file drops.
DEADLINE_DAYS = 2


def catalog_headers(files: DataFrame) -> DataFrame:
    """Return the raw spellings, file count and date range per feed and normalized column name."""
    headers = checkpoint(
        files.groupBy("feed", first_record(col("body")).alias("header")).agg(
            count("*").alias("files"),
            F.min("drop_date").alias("first_date"),
            F.max("drop_date").alias("last_date"),
        )
    ).filter(col("header") != "")
    header_fields = headers.withColumn("spelling", explode(split_fields(col("header"))))
    per_header = header_fields.groupBy(
        *headers.columns, standard_name_of(col("spelling")).alias("column_name")
    ).agg(collect_set("spelling").alias("spellings"))
    # Count files only for a column's first spelling in each header, to avoid double counting.
    spellings = per_header.select(
        "*", posexplode("spellings").alias("position", "spelling")
    )
    column_stats = spellings.groupBy("feed", "column_name").agg(
        array_sort(collect_set("spelling")).alias("spellings"),
        F.sum(when(col("position") == 0, col("files"))).alias("files"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    feed_totals = headers.groupBy("feed").agg(F.sum("files").alias("feed_file_count"))
    return column_stats.join(feed_totals, "feed").select(
        "feed",
        "column_name",
        "spellings",
        "files",
        "feed_file_count",
        "first_date",
        "last_date",
    )


def find_type_drift(records: DataFrame) -> DataFrame:
    """Infer the narrowest common type per feed, day and column, and flag when it changes."""
    cells = records.select(
        "feed",
        "drop_date",
        inline(arrays_zip("column_names", "cell_values")).alias("column_name", "cell"),
    ).filter(col("cell") != "")
    types = [*TYPE_PATTERNS, "string"]
    type_matches = (
        when(col("cell").rlike(rf"\A{pattern}\z"), types.index(name))
        for name, pattern in TYPE_PATTERNS.items()
    )
    typed_cells = cells.withColumn(
        "shape", coalesce(*type_matches, lit(types.index("string")))
    )
    narrowest, widest = F.min("shape"), F.max("shape")
    has_common_type = (narrowest == widest) | (widest == types.index("double"))
    daily_types = typed_cells.groupBy("feed", "drop_date", "column_name").agg(
        count("*").alias("cells"),
        when(has_common_type, get(lit(types), widest))
        .otherwise("string")
        .alias("inferred_type"),
    )
    previous_type = lag("inferred_type").over(
        Window.partitionBy("feed", "column_name").orderBy("drop_date")
    )
    drifted = coalesce(col("previous_type") != col("inferred_type"), lit(False))
    return daily_types.withColumn("previous_type", previous_type).withColumn(
        "drifted", drifted
    )


def check_drop_completeness(files: DataFrame, games: DataFrame) -> DataFrame:
    """Check that a file drop arrived on time for every configured connector, feed and day."""
    drops = checkpoint(
        files.groupBy(*DROP).agg(
            count("*").alias("files"), F.min("arrived_at").alias("first_arrived_at")
        )
    )
    connectors = games.select(collect_set("connector")).scalar()
    days = drops.select(sequence(F.min("drop_date"), F.max("drop_date"))).scalar()
    expected = (
        drops.select("feed")
        .distinct()
        .withColumns({"connector": connectors, "drop_date": days})
        .withColumn("connector", explode("connector"))
        .withColumn("drop_date", explode("drop_date"))
    )
    deadline = date_add("drop_date", DEADLINE_DAYS).cast("timestamp_ntz")
    status = (
        when(col("files") == 0, "missing")
        .when(col("first_arrived_at") > deadline, "late")
        .otherwise("ready")
    )
    return (
        expected.join(drops, list(DROP), "left").fillna(0).withColumn("status", status)
    )


def feed_header_catalog(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """List each feed's columns by normalized name, with the dates first and last seen."""
    return catalog_headers(Lake.open(spark, source, store).raw(FEED_FILES))


def feed_type_drift(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Return the inferred type of each feed column per day, flagging the days when it changes."""
    return find_type_drift(parse_files(Lake.open(spark, source, store).raw(FEED_FILES)))


def feed_drop_completeness(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Report whether each expected file drop is ready, late or missing."""
    lake = Lake.open(spark, source, store)
    return check_drop_completeness(lake.raw(FEED_FILES), lake.raw(GAMES))
