"""Ingest daily extracts of the login and billing logs.

Extracts overlap and may contain corrections. The stored tables keep the most recently extracted
row per id, so loads are idempotent and can run in any order.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, desc, year

from touchpoint.lake import Dataset, Lake
from touchpoint.operators.lineage import checkpoint
from touchpoint.operators.matching import range_pruned_semi_join
from touchpoint.operators.ranking import first_per_key
from touchpoint.scope import FULL_SCOPE, Scope
from touchpoint.sources.folder import Folder
from touchpoint.sources.keyed_table import IS_INCOMING, KeyedTable
from touchpoint.sources.raw import ACCOUNT_LOGINS, TOPUPS
from touchpoint.sources.schema import Schema


def newest_extract_wins() -> list[Column]:
    return [desc("loaded_at"), desc(IS_INCOMING)]


def get_latest_versions(extracts: DataFrame, id_column: str) -> DataFrame:
    return first_per_key(extracts, [id_column], [desc("loaded_at")])


def current_logins(extracts: DataFrame) -> DataFrame:
    """Return the latest row per login. ``source_year`` identifies its yearly source table."""
    return get_latest_versions(extracts, "log_id").withColumn(
        "source_year", year("login_date")
    )


def current_topups(extracts: DataFrame) -> DataFrame:
    return get_latest_versions(extracts, "trans_id")


LOGIN_LOG = Dataset(
    KeyedTable(
        "staging/logins",
        ACCOUNT_LOGINS.schema + Schema("source_year int"),
        key=("log_id",),
        day_column="login_date",
        precedence=newest_extract_wins,
    ),
    current_logins,
    needs=(ACCOUNT_LOGINS,),
    incremental=True,
)

TOPUP_LOG = Dataset(
    KeyedTable(
        "staging/topups",
        TOPUPS.schema + Schema("versions bigint"),
        key=("trans_id",),
        day_column="topup_date",
        precedence=newest_extract_wins,
    ),
    current_topups,
    needs=(TOPUPS,),
    incremental=True,
)

# Extraction timestamps per top-up. A plain counter would not be idempotent across reruns.
TOPUP_EXTRACTS = KeyedTable(
    "staging/topup_extracts",
    TOPUPS.schema.pick("trans_id", "loaded_at"),
    key=("trans_id", "loaded_at"),
    day_column="loaded_at",
)


def load_logins(lake: Lake, scope: Scope = FULL_SCOPE) -> None:
    with lake.loading(scope, LOGIN_LOG):
        LOGIN_LOG.table.merge(
            lake.store, current_logins(lake.raw(ACCOUNT_LOGINS, scope))
        )


def load_topups(lake: Lake, scope: Scope = FULL_SCOPE) -> None:
    with lake.loading(scope, TOPUP_LOG):
        _merge_topups(lake.store, lake.raw(TOPUPS, scope))


def _merge_topups(store: Folder, extracts: DataFrame) -> None:
    TOPUP_EXTRACTS.merge(store, extracts.select(*TOPUP_EXTRACTS.key).distinct())
    extract_history = TOPUP_EXTRACTS.read(store)
    topups = current_topups(extracts)
    if TOPUP_LOG.table.exists(store):
        # An older extract does not replace the stored row, but still adds to its version count.
        topups = checkpoint(topups)
        stored = range_pruned_semi_join(
            TOPUP_LOG.table.read(store).drop("versions"), topups, ["trans_id"]
        )
        extract_history = range_pruned_semi_join(extract_history, topups, ["trans_id"])
        topups = current_topups(topups.unionByName(stored))
    version_counts = extract_history.groupBy("trans_id").agg(
        count("*").alias("versions")
    )
    TOPUP_LOG.table.merge(store, topups.join(version_counts, "trans_id"))


def load_login_day(lake: Lake, day: date) -> None:
    """Upsert one day of logins into the stored log.

    A database source reads only that day, from the corresponding yearly table.
    """
    load_logins(lake, Scope.on(day))


def load_topup_day(lake: Lake, day: date) -> None:
    """Upsert one day of top-ups into the stored log."""
    load_topups(lake, Scope.on(day))


def ingest_account_logins(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Load all login extracts; the stored table has one row per login."""
    lake = Lake.open(spark, source, store)
    load_logins(lake)
    return LOGIN_LOG.table.read(lake.store)


def ingest_topups(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Load all billing extracts; the stored table has one corrected row per transaction."""
    lake = Lake.open(spark, source, store)
    load_topups(lake)
    return TOPUP_LOG.table.read(lake.store)
