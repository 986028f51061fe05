"""The install table, deduplicated to one record per game, platform, day and device."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from touchpoint.events.places import GEO_CARRIER_COLUMNS, normalize_geo_and_carrier
from touchpoint.functions.labels import has_unknown_source, traffic_labels
from touchpoint.lake import Dataset, Lake
from touchpoint.operators.ranking import first_per_key
from touchpoint.scope import FULL_SCOPE, Scope
from touchpoint.settings import APP_PLATFORMS, GameSettings
from touchpoint.sources.partitioned_table import PartitionedTable
from touchpoint.sources.raw import APP_INSTALLS, GEO_CODES

PAID_INSTALL_REPORT = "installs_report"
INSTALL_REPORTS = (PAID_INSTALL_REPORT, "organic_installs_report")

DEVICE = ("game_code", "device_id")
INSTALL_KEY = ("game_code", "platform", "report_date", "device_id")

_SCHEMA = APP_INSTALLS.schema
INSTALL_TABLE = PartitionedTable(
    "events/installs",
    _SCHEMA.pick(
        *INSTALL_KEY, "line_id", "event_time", "event_name", "event_revenue_currency"
    )
    + _SCHEMA.pick(
        "cost_model", "cost_value", "cost_currency", "partner", "campaign_type"
    )
    + _SCHEMA.without("report", "attributed_touch_time"),
    ("game_code", "report_date", "platform"),
    "report_date",
)


def is_install() -> Column:
    return col("report").isin(*INSTALL_REPORTS)


def _deduplicate_installs(lines: DataFrame) -> DataFrame:
    """Deduplicate organic and paid installs, preferring a known source, then the earliest event."""
    installs = lines.filter(is_install() & col("platform").isin(*APP_PLATFORMS))
    labelled = installs.withColumns(traffic_labels()).fillna("", ["device_id"])
    deduped = first_per_key(
        labelled, INSTALL_KEY, [has_unknown_source(), "event_time", "line_id"]
    )
    return INSTALL_TABLE.schema.conform(deduped)


def build_first_touch_installs(lines: DataFrame, geo_codes: DataFrame) -> DataFrame:
    """Return deduplicated installs with normalized geo and carrier columns."""
    return normalize_geo_and_carrier(_deduplicate_installs(lines), geo_codes).fillna("")


def attributed_installs(lines: DataFrame) -> DataFrame:
    """Deduplicate installs and drop the geo and carrier columns, which no model or report needs."""
    return _deduplicate_installs(lines).drop(*GEO_CARRIER_COLUMNS).fillna("")


INSTALLS = Dataset(
    INSTALL_TABLE, attributed_installs, needs=(APP_INSTALLS,), incremental=True
)


def load_installs(lake: Lake, scope: Scope = FULL_SCOPE) -> None:
    with lake.loading(scope, INSTALLS):
        installs = build_first_touch_installs(
            lake.raw(APP_INSTALLS, scope), lake.raw(GEO_CODES)
        )
        INSTALL_TABLE.replace(lake.store, installs, scope)


def load_install_day(
    lake: Lake, settings: GameSettings, platform: str, day: date
) -> None:
    """Load organic and paid installs for one game, platform and day."""
    settings.require_app_id(platform)
    load_installs(lake, Scope.on(day, game_code=settings.game_code, platform=platform))


def app_install_first_touch(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Build the install table with traffic labels and normalized geo and carrier columns."""
    lake = Lake.open(spark, source, store)
    load_installs(lake)
    return INSTALL_TABLE.read(lake.store)
