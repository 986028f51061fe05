"""Raw input tables, their schemas and the default Parquet source."""

from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from touchpoint.scope import Scope
from touchpoint.sources.folder import Folder
from touchpoint.sources.schema import Schema


@dataclass(frozen=True, eq=False)
class RawTable:
    """Definition of a raw input table.

    ``day_column`` is used to filter by run date, and ``arrival_column`` records when a row became
    available. Configuration and lookup tables have neither.
    """

    name: str
    schema: Schema
    day_column: str | None = None
    arrival_column: str | None = None

    @property
    def is_dated_by_arrival(self) -> bool:
        """True for daily reports. Logs are dated by event time and may have late-arriving rows."""
        return self.day_column == self.arrival_column

    def arrived_before(self, cutoff_date: date) -> Column:
        if self.arrival_column is None:
            return lit(True)
        cutoff = lit(cutoff_date.isoformat()).cast(
            self.schema.types[self.arrival_column]
        )
        return col(self.arrival_column) < cutoff


class Source(Protocol):
    def read(self, table: RawTable, scope: Scope) -> DataFrame:
        """Read the rows of ``table`` in ``scope``, using the table's declared schema."""

    def is_live(self, table: RawTable) -> bool:
        """Return whether ``table`` is updated in place, so its rows' arrival times are unknown."""


@dataclass(frozen=True)
class ParquetSource:
    """Source that reads each table from a Parquet file or folder named ``<table>.parquet``."""

    folder: Folder

    def location(self, table: RawTable) -> Folder:
        return self.folder / f"{table.name}.parquet"

    def read(self, table: RawTable, scope: Scope) -> DataFrame:
        df = self.folder.spark.read.schema(table.schema.ddl).parquet(
            self.location(table).path
        )
        return df.filter(scope.condition(table.day_column))

    def is_live(self, table: RawTable) -> bool:
        return False


APP_EVENTS = RawTable(
    "app_events",
    Schema("""
        line_id bigint, game_code string, report string, report_date date, platform string,
        attributed_touch_time timestamp_ntz, install_time timestamp_ntz, event_time timestamp_ntz,
        event_name string, event_value string, event_revenue double,
        event_revenue_currency string, event_source string,
        partner string, media_source string, channel string, campaign string, campaign_id string,
        adset string, adset_id string, campaign_type string,
        cost_model string, cost_value double, cost_currency string,
        region string, country_code string, state string, city string, ip string,
        operator string, carrier string,
        device_id string, advertising_id string, customer_user_id string,
        device_type string, device_model string, device_category string, os_version string,
        app_id string, app_name string, bundle_id string, is_retargeting string
    """),
    day_column="report_date",
    arrival_column="report_date",
)

# An install lists up to three earlier ad touches; 1 is the most recent.
CONTRIBUTORS = (1, 2, 3)

_CONTRIBUTOR_COLUMNS = """
    contributor_{n}_partner string, contributor_{n}_media_source string,
    contributor_{n}_campaign string, contributor_{n}_touch_type string,
    contributor_{n}_touch_time timestamp_ntz
"""

APP_INSTALLS = RawTable(
    "app_installs",
    Schema("""
        line_id bigint, game_code string, report string, report_date date, platform string,
        attributed_touch_time timestamp_ntz, event_time timestamp_ntz, event_name string,
        event_revenue_currency string,
        partner string, media_source string, channel string, campaign string,
        adset string, adset_id string, campaign_type string,
        cost_model string, cost_value double, cost_currency string,
        country_code string, state string, city string, ip string, operator string, carrier string,
        device_id string, advertising_id string, idfa string, android_id string, imei string,
        idfv string, os_version string, device_model string, device_category string
    """) + Schema(",".join(_CONTRIBUTOR_COLUMNS.format(n=n) for n in CONTRIBUTORS)),
    day_column="report_date",
    arrival_column="report_date",
)

WEB_EVENTS = RawTable(
    "web_events",
    Schema("""
        line_id bigint, connector string, drop_date date, bundle_id string,
        event_time string, event_name string, event_value string, event_revenue double,
        customer_user_id string, web_id string, device_id string, advertising_id string,
        idfa string, idfv string, media_source string, campaign string,
        country_code string, postal_code string, event_url string
    """),
    day_column="drop_date",
    arrival_column="drop_date",
)

ACCOUNT_LOGINS = RawTable(
    "account_logins",
    Schema("""
        log_id bigint, account_id bigint, game_code string, os_type int, login_date date,
        loaded_at timestamp_ntz
    """),
    day_column="login_date",
    arrival_column="loaded_at",
)

TOPUPS = RawTable(
    "topups",
    Schema("""
        trans_id bigint, account_id bigint, game_code string, os_type int, os_name string,
        package_id string, topup_date date, topup_desc string, payment_type string,
        payment_name string, topup_amount bigint, loaded_at timestamp_ntz
    """),
    day_column="topup_date",
    arrival_column="loaded_at",
)

# The seventeen columns of a partner spend report. Its metrics are delivered as strings.
PARTNER_REPORT_COLUMNS = Schema("""
    report_date date, partner string, media_source string, campaign string,
    impressions string, clicks string, ctr string, installs string, conversion_rate string,
    sessions string, loyal_users string, loyal_users_installs_rate string,
    total_revenue string, total_cost string, roi string, arpu string, average_ecpi string
""")

PARTNER_REPORTS = RawTable(
    "partner_reports",
    Schema("line_id bigint, game_code string, platform string, pull_date date")
    + PARTNER_REPORT_COLUMNS,
    day_column="pull_date",
    arrival_column="pull_date",
)

COHORT_EXPORTS = RawTable(
    "cohort_exports",
    Schema("""
        line_id bigint, game_code string, pulled_at timestamp_ntz, cohort_day date,
        media_source string, campaign string, adset_name string,
        users double, cost double, average_ecpi double
    """),
    day_column="cohort_day",
    arrival_column="pulled_at",
)

FEED_FILES = RawTable(
    "feed_files",
    Schema("""
        file_id bigint, connector string, feed string, drop_date date, arrived_at timestamp_ntz,
        body string
    """),
    day_column="drop_date",
    arrival_column="arrived_at",
)

POSTBACK_FILES = RawTable(
    "postback_files", FEED_FILES.schema, "drop_date", "arrived_at"
)

CMS_CHARACTERS = RawTable(
    "cms_characters",
    Schema("""
        character_id bigint, game_code string, snapshot_date date, account_id bigint,
        server_id string, character_name string, level int, combat_power double,
        is_banned boolean, created_at timestamp_ntz, last_active_at timestamp_ntz,
        banned_until timestamp_ntz
    """),
    day_column="snapshot_date",
    arrival_column="snapshot_date",
)

GAMES = RawTable(
    "games",
    Schema("""
        game_code string, android_app_id string, ios_app_id string, is_web int,
        web_bundle_id string, connector string
    """),
)

VIP_TIERS = RawTable(
    "vip_tiers", Schema("game_code string, tier int, min_revenue bigint")
)

GEO_CODES = RawTable("geo_codes", Schema.text("kind", "country_code", "code", "name"))

CONVERSION_BANDS = RawTable(
    "conversion_bands",
    Schema("game_code string, conversion_value int, min_usd double, max_usd double"),
)

EXCHANGE_RATES = RawTable(
    "exchange_rates", Schema("currency string, rate_date date, usd_per_unit double")
)

FRAUD_REVIEWS = RawTable(
    "fraud_reviews",
    Schema("""
        review_id bigint, game_code string, device_id string, reviewed_at timestamp_ntz,
        verdict string
    """),
)

RAW_TABLES = (
    APP_EVENTS,
    APP_INSTALLS,
    WEB_EVENTS,
    ACCOUNT_LOGINS,
    TOPUPS,
    PARTNER_REPORTS,
    COHORT_EXPORTS,
    FEED_FILES,
    POSTBACK_FILES,
    CMS_CHARACTERS,
    GAMES,
    VIP_TIERS,
    GEO_CODES,
    CONVERSION_BANDS,
    EXCHANGE_RATES,
    FRAUD_REVIEWS,
)
