"""Extract player fields from JSON event payloads, whose layout varies by client platform."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from touchpoint.functions.labels import is_non_empty
from touchpoint.lake import Lake
from touchpoint.operators.json_paths import with_json_object, with_json_paths
from touchpoint.operators.sizing import repartition_if_small
from touchpoint.sources.raw import APP_EVENTS

# Maps each field to its JSON paths in priority order. Slashes separate nested keys.
PayloadLayout = Mapping[str, Sequence[str]]

# Websites and PC clients send flat keys.
FLAT_LAYOUT: PayloadLayout = {
    "user_id": ["af_fid"],
    "server_id": ["af_server_id"],
    "server_name": ["af_server_name"],
    "top_level_server_name": ["af_server_name"],
    "character_id": ["af_character_id"],
    "mobile_carrier": ["af_mobile_carrier"],
    "login_method": ["af_login_method"],
    "sign_up_method": ["af_signup_method"],
    "package_id": ["af_package_id"],
    "order_id": ["af_order_id"],
}

# Per-platform overrides of the flat layout for mobile clients.
PLATFORM_LAYOUTS: Mapping[str, PayloadLayout] = {
    "ios": {
        "user_id": ["user_id"],
        "server_id": ["server_id", "af_server_id"],
        "server_name": ["server_name"],
        "character_id": ["character_id", "af_character_id"],
        "mobile_carrier": ["mobile_carrier"],
        "login_method": ["af_ext/login_method"],
    },
    "android": {
        "user_id": ["af_fid", "af_content/user_id"],
        "server_id": ["af_server_id", "af_content/server_id"],
        "server_name": ["af_content/af_extra_data/server_name"],
        "character_id": ["af_character_id", "af_content/character_id"],
        "mobile_carrier": ["af_content/mobile_carrier"],
    },
}

PLAYER_FIELDS = (
    "user_id",
    "server_id",
    "server_name",
    "character_id",
    "mobile_carrier",
)

DEFAULT_PATHS = (
    "af_order_id",
    "af_ext/login_method",
    "af_content/user_id",
    "af_content/af_extra_data/server_name",
)


def with_payload(lines: DataFrame) -> DataFrame:
    """Parse ``event_value`` into a ``payload`` column, unless that column already exists."""
    if "payload" in lines.columns:
        return lines
    return with_json_object(
        repartition_if_small(lines, "line_id"), "payload", col("event_value")
    )


def with_app_fields(lines: DataFrame, *fields: str) -> DataFrame:
    """Add payload fields using each row's platform layout, defaulting missing values to ''.

    Parsing is skipped if all requested columns already exist.
    """
    return _with_fields(lines, fields, PLATFORM_LAYOUTS)


def with_web_fields(lines: DataFrame, *fields: str) -> DataFrame:
    """Add payload fields using the flat layout, defaulting missing values to ''."""
    return _with_fields(lines, fields, {})


def _with_fields(
    lines: DataFrame,
    fields: Sequence[str],
    platform_layouts: Mapping[str, PayloadLayout],
) -> DataFrame:
    if set(fields) <= set(lines.columns):
        return lines
    alias_by_path: dict[str, str] = {}

    def coalesce_paths(paths: Sequence[str]) -> Column:
        aliases = [
            alias_by_path.setdefault(path, f"_path_{len(alias_by_path)}")
            for path in paths
        ]
        return coalesce(*aliases, lit(""))

    def build_field_column(field: str) -> Column:
        overrides = [
            when(col("platform") == platform, coalesce_paths(layout[field]))
            for platform, layout in platform_layouts.items()
            if field in layout
        ]
        return coalesce(*overrides, coalesce_paths(FLAT_LAYOUT[field])).alias(field)

    columns = [build_field_column(field) for field in fields]
    paths = {alias: path for path, alias in alias_by_path.items()}
    return with_json_paths(with_payload(lines), "payload", paths).select(
        *lines.columns, *columns
    )


def extract_payload_paths(lines: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Return one row per event and JSON path, excluding null and empty values."""
    if not paths:
        raise ValueError("name at least one path to look up")
    path_by_alias = {
        f"_path_{index}": path for index, path in enumerate(dict.fromkeys(paths))
    }
    entries = [
        struct(lit(path).alias("path"), col(alias).alias("value"))
        for alias, path in path_by_alias.items()
    ]
    extracted = with_json_paths(with_payload(lines), "payload", path_by_alias)
    return extracted.select("line_id", inline(array(*entries))).filter(
        is_non_empty("value")
    )


def app_payload_fields(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Extract the player, server, character, carrier and login method from each in-app event."""
    fields = (*PLAYER_FIELDS, "login_method")
    lines = Lake.open(spark, source, store).raw(APP_EVENTS)
    return with_app_fields(lines, *fields).select("line_id", *fields)


def payload_path_lookup(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    paths: Sequence[str] = DEFAULT_PATHS,
) -> DataFrame:
    """Extract the values at the given JSON paths from in-app event payloads."""
    return extract_payload_paths(Lake.open(spark, source, store).raw(APP_EVENTS), paths)
